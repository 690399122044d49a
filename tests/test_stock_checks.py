"""Small cases, made up for these tests: average prices over time, and stock against listings."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from cardledger.plans import catalog, pipelines, stock_checks

PRICES = (
    "store_id long, snapshot_date date, file_name string, row_seq long, sku_id long, product_name string, "
    "set_name string, condition string, market_price decimal(12,4), low_price decimal(12,4), total_quantity long"
)
STOCK = "store_id long, batch_id long, row_seq long, product_name string, set_name string, condition string, quantity long"


def listing(day, row, sku, market, low="0.50", quantity=1, name="Elf", store=1):
    price = None if market is None else Decimal(market)
    return (store, dt.date(2025, 1, day), f"f{store}-{day}", row, sku, name, "S", "NM", price, low and Decimal(low), quantity)


def smoothed(spark, rows, snapshots=3):
    found = catalog.reprice_smoothed(spark.createDataFrame(rows, PRICES), snapshots).collect()
    return {(r.store_id, r.row_seq): (str(r.smoothed_price), r.prices_used, str(r.new_price)) for r in found}


def test_prices_follow_their_average(spark):
    rows = [listing(day, 1, 7, price) for day, price in ((1, "90"), (2, "1"), (3, "2"), (5, "3"))]
    # Listed twice in the last file, and not at all on the day before.
    rows += [listing(5, 2, 7, "50"), listing(4, 1, 8, "9")]
    # No price at all; a tie that goes to the even digit; a product of another store.
    rows += [listing(5, 3, 9, None, None, None), listing(3, 4, 10, "0.0001", "0.01"), listing(5, 4, 10, "0.0002", "0.01", 99)]
    rows += [listing(1, 1, 7, "4", store=2)]
    assert smoothed(spark, rows) == {
        (1, 1): ("2.0000", 3, "2.05"),
        (1, 2): ("2.0000", 3, "2.05"),
        (1, 3): ("0.0100", 0, "0.07"),
        (1, 4): ("0.0002", 2, "0.01"),
        (2, 1): ("4.0000", 1, "4.05"),
    }
    assert smoothed(spark, rows, 1)[1, 1] == ("3.0000", 1, "3.05")
    assert smoothed(spark, []) == {}


def test_average_prices_are_uploaded(spark, sf001, tmp_path):
    out = str(tmp_path / "upload")
    repriced = pipelines.run_smoothed_repricing(spark, sf001, out)
    written = spark.read.option("header", True).csv(out)
    assert written.count() == repriced.count() > 0
    assert {"Product Id", "Marketplace Price"} <= set(written.columns)
    assert len(os.listdir(out)) >= repriced.select("store_id").distinct().count()


def test_misspelt_stock_finds_its_listing(spark):
    names = ["Elf", "Æther  Elf", "Orc", "ORC", "Élan"]
    prices = spark.createDataFrame([listing(1, i, i, "1", name=name) for i, name in enumerate(names)], PRICES)
    stock = ["Elf", " elf\t", "æTHER\n elf ", "orc", "Elan", "E lf"]
    rows = [(1, 1, i, name, "S", "NM", 2) for i, name in enumerate(stock)] + [(1, 2, 0, "elf", "S", "NM", 0), (1, 2, 1, "elf", "S", "NM", None)]
    found = stock_checks.key_repairs(spark.createDataFrame(rows, STOCK), prices).collect()
    assert {r.product_name: (r.candidates, r.listed_name, r.listed_set) for r in found} == {
        " elf\t": (1, "Elf", "S"),
        "æTHER\n elf ": (1, "Æther  Elf", "S"),
        "orc": (2, None, None),
        "Elan": (0, None, None),
        "E lf": (0, None, None),
    }


def test_listings_and_stock_are_compared(spark):
    prices = [listing(1, 1, 1, "1", name="Old", quantity=9), listing(2, 1, 1, "1", quantity=3), listing(2, 2, 2, "1", quantity=2)]
    prices += [listing(2, 3, 3, "1", name="Even", quantity=4), listing(2, 4, 4, "1", name="None", quantity=None)]
    stock = [(1, 1, 1, "Elf", "S", "NM", 1), (1, 1, 2, "Elf", "S", "NM", -5), (1, 1, 3, "Even", "S", "NM", 4), (2, 1, 4, "Elf", "S", "NM", 6)]
    found = stock_checks.listing_gaps(spark.createDataFrame(stock, STOCK), spark.createDataFrame(prices, PRICES)).collect()
    assert {(r.store_id, r.product_name): (r.stock_units, r.listed_units, r.difference) for r in found} == {
        (1, "Elf"): (1, 5, 4),
        (2, "Elf"): (6, 0, -6),
    }
