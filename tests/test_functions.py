"""Hand cases for the column functions and small jobs, built from rows made in the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardledger.functions.parsing import (
    normalize_lot, parse_day, parse_money, parse_release_time, parse_run_time, parse_units,
)
from cardledger.functions.pricing import DIRECT_POLICY, LIVE_POLICY, TEST_POLICY, floor_price, listing_price
from cardledger.plans import catalog, ledger, runs
from cardledger.sources.pull_sheets import quarantine_pull_lines

D = Decimal


def _one(spark, expr, rows, ddl):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


@pytest.mark.parametrize(
    "market, low, qty, live, test, direct",
    [
        (D("1.00"), None, 1, D("1.05"), D("100.05"), D("2.05")),
        (D("0.02"), D("0.01"), 20, D("0.01"), D("0.07"), D("0.01")),
        (D("0"), D("0"), 1, D("0.05"), D("0.05"), D("0.05")),
        (D("2.00"), D("2.00"), 10, D("1.96"), D("2.05"), D("3.96")),
        (D("3.00"), None, 0, D("3.06"), D("100.05"), D("4.33")),
        (D("1.00"), D("0.50"), 1, D("1.05"), D("1.05"), D("2.05")),
        (None, None, 0, D("100.06"), D("100.05"), D("101.33")),
    ],
)
def test_price_policies(spark, market, low, qty, live, test, direct):
    df = spark.createDataFrame([(market, low, qty)], "m decimal(12,4), l decimal(12,4), q long")
    m, lo, q = F.col("m"), F.col("l"), F.col("q")
    row = df.select(
        listing_price(m, lo, q, LIVE_POLICY), listing_price(m, lo, q, TEST_POLICY), listing_price(m, lo, q, DIRECT_POLICY)
    ).first()
    assert tuple(row) == (live, test, direct)


def test_floor_price(spark):
    got = _one(spark, floor_price(F.col("m")), [(D("0.05"),), (D("0.10"),), (D("2.5"),), (None,)], "m decimal(12,4)")
    assert got == [D("0.1"), D("0.1"), D("2.5"), D("0.1")]


def test_reprice_fill_hides_fallback(spark):
    rows = spark.createDataFrame(
        [(None, None, None, None), (D("2.00"), D("2.00"), None, 10)],
        "market_price decimal(12,4), low_price decimal(12,4), direct_low decimal(12,4), total_quantity long",
    )
    got = [(r.new_price, r.price_missing) for r in catalog.reprice(rows).collect()]
    assert got == [(D("0.07"), True), (D("1.96"), False)]


@pytest.mark.parametrize(
    "text, lot",
    [("101.0", 101), ("-1.0", -1), ("0\\", 0), ("nan", 0), ("NaN", 0), (None, 0), ("", 0), (" 7 ", 7),
     ("7\\", 7), ("7.0\\", 7), ("abc", None)],
)
def test_normalize_lot(spark, text, lot):
    assert _one(spark, normalize_lot("t"), [(text,)], "t string") == [lot]


@pytest.mark.parametrize(
    "text, units",
    [("1", 1), ("4.0", 4), (" ", None), ("x2", None), ("1.5", 1), ("-1", -1), (None, None), (" 3 ", 3),
     ("99999999999999999999", None)],
)
def test_parse_units(spark, text, units):
    assert _one(spark, parse_units("t"), [(text,)], "t string") == [units]


@pytest.mark.parametrize(
    "text, value", [("0.37", D("0.37")), ("$4.50", D("4.5")), ("4.50$", D("4.5")), ("$-3.10", D("-3.1")),
                    ("", None), (None, None), ("1.2", D("1.2")), ("abc", None)],
)
def test_parse_money(spark, text, value):
    assert _one(spark, parse_money("t"), [(text,)], "t string") == [value]


def test_parse_dates(spark):
    rows = [("2024-01-05",), ("1/5/2024",), ("2024-01-05 13:14:15.123456",), ("",), (None,), ("5 Jan",)]
    got = _one(spark, parse_day("t"), rows, "t string")
    assert got == [dt.date(2024, 1, 5)] * 3 + [None, None, None]
    runs_ = [("2025-11-29 13:13:19.425446",), ("2025-11-29 13:13:19",), ("11/25/2025",), ("11/25/2025 3:04:05 PM",)]
    got = _one(spark, parse_run_time("t"), runs_, "t string")
    assert got == [
        dt.datetime(2025, 11, 29, 13, 13, 19, 425446),
        dt.datetime(2025, 11, 29, 13, 13, 19),
        dt.datetime(2025, 11, 25),
        dt.datetime(2025, 11, 25, 15, 4, 5),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_stay_as_on_the_clock(spark, zone):
    # Clocks in New York skip from 2:00 to 3:00 on this day.
    texts = ["2025-03-09 02:30:00", "2025-03-09 02:30:00.000001", "3/9/2025 2:30:00 AM", "3/9/2025 12:00:00 AM",
             "3/9/2025 12:00:00 PM", "3/9/2025", "3/9/2025 13:00:00 PM", "2025-02-30 01:00:00", "", None]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        run = _one(spark, parse_run_time("t").cast("string"), [(t,) for t in texts], "t string")
        release = _one(spark, parse_release_time("t").cast("string"), [(t,) for t in texts], "t string")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    us = ["2025-03-09 02:30:00", "2025-03-09 00:00:00", "2025-03-09 12:00:00"]
    assert run == ["2025-03-09 02:30:00", "2025-03-09 02:30:00.000001", *us, "2025-03-09 00:00:00"] + [None] * 4
    assert release == [None, None, *us] + [None] * 5


def test_cadence_gaps(spark):
    # Gaps of 5 minutes, 47 hours and 48 hours give 3, 1 and 2 days; the first run has none.
    log = spark.createDataFrame(
        [(1, 9, "2025-01-01 10:00:00", 6), (2, 9, "2025-01-01 10:05:00", 3), (3, 9, "2025-01-03 09:05:00", 5),
         (4, 9, "2025-01-05 09:05:00", 1), (5, 8, "1/1/2025", None)],
        "run_id long, store_id long, run_ts string, orders long",
    )
    got = {r.run_id: (r.days, r.orders_per_day, r.weekday) for r in runs.cadence(log).collect()}
    assert got == {
        1: (None, None, "Wednesday"),
        2: (3, D("1.00"), "Wednesday"),
        3: (1, D("5.00"), "Friday"),
        4: (2, D("0.50"), "Sunday"),
        5: (None, None, "Wednesday"),
    }


def test_period_bounds(spark):
    ledger_rows = spark.createDataFrame(
        [(1, 1, "2022-11-13", "1.00", "7", "normal"), (2, 1, "2022-11-14", "$2.00", "7.0", "normal"),
         (3, 1, "12/31/2026", "3.00", "7\\", "normal"), (4, 1, "2027-01-01", "4.00", "7", "normal"),
         (5, 1, None, "5.00", "7", "normal")],
        "entry_id long, store_id long, sale_date string, price_each string, lot string, channel string",
    )
    kept = sorted(r.entry_id for r in ledger.period_sales(ledger_rows).collect())
    assert kept == [2, 3]
    rev = ledger.revenue_per_lot(ledger.period_sales(ledger_rows)).collect()
    assert [(r.lot, r.revenue, r.units) for r in rev] == [(7, D("5.00"), 2)]


def test_quarantine_reasons(spark):
    rows = [("f", 1, "A", "1"), ("f", 2, " ", "1"), ("f", 3, "B", "x2"), ("f", 4, "C", "1.5"), ("f", 5, "D", "0"),
            ("f", 6, "E", "-1"), ("f", 7, "F", " 2 "), ("f", 8, "trailer", "9")]
    sheets = spark.createDataFrame(
        [(f, s, 1, 1, n, q) for f, s, n, q in rows],
        "file_name string, row_seq long, store_id long, run_id long, product_name string, quantity string",
    )
    got = {r.row_seq: r.reason for r in quarantine_pull_lines(sheets).collect()}
    assert got == {2: "no_product", 3: "bad_quantity", 4: "fraction", 5: "not_positive", 6: "not_positive"}


def test_set_value_and_variant_bounds(spark):
    rows = spark.createDataFrame(
        [("f", 1, 1, dt.date(2024, 1, 1), "S", "Bolt", D("0.20")), ("f", 2, 1, dt.date(2024, 1, 1), "S", "Bolt", D("0.21")),
         ("f", 3, 1, dt.date(2024, 1, 1), "S", "Bolt (Showcase)", D("9")), ("f", 4, 1, dt.date(2024, 1, 1), "S", "borderless x", None),
         ("f", 5, 1, dt.date(2024, 1, 1), "S", None, D("5"))],
        "file_name string, row_seq long, store_id long, snapshot_date date, set_name string, product_name string, "
        "market_price decimal(12,4)",
    )
    r = catalog.set_values(rows).first()
    assert (r.total_value, r.priced_cards, r.above_value, r.above_cards) == (D("0.41"), 2, D("0.21"), 1)
