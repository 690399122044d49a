"""Past sales and the pricing exports of their day; the rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cardledger.plans import past_sales

LEDGER = (
    "entry_id long, store_id long, sale_date string, set_name string, product_name string, condition string, "
    "price_each string, lot string, channel string, note string"
)
EXPORTS = (
    "store_id long, snapshot_date date, file_name string, row_seq long, product_name string, set_name string, "
    "condition string, listing_price decimal(12,4), market_price decimal(12,4)"
)


def export(day, row, listing, market, name="Elf", file=None):
    prices = (value and Decimal(value) for value in (listing, market))
    return (1, dt.date(2025, 1, day), file or f"f{day}", row, name, "S", "NM", *prices)


def sale(entry, date, price, name="Elf", channel="normal"):
    return (entry, 1, date, "S", name, "NM", price, "\\ 7.0", channel, "kept")


ROWS = [export(2, 5, "9.00", "8.00"), export(2, 3, "1.25", "1.00"), export(4, 1, None, "2.00"), export(4, 1, "3.00", None, "Orc")]
SALES = [
    sale(1, "2025-01-01", None),  # before any export
    sale(2, "1/3/2025", ""),  # filled from the lowest row of the export before
    sale(3, "2025-01-03", "$0"),  # 0 is a price
    sale(4, "2025-01-05", None),  # the latest export lists no price; older ones aren't searched
    sale(5, "2025-01-05", "n/a", "Orc"),
    sale(6, "2025-01-05", None, "Orc", "manual"),
    sale(7, "someday", None),
    sale(8, "2025-01-05", None, None),
]


def test_missing_prices_are_filled_once(spark, tmp_path):
    ledger, exports = spark.createDataFrame(SALES, LEDGER), spark.createDataFrame(ROWS, EXPORTS)
    first = past_sales.write_filled_ledger(ledger, exports, str(tmp_path / "one"))
    found = {r.entry_id: (None if r.price is None else float(r.price), r.origin) for r in first.collect()}
    none = (None, "none")
    assert found == {
        1: none, 2: (1.25, "listing"), 3: (0.0, "ledger"), 4: none, 5: (3.0, "listing"), 6: none, 7: none, 8: none,
    }
    written = spark.read.parquet(str(tmp_path / "one"))
    unchanged = [name for name in ledger.columns if name != "price_each"]
    assert sorted(written.select(unchanged).collect(), key=lambda r: r.entry_id) == ledger.select(unchanged).collect()
    again = past_sales.write_filled_ledger(written, exports, str(tmp_path / "two"))
    prices = [sorted((r.entry_id, r.price) for r in run.collect()) for run in (first, again)]
    assert prices[0] == prices[1]


def test_sales_meet_market_prices(spark):
    sales = [sale(1, "2025-01-03", "2"), sale(2, "2025-01-03", "1"), sale(3, "2025-01-05", "5", "Orc"), sale(4, "2025-02-01", "4", "Imp")]
    found = past_sales.market_comparison(spark.createDataFrame(sales, LEDGER), spark.createDataFrame(ROWS, EXPORTS)).collect()
    rows = sorted((r.month.month, r.units, r.matched_units, float(r.sold_value), float(r.market_value), r.ratio) for r in found)
    assert rows == [(1, 3, 2, 3.0, 2.0, 1.5), (2, 1, 0, 0.0, 0.0, None)]


def test_empty_tables(spark, tmp_path):
    ledger, exports = spark.createDataFrame([], LEDGER), spark.createDataFrame([], EXPORTS)
    assert past_sales.write_filled_ledger(ledger, exports, str(tmp_path / "none")).count() == 0
    assert past_sales.market_comparison(ledger, exports).count() == 0
