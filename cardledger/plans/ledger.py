"""Sales and cash ledgers: period filters, revenue per lot and per card, cash routing.

The sales ledger holds one row per unit sold (or manual income entry) with its date, price
and lot as free text. Each report parses that text with the column functions of
:mod:`cardledger.functions.parsing` and aggregates with Spark's partial (map-side) hash
aggregation, so a lot or store holding a large share of the rows is pre-summed in every task
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.parsing import normalize_lot, parse_day, parse_iso_day, parse_money
from cardledger.sources.tables import Tables

CARD_KEY = ["product_name", "set_name", "condition"]

# Default reporting period: sales strictly after the start day and strictly before as_of.
PERIOD_START = dt.date(2022, 11, 13)
PERIOD_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)


def parsed_sales(unit_ledger: DataFrame) -> DataFrame:
    """The ledger with ``sale_day``, ``price`` and normalised ``lot``; the raw lot stays as ``raw_lot``."""
    return unit_ledger.select(
        "*",
        parse_day("sale_date").alias("sale_day"),
        parse_money("price_each").alias("price"),
        F.col("lot").alias("raw_lot"),
    ).withColumn("lot", normalize_lot("raw_lot"))


def in_period(
    sales: DataFrame, start: dt.date = PERIOD_START, as_of: dt.datetime = PERIOD_AS_OF
) -> DataFrame:
    """Sales with ``start < sale_day`` and ``sale_day`` (at midnight) ``< as_of``; null days go.

    ``as_of`` is an argument, never the wall clock, so a rerun reports the same rows.
    """
    day = F.col("sale_day")
    return sales.where(
        (day > F.lit(start)) & (day.cast("timestamp_ntz") < F.lit(as_of).cast("timestamp_ntz"))
    )


def period_sales(
    unit_ledger: DataFrame, start: dt.date = PERIOD_START, as_of: dt.datetime = PERIOD_AS_OF
) -> DataFrame:
    """Parsed ledger rows inside the reporting period."""
    return in_period(parsed_sales(unit_ledger), start, as_of)


def revenue_per_lot(sales: DataFrame, lot_col: str = "lot") -> DataFrame:
    """Per store and lot: revenue rounded half to even to cents and units (rows)."""
    return sales.groupBy("store_id", lot_col).agg(
        F.bround(F.coalesce(F.sum("price"), F.lit(0)), 2).cast("decimal(18,2)").alias("revenue"),
        F.count(F.lit(1)).alias("units"),
    )


def card_sales(sales: DataFrame) -> DataFrame:
    """Per store and card key (nulls grouped): units, revenue and the last sale day."""
    return (
        sales.where(F.col("channel") != "manual")
        .groupBy("store_id", *CARD_KEY)
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(22,4)").alias("revenue"),
            F.max("sale_day").alias("last_sale"),
        )
    )


def routed_entries(cash_entries: DataFrame) -> DataFrame:
    """Each cash entry with its target ledger: 'costs' (negative), 'sales' (zero or more) or 'rejected'."""
    amount = parse_money("amount")
    target = (
        F.when(amount < 0, F.lit("costs")).when(amount >= 0, F.lit("sales")).otherwise(F.lit("rejected"))
    )
    return cash_entries.select(
        "store_id",
        "row_seq",
        target.alias("target"),
        "description",
        amount.alias("amount_value"),
        parse_iso_day("entry_date").alias("entry_day"),
        F.when(target == "sales", F.col("lot")).cast("int").alias("lot"),
    )


def income_per_lot(
    unit_ledger: DataFrame,
    income_entries: DataFrame,
    start: dt.date = PERIOD_START,
    as_of: dt.datetime = PERIOD_AS_OF,
) -> DataFrame:
    """Per store and lot: unit sales, manual income and both together, within the period.

    ``income_entries`` are routed cash entries of target 'sales'; those without a lot count as lot 0.
    Ledger entries of channel 'manual' are manual income as well. Sums are rounded at the end.
    """
    manual = F.coalesce(F.col("channel") == "manual", F.lit(False)).alias("manual")
    sales = parsed_sales(unit_ledger).select("store_id", "lot", "sale_day", "price", manual)
    entries = income_entries.select(
        "store_id",
        F.coalesce("lot", F.lit(0)).alias("lot"),
        F.col("entry_day").alias("sale_day"),
        F.col("amount_value").alias("price"),
        F.lit(True).alias("manual"),
    )

    def total(amount: Column) -> Column:
        return F.bround(F.coalesce(F.sum(amount), F.lit(0)), 2).cast("decimal(18,2)")

    return in_period(sales.unionByName(entries), start, as_of).groupBy("store_id", "lot").agg(
        total(F.when(~F.col("manual"), F.col("price"))).alias("unit_sales"),
        total(F.when(F.col("manual"), F.col("price"))).alias("manual_income"),
        total(F.col("price")).alias("revenue"),
    )


def cards_to_restock(unit_ledger: DataFrame, stock_rows: DataFrame, as_of: dt.date, days: int = 180) -> DataFrame:
    """Card keys of which a store sold more in the ``days`` before ``as_of`` than it has left.

    Both sides are summed per card key before they meet. A key that holds a null has no stock.
    """
    day = F.col("sale_day")
    recent = parsed_sales(unit_ledger).where(
        (F.col("channel") != "manual") & day.between(F.date_sub(F.lit(as_of), days), F.date_sub(F.lit(as_of), 1))
    )
    sold = recent.groupBy("store_id", *CARD_KEY).agg(F.count(F.lit(1)).alias("units_sold"), F.max(day).alias("last_sale"))
    held = stock_rows.where(F.col("quantity") > 0).groupBy("store_id", *CARD_KEY).agg(F.sum("quantity").alias("held"))
    on_hand = F.coalesce("held", F.lit(0)).cast("bigint")
    return (
        sold.join(held, ["store_id", *CARD_KEY], "left")
        .where(F.col("units_sold") > on_hand)
        .select(
            "store_id",
            *CARD_KEY,
            "units_sold",
            on_hand.alias("units_on_hand"),
            (F.col("units_sold") - on_hand).alias("units_to_buy"),
            "last_sale",
        )
    )


def stock_by_age(stock_rows: DataFrame, stock_receipts: DataFrame, as_of: dt.datetime = PERIOD_AS_OF) -> DataFrame:
    """Units on hand per store, lot and days since receipt.

    Stock is summed per batch and lot first, so the receipts meet few rows. Stock without a
    receipt time, or with one after ``as_of``, is of unknown age.
    """
    held = stock_rows.where(F.col("quantity") > 0).groupBy("store_id", "batch_id", normalize_lot("lot").alias("lot"))
    held = held.agg(F.sum("quantity").alias("units"))
    now = F.lit(as_of).cast("timestamp_ntz")
    received = stock_receipts.select("batch_id", F.col("received_at").cast("timestamp_ntz").alias("received_at"))
    days = F.floor(F.timestamp_diff("SECOND", F.col("received_at"), now) / 86400)
    bucket = F.when(F.col("received_at").isNull() | (F.col("received_at") > now), F.lit("unknown"))
    for most, name in ((30, "0-30"), (90, "31-90"), (180, "91-180"), (365, "181-365")):
        bucket = bucket.when(days <= most, F.lit(name))
    aged = held.join(received, "batch_id", "left").withColumn("age_bucket", bucket.otherwise(F.lit("366+")))
    return aged.groupBy("store_id", "lot", "age_bucket").agg(F.sum("units").cast("bigint").alias("units"))


def cash_by_month(unit_ledger: DataFrame, cash_entries: DataFrame) -> DataFrame:
    """Per store and month: sales revenue, other income, costs and net, in one aggregation.

    Both ledgers are projected to (store, month, amount columns) and unioned, so the two
    sources share a single shuffle on (store, month).
    """
    sales = parsed_sales(unit_ledger).where(F.col("sale_day").isNotNull())
    sale_rows = sales.select(
        "store_id",
        F.trunc("sale_day", "month").alias("month"),
        F.col("price").alias("sale"),
        F.lit(None).cast("decimal(12,4)").alias("cash"),
    )
    cash = cash_entries.select(
        "store_id", parse_iso_day("entry_date").alias("day"), parse_money("amount").alias("cash")
    ).where(F.col("day").isNotNull() & F.col("cash").isNotNull())
    cash_rows = cash.select(
        "store_id",
        F.trunc("day", "month").alias("month"),
        F.lit(None).cast("decimal(12,4)").alias("sale"),
        "cash",
    )
    zero = F.lit(0)
    summed = (
        sale_rows.unionByName(cash_rows)
        .groupBy("store_id", "month")
        .agg(
            F.coalesce(F.sum("sale"), zero).cast("decimal(22,4)").alias("sales_revenue"),
            F.coalesce(F.sum(F.when(F.col("cash") >= 0, F.col("cash"))), zero)
            .cast("decimal(22,4)")
            .alias("other_income"),
            F.coalesce(F.sum(F.when(F.col("cash") < 0, F.col("cash"))), zero)
            .cast("decimal(22,4)")
            .alias("costs"),
        )
    )
    return summed.withColumn(
        "net",
        (F.col("sales_revenue") + F.col("other_income") + F.col("costs")).cast("decimal(24,4)"),
    )


def lot_spelling_map(stock_rows: DataFrame, unit_ledger: DataFrame) -> DataFrame:
    """Every raw lot text in stock and sales, the lot it stands for and how often it occurs."""
    raw = stock_rows.select(F.col("lot").alias("raw_lot")).unionByName(
        unit_ledger.select(F.col("lot").alias("raw_lot"))
    )
    return (
        raw.groupBy("raw_lot")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select("raw_lot", normalize_lot("raw_lot").alias("lot"), "occurrences")
    )


def stock_by_lot(stock_rows: DataFrame) -> DataFrame:
    """Units, rows and distinct card keys of positive stock per store and normalised lot."""
    return (
        stock_rows.where(F.col("quantity") > 0)
        .withColumn("lot", normalize_lot("lot"))
        .groupBy("store_id", "lot")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(*CARD_KEY).alias("card_keys"),
        )
    )


def intake_by_lot(intake_rows: DataFrame) -> DataFrame:
    """Per store and lot: batches, units received, their market value and unpriced units."""
    qty, price = F.col("add_quantity"), F.col("market_price")
    zero = F.lit(0)
    return intake_rows.groupBy("store_id", "lot").agg(
        F.countDistinct("batch_id").alias("batches"),
        F.coalesce(F.sum(qty), zero).cast("bigint").alias("units"),
        F.coalesce(F.sum(qty * price), zero).cast("decimal(30,4)").alias("market_value"),
        F.coalesce(F.sum(F.when(price.isNull(), qty)), zero).cast("bigint").alias("unpriced_units"),
    )


def lot_returns(sales: DataFrame, intake_rows: DataFrame) -> DataFrame:
    """Revenue in the period against intake market value per store and lot; a missing side is 0."""
    revenue = revenue_per_lot(sales).select("store_id", "lot", "revenue")
    intake = intake_by_lot(intake_rows).select(
        "store_id", F.col("lot").cast("int").alias("lot"), F.col("market_value").alias("intake_value")
    )
    joined = revenue.join(intake, ["store_id", "lot"], "full_outer")
    value = F.coalesce("intake_value", F.lit(0)).cast("decimal(30,4)")
    return joined.select(
        "store_id",
        "lot",
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        value.alias("intake_value"),
        F.when(value != 0, F.coalesce("revenue", F.lit(0)).cast("double") / value.cast("double")).alias(
            "ratio"
        ),
    )


def sell_through(sales: DataFrame, intake_rows: DataFrame) -> DataFrame:
    """Per store and lot: units received at intake, units sold in the period, and the share sold.

    Both sides are reduced to one row per (store, lot) before the full outer join.
    """
    sold = sales.groupBy("store_id", "lot").agg(F.count(F.lit(1)).alias("units_sold"))
    received = intake_rows.groupBy("store_id", F.col("lot").cast("int").alias("lot")).agg(
        F.coalesce(F.sum("add_quantity"), F.lit(0)).alias("units_received")
    )
    joined = sold.join(received, ["store_id", "lot"], "full_outer")
    got = F.coalesce("units_received", F.lit(0)).cast("bigint")
    out = F.coalesce("units_sold", F.lit(0)).cast("bigint")
    return joined.select(
        "store_id",
        "lot",
        got.alias("units_received"),
        out.alias("units_sold"),
        F.when(got > 0, out.cast("double") / got.cast("double")).alias("sell_through"),
    )


# Jobs over the store tables of a folder.


def sales_in_period(spark: SparkSession, folder: str) -> DataFrame:
    return period_sales(Tables(spark, folder).unit_ledger).select(
        "entry_id", "store_id", "sale_day", "price", "lot", "channel", "product_name"
    )


def revenue_by_lot(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_per_lot(period_sales(Tables(spark, folder).unit_ledger))


def revenue_by_raw_lot(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_per_lot(period_sales(Tables(spark, folder).unit_ledger), "raw_lot").select(
        "store_id", "raw_lot", "revenue"
    )


def sales_by_card(spark: SparkSession, folder: str) -> DataFrame:
    return card_sales(period_sales(Tables(spark, folder).unit_ledger))


def route_cash_entries(spark: SparkSession, folder: str) -> DataFrame:
    return routed_entries(Tables(spark, folder).cash_entries)


def monthly_cash_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cash_by_month(t.unit_ledger, t.cash_entries)


def lot_spellings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return lot_spelling_map(t.stock_rows, t.unit_ledger)


def stock_on_hand_by_lot(spark: SparkSession, folder: str) -> DataFrame:
    return stock_by_lot(Tables(spark, folder).stock_rows)


def intake_value_by_lot(spark: SparkSession, folder: str) -> DataFrame:
    return intake_by_lot(Tables(spark, folder).intake_rows).withColumn("lot", F.col("lot").cast("int"))


def lot_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return lot_returns(period_sales(t.unit_ledger), t.intake_rows)


def lot_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sell_through(period_sales(t.unit_ledger), t.intake_rows)


def lot_income(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return income_per_lot(t.unit_ledger, routed_entries(t.cash_entries).where("target = 'sales'"))


def restock_list(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cards_to_restock(t.unit_ledger, t.stock_rows, PERIOD_AS_OF.date())


def stock_aging(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stock_by_age(t.stock_rows, t.stock_receipts)
