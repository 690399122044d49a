"""Past sales beside the pricing exports of their time: missing prices, and what the market paid."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.asof import CARD_KEY, first_row_per_key, with_price_file
from cardledger.plans.ledger import parsed_sales
from cardledger.session import new_work_dir
from cardledger.sources.tables import Tables


def with_export_price(sales: DataFrame, price_exports: DataFrame, price: str) -> DataFrame:
    """``sales (store_id, sale_day, card key)`` with the column ``price`` of their listing on that day.

    The listing is the first row with exactly the card key in the store's latest export dated on or
    before ``sale_day``. It is null without such an export or row; older exports aren't searched.
    """
    listings = first_row_per_key(price_exports, values=(price,)).withColumnRenamed("file_name", "price_file")
    dated = with_price_file(sales, price_exports, "sale_day")
    return dated.join(listings, ["price_file", *CARD_KEY], "left").drop("price_file", "price_date")


def filled_ledger(unit_ledger: DataFrame, price_exports: DataFrame) -> DataFrame:
    """The sales ledger with missing prices filled in from listings, and ``price_origin``.

    ``price_each`` changes only where it holds no amount, the sale isn't manual income and its card
    was listed on that day. ``price_origin`` is 'ledger', 'listing' or, without a price, 'none'.
    """
    columns = [name for name in unit_ledger.columns if name != "price_origin"]
    dated = parsed_sales(unit_ledger).select(*(c for c in columns if c != "lot"), F.col("raw_lot").alias("lot"), "sale_day", "price")
    priced = with_export_price(dated, price_exports, "listing_price")
    listed = F.when(F.col("price").isNull() & (F.col("channel") != "manual"), F.col("listing_price"))
    origin = F.when(F.col("price").isNotNull(), "ledger").when(listed.isNotNull(), "listing").otherwise("none")
    return priced.withColumns(
        {"price_each": F.coalesce(listed.cast("string"), "price_each"), "price_origin": origin}
    ).select(*columns, "price_origin")


def write_filled_ledger(unit_ledger: DataFrame, price_exports: DataFrame, path: str) -> DataFrame:
    """Write the filled ledger to the new folder ``path`` and return each entry's price and its origin."""
    filled_ledger(unit_ledger, price_exports).write.parquet(path)
    return parsed_sales(unit_ledger.sparkSession.read.parquet(path)).select(
        "entry_id", "store_id", "sale_day", "price", F.col("price_origin").alias("origin")
    )


def market_comparison(unit_ledger: DataFrame, price_exports: DataFrame) -> DataFrame:
    """Per store and month: units sold, and the value of those with a market price on both scales.

    Sales of a card on one day are summed before they meet the exports, so a card that sells
    very often is one row there.
    """
    sales = parsed_sales(unit_ledger).where("channel != 'manual' and sale_day is not null and price is not null")
    daily = sales.groupBy("store_id", "sale_day", *CARD_KEY).agg(F.count("*").alias("units"), F.sum("price").alias("sold"))
    matched = F.col("market_price").isNotNull()
    none = F.lit(0)
    months = with_export_price(daily, price_exports, "market_price").groupBy(
        "store_id", F.trunc("sale_day", "month").alias("month")
    )
    sums = months.agg(
        F.sum("units").alias("units"),
        F.coalesce(F.sum(F.when(matched, F.col("units"))), none).alias("matched_units"),
        F.coalesce(F.sum(F.when(matched, F.col("sold"))), none).cast("decimal(22,4)").alias("sold_value"),
        F.coalesce(F.sum(F.col("market_price") * F.col("units")), none).cast("decimal(22,4)").alias("market_value"),
    )
    ratio = F.col("sold_value").cast("double") / F.col("market_value").cast("double")
    return sums.withColumn("ratio", F.when(F.col("market_value") != 0, ratio))


# Jobs over the store tables of a folder.


def backfill_sale_prices(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return write_filled_ledger(t.unit_ledger, t.price_exports, os.path.join(new_work_dir(spark, "ledger"), "sales"))


def sales_against_market(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return market_comparison(t.unit_ledger, t.price_exports)
