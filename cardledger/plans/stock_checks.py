"""Checks of a store's stock records against what is listed for sale.

Stock sells only if its card key (product, set, condition) equals that of a listing exactly, and
only as many units as the listing offers. These jobs find stock that fails either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.parsing import strip
from cardledger.operators.asof import CARD_KEY, latest_rows
from cardledger.operators.fifo import STORE_KEY
from cardledger.sources.tables import Tables

LISTED_NAMES = {"product_name": "listed_name", "set_name": "listed_set", "condition": "listed_condition"}


def loose_text(name: str) -> Column:
    """The text in lower case, without white space at its ends and with one space for each inner run of it."""
    return F.lower(F.regexp_replace(strip(name), r"\s+", " "))


def key_repairs(stock_rows: DataFrame, price_exports: DataFrame) -> DataFrame:
    """Stock on hand whose card key no store has ever listed, with the listing that it likely stands for.

    Listings whose texts differ only in case and white space are candidates; a single one is named.
    Keys are compared once each, however many stock rows or exports repeat them, and only keys
    without a listing meet the stock rows again. A row that lacks a part of its key is left out.
    """
    held = stock_rows.where(F.col("quantity") > 0)
    loose = {f"loose_{name}": loose_text(name) for name in CARD_KEY}
    listings = price_exports.select(*CARD_KEY).distinct()
    candidates = listings.withColumns(loose).groupBy(*loose).agg(
        F.count("*").alias("candidates"), F.min(F.struct(*CARD_KEY)).alias("listing")
    )
    unlisted = held.select(*CARD_KEY).distinct().join(listings, CARD_KEY, "left_anti")
    repairs = unlisted.withColumns(loose).join(candidates, list(loose), "left").select(
        *CARD_KEY,
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        *(F.when(F.col("candidates") == 1, F.col(f"listing.{name}")).alias(to) for name, to in LISTED_NAMES.items()),
    )
    return held.join(repairs, CARD_KEY).select(
        "batch_id", "row_seq", "store_id", *CARD_KEY, "quantity", "candidates", *LISTED_NAMES.values()
    )


def listing_gaps(stock_rows: DataFrame, price_exports: DataFrame) -> DataFrame:
    """Card keys of which a store's latest export offers more or fewer units than its stock holds.

    Both sides are added up in one aggregation, so a card with very many rows is summed
    before it is shuffled, and a key that one side lacks has 0 there.
    """
    nothing = F.lit(0).cast("long")
    held = stock_rows.where(F.col("quantity") > 0).select(
        *STORE_KEY, F.col("quantity").alias("stock_units"), nothing.alias("listed_units")
    )
    offered = latest_rows(price_exports).select(
        *STORE_KEY, nothing.alias("stock_units"), F.coalesce("total_quantity", nothing).alias("listed_units")
    )
    sums = held.unionByName(offered).groupBy(*STORE_KEY).agg(
        F.sum("stock_units").alias("stock_units"), F.sum("listed_units").alias("listed_units")
    )
    return sums.withColumn("difference", F.col("listed_units") - F.col("stock_units")).where("difference != 0")


def stock_key_repairs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return key_repairs(t.stock_rows, t.price_exports)


def stock_listing_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return listing_gaps(t.stock_rows, t.price_exports)
