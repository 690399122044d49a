"""Ledgers and stock kept as Parquet tables that can be rewritten safely.

* Each commit owns its rows of the sales ledger, by version and run. Writing a version again
  replaces its own rows and no others, also where two versions share a run.
* Stock is written as a new version per fulfilment batch. A version counts only once its
  commit record is there, which is written after the sales and the stock of the batch, so
  readers never see one without the other.
* Appends that must not repeat (intake into stock, runs into the order log) first drop
  the keys already present.
* New stock batches are numbered after all others, and keep their numbers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.prefix import running_ranges
from cardledger.streaming.runner import try_read


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the partitions present in ``df`` and keep every other partition."""
    (
        df.repartition(*partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def commit_fulfilment(units: DataFrame, closing_stock: DataFrame, root: str, version: int) -> None:
    """Record one fulfilment batch: sales by run first, then the stock, then the commit.

    Rerunning the same batch rewrites the rows and the stock of its own version only. The greatest
    committed version counts as the stock, so neither a rerun of an earlier version nor a
    write that breaks off moves it back.
    """
    units.write.mode("overwrite").partitionBy("run_id").parquet(os.path.join(root, "sales", f"version={version}"))
    closing_stock.write.mode("overwrite").parquet(os.path.join(root, "stock", f"v={version}"))
    spark = units.sparkSession
    marker = spark.range(1).select(F.current_timestamp().alias("committed_at"))
    marker.write.mode("overwrite").parquet(os.path.join(root, "committed", f"version={version}"))


def committed_stock(
    spark: SparkSession, root: str, opening_stock: DataFrame, before: int | None = None
) -> DataFrame:
    """Stock of the newest committed version (below ``before`` when given), or the opening
    stock before the first commit.

    A rerun of version ``n`` reads the version before it and never the one it is about to
    rewrite.
    """
    marker = try_read(spark, os.path.join(root, "committed"))
    if marker is None:
        return opening_stock
    if before is not None:
        marker = marker.where(F.col("version") < before)
    version = marker.agg(F.max("version")).first()[0]
    if version is None:
        return opening_stock
    return spark.read.parquet(os.path.join(root, "stock", f"v={version}"))


def sales_ledger(spark: SparkSession, root: str) -> DataFrame | None:
    """The sales ledger written so far, or None before the first batch.

    It holds the units of all committed versions and, as channel ``manual``, the income entered by hand.
    """
    units = try_read(spark, os.path.join(root, "sales"))
    committed = try_read(spark, os.path.join(root, "committed"))
    if units is not None:
        units = None if committed is None else units.join(committed.select("version"), "version", "left_semi")
    income = try_read(spark, os.path.join(root, "manual_sales"))
    if income is None:
        return units
    income = income.select(
        "store_id",
        F.lit("manual").alias("channel"),
        F.col("description").alias("product_name"),
        "lot",
        F.col("amount_value").cast("decimal(12,4)").alias("price_each"),
        F.col("entry_day").alias("sale_date"),
    )
    return income if units is None else units.unionByName(income, allowMissingColumns=True)


def write_cash_routes(routed: DataFrame, root: str, batch_id: int) -> None:
    """Costs, manual income and rejected entries of one batch into their three tables."""
    for target, table in (("costs", "costs"), ("sales", "manual_sales"), ("rejected", "quarantine")):
        rows = routed.where(F.col("target") == target).drop("target")
        if target == "costs":
            rows = rows.drop("lot")
        rows.write.mode("overwrite").parquet(os.path.join(root, table, f"batch_id={batch_id}"))


def number_batches(receipts: DataFrame, stock_batches: DataFrame, path: str) -> DataFrame:
    """``message_id, batch_id``: a stock batch number for each of ``receipts (message_id, received_at)``.

    New messages are numbered by time after the greatest number in ``stock_batches (batch_id)`` and in the
    register at ``path``, which keeps all numbers given. So new stock is sold after older
    stock, and a message that is taken in again has its old number.
    """
    spark = receipts.sparkSession
    known = try_read(spark, path)
    new, last = receipts, stock_batches.agg(F.max("batch_id")).first()[0] or 0
    if known is not None:
        new = receipts.join(known, "message_id", "left_anti")
        last = max(last, known.agg(F.max("batch_id")).first()[0] or 0)
    one = new.select("message_id", "received_at", F.lit(0).alias("all"), F.lit(1).cast("bigint").alias("one"))
    placed = running_ranges(one, ["all"], ["received_at", "message_id"], "one", "before", "place")
    placed.select("message_id", (F.col("place") + last).alias("batch_id")).write.mode("append").parquet(path)
    return spark.read.parquet(path).join(receipts.select("message_id"), "message_id", "left_semi")


def append_new_keys(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose ``keys`` the table at ``path`` does not hold yet."""
    spark = df.sparkSession
    existing = try_read(spark, path)
    new = df if existing is None else df.join(existing.select(*keys).distinct(), keys, "left_anti")
    new.write.mode("append").parquet(path)
