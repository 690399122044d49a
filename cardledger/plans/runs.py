"""Fulfilment runs: cadence of the run log and reconciliation with the shipping exports.

The run log has one row per fulfilment run, so its per-store windows are small; shipping
exports are reduced to one row per run before they meet the log.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.parsing import parse_run_time
from cardledger.sources.tables import Tables

# Gap, in whole days, recorded when a run follows the previous one within 24 hours.
SAME_DAY_GAP = 3

# Constant policy labels written into every row of the order log.
POLICY_LABELS = {
    "policy_min": Decimal("0.02"),
    "policy_percent": Decimal("0.97"),
    "policy_minus": Decimal("0.02"),
}


def cadence(run_log: DataFrame, same_day_gap: int = SAME_DAY_GAP) -> DataFrame:
    """Each run with whole days since the store's previous run, orders per day and weekday.

    Days are complete 24-hour periods (``timestampdiff`` on time-zone-free timestamps), a gap
    of 0 becomes ``same_day_gap``, and a store's first run has no gap. Orders per day is an
    exact decimal quotient rounded half to even to cents.
    """
    runs = run_log.withColumn("run_time", parse_run_time("run_ts"))
    w = Window.partitionBy("store_id").orderBy("run_time", "run_id")
    runs = runs.withColumn("_prev_time", F.lag("run_time").over(w))
    gap = F.expr("timestampdiff(DAY, _prev_time, run_time)")
    days = F.when(gap == 0, F.lit(same_day_gap)).otherwise(gap).cast("bigint")
    out = runs.withColumn("days", days).withColumn(
        "orders_per_day",
        F.bround(
            F.col("orders").cast("decimal(20,0)") / F.col("days").cast("decimal(20,0)"), 2
        ).cast("decimal(18,2)"),
    ).drop("_prev_time")
    out = out.withColumn("weekday", F.date_format("run_time", "EEEE"))
    for name, value in POLICY_LABELS.items():
        out = out.withColumn(name, F.lit(value).cast("decimal(12,4)"))
    return out


def weekday_rates(log: DataFrame) -> DataFrame:
    """Runs, orders and mean orders per day for each store and weekday."""
    return log.groupBy("store_id", "weekday").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.avg(F.col("orders_per_day").cast("double")).alias("avg_orders_per_day"),
    )


def distinct_ship_rows(ship_exports: DataFrame) -> DataFrame:
    """Shipping rows with exact repeats once; rows equal on (file_name, row_seq) are copies."""
    return ship_exports.dropDuplicates(["file_name", "row_seq"])


def run_orders(ship_exports: DataFrame) -> DataFrame:
    """Orders (distinct order numbers) and rows of each run's shipping export."""
    return distinct_ship_rows(ship_exports).groupBy("run_id").agg(
        F.first("store_id").alias("store_id"),
        F.countDistinct("order_no").alias("orders"),
        F.count(F.lit(1)).alias("rows"),
    )


def reconcile(run_log: DataFrame, ship_exports: DataFrame) -> DataFrame:
    """Logged against exported order counts for every run found in either table."""
    logged = run_log.select("run_id", F.col("store_id").alias("_log_store"), F.col("orders").alias("logged_orders"))
    exported = run_orders(ship_exports).select(
        "run_id", F.col("store_id").alias("_ship_store"), F.col("orders").alias("exported_orders")
    )
    joined = logged.join(exported, "run_id", "full_outer")
    exported_orders = F.coalesce("exported_orders", F.lit(0)).cast("bigint")
    return joined.select(
        "run_id",
        F.coalesce("_log_store", "_ship_store").alias("store_id"),
        "logged_orders",
        exported_orders.alias("exported_orders"),
        (exported_orders - F.col("logged_orders")).alias("diff"),
    )


# Jobs over the store tables of a folder.


def order_cadence(spark: SparkSession, folder: str) -> DataFrame:
    return cadence(Tables(spark, folder).run_log).select(
        "run_id",
        "store_id",
        "run_time",
        "orders",
        "days",
        "orders_per_day",
        "weekday",
        *POLICY_LABELS,
    )


def weekday_order_rates(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_rates(cadence(Tables(spark, folder).run_log))


def orders_per_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_orders(Tables(spark, folder).ship_exports)


def run_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reconcile(t.run_log, t.ship_exports)
