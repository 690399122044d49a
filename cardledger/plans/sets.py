"""The shop's set ranking: filing order of intake batches and sets the ranking lacks.

``set_ranks`` is a fixed lookup of a few hundred rows. Joins against it are left to the
optimizer, whose runtime statistics (adaptive execution) broadcast it when it is under the
broadcast threshold and shuffle it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.plans.picking import sheet_lines
from cardledger.sources.tables import Tables


def rank_sets(rows: DataFrame, set_ranks: DataFrame) -> DataFrame:
    """Attach each row's set rank by exact set name; unknown sets get null."""
    return rows.join(set_ranks, "set_name", "left")


def filing_order(rows: DataFrame, set_ranks: DataFrame, group: str = "batch_id") -> DataFrame:
    """Rows with ``set_rank`` and a 1-based ``position`` in their group: rank (unknown last), then row."""
    ranked = rank_sets(rows, set_ranks)
    w = Window.partitionBy(group).orderBy(F.col("set_rank").asc_nulls_last(), "row_seq")
    return ranked.withColumn("position", F.row_number().over(w).cast("bigint"))


def unranked_sets(pull_lines: DataFrame, intake_rows: DataFrame, set_ranks: DataFrame) -> DataFrame:
    """Set names used in pull sheets or intake but missing from the ranking, with line counts."""
    pulls = pull_lines.where(F.col("set_name").isNotNull()).groupBy("set_name").agg(
        F.count(F.lit(1)).alias("pull_lines")
    )
    intake = intake_rows.where(F.col("set_name").isNotNull()).groupBy("set_name").agg(
        F.count(F.lit(1)).alias("intake_lines")
    )
    used = pulls.join(intake, "set_name", "full_outer")
    return used.join(set_ranks.select("set_name"), "set_name", "left_anti").select(
        "set_name",
        F.coalesce("pull_lines", F.lit(0)).cast("bigint").alias("pull_lines"),
        F.coalesce("intake_lines", F.lit(0)).cast("bigint").alias("intake_lines"),
    )


# Jobs over the store tables of a folder.


def intake_by_set_rank(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return filing_order(t.intake_rows, t.set_ranks).select(
        "batch_id", "row_seq", "position", "set_rank", "set_name", "product_name", "condition", "add_quantity"
    )


def sets_without_rank(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return unranked_sets(sheet_lines(t.pull_sheets), t.intake_rows, t.set_ranks)
