"""Pick order of pull sheets: walk the shelves set by set in the order sets first appear.

A picker walks the sets in the order they first show up in the sheet and, within a set, by
product name. All of it is computed within a file, so lines are shuffled by file once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.sources.pull_sheets import quarantine_pull_lines, sheet_rows
from cardledger.sources.pull_sheets import scan_pull_sheets as clean_lines
from cardledger.sources.tables import Tables


def first_seen_sets(lines: DataFrame, group: str = "file_name") -> DataFrame:
    """Per group and set: first row, 0-based dense rank of that first row, and line count.

    A null set is a set of its own.
    """
    firsts = lines.groupBy(group, "set_name").agg(
        F.min("row_seq").alias("first_row"), F.count(F.lit(1)).alias("lines")
    )
    w = Window.partitionBy(group).orderBy("first_row")
    return firsts.withColumn("set_rank", (F.dense_rank().over(w) - 1).cast("int"))


def pick_order(lines: DataFrame, group: str = "file_name") -> DataFrame:
    """Lines with ``set_rank`` and a 1-based ``position``: set rank, product name, row."""
    walk = Window.partitionBy(group)
    in_order = walk.orderBy("_first_row", F.col("product_name").asc_nulls_first(), "row_seq")
    return (
        lines.withColumn("_first_row", F.min("row_seq").over(Window.partitionBy(group, "set_name")))
        .withColumn("position", F.row_number().over(in_order).cast("bigint"))
        .withColumn("set_rank", (F.dense_rank().over(walk.orderBy("_first_row")) - 1).cast("int"))
        .drop("_first_row")
    )


FRONT_COLUMNS = ["set_name", "quantity", "product_name", "condition"]


def front_columns(df: DataFrame, front: list[str] = FRONT_COLUMNS) -> DataFrame:
    """Move set, quantity, name and condition to the front; other columns keep their order."""
    present = [c for c in front if c in df.columns]
    return df.select(*present, *[c for c in df.columns if c not in present])


def sheet_lines(pull_sheets: DataFrame) -> DataFrame:
    """Pull-sheet rows without trailers, each (file_name, row_seq) once; text unparsed."""
    return sheet_rows(pull_sheets)


# Jobs over the store tables of a folder.


def scan_pull_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return clean_lines(Tables(spark, folder).pull_sheets)


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_pull_lines(Tables(spark, folder).pull_sheets)


def sorted_pull_sheets(spark: SparkSession, folder: str) -> DataFrame:
    lines = sheet_lines(Tables(spark, folder).pull_sheets)
    return pick_order(lines).select(
        "file_name", "row_seq", "position", "set_rank", "set_name", "quantity", "product_name", "condition"
    )


def order_first_seen_sets(spark: SparkSession, folder: str) -> DataFrame:
    lines = sheet_lines(Tables(spark, folder).pull_sheets)
    return first_seen_sets(lines).select("file_name", "set_name", "first_row", "set_rank", "lines")
