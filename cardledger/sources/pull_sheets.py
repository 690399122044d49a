"""Pull-sheet exports turned into clean demand lines.

A pull-sheet file lists the products to fetch for one fulfilment run and ends in a trailer
row ("Orders Contained in Pull Sheet: N") that holds no product. Exports sometimes deliver a
row twice. Cleaning drops each file's trailer, keeps one copy of each (file_name, row_seq)
and parses the quantity text into whole units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.parsing import parse_release_time, parse_units
from cardledger.session import spread


def sheet_rows(pull_sheets: DataFrame) -> DataFrame:
    """Pull-sheet rows without each file's trailer and with exact copies once.

    One shuffle by file name and one sort serve both steps: within a file, ordered by row_seq, the
    per-file maximum marks the trailer and copies sit next to each other, so a row equal in
    row_seq to the one before it is dropped (copies are equal in every column). Rows of a file compress
    well, so partitions are counted, not sized by their compressed bytes: those of a few sheets
    would unpack to more than a task can sort in memory.
    """
    in_order = Window.partitionBy("file_name").orderBy("row_seq")
    whole_file = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        spread(pull_sheets, "file_name")
        .withColumns({"_last_seq": F.max("row_seq").over(whole_file), "_prev_seq": F.lag("row_seq").over(in_order)})
        .where(
            (F.col("row_seq") < F.col("_last_seq"))
            & (F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("row_seq")))
        )
        .drop("_last_seq", "_prev_seq")
    )


def pull_lines(pull_sheets: DataFrame) -> DataFrame:
    """Remaining pull-sheet lines: trailers dropped, repeats once, with parsed ``units``.

    ``units`` is NULL when the quantity is not a number; a line sells
    ``greatest(units, 0)`` units, and lines with ``units < 1`` sell nothing.
    """
    return with_units(sheet_rows(pull_sheets))


def with_units(rows: DataFrame) -> DataFrame:
    """Rows that are known to be lines, with their parsed ``units``."""
    return rows.withColumn("units", parse_units("quantity"))


def scan_pull_sheets(pull_sheets: DataFrame) -> DataFrame:
    """Clean demand lines in one canonical schema for both channels and accounts."""
    return canonical_lines(pull_lines(pull_sheets))


def canonical_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_name",
        "row_seq",
        "store_id",
        "run_id",
        "account",
        "channel",
        "arrived_at",
        "product_name",
        "set_name",
        "condition",
        "product_line",
        "number",
        "rarity",
        "units",
        parse_release_time("released_at").alias("released_at"),
    )


def quarantine_pull_lines(pull_sheets: DataFrame) -> DataFrame:
    """Lines that cannot be fulfilled as written, with the first reason that applies.

    Reasons in order: 'no_product' (name NULL or blank), 'bad_quantity' (quantity not a
    number), 'fraction' (a number with a fractional part), 'not_positive' (below 1).
    """
    lines = sheet_rows(pull_sheets)
    qty_text = F.regexp_replace(F.col("quantity"), r"^\s+|\s+$", "")
    qty = qty_text.try_cast("decimal(38,10)")
    name = F.regexp_replace(F.col("product_name"), r"^\s+|\s+$", "")
    reason = (
        F.when(F.col("product_name").isNull() | (name == ""), F.lit("no_product"))
        .when(qty.isNull(), F.lit("bad_quantity"))
        .when(qty != F.floor(qty), F.lit("fraction"))
        .when(qty < 1, F.lit("not_positive"))
    )
    return (
        lines.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "file_name",
            "row_seq",
            "store_id",
            "run_id",
            "product_name",
            F.col("quantity").alias("raw_quantity"),
            "reason",
        )
    )
