"""Shipping exports: clean address rows and the text printed on each envelope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.plans.runs import distinct_ship_rows
from cardledger.sources.tables import Tables

ADDRESS_COLUMNS = [
    "file_name",
    "row_seq",
    "store_id",
    "run_id",
    "order_no",
    "first_name",
    "last_name",
    "address1",
    "address2",
    "city",
    "state",
    "postal_code",
    "country",
]


def envelopes(
    ship_rows: DataFrame, sender_name: str = "", sender_street: str = "", sender_city_line: str = ""
) -> DataFrame:
    """One envelope text per order and its page within the run.

    The sender block is three lines, then three blank lines, then three tab-indented lines:
    name, street, and 'city, state zip'. Null fields print as empty text; country is not
    printed.
    """
    def field(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(""))

    indent = "\t\t\t"
    text = F.concat(
        F.lit(f"{sender_name}\n{sender_street}\n{sender_city_line}\n\n\n\n{indent}"),
        field("first_name"),
        F.lit(" "),
        field("last_name"),
        F.lit(f"\n{indent}"),
        field("address1"),
        F.lit(" "),
        field("address2"),
        F.lit(f"\n{indent}"),
        field("city"),
        F.lit(", "),
        field("state"),
        F.lit(" "),
        field("postal_code"),
    )
    w = Window.partitionBy("run_id").orderBy("row_seq", "file_name")
    return ship_rows.select(
        "file_name", "row_seq", "run_id", F.row_number().over(w).cast("bigint").alias("page"), text.alias("text")
    )


# Jobs over the store tables of a folder.


def scan_ship_exports(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_ship_rows(Tables(spark, folder).ship_exports).select(*ADDRESS_COLUMNS)


def envelope_text(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes(distinct_ship_rows(Tables(spark, folder).ship_exports))
