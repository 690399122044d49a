"""Files a store hands to people and tools: upload CSVs, wishlists, reports and envelopes.

Each writer restores the external column headers a marketplace or tool expects, keeps the
rows of one store (or run) together in one task and writes a folder per store (or run)
with ``partitionBy``, so every store gets exactly one file without collecting anything to
the driver. Writing replaces only the folders of the stores (or runs) being written;
anything else under the target folder stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column headers of the marketplace's pricing export, which its upload accepts back; the
# new listing price goes under "Marketplace Price".
UPLOAD_HEADERS = {
    "sku_id": "Product Id",
    "set_name": "Set Name",
    "product_name": "Product Name",
    "condition": "Condition",
    "market_price": "Market Price",
    "direct_low": "Direct Low",
    "low_price": "Low Price",
    "new_price": "Marketplace Price",
}

# Intake uploads also add the units received to the marketplace's stock.
INTAKE_HEADERS = UPLOAD_HEADERS | {"quantity": "Add to Quantity"}

# Columns of the card-sorting machine's wishlist file.
WISHLIST_HEADERS = {"set": "set", "title": "title", "num": "num"}

# Columns of the revenue report.
REVENUE_HEADERS = {"lot": "Lot", "revenue": "Price Each"}


def write_csv_per_group(
    df: DataFrame, path: str, group: str, headers: dict[str, str], sort_cols: list[str]
) -> None:
    """One headed CSV per value of ``group`` under ``path/<group>=<value>/``.

    Columns are renamed to ``headers`` (in that order); rows are sorted by ``sort_cols``
    inside the file; quotes inside values are doubled, as spreadsheet tools expect.
    """
    out = df.select(group, *sort_cols, *[F.col(c).alias(h) for c, h in headers.items()])
    (
        out.repartition(group)
        .sortWithinPartitions(group, *sort_cols)
        .drop(*[c for c in sort_cols if c not in headers.values()])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(group)
        .option("header", True)
        .option("escape", '"')
        .csv(path)
    )


def write_upload_files(repriced: DataFrame, path: str) -> None:
    """The repricing upload: one file per store, in export order, with marketplace headers."""
    write_csv_per_group(repriced, path, "store_id", UPLOAD_HEADERS, ["file_name", "row_seq"])


def write_wishlists(wishlist: DataFrame, path: str) -> None:
    """The sorter wishlist: one file per store with columns set, title and num."""
    write_csv_per_group(wishlist, path, "store_id", WISHLIST_HEADERS, ["file_name", "row_seq"])


def write_revenue_reports(revenue: DataFrame, path: str) -> None:
    """Revenue per lot: one file per store, sorted by lot."""
    write_csv_per_group(revenue.withColumn("_lot_order", F.col("lot")), path, "store_id", REVENUE_HEADERS, ["_lot_order"])


def envelope_documents(envelopes: DataFrame) -> DataFrame:
    """One document per run: its envelopes in page order separated by a form feed.

    The envelopes of one run (one per order shipped) are gathered into a single row; a run
    ships at most a few hundred orders, so the row stays small.
    """
    pages = F.array_sort(F.collect_list(F.struct("page", "text")))
    return envelopes.groupBy("run_id").agg(
        F.array_join(F.transform(pages, lambda p: p["text"]), "\f").alias("document")
    )


def write_envelope_documents(envelopes: DataFrame, path: str) -> None:
    """Write each run's envelope document as text under ``path/run_id=<run>/``."""
    envelope_documents(envelopes).select("run_id", F.col("document").alias("value")).write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("run_id").text(path)
