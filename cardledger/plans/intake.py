"""Intake: scanned cards become stock rows tagged with their purchase lot and a listing price.

Batches arrive as intake rows (one per scanned card), as CSV in the body of an intake mail,
or as a CSV attached to a card-sorter message. Each path stamps the lot, prices the rows
under a policy and appends them to stock. All steps are narrow column expressions except
the duplicate merge (one aggregation) and the preview (a per-batch top-n).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.parsing import strip
from cardledger.functions.pricing import LIVE_POLICY, PricePolicy, listing_price
from cardledger.operators.asof import latest_rows
from cardledger.sources.mail import (
    INTAKE_SENDER,
    attachment_records,
    body_records,
    field_number,
    field_text,
)
from cardledger.sources.tables import Tables

MONEY = "decimal(12,4)"
STAMPED_LOW = Decimal("0.01")

# Mail intake prices against a stamped low of 0.01 but falls back to 100 without a market price.
MAIL_POLICY = PricePolicy(missing_rule="either")

STOCK_COLUMNS = ["store_id", "batch_id", "row_seq", "product_name", "set_name", "condition", "quantity", "lot"]


def pricing_quantity() -> F.Column:
    """Stock depth used by the price: total quantity, else the units received, else 0."""
    return F.coalesce(F.col("total_quantity"), F.col("add_quantity"), F.lit(0))


def stamp_and_price(intake_rows: DataFrame, policy: PricePolicy = LIVE_POLICY) -> DataFrame:
    """Intake rows as new stock: quantity received, the row's lot, and a new listing price.

    Mail batches carry no low price of their own, so it is stamped to 0.01 before pricing.
    """
    low = F.when(F.col("source") == "mail", F.lit(STAMPED_LOW).cast(MONEY)).otherwise(F.col("low_price"))
    return intake_rows.withColumn("low_price", low).select(
        "*",
        F.col("add_quantity").alias("quantity"),
        listing_price(F.col("market_price"), F.col("low_price"), pricing_quantity(), policy).alias("new_price"),
    )


def merge_scans(intake_rows: DataFrame) -> DataFrame:
    """One line per repeated scan of a product in a batch, quantities summed; null keys group."""
    keys = ["batch_id", "product_name", "set_name", "condition", "sku_id", "listing_price"]
    return intake_rows.groupBy(*keys).agg(
        F.coalesce(F.sum("add_quantity"), F.lit(0)).cast("bigint").alias("add_quantity"),
        F.count(F.lit(1)).alias("rows"),
    )


def at_least_price(rows: DataFrame, threshold: str | Decimal = "0.20", col: str = "listing_price") -> DataFrame:
    """Drop rows priced strictly below ``threshold``; unpriced rows stay."""
    price = F.col(col)
    return rows.where(price.isNull() | (price >= F.lit(Decimal(str(threshold)))))


def first_rows(rows: DataFrame, n: int = 9, group: str = "batch_id") -> DataFrame:
    """The ``n`` lowest-row_seq rows of every group, with a 1-based ``position``.

    The filter on ``row_number`` lets Spark cut each partition to its top ``n`` per group
    before the shuffle, so a large batch ships only ``n`` rows per task.
    """
    w = Window.partitionBy(group).orderBy("row_seq")
    return rows.withColumn("position", F.row_number().over(w).cast("bigint")).where(F.col("position") <= n)


def wishlist(latest_export_rows: DataFrame) -> DataFrame:
    """The sorter's wishlist: every in-stock, named listing with wildcard set and number."""
    title = strip("product_name")
    return latest_export_rows.where((F.col("total_quantity") > 0) & (title != "")).select(
        "store_id", "file_name", "row_seq", F.lit("*").alias("set"), title.alias("title"), F.lit("*").alias("num")
    )


def as_stock_rows(intake_rows: DataFrame) -> DataFrame:
    """Intake rows in the stock schema: quantity received, lot as decimal text."""
    return intake_rows.select(
        "store_id",
        "batch_id",
        "row_seq",
        "product_name",
        "set_name",
        "condition",
        F.col("add_quantity").alias("quantity"),
        F.col("lot").cast("string").alias("lot"),
    )


def append_to_stock(stock_rows: DataFrame, intake_rows: DataFrame) -> DataFrame:
    """Stock with the intake batches it does not hold yet appended after it.

    A batch already present in stock (by ``batch_id``) adds nothing, so appending the same
    batch twice is harmless.
    """
    held = stock_rows.select("batch_id").distinct()
    new = as_stock_rows(intake_rows.join(held, "batch_id", "left_anti"))
    return stock_rows.select(*STOCK_COLUMNS).unionByName(new.select(*STOCK_COLUMNS))


def mail_body_records(mailbox: DataFrame, sender: str = INTAKE_SENDER) -> DataFrame:
    """Typed intake records from the body of unread intake mails."""
    return body_records(mailbox, sender).select(
        "message_id",
        "line_no",
        "store_id",
        field_number("Product Id", "bigint").alias("sku_id"),
        field_text("Set Name").alias("set_name"),
        field_text("Product Name").alias("product_name"),
        field_text("Number").alias("number"),
        field_text("Rarity").alias("rarity"),
        field_text("Condition").alias("condition"),
        field_number("Market Price", MONEY).alias("market_price"),
        field_number("Low Price", MONEY).alias("low_price"),
        field_number("Total Quantity", "bigint").alias("total_quantity"),
        field_number("Add to Quantity", "bigint").alias("add_quantity"),
        field_number("Marketplace Price", MONEY).alias("listing_price"),
    )


def mail_attachment_records(mailbox: DataFrame) -> DataFrame:
    """Typed intake records from the first attachment of each scan-results message."""
    return attachment_records(mailbox).select(
        "message_id",
        "line_no",
        "store_id",
        field_number("Product Id", "bigint").alias("sku_id"),
        field_text("Set Name").alias("set_name"),
        field_text("Product Name").alias("product_name"),
        field_text("Condition").alias("condition"),
        field_number("Market Price", MONEY).alias("market_price"),
        field_number("Low Price", MONEY).alias("low_price"),
        field_number("Total Quantity", "bigint").alias("total_quantity"),
        field_number("Add to Quantity", "bigint").alias("add_quantity"),
    )


def mail_intake(
    mailbox: DataFrame, lot: int = 0, threshold: str | None = None, sender: str = INTAKE_SENDER
) -> DataFrame:
    """Mail intake: body records tagged with ``lot`` and priced against a stamped low of 0.01."""
    records = mail_body_records(mailbox, sender)
    if threshold is not None:
        records = at_least_price(records, threshold)
    stamped = F.lit(STAMPED_LOW).cast(MONEY)
    return records.select(
        "message_id",
        "line_no",
        "store_id",
        "sku_id",
        "product_name",
        "set_name",
        "condition",
        F.col("add_quantity").alias("quantity"),
        F.lit(lot).cast("int").alias("lot"),
        listing_price(F.col("market_price"), stamped, pricing_quantity(), MAIL_POLICY).alias("new_price"),
        "market_price",
        stamped.alias("low_price"),
    )


def priced_sorter_records(mailbox: DataFrame, lot: int = 0) -> DataFrame:
    """Attachment records with ``quantity``, ``lot`` and a live-policy ``new_price``."""
    return mail_attachment_records(mailbox).select(
        "*",
        F.col("add_quantity").alias("quantity"),
        F.lit(lot).cast("int").alias("lot"),
        listing_price(F.col("market_price"), F.col("low_price"), pricing_quantity(), LIVE_POLICY).alias(
            "new_price"
        ),
    )


def sorter_intake(mailbox: DataFrame, lot: int = 0) -> DataFrame:
    """Sorter intake: attachment records priced under the live policy and tagged with ``lot``."""
    return priced_sorter_records(mailbox, lot).select(
        "message_id",
        "line_no",
        "store_id",
        "sku_id",
        "product_name",
        "set_name",
        "condition",
        "quantity",
        "lot",
        "new_price",
    )


# Jobs over the store tables of a folder.


def intake_batches(spark: SparkSession, folder: str) -> DataFrame:
    return stamp_and_price(Tables(spark, folder).intake_rows).select(
        "batch_id",
        "row_seq",
        "store_id",
        "sku_id",
        "product_name",
        "set_name",
        "condition",
        "quantity",
        "lot",
        "new_price",
    )


def merge_duplicate_scans(spark: SparkSession, folder: str) -> DataFrame:
    return merge_scans(Tables(spark, folder).intake_rows)


def drop_below_price(spark: SparkSession, folder: str) -> DataFrame:
    return at_least_price(Tables(spark, folder).intake_rows).select(
        "batch_id", "row_seq", "store_id", "sku_id", "product_name", "listing_price"
    )


def intake_preview(spark: SparkSession, folder: str) -> DataFrame:
    return first_rows(Tables(spark, folder).intake_rows).select(
        "batch_id", "position", "row_seq", "add_quantity", "set_name", "product_name"
    )


def sorter_wishlist(spark: SparkSession, folder: str) -> DataFrame:
    return wishlist(latest_rows(Tables(spark, folder).price_exports))


def append_intake_to_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return append_to_stock(t.stock_rows, t.intake_rows)


def mail_body_rows(spark: SparkSession, folder: str) -> DataFrame:
    return mail_body_records(Tables(spark, folder).mailbox).drop("total_quantity", "listing_price")


def mail_attachment_rows(spark: SparkSession, folder: str) -> DataFrame:
    return mail_attachment_records(Tables(spark, folder).mailbox)


def intake_from_mail(spark: SparkSession, folder: str) -> DataFrame:
    return mail_intake(Tables(spark, folder).mailbox).drop("market_price", "low_price")


def intake_from_sorter(spark: SparkSession, folder: str) -> DataFrame:
    return sorter_intake(Tables(spark, folder).mailbox)
