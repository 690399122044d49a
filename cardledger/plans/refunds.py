"""Items of customer orders that stock can't fill, found before the orders are packed.

An item line names its card as free text, in which set, product and number run together. The
card is found by an equality join: every beginning of the line that may end a card's title is
looked up among the titles in stock. Units are then served by running totals, so a card that
very many orders ask for is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions import slips as S
from cardledger.operators.prefix import running_ranges
from cardledger.plans.slips import cut_fragments, page_orders
from cardledger.sources.tables import Tables

ITEM = ["doc", "page_no", "item_no"]


def title() -> Column:
    """How an item line names a card."""
    return F.concat("set_name", F.lit(": "), "product_name")


def ordered_items(slip_pages: DataFrame) -> DataFrame:
    """Parsed items of all orders, with the store, run and recipient of the order's first page and ``line``."""
    pages = page_orders(slip_pages).where("order_seq > 0")
    heads = pages.where("opens = 1").select(
        "doc", "page_no", "order_seq", S.recipient(S.address(F.col("text"))).alias("recipient")
    )
    heads = heads.join(slip_pages.select("doc", "page_no", "store_id", "run_id"), ["doc", "page_no"]).drop("page_no")
    items = cut_fragments(slip_pages).where("not is_last and item.ok").select(
        *ITEM, F.translate("raw_text", "\n", " ").alias("line"), "item.quantity", "item.condition", "item.price"
    )
    return items.join(pages.select("doc", "page_no", "order_seq"), ["doc", "page_no"]).join(heads, ["doc", "order_seq"])


def known_cards(items: DataFrame, stock_rows: DataFrame) -> DataFrame:
    """``items`` with ``card``: the longest title in stock that begins the item's description, or null."""
    titles = stock_rows.select(title().alias("card")).where("card is not null").distinct()
    # A title ends before ' - '. The pieces keep that text, so joined again they are the line.
    pieces = F.split(S.description("line"), "(?= - )")
    ends = F.sequence(F.lit(1), F.size("pieces") - 1)
    begins = items.select(*ITEM, pieces.alias("pieces")).where(F.size("pieces") > 1)
    begins = begins.select(*ITEM, F.explode(F.transform(ends, lambda n: F.array_join(F.slice("pieces", 1, n), ""))).alias("card"))
    found = begins.join(titles, "card").groupBy(*ITEM).agg(F.max_by("card", F.length("card")).alias("card"))
    return items.join(found, ITEM, "left")


def unfilled_items(slip_pages: DataFrame, stock_rows: DataFrame) -> DataFrame:
    """Order items that lack units, with the number missing and the amount to refund.

    Items take their store's stock of exactly their card and condition, in order of run, document,
    page and item. An item whose card no store has ever held lacks all its units.
    """
    items = known_cards(ordered_items(slip_pages), stock_rows)
    items = items.withColumn("units", F.greatest("quantity", F.lit(0).cast("long")))
    card = ["store_id", "card", "condition"]
    held = stock_rows.where("quantity > 0").groupBy("store_id", title().alias("card"), "condition").agg(F.sum("quantity").alias("held"))
    ranged = running_ranges(items, card, ["run_id", *ITEM], "units", "first", "end", per_group=held)
    missing = F.col("end") - F.greatest("first", F.coalesce("held", F.lit(0)))
    return ranged.withColumn("missing_units", missing.cast("long")).where("missing_units > 0").select(
        *ITEM,
        "order_seq",
        "store_id",
        "recipient",
        "line",
        "condition",
        "quantity",
        "missing_units",
        (F.col("missing_units") * F.col("price")).cast("decimal(22,4)").alias("refund"),
    )


def order_refunds(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return unfilled_items(t.slip_pages, t.stock_rows)
