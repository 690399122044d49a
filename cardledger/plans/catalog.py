"""Pricing exports: choosing the current file, repricing listings and valuing snapshots.

A store downloads one pricing export per snapshot date. These jobs pick the file a repricing
run uses, compute listing prices under the store's policies, and compare snapshots over
time. Snapshot comparisons join on ``(store_id, sku_id)`` or on file positions, never on
whole files, so work spreads across tasks by product and not by store.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.pricing import (
    DIRECT_POLICY,
    LIVE_POLICY,
    TEST_POLICY,
    floor_price,
    listing_price,
)
from cardledger.operators.asof import latest_rows
from cardledger.session import new_work_dir
from cardledger.sources.tables import Tables

MONEY = "decimal(12,4)"

# Special-art printings left out of set-level valuation; matched case-sensitively anywhere
# in the product name.
VARIANT_MARKERS = ("Borderless", "Showcase", "Extended Art")


def latest_by_name(price_exports: DataFrame, prefix: str = "pricing_") -> DataFrame:
    """Rows of each store's export whose file name starts with ``prefix`` and sorts last.

    The choice is a per-store ``max(file_name)`` (one row per store) and a semi join back
    to the rows, so only the chosen files' rows leave the scan stage.
    """
    named = price_exports.where(F.col("file_name").startswith(prefix))
    chosen = named.groupBy("store_id").agg(F.max("file_name").alias("file_name"))
    return named.join(chosen, ["store_id", "file_name"], "left_semi")


def reprice(rows: DataFrame, fill: str | Decimal = "0.01") -> DataFrame:
    """New listing prices under the live policy after filling missing prices with ``fill``.

    ``price_missing`` records that market and low price were both absent before the fill,
    since the fill hides the policy's fallback base.
    """
    filled = F.lit(Decimal(str(fill))).cast(MONEY)
    out = rows.withColumn(
        "price_missing", F.col("market_price").isNull() & F.col("low_price").isNull()
    )
    for c in ("market_price", "low_price", "direct_low"):
        out = out.withColumn(c, F.coalesce(F.col(c), filled))
    return out.withColumn(
        "new_price",
        listing_price(
            F.col("market_price"), F.col("low_price"), F.col("total_quantity"), LIVE_POLICY
        ),
    )


def reprice_smoothed(price_exports: DataFrame, snapshots: int = 3) -> DataFrame:
    """Rows of each store's latest export, priced by their average market price over time.

    The average takes the last ``snapshots`` files of the store that list the product, so one unusual
    snapshot moves a price less; ``prices_used`` counts the prices in it. Only products that are
    still listed are looked up in older files, and each file gives one price for a product.
    """
    listed = latest_rows(price_exports)
    product = ["store_id", "sku_id"]
    history = price_exports.join(listed.select(*product).distinct(), product, "left_semi")
    newest = Window.partitionBy(*product).orderBy(F.desc("snapshot_date"), F.desc("file_name"))
    recent = first_row_per_sku(history, ("market_price",)).withColumn("age", F.row_number().over(newest))
    averages = recent.where(F.col("age") <= snapshots).groupBy(*product).agg(
        F.sum("market_price").alias("total"), F.count("market_price").cast("int").alias("prices_used")
    )
    missing = F.lit(Decimal("0.01")).cast(MONEY)
    # The divisor's narrow type leaves enough decimals to tell a tie.
    count = F.nullif("prices_used", F.lit(0)).cast("decimal(10,0)")
    smoothed = F.coalesce(F.bround(F.col("total") / count, 4).cast(MONEY), missing)
    price = listing_price(F.col("smoothed_price"), F.coalesce("low_price", missing), F.col("total_quantity"), LIVE_POLICY)
    priced = listed.join(averages, product).withColumn("smoothed_price", smoothed)
    return priced.withColumn("new_price", price).drop("total")


def price_under_policies(price_exports: DataFrame) -> DataFrame:
    """Live and older test-policy prices side by side for every listing, unfilled inputs."""
    market, low, qty = F.col("market_price"), F.col("low_price"), F.col("total_quantity")
    return price_exports.select(
        "file_name",
        "row_seq",
        "store_id",
        "sku_id",
        listing_price(market, low, qty, LIVE_POLICY).alias("live_price"),
        listing_price(market, low, qty, TEST_POLICY).alias("test_price"),
    )


def direct_prices(price_exports: DataFrame) -> DataFrame:
    """Direct-channel listing prices: the base is uplifted before markup and discount."""
    return price_exports.select(
        "file_name",
        "row_seq",
        "store_id",
        "sku_id",
        listing_price(
            F.col("market_price"), F.col("low_price"), F.col("total_quantity"), DIRECT_POLICY
        ).alias("direct_price"),
    )


def floored(price_exports: DataFrame, floor: str = "0.10") -> DataFrame:
    """Each listing's market price floored at ``floor`` for a whole-set sale."""
    return price_exports.select(
        "file_name",
        "row_seq",
        "store_id",
        "sku_id",
        "market_price",
        floor_price(F.col("market_price"), floor).alias("floor_price"),
    )


def without_variants(price_exports: DataFrame, markers: tuple[str, ...] = VARIANT_MARKERS) -> DataFrame:
    """Drop listings whose name holds a special-art marker, and listings without a name."""
    keep = F.col("product_name").isNotNull()
    for m in markers:
        keep = keep & ~F.col("product_name").contains(m)
    return price_exports.where(keep)


def set_values(price_exports: DataFrame, above: str = "0.20") -> DataFrame:
    """Per file and set: value and count of priced regular cards, overall and above ``above``."""
    price = F.col("market_price")
    over = price > F.lit(Decimal(above))
    return (
        without_variants(price_exports)
        .groupBy("file_name", "set_name")
        .agg(
            F.first("store_id").alias("store_id"),
            F.first("snapshot_date").alias("snapshot_date"),
            F.sum(price).alias("total_value"),
            F.count(price).alias("priced_cards"),
            F.sum(F.when(over, price)).alias("above_value"),
            F.count(F.when(over, price)).alias("above_cards"),
        )
        .select(
            "file_name",
            "set_name",
            "store_id",
            "snapshot_date",
            F.coalesce("total_value", F.lit(0)).cast("decimal(22,4)").alias("total_value"),
            "priced_cards",
            F.coalesce("above_value", F.lit(0)).cast("decimal(22,4)").alias("above_value"),
            "above_cards",
        )
    )


def snapshot_files(price_exports: DataFrame) -> DataFrame:
    """One row per store and snapshot date with the file of that date (greatest name on a tie)."""
    return price_exports.groupBy("store_id", "snapshot_date").agg(
        F.max("file_name").alias("file_name")
    )


def first_row_per_sku(price_exports: DataFrame, values: tuple[str, ...]) -> DataFrame:
    """The lowest-row_seq row of every (file, sku_id), as a partial aggregate with ``min_by``."""
    first = F.min_by(F.struct(*values), F.col("row_seq")).alias("_first")
    return price_exports.groupBy("store_id", "snapshot_date", "file_name", "sku_id").agg(first).select(
        "store_id", "snapshot_date", "file_name", "sku_id", *[F.col(f"_first.{v}").alias(v) for v in values]
    )


def base_snapshot(price_exports: DataFrame) -> DataFrame:
    """Each store's earliest snapshot date, the holdings every later snapshot is valued against."""
    return price_exports.groupBy("store_id").agg(F.min("snapshot_date").alias("base_date"))


def basket_values(price_exports: DataFrame) -> DataFrame:
    """Each snapshot's value of the base snapshot's quantities, pairing rows by ``sku_id``."""
    per_sku = first_row_per_sku(price_exports, ("total_quantity", "market_price"))
    base = (
        per_sku.join(base_snapshot(price_exports), "store_id")
        .where(F.col("snapshot_date") == F.col("base_date"))
        .where(F.col("total_quantity").isNotNull())
        .select("store_id", "sku_id", F.col("total_quantity").alias("base_qty"))
    )
    value = F.col("base_qty") * F.col("market_price")
    paired = (
        per_sku.join(base, ["store_id", "sku_id"])
        .groupBy("store_id", "snapshot_date")
        .agg(F.sum(value).alias("basket_value"), F.count(value).alias("paired_skus"))
    )
    return (
        snapshot_files(price_exports)
        .join(paired, ["store_id", "snapshot_date"], "left")
        .select(
            "store_id",
            "snapshot_date",
            F.coalesce("basket_value", F.lit(0)).cast("decimal(30,4)").alias("basket_value"),
            F.coalesce("paired_skus", F.lit(0)).cast("bigint").alias("paired_skus"),
        )
    )


def basket_values_by_position(price_exports: DataFrame) -> DataFrame:
    """The positional valuation: base quantity and snapshot price paired by ``row_seq``."""
    files = snapshot_files(price_exports)
    rows = price_exports.join(files, ["store_id", "snapshot_date", "file_name"], "left_semi")
    base = (
        rows.join(base_snapshot(price_exports), "store_id")
        .where(F.col("snapshot_date") == F.col("base_date"))
        .select("store_id", "row_seq", F.col("total_quantity").alias("base_qty"))
    )
    value = F.col("base_qty") * F.col("market_price")
    paired = (
        rows.join(base, ["store_id", "row_seq"])
        .groupBy("store_id", "snapshot_date")
        .agg(F.sum(value).alias("basket_value"))
    )
    return files.join(paired, ["store_id", "snapshot_date"], "left").select(
        "store_id",
        "snapshot_date",
        F.coalesce("basket_value", F.lit(0)).cast("decimal(30,4)").alias("basket_value"),
    )


def market_moves(price_exports: DataFrame) -> DataFrame:
    """Market-price change of every listed sku between a store's snapshots that list it.

    The window is partitioned by (store, sku), so it holds one row per snapshot of one product.
    """
    per_sku = first_row_per_sku(price_exports, ("market_price",))
    w = Window.partitionBy("store_id", "sku_id").orderBy("snapshot_date")
    return (
        per_sku.select(
            "store_id",
            "sku_id",
            "snapshot_date",
            F.lag("snapshot_date").over(w).alias("prev_date"),
            F.lag("market_price").over(w).alias("prev_price"),
            "market_price",
        )
        .where(F.col("prev_date").isNotNull())
        .withColumn("change", (F.col("market_price") - F.col("prev_price")).cast("decimal(13,4)"))
    )


def consecutive_files(price_exports: DataFrame) -> DataFrame:
    """Each store's snapshot dates with the previous and next date (one row per file)."""
    w = Window.partitionBy("store_id").orderBy("snapshot_date")
    return snapshot_files(price_exports).select(
        "store_id",
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lead("snapshot_date").over(w).alias("next_date"),
    )


def listing_diff(price_exports: DataFrame) -> DataFrame:
    """Skus added and removed between consecutive snapshots of each store.

    Two anti joins on (store, date, sku): a listing is 'added' when the previous file lacks
    it, and 'removed' (dated at the next file) when the next file lacks it.
    """
    files = consecutive_files(price_exports)
    listed = price_exports.select("store_id", "snapshot_date", "sku_id").distinct()
    with_files = listed.join(files, ["store_id", "snapshot_date"])
    added = (
        with_files.where(F.col("prev_date").isNotNull())
        .alias("cur")
        .join(
            listed.alias("old"),
            (F.col("cur.store_id") == F.col("old.store_id"))
            & (F.col("cur.prev_date") == F.col("old.snapshot_date"))
            & (F.col("cur.sku_id") == F.col("old.sku_id")),
            "left_anti",
        )
        .select("store_id", "snapshot_date", "sku_id", F.lit("added").alias("change"), "prev_date")
    )
    removed = (
        with_files.where(F.col("next_date").isNotNull())
        .alias("cur")
        .join(
            listed.alias("new"),
            (F.col("cur.store_id") == F.col("new.store_id"))
            & (F.col("cur.next_date") == F.col("new.snapshot_date"))
            & (F.col("cur.sku_id") == F.col("new.sku_id")),
            "left_anti",
        )
        .select(
            "store_id",
            F.col("next_date").alias("snapshot_date"),
            "sku_id",
            F.lit("removed").alias("change"),
            F.col("snapshot_date").alias("prev_date"),
        )
    )
    return added.unionByName(removed)


def repeated_keys(price_exports: DataFrame) -> DataFrame:
    """Card keys listed more than once in one pricing file; null key parts group together."""
    return (
        price_exports.groupBy("file_name", "product_name", "set_name", "condition")
        .agg(
            F.first("store_id").alias("store_id"),
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("sku_id")).alias("sku_ids"),
            F.min("row_seq").alias("first_row"),
        )
        .where(F.col("rows") >= 2)
    )


# Jobs over the store tables of a folder.


def latest_price_exports(spark: SparkSession, folder: str, prefix: str = "pricing_") -> DataFrame:
    rows = latest_by_name(Tables(spark, folder).price_exports, prefix)
    return rows.select(
        "store_id",
        "file_name",
        "row_seq",
        "snapshot_date",
        "sku_id",
        "product_name",
        "set_name",
        "condition",
        "market_price",
        "low_price",
        "listing_price",
        "total_quantity",
    )


def reprice_catalog(spark: SparkSession, folder: str) -> DataFrame:
    rows = latest_rows(Tables(spark, folder).price_exports)
    return reprice(rows).select(
        "store_id",
        "file_name",
        "row_seq",
        "sku_id",
        "product_name",
        "set_name",
        "condition",
        "market_price",
        "low_price",
        "direct_low",
        "new_price",
        "price_missing",
    )


def reprice_with_history(spark: SparkSession, folder: str, snapshots: int = 3) -> DataFrame:
    return reprice_smoothed(Tables(spark, folder).price_exports, snapshots).select(
        "store_id",
        "file_name",
        "row_seq",
        "sku_id",
        "market_price",
        "smoothed_price",
        "prices_used",
        "new_price",
    )


def listing_price_policies(spark: SparkSession, folder: str) -> DataFrame:
    return price_under_policies(Tables(spark, folder).price_exports)


def direct_listing_price(spark: SparkSession, folder: str) -> DataFrame:
    return direct_prices(Tables(spark, folder).price_exports)


def floor_prices(spark: SparkSession, folder: str) -> DataFrame:
    return floored(Tables(spark, folder).price_exports)


def exclude_variants(spark: SparkSession, folder: str) -> DataFrame:
    return without_variants(Tables(spark, folder).price_exports).select(
        "file_name", "row_seq", "store_id", "sku_id", "set_name", "product_name", "condition", "market_price"
    )


def set_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    return set_values(Tables(spark, folder).price_exports)


def basket_value(spark: SparkSession, folder: str) -> DataFrame:
    return basket_values(Tables(spark, folder).price_exports)


def basket_value_by_position(spark: SparkSession, folder: str) -> DataFrame:
    return basket_values_by_position(Tables(spark, folder).price_exports)


def price_moves(spark: SparkSession, folder: str) -> DataFrame:
    return market_moves(Tables(spark, folder).price_exports)


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    return listing_diff(Tables(spark, folder).price_exports)


def duplicate_price_keys(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_keys(Tables(spark, folder).price_exports)


def stock_values(stock_rows: DataFrame, price_exports: DataFrame) -> DataFrame:
    """Positive stock per store and set valued at the store's latest market prices.

    Stock is first summed per store and card key (a partial aggregate that collapses a hot
    key before any shuffle) and then joined one-to-one with the first price row of that key
    in the store's latest file.
    """
    held = (
        stock_rows.where(F.col("quantity") > 0)
        .groupBy("store_id", "product_name", "set_name", "condition")
        .agg(F.sum("quantity").alias("units"))
    )
    latest = latest_rows(price_exports)
    first = latest.groupBy("store_id", "product_name", "set_name", "condition").agg(
        F.min_by("market_price", "row_seq").alias("market_price")
    )
    priced = held.join(first, ["store_id", "product_name", "set_name", "condition"], "left")
    return priced.groupBy("store_id", "set_name").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.coalesce(F.sum(F.col("units") * F.col("market_price")), F.lit(0)).cast("decimal(30,4)").alias("value"),
        F.coalesce(F.sum(F.when(F.col("market_price").isNull(), F.col("units"))), F.lit(0))
        .cast("bigint")
        .alias("unpriced_units"),
    )


CURRENT_VALUES = ("product_name", "market_price", "low_price", "listing_price")


def latest_listings(rows: DataFrame) -> DataFrame:
    """``latest`` for each (store, sku): its last snapshot's date and values, from its first row there.

    One maximum over all rows, so their order, copies and pieces of files don't matter, and a
    stream can keep it up to date.
    """
    row = F.struct("snapshot_date", (-F.col("row_seq")).alias("place"), *CURRENT_VALUES)
    return rows.groupBy("store_id", "sku_id").agg(F.max(row).alias("latest"))


def listing_values(latest: DataFrame) -> DataFrame:
    return latest.select(
        "store_id",
        "sku_id",
        F.col("latest.snapshot_date").alias("last_seen"),
        *[F.col(f"latest.{c}").alias(c) for c in CURRENT_VALUES],
    )


def current_prices(price_exports: DataFrame) -> DataFrame:
    """The current price table: each (store, sku) with the values of its latest listing."""
    return with_listed_now(listing_values(latest_listings(price_exports)))


def with_listed_now(current: DataFrame) -> DataFrame:
    """Flag the rows listed by their store's latest snapshot (the latest ``last_seen``)."""
    newest = current.groupBy("store_id").agg(F.max("last_seen").alias("_newest"))
    return (
        current.drop("listed_now")
        .join(newest, "store_id")
        .withColumn("listed_now", F.col("last_seen") == F.col("_newest"))
        .drop("_newest")
    )


ARCHIVE_COLUMNS = [
    "store_id",
    "snapshot_date",
    "file_name",
    "row_seq",
    "sku_id",
    "product_name",
    "set_name",
    "condition",
    "market_price",
    "listing_price",
]


def archive_snapshots(rows: DataFrame, archive_path: str) -> None:
    """Write pricing rows into an archive partitioned by ``snapshot_date`` and ``store_id``.

    Only the stores and dates present in ``rows`` are replaced (dynamic partition
    overwrite), so loading a snapshot twice leaves the same archive, and stores that share a
    date can be loaded apart.
    """
    (
        rows.select(*ARCHIVE_COLUMNS)
        .repartition("snapshot_date", "store_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date", "store_id")
        .parquet(archive_path)
    )


def extend_archive(rows: DataFrame, archive_path: str, merged_path: str) -> None:
    """Add ``rows`` to the archive beside the other rows of their files; a row that is loaded again replaces itself.

    Only the touched dates and stores are read. They are put together at ``merged_path`` first,
    since a partition can't be read and replaced at once.
    """
    spark = rows.sparkSession
    first, last = rows.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    if first is None:
        return
    location = spark._jvm.org.apache.hadoop.fs.Path(archive_path)
    if location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location):
        old = read_archive(spark, archive_path).where(F.col("snapshot_date").between(first, last))
        old = old.join(rows.select("snapshot_date", "store_id").distinct(), ["snapshot_date", "store_id"], "left_semi")
        rows = rows.unionByName(old.join(rows.select("file_name", "row_seq"), ["file_name", "row_seq"], "left_anti"))
    rows.write.mode("overwrite").parquet(merged_path)
    archive_snapshots(spark.read.parquet(merged_path), archive_path)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive's rows; ``snapshot_date`` comes back from the partition folders."""
    rows = spark.read.parquet(archive_path).withColumn("store_id", F.col("store_id").cast("bigint"))
    return rows.select(*ARCHIVE_COLUMNS)


def stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stock_values(t.stock_rows, t.price_exports)


def upsert_current_prices(spark: SparkSession, folder: str) -> DataFrame:
    return current_prices(Tables(spark, folder).price_exports)


def archive_price_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Load every pricing export into a fresh archive under the shared folder and return it."""
    path = new_work_dir(spark, "price-archive")
    archive_snapshots(Tables(spark, folder).price_exports, path)
    return read_archive(spark, path)
