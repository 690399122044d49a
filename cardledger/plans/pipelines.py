"""End-to-end runs that read the store tables and write what the seller keeps or uploads.

Each run composes the jobs of :mod:`cardledger.plans` with the sinks of
:mod:`cardledger.sinks`, in the order the business needs (stock is appended before an intake
batch is priced; sales are recorded before the stock they leave behind). Every write is
keyed by its batch, so running the same batch again leaves the same files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.asof import latest_rows
from cardledger.plans import catalog, fulfilment, intake, ledger, picking, runs, shipping
from cardledger.sinks import files
from cardledger.sinks import ledger as books
from cardledger.sources.tables import Tables


def run_fulfilment(spark: SparkSession, folder: str, books_root: str, version: int) -> DataFrame:
    """Fulfil the folder's pull sheets against the stock committed before ``version`` (or
    the stock table for version 0).

    Writes the units to the sales ledger by run, then stock version ``version``, then the
    commit record; returns the units sold.
    """
    t = Tables(spark, folder)
    opening = books.committed_stock(spark, books_root, t.stock_rows, before=version)
    units = fulfilment.sold_units(t.pull_sheets, opening, t.price_exports)
    closing = fulfilment.remaining_stock(t.pull_sheets, opening)
    books.commit_fulfilment(units, closing, books_root, version)
    return units


def run_repricing(spark: SparkSession, folder: str, upload_path: str) -> DataFrame:
    """Reprice each store's latest export and write one upload file per store."""
    repriced = catalog.reprice_catalog(spark, folder)
    files.write_upload_files(repriced, upload_path)
    return repriced


def run_smoothed_repricing(spark: SparkSession, folder: str, upload_path: str, snapshots: int = 3) -> DataFrame:
    """Reprice each store's latest export by average market prices and write one upload file per store."""
    repriced = catalog.reprice_smoothed(Tables(spark, folder).price_exports, snapshots)
    files.write_upload_files(repriced, upload_path)
    return repriced


def run_intake(spark: SparkSession, folder: str, stock_path: str, upload_path: str) -> DataFrame:
    """Append new intake batches to the stock table, then price them into one upload per batch.

    Batches already in the stock table are not appended again.
    """
    rows = Tables(spark, folder).intake_rows
    books.append_new_keys(intake.as_stock_rows(rows), stock_path, ["batch_id"])
    priced = intake.stamp_and_price(rows)
    files.write_csv_per_group(priced, upload_path, "batch_id", files.INTAKE_HEADERS, ["row_seq"])
    return priced


def stock_of_messages(spark: SparkSession, folder: str, priced: DataFrame, stock_path: str) -> DataFrame:
    """Priced records of messages as stock rows, each message a batch that is newer than all stock.

    Batch numbers are kept beside the stock table, so a run that is repeated reuses them.
    """
    t = Tables(spark, folder)
    batches = t.stock_rows.select("batch_id")
    held = books.try_read(spark, stock_path)
    batches = batches if held is None else batches.unionByName(held.select("batch_id"))
    receipts = t.mailbox.select("message_id", "received_at").join(priced.select("message_id"), "message_id", "left_semi")
    numbers = books.number_batches(receipts, batches, f"{stock_path}-batches")
    return priced.join(numbers, "message_id").select(
        "store_id",
        "batch_id",
        F.col("line_no").cast("bigint").alias("row_seq"),
        "product_name",
        "set_name",
        "condition",
        "quantity",
        F.col("lot").cast("string").alias("lot"),
    )


def run_mail_intake(
    spark: SparkSession, folder: str, stock_path: str, upload_path: str, consumed_path: str, lot: int = 0,
    threshold: str | None = None,
) -> DataFrame:
    """Ingest unread intake mails that were not consumed before: append their records to
    stock, write one upload file per message, then record the messages as consumed.

    The consumed-message table is written last, so a run that stops early is simply run
    again; messages keep their stock batch numbers, so nothing is appended twice.
    """
    mailbox = Tables(spark, folder).mailbox
    seen = books.try_read(spark, consumed_path)
    fresh = mailbox if seen is None else mailbox.join(seen.select("message_id"), "message_id", "left_anti")
    # Written tables decide what is fresh, so it is settled before they change.
    priced = intake.mail_intake(fresh, lot, threshold).checkpoint()
    books.append_new_keys(stock_of_messages(spark, folder, priced, stock_path), stock_path, ["batch_id"])
    upload = priced.withColumn("direct_low", F.lit(None).cast("decimal(12,4)"))
    files.write_csv_per_group(upload, upload_path, "message_id", files.INTAKE_HEADERS, ["line_no"])
    books.append_new_keys(priced.select("message_id").distinct(), consumed_path, ["message_id"])
    return priced


def run_sorter_intake(
    spark: SparkSession, folder: str, stock_path: str, upload_path: str, wishlist_path: str, archive_path: str,
    lot: int = 0,
) -> DataFrame:
    """Price the sorter's scan results, append them to stock, refresh the wishlist and
    archive each store's latest pricing export.
    """
    t = Tables(spark, folder)
    priced = intake.priced_sorter_records(t.mailbox, lot).withColumn(
        "direct_low", F.lit(None).cast("decimal(12,4)")
    )
    books.append_new_keys(stock_of_messages(spark, folder, priced, stock_path), stock_path, ["batch_id"])
    files.write_csv_per_group(priced, upload_path, "store_id", files.INTAKE_HEADERS, ["message_id", "line_no"])
    files.write_wishlists(intake.sorter_wishlist(spark, folder), wishlist_path)
    catalog.archive_snapshots(latest_rows(t.price_exports), archive_path)
    return priced


def run_sales_after_intake(
    spark: SparkSession, folder: str, books_root: str, upload_path: str, version: int, lot: int = 0
) -> DataFrame:
    """Take in unread mail as each store's newest stock, then sell all pull-sheet units from the whole stock.

    New cards are priced into upload files, sold units go to the sales ledger and what is left
    becomes stock version ``version``. A rerun takes in no message again and sells no unit twice.
    """
    received = os.path.join(books_root, "received")
    run_mail_intake(spark, folder, received, upload_path, os.path.join(books_root, "consumed"), lot)
    t = Tables(spark, folder)
    opening = books.committed_stock(spark, books_root, t.stock_rows, before=version)
    new = spark.read.parquet(received)
    taken = books.try_read(spark, os.path.join(books_root, "taken_in"))
    if taken is not None:
        new = new.join(taken.where(F.col("version") < version), "batch_id", "left_anti").checkpoint()
    new.select("batch_id").distinct().write.mode("overwrite").parquet(os.path.join(books_root, "taken_in", f"version={version}"))
    stock = opening.unionByName(new)
    units = fulfilment.sold_units(t.pull_sheets, stock, t.price_exports)
    books.commit_fulfilment(units, fulfilment.remaining_stock(t.pull_sheets, stock), books_root, version)
    return units


def run_revenue_reports(spark: SparkSession, folder: str, report_path: str) -> DataFrame:
    """Revenue per lot over the reporting period, one CSV per store sorted by lot."""
    revenue = ledger.revenue_by_lot(spark, folder)
    files.write_revenue_reports(revenue, report_path)
    return revenue


def run_order_log(spark: SparkSession, folder: str, log_path: str) -> DataFrame:
    """Append runs not yet in the order log, with their cadence."""
    log = runs.order_cadence(spark, folder)
    books.append_new_keys(log, log_path, ["run_id"])
    return log


def run_envelopes(spark: SparkSession, folder: str, out_path: str, sender: tuple[str, str, str] = ("", "", "")) -> DataFrame:
    """One envelope document per run, envelopes separated by page breaks."""
    rows = shipping.distinct_ship_rows(Tables(spark, folder).ship_exports)
    env = shipping.envelopes(rows, *sender)
    files.write_envelope_documents(env, out_path)
    return env


def run_cash_entries(spark: SparkSession, folder: str, books_root: str, batch_id: int) -> DataFrame:
    """Route a batch of manual cash entries into costs, manual sales and quarantine."""
    routed = ledger.route_cash_entries(spark, folder)
    books.write_cash_routes(routed, books_root, batch_id)
    return routed


def run_lot_income(spark: SparkSession, folder: str, books_root: str, report_path: str, batch_id: int) -> DataFrame:
    """Post the cash entries to the ledgers, then report each lot's income from the unit ledger and the posted income.

    Posting batch ``batch_id`` again replaces it, so no entry counts twice.
    """
    run_cash_entries(spark, folder, books_root, batch_id)
    posted = spark.read.parquet(os.path.join(books_root, "manual_sales"))
    report = ledger.income_per_lot(Tables(spark, folder).unit_ledger, posted)
    files.write_revenue_reports(report, report_path)
    return report


def run_pull_sheet_lines(spark: SparkSession, folder: str, lines_path: str) -> DataFrame:
    """Write the clean demand lines as a table partitioned by run (a rerun replaces its runs)."""
    lines = picking.scan_pull_sheets(spark, folder)
    books.write_partitions(lines, lines_path, ["run_id"])
    return lines


def run_ship_rows(spark: SparkSession, folder: str, rows_path: str) -> DataFrame:
    """Write the clean shipping rows as a table partitioned by run (a rerun replaces its runs)."""
    rows = shipping.scan_ship_exports(spark, folder)
    books.write_partitions(rows, rows_path, ["run_id"])
    return rows


def run_wishlist(spark: SparkSession, folder: str, wishlist_path: str) -> DataFrame:
    """Write each store's sorter wishlist as a headed CSV with columns set, title and num."""
    wishlist = intake.sorter_wishlist(spark, folder)
    files.write_wishlists(wishlist, wishlist_path)
    return wishlist
