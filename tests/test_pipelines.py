"""End-to-end runs write their files, and running the same batch twice changes nothing."""

from __future__ import annotations

import glob
import os

from cardledger.plans import ledger, pipelines
from cardledger.sinks import ledger as books
from cardledger.sources.tables import read_table


def test_fulfilment_run_twice(spark, sf001, tmp_path):
    root = str(tmp_path / "books")
    units = pipelines.run_fulfilment(spark, sf001, root, 0).count()
    closing = books.committed_stock(spark, root, read_table(spark, sf001, "stock_rows")).count()
    assert pipelines.run_fulfilment(spark, sf001, root, 0).count() == units
    assert books.sales_ledger(spark, root).count() == units
    assert books.committed_stock(spark, root, read_table(spark, sf001, "stock_rows")).count() == closing
    stock = books.committed_stock(spark, root, read_table(spark, sf001, "stock_rows"))
    assert stock.where("quantity > 0").count() <= read_table(spark, sf001, "stock_rows").where("quantity > 0").count()


def test_intake_runs_are_idempotent(spark, sf001, tmp_path):
    stock = str(tmp_path / "stock")
    for _ in range(2):
        pipelines.run_intake(spark, sf001, stock, str(tmp_path / "upload"))
    assert spark.read.parquet(stock).count() == read_table(spark, sf001, "intake_rows").count()
    batches = read_table(spark, sf001, "intake_rows").select("batch_id").distinct().count()
    assert len(glob.glob(str(tmp_path / "upload" / "batch_id=*" / "*.csv"))) == batches


def test_sorter_intake_run(spark, sf001, tmp_path):
    paths = {k: str(tmp_path / k) for k in ("stock", "upload", "wish", "archive")}
    for _ in range(2):
        priced = pipelines.run_sorter_intake(spark, sf001, paths["stock"], paths["upload"], paths["wish"], paths["archive"])
    assert spark.read.parquet(paths["stock"]).count() == priced.count()
    assert glob.glob(os.path.join(paths["wish"], "store_id=*", "*.csv"))
    assert spark.read.parquet(paths["archive"]).count() > 0


def test_report_log_envelope_and_cash_runs(spark, sf001, tmp_path):
    pipelines.run_revenue_reports(spark, sf001, str(tmp_path / "rev"))
    assert glob.glob(str(tmp_path / "rev" / "store_id=*" / "*.csv"))
    for _ in range(2):
        log = pipelines.run_order_log(spark, sf001, str(tmp_path / "log"))
    assert spark.read.parquet(str(tmp_path / "log")).count() == log.count()
    pipelines.run_envelopes(spark, sf001, str(tmp_path / "env"), ("Shop", "1 Main St", "Town, ST 00000"))
    assert glob.glob(str(tmp_path / "env" / "run_id=*" / "*.txt"))
    routed = pipelines.run_cash_entries(spark, sf001, str(tmp_path / "books"), 1)
    assert spark.read.parquet(str(tmp_path / "books" / "costs")).count() == routed.where("target = 'costs'").count()


def test_mail_intake_consumes_each_message_once(spark, sf001, tmp_path):
    paths = {k: str(tmp_path / k) for k in ("stock", "upload", "consumed")}
    first = pipelines.run_mail_intake(spark, sf001, paths["stock"], paths["upload"], paths["consumed"]).count()
    second = pipelines.run_mail_intake(spark, sf001, paths["stock"], paths["upload"], paths["consumed"]).count()
    assert first > 0 and second == 0
    stock = spark.read.parquet(paths["stock"])
    assert stock.count() == first
    oldest_new = stock.agg({"batch_id": "min"}).first()[0]
    assert oldest_new > read_table(spark, sf001, "stock_rows").agg({"batch_id": "max"}).first()[0]


def test_manual_income_reaches_the_sales_ledger_and_the_lot_report(spark, sf001, tmp_path):
    root = str(tmp_path / "books")
    for _ in range(2):
        report = pipelines.run_lot_income(spark, sf001, root, str(tmp_path / "report"), 3)
        want = ledger.lot_income(spark, sf001)
        assert sorted(map(str, report.collect())) == sorted(map(str, want.collect()))
    income = ledger.route_cash_entries(spark, sf001).where("target = 'sales'")
    assert books.sales_ledger(spark, root).where("channel = 'manual'").count() == income.count() > 0


def test_table_runs_are_idempotent(spark, sf001, tmp_path):
    for _ in range(2):
        lines = pipelines.run_pull_sheet_lines(spark, sf001, str(tmp_path / "lines"))
        rows = pipelines.run_ship_rows(spark, sf001, str(tmp_path / "ship"))
        pipelines.run_wishlist(spark, sf001, str(tmp_path / "wish"))
    assert spark.read.parquet(str(tmp_path / "lines")).count() == lines.count()
    assert spark.read.parquet(str(tmp_path / "ship")).count() == rows.count()
    assert glob.glob(str(tmp_path / "wish" / "store_id=*" / "*.csv"))
