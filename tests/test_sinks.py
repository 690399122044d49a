"""Sinks: one file per store, idempotent ledger writes and stock committed after sales."""

from __future__ import annotations

import csv
import glob
import os

from cardledger.plans import catalog, intake, ledger, runs, shipping
from cardledger.sinks import files
from cardledger.sinks import ledger as ledgers
from cardledger.sources.tables import read_table


def _csv_files(path):
    return sorted(glob.glob(os.path.join(path, "store_id=*", "*.csv")))


def test_upload_file_per_store(spark, sf001, tmp_path):
    out = str(tmp_path / "upload")
    repriced = catalog.reprice_catalog(spark, sf001)
    files.write_upload_files(repriced, out)
    found = _csv_files(out)
    stores = {r.store_id for r in repriced.select("store_id").distinct().collect()}
    assert len(found) == len(stores)
    rows = [r for f in found for r in csv.DictReader(open(f, newline="", encoding="utf-8"))]
    assert len(rows) == repriced.count()
    assert list(rows[0]) == list(files.UPLOAD_HEADERS.values())


def test_wishlist_and_revenue_files(spark, sf001, tmp_path):
    files.write_wishlists(intake.sorter_wishlist(spark, sf001), str(tmp_path / "wish"))
    first = _csv_files(str(tmp_path / "wish"))[0]
    header = next(csv.reader(open(first, newline="", encoding="utf-8")))
    assert header == ["set", "title", "num"]
    files.write_revenue_reports(ledger.revenue_by_lot(spark, sf001), str(tmp_path / "rev"))
    for f in _csv_files(str(tmp_path / "rev")):
        lots = [r["Lot"] for r in csv.DictReader(open(f, newline="", encoding="utf-8"))]
        ints = [int(x) for x in lots if x != ""]
        assert ints == sorted(ints)


def test_envelope_documents(spark, sf001, tmp_path):
    env = shipping.envelope_text(spark, sf001)
    out = str(tmp_path / "env")
    files.write_envelope_documents(env, out)
    docs = glob.glob(os.path.join(out, "run_id=*", "*.txt"))
    assert len(docs) == env.select("run_id").distinct().count()
    text = open(docs[0], encoding="utf-8").read()
    assert "\t\t\t" in text


def test_manual_income_is_in_the_sales_ledger(spark, sf001, tmp_path):
    root = str(tmp_path / "books")
    routed = ledger.route_cash_entries(spark, sf001)
    ledgers.write_cash_routes(routed, root, 1)
    sales = ledgers.sales_ledger(spark, root).where("channel = 'manual'")
    expected = routed.where("target = 'sales'")
    assert sales.count() == expected.count() > 0
    assert sales.agg({"price_each": "sum"}).first()[0] == expected.agg({"amount_value": "sum"}).first()[0]


def test_cash_routes_and_appends(spark, sf001, tmp_path):
    root = str(tmp_path / "cash")
    routed = ledger.route_cash_entries(spark, sf001)
    for _ in range(2):
        ledgers.write_cash_routes(routed, root, 5)
    total = sum(spark.read.parquet(os.path.join(root, t)).count() for t in ("costs", "manual_sales", "quarantine"))
    assert total == routed.count()
    log = str(tmp_path / "log")
    rows = runs.order_cadence(spark, sf001)
    for _ in range(2):
        ledgers.append_new_keys(rows, log, ["run_id"])
    assert spark.read.parquet(log).count() == rows.count()
