"""Mail intake jobs against a plain-Python reading of the same messages (base64 and csv modules)."""

from __future__ import annotations

import base64
import csv
import os
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from cardledger.plans import intake

SENDER = "Intake Desk <intake@scans.example.test>"


def _decode(data: str) -> str:
    return base64.urlsafe_b64decode(data + "=" * (-len(data) % 4)).decode("utf-8")


def _first(headers, name):
    for h in headers:
        if h["name"] == name:
            return h["value"]
    return None


def _records(text: str, sep: str):
    lines = text.split(sep)
    header = next(csv.reader([lines[0]]))
    out = []
    for line in lines[1:]:
        if line == "":
            continue
        values = next(csv.reader([line]))
        out.append({h: v for h, v in reversed(list(zip(header, values)))})
    return out


def _num(text, kind):
    if text is None:
        return None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    return int(d) if kind == "int" else d.quantize(Decimal("0.0001"))


def _body_rows(folder):
    out = {}
    for m in pq.read_table(os.path.join(folder, "mailbox.parquet")).to_pylist():
        if "INBOX" not in m["labels"] or "UNREAD" not in m["labels"] or _first(m["headers"], "From") != SENDER:
            continue
        if len(m["parts"]) < 2:
            continue
        text = _decode(m["parts"][1]["data"])
        for tag in ('<div dir="ltr">', "<div>", "</div>"):
            text = text.replace(tag, "")
        text = text.replace("&quot;", '"').replace("&#39;", "'").replace("<br>", "\n")
        for i, r in enumerate(_records(text, "\n"), start=1):
            out[(m["message_id"], i)] = (m["store_id"], r)
    return out


def _attachment_rows(folder):
    out = {}
    for m in pq.read_table(os.path.join(folder, "mailbox.parquet")).to_pylist():
        subject = _first(m["headers"], "Subject")
        if subject is None or not subject.startswith("Scan results"):
            continue
        named = [p for p in m["parts"] if p["filename"]]
        if not named:
            continue
        for i, r in enumerate(_records(_decode(named[0]["data"]), "\r\n"), start=1):
            out[(m["message_id"], i)] = (m["store_id"], r)
    return out


def _price(base, qty):
    raw = base + Decimal("0.06") - Decimal("0.01") * qty
    return max(raw, Decimal("0.01")).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_mail_body_rows(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    want = _body_rows(folder)
    got = {(r.message_id, r.line_no): r for r in intake.mail_body_rows(spark, folder).collect()}
    assert set(got) == set(want) and want
    for key, (store, rec) in want.items():
        r = got[key]
        assert r.store_id == store
        assert r.sku_id == _num(rec.get("Product Id"), "int")
        assert (r.set_name, r.product_name, r.number, r.rarity, r.condition) == (
            rec.get("Set Name"), rec.get("Product Name"), rec.get("Number"), rec.get("Rarity"), rec.get("Condition"))
        assert r.market_price == _num(rec.get("Market Price"), "dec")
        assert r.low_price == _num(rec.get("Low Price"), "dec")
        assert r.add_quantity == _num(rec.get("Add to Quantity"), "int")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_intake_from_mail_prices(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    want = _body_rows(folder)
    got = {(r.message_id, r.line_no): r for r in intake.intake_from_mail(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (_, rec) in want.items():
        market = _num(rec.get("Market Price"), "dec")
        qty = _num(rec.get("Total Quantity"), "int")
        qty = qty if qty is not None else _num(rec.get("Add to Quantity"), "int")
        base = Decimal(100) if market is None else max(market, Decimal("0.01"))
        assert got[key].new_price == _price(base, qty or 0)
        assert got[key].lot == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_attachment_rows_and_sorter_prices(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    want = _attachment_rows(folder)
    rows = {(r.message_id, r.line_no): r for r in intake.mail_attachment_rows(spark, folder).collect()}
    priced = {(r.message_id, r.line_no): r for r in intake.intake_from_sorter(spark, folder).collect()}
    assert set(rows) == set(want) == set(priced) and want
    for key, (store, rec) in want.items():
        r = rows[key]
        assert (r.store_id, r.sku_id, r.product_name) == (store, _num(rec.get("Product Id"), "int"), rec.get("Product Name"))
        assert r.total_quantity == _num(rec.get("Total Quantity"), "int")
        market, low = _num(rec.get("Market Price"), "dec"), _num(rec.get("Low Price"), "dec")
        known = [p for p in (market, low) if p is not None]
        base = max(known) if known else Decimal(100)
        qty = r.total_quantity if r.total_quantity is not None else (r.add_quantity or 0)
        assert priced[key].new_price == _price(base, qty)


def test_quoted_fields_and_header_order(spark):
    # Made-up messages for this test: a reordered header, quoted commas and doubled quotes.
    csv_text = 'Product Name,Product Id,Set Name,Condition,Market Price,Low Price,Total Quantity,Add to Quantity\r\n'
    csv_text += '"Bolt, the ""Quick""",7,"Set: One - A",Near Mint,1.00,,,2\r\n\r\n'
    data = base64.urlsafe_b64encode(csv_text.encode()).decode().rstrip("=")
    mailbox = spark.createDataFrame(
        [("m1", 1, ["INBOX"], [("Subject", "Scan results today")], [("", ""), ("a.csv", data)])],
        "message_id string, store_id long, labels array<string>, "
        "headers array<struct<name:string,value:string>>, parts array<struct<filename:string,data:string>>",
    )
    rows = intake.mail_attachment_records(mailbox).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.product_name, r.sku_id, r.set_name, r.add_quantity) == ('Bolt, the "Quick"', 7, "Set: One - A", 2)
    assert r.low_price is None and r.total_quantity is None


def test_damaged_message_gives_no_rows(spark):
    # Made-up messages for this test: one attachment is not base64 at all.
    good = base64.urlsafe_b64encode(b"Product Id,Product Name\r\n1,Bolt\r\n").decode().rstrip("=")
    image = base64.urlsafe_b64encode(b"\x89PNG\r\n\x1a\n\xff\xfe\x00").decode()
    mailbox = spark.createDataFrame(
        [("m1", 1, ["INBOX"], [("Subject", "Scan results a")], [("", ""), ("a.csv", good)]),
         ("m2", 1, ["INBOX"], [("Subject", "Scan results b")], [("", ""), ("b.csv", "not base64 at all!")]),
         ("m3", 1, ["INBOX"], [("Subject", "Scan results c")], [("", ""), ("scan.png", image)])],
        "message_id string, store_id long, labels array<string>, "
        "headers array<struct<name:string,value:string>>, parts array<struct<filename:string,data:string>>",
    )
    rows = intake.mail_attachment_records(mailbox).collect()
    assert [(r.message_id, r.product_name) for r in rows if r.message_id != "m3"] == [("m1", "Bolt")]
    assert all(r.sku_id is None for r in rows if r.message_id == "m3")
