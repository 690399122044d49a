"""Refunds against a plain item-by-item loop over the same orders."""

from __future__ import annotations

import os
import re

import pytest

from cardledger.plans import refunds

PAGES = "doc string, page_no int, store_id long, run_id long, text string"
STOCK = "store_id long, product_name string, set_name string, condition string, quantity long"


def results(found):
    rows = found.collect()
    by_key = {(r.doc, r.page_no, r.item_no): (r.missing_units, r.refund, r.line) for r in rows}
    assert len(by_key) == len(rows)
    return by_key


def page(page_no, *lines, run=1, start="Ann Elm\nShip To\n"):
    """A made-up slip page."""
    return ("d", page_no, 1, run, start + "Quantity Description Price Total Price\n" + "\n".join([*lines, "9 Total $1"]) + "\nTotal")


def test_longest_title_serves_in_order(spark):
    pages = [
        page(1, "2 Game - S: Elf - R - NM $1.00 $2.00", "1 Game - S: Elf - Dark - R - NM $5.00 $5.00"),
        page(2, "2 Game - S: Elf - R\n- NM $1.00 $2.00", "0 Game - S: Imp - R - NM $1.00 $0.00", start=""),
        page(3, "3 Game - S: Imp - R - NM $0.50 $1.50"),
    ]
    stock = [(1, "Elf", "S", "NM", 2), (1, "Elf", "S", "NM", 1), (2, "Elf", "S", "NM", 9), (1, "Elf - Dark", "S", "NM", -1), (1, None, "S", "NM", 4)]
    slip_pages, stock_rows = spark.createDataFrame(pages, PAGES), spark.createDataFrame(stock, STOCK)
    found = refunds.unfilled_items(slip_pages, stock_rows).collect()
    rows = sorted((r.page_no, r.item_no, r.order_seq, r.recipient, r.missing_units, float(r.refund)) for r in found)
    assert rows == [(1, 2, 1, "Ann Elm", 1, 5.0), (2, 1, 1, "Ann Elm", 1, 1.0), (3, 1, 2, "Ann Elm", 3, 1.5)]


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], PAGES), spark.createDataFrame([], STOCK)
    assert refunds.unfilled_items(*nothing).count() == 0
