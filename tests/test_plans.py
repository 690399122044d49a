"""Physical plans: no cartesian or nested-loop joins, no row-at-a-time Python, no global
windows, and filters and projections reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from cardledger.jobs import JOBS

BATCH_JOBS = sorted(n for n in JOBS if not n.startswith("stream_") and n != "archive_price_snapshots")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans a {bad}"
    for args in re.findall(r"^\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)$", plan, re.M):
        assert "], [], [" not in args, f"{name} has a window without partitioning"


def test_filter_and_columns_pushed_down(spark, sf001):
    plan = _plan(JOBS["drop_below_price"](spark, sf001))
    assert "PushedFilters: [Or(IsNull(listing_price),GreaterThanOrEqual(listing_price" in plan
    plan = _plan(JOBS["floor_prices"](spark, sf001))
    schema = re.search(r"ReadSchema: (struct<.*>)", plan).group(1)
    assert "product_name" not in schema and "market_price" in schema

