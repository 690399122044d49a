"""Cleaning pull sheets keeps tasks small, however well the rows compress."""

from __future__ import annotations

from cardledger.plans.picking import pick_order
from cardledger.sources.pull_sheets import sheet_rows
from cardledger.sources.tables import read_table


def test_sheets_are_dealt_out_to_all_partitions(spark, sf001):
    lines = sheet_rows(read_table(spark, sf001, "pull_sheets"))
    assert lines.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_lines_are_shuffled_once_for_picking(spark, sf001):
    plan = pick_order(sheet_rows(read_table(spark, sf001, "pull_sheets")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
