"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os

from cardledger.__main__ import main


def test_run_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["floor_prices", sf001, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf001, "price_exports.parquet")).count()


def test_existing_output_is_kept(spark, sf001, tmp_path):
    import pytest

    out = tmp_path / "taken"
    out.mkdir()
    (out / "keep.txt").write_text("mine")
    with pytest.raises(Exception):
        main(["floor_prices", sf001, str(out)])
    assert (out / "keep.txt").read_text() == "mine"


def test_unknown_job():
    assert main(["no_such_job", "a", "b"]) == 2
