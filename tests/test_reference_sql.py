"""Every job that has a reference statement returns exactly the rows DuckDB computes."""

from __future__ import annotations

import os

import pytest

from cardledger.jobs import JOBS
from cardledger.plans.sql import available, reference_sql
from compare import assert_same

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, name, sf):
    folder = os.path.join(data_root, sf)
    if not os.path.isdir(folder):
        pytest.skip(f"no {sf} tables")
    assert_same(JOBS[name](spark, folder), reference_sql(name), folder)
