"""Helpers that compare a Spark result with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from cardledger.schemas import DDL

TABLES = sorted(DDL)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (Decimal, float)):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    return v


def row_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, sql: str, folder: str, columns: list[str] | None = None) -> int:
    cols, expected = duck_rows(sql, folder)
    columns = columns or cols
    got = [tuple(normalize(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    idx = [cols.index(c) for c in columns]
    want = [tuple(normalize(r[i]) for i in idx) for r in expected]
    got.sort(key=row_key)
    want.sort(key=row_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n duck  {w}"
    return len(got)
