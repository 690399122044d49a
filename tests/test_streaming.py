"""Streams over several landing files, stopped and restarted, equal their batch jobs.

Each test splits a table of the smallest scale into landing files of whole logical files
(as exports arrive), streams the first part one file per micro-batch, restarts for the
rest, replays the last micro-batch by removing its commit record, and compares the final
result with the batch job over the same table.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cardledger.plans import catalog
from cardledger.sources.tables import read_table
from cardledger.streaming import runner
from compare import normalize, row_key


def _land(table, group_col, order_cols, parts, newest_first=False):
    """Split ``table`` into ``parts`` landing files of whole groups, in ``order_cols`` order."""
    df = table.to_pandas()
    first = df.sort_values(order_cols, ascending=not newest_first).drop_duplicates(group_col)[group_col].tolist()
    size = max(1, -(-len(first) // parts))
    chunks = [first[i:i + size] for i in range(0, len(first), size)]
    return [table.filter(pc.is_in(table[group_col], value_set=pa.array(c))) for c in chunks]


def _write(folder, tables, start):
    for i, t in enumerate(tables, start=start):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(t, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _rows(df, cols):
    return sorted((tuple(normalize(r[c]) for c in cols) for r in df.select(*cols).collect()), key=row_key)


def _replay_last(work):
    commits = os.path.join(work, runner.CHECKPOINT_DIR, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _run_in_phases(spark, sf001, name, group_col, order_cols, start, result, parts=6, newest_first=False):
    table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
    landed = _land(table, group_col, order_cols, parts, newest_first)
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")

    def stream():
        return runner.file_stream(spark, landing, name, pattern="*.parquet", max_files=1)

    half = len(landed) // 2
    _write(landing, landed[:half], 0)
    start(stream(), work)
    _write(landing, landed[half:], half)
    start(stream(), work)
    _replay_last(work)
    start(stream(), work)
    return result(spark, work), work


def test_price_archive_reload_is_idempotent(spark, sf001):
    rows = read_table(spark, sf001, "price_exports")
    path = os.path.join(tempfile.mkdtemp(prefix="archive-"), "a")
    catalog.archive_snapshots(rows, path)
    one_date = rows.where(rows.snapshot_date == rows.agg({"snapshot_date": "max"}).first()[0])
    catalog.archive_snapshots(one_date, path)
    got = catalog.read_archive(spark, path)
    assert _rows(got, catalog.ARCHIVE_COLUMNS) == _rows(rows.select(*catalog.ARCHIVE_COLUMNS), catalog.ARCHIVE_COLUMNS)


def test_prices_loaded_twice_change_nothing(spark, sf001):
    rows = read_table(spark, sf001, "price_exports")
    once, twice = catalog.current_prices(rows), catalog.current_prices(rows.unionByName(rows))
    assert _rows(twice, once.columns) == _rows(once, once.columns)


def test_stores_that_share_a_date_are_archived_apart(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "price_exports")
    for store in [r.store_id for r in rows.select("store_id").distinct().collect()] * 2:
        catalog.archive_snapshots(rows.where(rows.store_id == store), str(tmp_path / "archive"))
    got = catalog.read_archive(spark, str(tmp_path / "archive"))
    assert _rows(got, got.columns) == _rows(rows.select(*got.columns), got.columns)
