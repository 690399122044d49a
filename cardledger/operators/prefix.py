"""Running totals that stay distributed when one group holds most of the rows.

A plain ``sum(...).over(Window.partitionBy(group).orderBy(...))`` sends every row of a
group to one task. A hot card key can hold a large share of all demand lines or stock rows,
so running totals are computed in two levels instead:

1. the rows are range-partitioned on (group, order): Spark samples the data and cuts it
   into ordered ranges of about equal size, so a hot group is split over many
   consecutive partitions while small groups share one. The partition id is the row's
   *chunk*, and a window inside each (group, chunk) gives the local running total;
2. the chunk totals (at most one row per group and chunk) get their own running total per
   group, which is the offset added to every row of the chunk.

Only the small chunk table is windowed per whole group. Chunk ids follow the range order,
so ordering chunks by id orders them as the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.session import new_work_dir, spread


def range_chunks(df: DataFrame, order_cols: list[str], chunks: int | None = None) -> DataFrame:
    """Add ``_chunk``: the id of the ordered range of ``order_cols`` holding the row.

    ``chunks`` defaults to the session's shuffle partition count, so the cut follows the
    cluster's parallelism. Range bounds come from a sample, so the chunked rows are
    written to the shared folder: every later use, and every retried task, then sees
    the same chunk ids, and the lineage before this point is cut.
    """
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return kept(df.repartitionByRange(n, *order_cols).withColumn("_chunk", F.spark_partition_id()), "chunks")


def kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back. Columns of rows that lie in order take little space."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_ranges(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    qty_col: str,
    lo_col: str = "lo",
    hi_col: str = "hi",
    chunks: int | None = None,
    per_group: DataFrame | None = None,
) -> DataFrame:
    """Give each row the half-open range ``[lo, hi)`` it occupies in its group's running total.

    Rows are ordered by ``order_cols`` within ``group_cols``; the order must be total
    within a group. ``qty_col`` must be non-negative and non-null. Null group values form
    a group of their own.

    ``per_group`` adds its columns to the rows of each group (null where it has none). It has one row per group
    and is joined with the small table of chunks, so rows of a hot group need not come together for it.

    A row with the total before the chunk is put in front of each chunk's rows, so the rows are shuffled once.
    """
    chunked = range_chunks(df, group_cols + order_cols, chunks)
    part = group_cols + ["_chunk"]
    totals = chunked.groupBy(*part).agg(F.sum(qty_col).alias("_chunk_total"))
    before = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    fronts = totals.select(*part, F.coalesce(F.sum("_chunk_total").over(before), F.lit(0)).alias("_step"))
    extra = []
    if per_group is not None:
        extra = [c for c in per_group.columns if c not in group_cols]
        fronts = fronts.join(per_group, group_cols, "left")
    rows = chunked.withColumns({"_step": F.col(qty_col), "_behind": F.lit(1)})
    rows = rows.unionByName(fronts.withColumn("_behind", F.lit(0)), allowMissingColumns=True)
    upto = Window.partitionBy(*part).orderBy("_behind", *order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spread(rows, *part)
        .withColumns({hi_col: F.sum("_step").over(upto).cast("bigint")} | {c: F.first(c).over(upto) for c in extra})
        .where("_behind = 1")
        .withColumn(lo_col, (F.col(hi_col) - F.col(qty_col)).cast("bigint"))
        .drop("_step", "_behind", "_chunk")
    )
