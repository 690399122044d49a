"""Shared pieces of the streaming jobs: file sources, micro-batch runs and their output.

Every stream reads files with the Structured Streaming file source, which records in its
checkpoint which files each micro-batch consumed; input files are never deleted or moved.
The current price of each product is kept in Spark's own streaming state, on disk. Micro-batches are handled in ``foreachBatch``: each
writes its output under a folder named by its batch id (``batch=<id>``) with overwrite, so a
replayed batch replaces its own output instead of adding to it. Small state carried from batch
to batch (the last run of every store) is written as one version per batch id; batch ``n``
reads version ``n - 1`` and writes version ``n`` last, so a replay starts from the same state.
State of many keys (rows held back of a sheet, units demanded of a card) is written only for the keys
that a batch touched, and for all of them after every ``SUMMARY_EVERY`` batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.schemas import schema
from cardledger.sources.tables import table_path

#: Streaming state on disk, without space set aside in advance: there is a small store for each partition.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Parts that a log of raw rows is split into by key, so that a micro-batch reads only some of it.
LOG_PARTS = 64

#: After so many batches what is carried on is written again for all keys, so that older batches need not be read.
SUMMARY_EVERY = 100

STATE_DIR = "state"
OUTPUT_DIR = "output"
CHECKPOINT_DIR = "checkpoint"


def file_stream(
    spark: SparkSession, folder: str, name: str, pattern: str | None = None, max_files: int | None = None
) -> DataFrame:
    """A stream of the files of table ``name`` in ``folder`` with the table's fixed schema.

    A table stored as a folder of part files is streamed from that folder, one stored as a
    single file from ``folder``. ``pattern`` selects the files of a landing folder instead;
    ``max_files`` caps the files per micro-batch.
    """
    reader = spark.readStream.schema(schema(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if pattern is None and is_folder(spark, table_path(folder, name)):
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", pattern or f"{name}.parquet").parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever file system it names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isDirectory()


def run_until_drained(
    stream: DataFrame, handler: Callable[[DataFrame, int], None] | None, work_dir: str, name: str, mode: str = "append"
) -> None:
    """Run ``handler`` on every micro-batch of everything available now, then stop.

    The checkpoint lives in ``work_dir``; running again with the same ``work_dir`` resumes
    after the last committed batch and consumes only files that arrived since. Without a
    ``handler`` only the stream's own state is kept.
    """
    spark = stream.sparkSession
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        writer = stream.writeStream.queryName(name).outputMode(mode).trigger(availableNow=True)
        writer = writer.option("checkpointLocation", os.path.join(work_dir, CHECKPOINT_DIR))
        (writer.foreachBatch(handler) if handler else writer.format("noop")).start().awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def batch_path(work_dir: str, table: str, batch_id: int) -> str:
    return os.path.join(work_dir, OUTPUT_DIR, table, f"batch={batch_id}")


def write_batch(df: DataFrame, work_dir: str, table: str, batch_id: int) -> None:
    """Write one micro-batch's output, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(work_dir, table, batch_id))


def read_output(spark: SparkSession, work_dir: str, table: str, ddl: str) -> DataFrame:
    """All micro-batch outputs of ``table``; empty with schema ``ddl`` before the first batch."""
    found = try_read(spark, os.path.join(work_dir, OUTPUT_DIR, table), ddl)
    return found if found is not None else spark.createDataFrame([], ddl)


def recent_output(spark: SparkSession, work_dir: str, table: str, ddl: str, batch_id: int) -> DataFrame:
    """Outputs of ``table``, with ``batch``, from the last summary before ``batch_id`` on."""
    logged, last = read_output(spark, work_dir, table, f"{ddl}, batch bigint"), batch_id - 1
    return logged.where(F.col("batch").between(last - last % SUMMARY_EVERY, last))


def kept_batch(df: DataFrame, work_dir: str, table: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's rows and read them back, so that what made them runs once."""
    write_batch(df, work_dir, table, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(batch_path(work_dir, table, batch_id))


def write_whole(
    batch: DataFrame, work_dir: str, table: str, ddl: str, key: str, batch_id: int
) -> DataFrame:
    """Log one micro-batch's raw rows and return all rows so far of the ``key`` values it touches.

    A file or document may arrive in pieces, in any order: each batch sees the touched ones
    whole, as far as they have arrived. ``newest_output`` then reads only their last results.
    The log is split by key into ``LOG_PARTS``, and only the parts that hold touched keys are read.
    """
    spark = batch.sparkSession
    columns = spark.createDataFrame([], ddl).columns
    path = os.path.join(work_dir, OUTPUT_DIR, f"{table}_raw")
    part = F.pmod(F.xxhash64(key), F.lit(LOG_PARTS)).cast("int")
    logged = batch.select(*columns, part.alias("part"), F.lit(batch_id).alias("batch"))
    writer = logged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("part", "batch").parquet(path)
    touched = kept_batch(batch.select(key).distinct(), work_dir, f"{table}_touched", batch_id)
    parts = [row.part for row in touched.select(part.alias("part")).distinct().collect()]
    raw = try_read(spark, path, f"{ddl}, part int, batch bigint")
    if raw is None or not parts:
        return spark.createDataFrame([], ddl)
    raw = raw.where(F.col("part").isin(parts) & (F.col("batch") <= batch_id)).select(*columns)
    return raw.join(touched, key, "left_semi")


def newest_output(spark: SparkSession, work_dir: str, raw: str, table: str, ddl: str, key: str) -> DataFrame:
    """Rows of ``table`` from the last micro-batch that touched their ``key`` in the log ``raw``."""
    rows = read_output(spark, work_dir, table, ddl)
    if "batch" not in rows.columns:
        return rows
    key_type = rows.schema[key].dataType.simpleString()
    touched = read_output(spark, work_dir, f"{raw}_touched", f"{key} {key_type}")
    last = touched.groupBy(key).agg(F.max("batch").alias("batch"))
    return rows.join(last, [key, "batch"], "left_semi").drop("batch")


def state_path(work_dir: str, table: str, version: int) -> str:
    return os.path.join(work_dir, STATE_DIR, table, f"v={version}")


def write_state(df: DataFrame, work_dir: str, table: str, version: int) -> None:
    """Write state version ``version``: one per micro-batch, written after the batch's output."""
    df.write.mode("overwrite").parquet(state_path(work_dir, table, version))


def read_state(spark: SparkSession, work_dir: str, table: str, version: int, initial: DataFrame) -> DataFrame:
    """State as of version ``version``; ``initial`` before the first micro-batch (version -1).

    Every micro-batch writes its version, and batch ids continue across restarts, so batch
    ``n`` always finds version ``n - 1``.
    """
    if version < 0:
        return initial
    found = try_read(spark, state_path(work_dir, table, version))
    if found is None:
        raise RuntimeError(f"state {table} version {version} is missing under {work_dir}")
    return found


def try_read(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame | None:
    reader = spark.read.schema(ddl) if ddl else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None
