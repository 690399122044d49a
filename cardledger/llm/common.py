"""Helpers shared by the corpus operators."""

import os
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.session import new_work_dir
from cardledger.sources.tables import table_path

#: Rows that a side of a join may have to be broadcast; larger sides are shuffled instead.
BROADCAST_ROWS = 1_000_000

#: Results that a ``Memory`` holds.
REMEMBERED = 400_000

#: Bytes of text that a task works on at once, unless one text alone has more.
PORTION = 2_000_000

#: Setting for the bytes of rows that Spark hands to Python at once.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` (narrow) rows, else as it is."""
    return F.broadcast(df) if df.count() <= rows else df


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python at most ``PORTION`` bytes at a time, unless the session has a limit of its own.

    Each task holds a batch several times, outside the heap and in Python. The limit stays
    with the session, since results are often computed after the operator has returned.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(PORTION))


def portions(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The batches cut into parts of at most ``PORTION`` bytes in column ``text``, so that memory stays bounded."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(int(np.searchsorted(ends, before + PORTION, side="right")), start + 1)
            yield batch.slice(start, end - start)
            start = end


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``buckets``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


def share_file(spark: SparkSession, data: bytes, name: str) -> str:
    """Write ``data`` to the shared folder and hand every executor its own copy.

    Tasks find the copy with ``SparkFiles.get`` under the returned name; executors that
    join later fetch it when their first task starts.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(new_work_dir(spark, "files"), name))
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = system.create(path)
    stream.write(data)
    stream.close()
    spark.sparkContext.addFile(system.makeQualified(path).toString())
    return name


class Packed:
    """A value that travels with the code of its class. Where it arrives, only the value itself is left."""

    def __init__(self, value):
        self.data = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.data,)


def share_value(spark: SparkSession, value) -> Callable[[], object]:
    """Broadcast ``value``; tasks call the result to get it, and each Python worker unpacks it once.

    Executors need not have this package installed.
    """
    shared = spark.sparkContext.broadcast(Packed(value))
    return lambda: shared.value


class Memory(dict):
    """Results of ``compute`` for arguments seen lately; it is emptied when full."""

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, argument: str):
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[argument] = self.compute(argument)
        return found
