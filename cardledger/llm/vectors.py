"""Scans of a table of vectors for a set of queries.

Queries are shared with all tasks, as many at a time as a fixed number of components allows,
and each task compares them with the vectors that it reads. So vectors never travel; only what a
task has found for a query does.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.common import share_value
from cardledger.session import new_work_dir

#: Components are multiplied by this and rounded down to integers.
SCALE = 256.0
#: Components of queries that are shared at once, and components of vectors that a task compares with them at once.
QUERY_VALUES, BLOCK_VALUES = 4_000_000, 4_000_000

#: Vectors of one length: a matrix with a row for each, and their other columns.
Block = tuple[np.ndarray, dict[str, np.ndarray]]


def whole_vectors(vectors: DataFrame, **columns: Column) -> DataFrame:
    """``row, vec_id, vector, length`` and ``columns`` of the rows that take part, written to a table of their own.

    Components become ``floor(256 * x)``. Rows with a null id, a null vector or a component that is null
    or not finite take no part. ``row`` tells rows apart where ids repeat.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "embedding", *(column.alias(name) for name, column in columns.items()))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(usable, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long"), whole.alias("vector"), F.size("embedding").alias("length"), *columns)
    path = new_work_dir(vectors.sparkSession, "vectors")
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def by_length(table: pa.Table | pa.RecordBatch) -> dict[int, Block]:
    """The rows of ``table`` as one block for each length of ``vector``."""
    lengths = table["length"].to_numpy()
    found = {}
    for length in np.unique(lengths).tolist():
        some = table.filter(pa.array(lengths == length))
        values = pa.concat_arrays(c.flatten() for c in pa.chunked_array(some["vector"]).chunks) if length else pa.array([], pa.float64())
        columns = {name: some[name].to_numpy() for name in some.schema.names if name not in ("vector", "length")}
        found[length] = values.to_numpy().reshape(some.num_rows, length), columns
    return found


def query_parts(queries: DataFrame) -> Iterator[DataFrame]:
    """``queries`` in parts of about ``QUERY_VALUES`` components; one part at least."""
    values = queries.agg(F.sum(F.col("length").cast("long") + 1)).first()[0] or 0
    parts = values // QUERY_VALUES + 1
    for part in range(parts):
        yield queries.where(F.pmod(F.xxhash64("row"), F.lit(parts)) == part)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, Block]]:
    """Batches put together until they hold ``BLOCK_VALUES`` components."""
    held, values = [], 0
    for batch in batches:
        held.append(batch)
        values += len(batch["vector"].flatten())
        if values >= BLOCK_VALUES:
            yield by_length(pa.Table.from_batches(held))
            held, values = [], 0
    if held:
        yield by_length(pa.Table.from_batches(held))


def scan(rows: DataFrame, queries: dict[int, Block], search: Callable, names: list[str]) -> DataFrame:
    """What ``search(queries, block)`` yields, for all ``rows`` and the queries of the same length: tuples of ``names``, as longs."""
    shared = share_value(rows.sparkSession, (queries, search))

    def compare(batches):
        queries, search = shared()
        for block in blocks(batches):
            for length in block.keys() & queries.keys():
                columns = list(zip(*search(queries[length], block[length]))) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(np.array(c, np.int64)) for c in columns], names)

    return rows.mapInArrow(compare, ", ".join(f"{name} long" for name in names))
