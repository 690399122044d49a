"""Exact top-k search by inner product with multi-resolution segment statistics.

Each vector is cut into segments, and for each segment its mean and deviation are kept. They
bound the distance of two vectors from below, and so their inner product from above: coarse
segments first, finer ones for those that may still be among the best, and exact products for
the survivors.

Queries go to all tasks, a bounded number at a time, and each task passes on only the best of
the vectors that it reads.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.common import read_corpus
from cardledger.llm.vectors import Block, by_length, query_parts, scan, whole_vectors
from cardledger.session import new_work_dir

#: Segments per vector, coarse to fine.
LEVELS = (1, 4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per vector and segment: sum and deviation, scaled so that their products bound the inner product.

    For segments x and y of length n, ``x.y <= n * mean(x) * mean(y) + n * std(x) * std(y)``.
    """
    parts = np.array_split(vectors, min(segments, max(vectors.shape[1], 1)), axis=1)
    columns = []
    for part in parts:
        root = np.sqrt(part.shape[1]) or 1.0
        columns += [part.sum(axis=1) / root, part.std(axis=1) * root]
    return np.stack(columns, axis=1)


def best_of_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """For each query the positions and scores of its ``k`` best ``vectors``; ties go to smaller ids.

    ``own`` and ``rows`` number the rows of both sides: a row is no candidate for itself.
    """
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in LEVELS if vectors.shape[1]]
    for i, query in enumerate(queries):
        left = np.flatnonzero(rows != own[i])
        for of_queries, of_vectors in levels:
            if len(left) <= k:
                break
            bound = of_vectors[left] @ of_queries[i]
            first = left[np.argpartition(-bound, k - 1)[:k]]
            least = (vectors[first] @ query).min()
            left = left[bound >= least - 1e-9 * (abs(least) + np.abs(bound).max() + 1)]
        scores = vectors[left].astype(np.int64) @ query.astype(np.int64)
        order = np.lexsort((ids[left], -scores))[:k]
        yield left[order], scores[order]


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows for each row that ``is_query``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Components become
    ``floor(256 * x)`` and the score is their integer inner product. Rows with a null id, a null vector
    or a component that is null or not finite take no part, and vectors meet others of the
    same length only. A row that repeats an id is a row of its own, as query and as
    candidate. Fewer than ``k`` candidates give fewer rows, an empty table gives none.
    """
    rows = whole_vectors(vectors, is_query=F.coalesce(is_query, F.lit(False)))

    def search(queries: Block, block: Block) -> Iterator[tuple]:
        (asked, of_queries), (offered, own) = queries, block
        matches = best_of_block(asked, of_queries["row"], offered, own["row"], own["vec_id"], k)
        for row, query_id, (places, scores) in zip(of_queries["row"], of_queries["vec_id"], matches):
            yield from ((row, query_id, own["vec_id"][at], score) for at, score in zip(places, scores))

    path = new_work_dir(vectors.sparkSession, "matches")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    for part in query_parts(rows.where("is_query").drop("is_query")):
        near = scan(rows.drop("is_query"), by_length(part.toArrow()), search, ["query", "query_id", "vec_id", "score"])
        ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
    return vectors.sparkSession.read.parquet(path)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every 50th one (by id)."""
    return top_matches(read_corpus(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
