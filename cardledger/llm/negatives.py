"""Hard negatives for contrastive training, by vertical scans (BOND).

A block of vectors is read column by column, for each anchor in descending order of the anchor's
own components. What the columns that are still unread can add lies between bounds, from the
least and the greatest value of each column, so more and more candidates drop out of the bitmap
while their products are still partial. The first scan finds an anchor's positives: its best
matches with the same label. The second finds the best matches with other labels whose scores lie
in a window below each positive's.
"""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.vectors import Block, by_length, query_parts, scan, whole_vectors
from cardledger.session import new_work_dir

#: Columns that are read before candidates are dropped again.
STEP = 8


class Columns:
    """Some vectors of a block, column by column, with the range of each column."""

    def __init__(self, vectors: np.ndarray):
        self.values = np.ascontiguousarray(vectors.T)
        self.least = vectors.min(axis=0, initial=np.inf)
        self.greatest = vectors.max(axis=0, initial=-np.inf)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, keep: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Places of the vectors that stay in the bitmap ``alive`` to the end, and their products with ``anchor``.

        ``keep(partial, low, high)`` says who stays, from the partial products and the least and most that
        the unread columns add to any of them.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        adds = np.sort([anchor * self.least, anchor * self.greatest], axis=0)[:, order]
        unread = np.append(adds[:, ::-1].cumsum(axis=1)[:, ::-1], [[0.0], [0.0]], axis=1)
        places = np.flatnonzero(alive)
        partial = np.zeros(len(places))
        for start in range(0, len(order), STEP):
            if not len(places):
                break
            columns = order[start : start + STEP]
            read = self.values[columns] if len(places) == len(alive) else self.values[np.ix_(columns, places)]
            partial = partial + anchor[columns] @ read
            stays = keep(partial, *unread[:, min(start + STEP, len(order))])
            places, partial = places[stays], partial[stays]
        return places, partial


def nth_greatest(values: np.ndarray, n: int) -> float:
    return -np.partition(-values, n - 1)[n - 1]


def among_best(k: int) -> Callable:
    """Keeps candidates that may be among the ``k`` best."""

    def keep(partial: np.ndarray, low: float, high: float) -> np.ndarray:
        return partial + high >= (nth_greatest(partial, k) + low if len(partial) > k else -np.inf)

    return keep


def among_best_within(windows: np.ndarray, k: int) -> Callable:
    """Keeps candidates that may be among the ``k`` best of those within any of the ``windows (least, most)``."""

    def keep(partial: np.ndarray, low: float, high: float) -> np.ndarray:
        stays = np.zeros(len(partial), bool)
        for least, most in windows:
            inside = (partial + high >= least) & (partial + low <= most)
            sure = partial[(partial + low >= least) & (partial + high <= most)]
            if len(sure) > k:
                inside &= partial + high >= nth_greatest(sure, k) + low
            stays |= inside
        return stays

    return keep


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def positives_in(k: int) -> Callable:
    """Search for the ``k`` best matches with an anchor's label."""

    def search(anchors: Block, block: Block) -> Iterator[tuple]:
        (queries, asked), (vectors, own) = anchors, block
        labels = {label: np.flatnonzero(own["label"] == label) for label in np.unique(asked["label"])}
        columns = {label: Columns(vectors[members]) for label, members in labels.items()}
        for i, anchor in enumerate(queries):
            members = labels[asked["label"][i]]
            others = own["row"][members] != asked["row"][i]
            places, scores = columns[asked["label"][i]].scan(anchor, others, among_best(k))
            for j in best(own["vec_id"][members[places]], scores, k):
                at = members[places[j]]
                yield asked["row"][i], asked["vec_id"][i], own["row"][at], own["vec_id"][at], int(scores[j])

    return search


def negatives_in(windows: dict[int, np.ndarray], k: int) -> Callable:
    """Search for the ``k`` best matches with other labels in each of an anchor's ``windows``."""

    def search(anchors: Block, block: Block) -> Iterator[tuple]:
        (queries, asked), (vectors, own) = anchors, block
        columns = Columns(vectors)
        for i, anchor in enumerate(queries):
            mine = windows.get(int(asked["row"][i]))
            if mine is None:
                continue
            places, scores = columns.scan(anchor, own["label"] != asked["label"][i], among_best_within(mine, k))
            found = set()
            for least, most in mine:
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                found.update(inside[best(own["vec_id"][places[inside]], scores[inside], k)].tolist())
            for j in sorted(found):
                yield asked["row"][i], own["vec_id"][places[j]], int(scores[j])

    return search


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    label: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``label`` is a whole number. Components become ``floor(256 * x)``
    and a score is the integer inner product with the anchor. An anchor's positives are its best
    other rows of the same label; for each of them the best rows of other labels follow whose score is
    between ``window`` percent of the positive's. Ties go to smaller ids.

    Rows without an id, a label or a vector take no part, nor those with a component that is null or
    not finite; vectors meet others of the same length only. A row that repeats an id is a row of
    its own. Positives with no row in their window are left out, an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, label=label.cast("long"), is_anchor=F.coalesce(is_anchor, F.lit(False)))
    rows = rows.where("label is not null")
    candidates = rows.select("row", "vec_id", "label", "vector", "length")
    path = new_work_dir(spark, "negatives")
    low, high = window
    for part in query_parts(rows.where("is_anchor").drop("is_anchor")):
        anchors = by_length(part.toArrow())
        near = scan(candidates, anchors, positives_in(positives), ["anchor", "anchor_id", "positive", "positive_id", "positive_score"])
        order = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id", "positive")
        near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).checkpoint()
        # Scores are whole numbers, so the ends of a window are rounded inwards.
        windows: dict[int, list] = {}
        for anchor, score in near.select("anchor", "positive_score").distinct().toArrow().to_pandas().itertuples(index=False):
            windows.setdefault(anchor, []).append((-(-low * score // 100), high * score // 100))
        windows = {anchor: np.array(ends, float) for anchor, ends in windows.items()}
        far = scan(candidates, anchors, negatives_in(windows, negatives), ["anchor", "negative_id", "negative_score"])
        inside = (F.col("negative_score") * 100).between(F.col("positive_score") * low, F.col("positive_score") * high)
        order = Window.partitionBy("anchor", "positive").orderBy(F.desc("negative_score"), "negative_id")
        hard = near.join(far, "anchor").where(inside).withColumn("rank", F.row_number().over(order))
        hard = hard.where(F.col("rank") <= negatives)
        hard = hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        hard.write.mode("append").parquet(path)
    return spark.read.parquet(path)
