"""Document quality by Bradley-Terry ranking.

A document's strength is a weighted sum of its features. Weights are learned from pairs in
which one document is preferred to the other: the chance of that is the logistic function of
the difference of their strengths. The quantile of the strengths that matches the share of
poor documents becomes the threshold between poor and good ones.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.common import id_bucket, read_corpus
from cardledger.operators.prefix import kept

#: Labelled documents that a task learns from at a time, and pairs made of them.
TRAINING_DOCUMENTS, PAIRS = 12_000, 60_000
#: Strengths are counted in steps of this size to find the threshold.
FINENESS = 1e-4
#: Score at the threshold: documents with this score or more are good.
GOOD = 0.3
#: Steps into which a feature's range is cut, rounds of training and the weight of the penalty.
STEPS, ROUNDS, PENALTY = 8, 300, 1e-3

LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Bytes that get a feature of their own: marks that tables, code and noise are full of.
MARKS = np.frombuffer(b"!#$%&*|<>{}=_@/\\", np.uint8)


def features(text: str | None) -> np.ndarray:
    """Shares of kinds of characters and words in a text; all 0 for an empty one."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return np.zeros(11 + len(MARKS))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = raw.split(b"\n")
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    shares = [
        counts[LETTERS].sum() / len(raw),
        counts[65:91].sum() / len(raw),
        counts[48:58].sum() / len(raw),
        counts[[44, 46]].sum() / len(words),
        repeats / len(words),
        len(set(words)) / len(words) ** 0.8,
        len(set(lines)) / len(lines),
        len(lines) / len(words),
        len(raw) / len(words) / 20,
        np.log1p(len(words)) / 12,
        max(map(len, words)) / len(raw),
    ]
    return np.concatenate([shares, counts[MARKS] / len(words)])


class Ranking:
    """Strengths of documents: a weight for each step of each feature."""

    def __init__(self, cuts: np.ndarray, weights: np.ndarray, threshold: float, spread: float):
        self.cuts, self.weights, self.threshold, self.spread = cuts, weights, threshold, spread

    def strengths(self, rows: np.ndarray) -> np.ndarray:
        return steps(rows, self.cuts) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Strengths as numbers from 0 to 1, with GOOD at the threshold."""
        level = (self.strengths(rows) - self.threshold) / self.spread + np.log(GOOD / (1 - GOOD))
        return 1 / (1 + np.exp(-np.clip(level, -30, 30)))


def steps(rows: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """1 for each cut that a feature lies above, so that any monotone or bent curve can be learned."""
    return (rows[:, :, None] > cuts[None]).reshape(len(rows), -1).astype(np.float32)


def feature_rows(texts: list[str | None]) -> np.ndarray:
    return np.stack([features(text) for text in texts]) if texts else np.zeros((0, len(features(""))))


def labelled_features(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features of the texts of ``rows (text, label)``, computed where the texts are, and whether each is labelled 1."""

    def measure(batches):
        for batch in batches:
            values = feature_rows(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(list(values), pa.list_(pa.float64())), batch.column(1)], ["features", "label"])

    # Sorted, so that equal rows give equal rankings.
    found = rows.mapInArrow(measure, "features array<double>, label int").orderBy("label", "features").toArrow()
    values = np.array(found["features"].to_pylist(), float).reshape(found.num_rows, len(features("")))
    return values, found["label"].to_numpy() == 1


def cuts_of(values: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Cuts of each feature. They follow the quantiles of both kinds, so that a rare kind has its own."""
    share = np.linspace(0.02, 0.98, STEPS // 2)
    return np.concatenate([np.quantile(values[good], share, axis=0), np.quantile(values[~good], share, axis=0)]).T


def learn(values: np.ndarray, good: np.ndarray, cuts: np.ndarray | None = None) -> Ranking:
    """A ranking in which documents with ``good`` features are preferred to the others.

    Without documents of both kinds every text gets the same score.
    """
    if not good.any() or good.all():
        return Ranking(np.zeros((values.shape[1], STEPS)), np.zeros(values.shape[1] * STEPS), 0.0, 1.0)
    cuts = cuts_of(values, good) if cuts is None else cuts
    rises = steps(values, cuts)
    draw = np.random.default_rng(0)
    better, worse = (draw.choice(np.flatnonzero(kind), PAIRS) for kind in (good, ~good))
    weights, past = np.zeros(rises.shape[1]), np.full(rises.shape[1], 1e-9)
    for _ in range(ROUNDS):
        strength = rises @ weights
        missed = 1 / (1 + np.exp(np.clip(strength[better] - strength[worse], -30, 30)))
        pull = np.bincount(better, missed, len(rises)) - np.bincount(worse, missed, len(rises))
        slope = pull @ rises / PAIRS - PENALTY * weights
        past += slope**2
        weights += 0.2 * slope / np.sqrt(past)
    strength = rises @ weights
    threshold = threshold_of(strength, good)
    return Ranking(cuts, weights, threshold, max(float(strength.std()) / 2, 1e-6))


def threshold_of(strength: np.ndarray, good: np.ndarray) -> float:
    """Quantile of the strengths below which as many documents lie as are labelled poor."""
    order = np.sort(strength)
    at = int((~good).sum())
    return float((order[at - 1] + order[at]) / 2)


def fit(documents: DataFrame, known: DataFrame) -> Ranking:
    """A ranking learned from every document of ``known (doc_id, label)``, without moving texts.

    The documents are dealt into parts by a hash. Each part's cuts, and then its weights for the cuts of all,
    are learned in a task and averaged; a part without documents of both kinds has no pairs to learn from. The threshold
    comes from counts of all strengths.
    """
    width = len(features(""))

    def measure(batches):
        for batch in batches:
            values = pa.array(list(feature_rows(batch.column(1).to_pylist())), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["doc_id", "features"])

    measured = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, features array<double>")
    rows = kept(measured.join(known, "doc_id").select("features", "label"), "features")
    parts = -(-rows.count() // TRAINING_DOCUMENTS) or 1
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("features"), F.lit(parts))).groupBy("part")

    def average(learned) -> np.ndarray | None:
        """Mean over all parts of what ``learned`` makes of their features and kinds."""

        def run(table: pa.Table) -> pa.Table:
            # Sorted, so that equal rows give equal rankings.
            found = sorted(zip(table["features"].to_pylist(), table["label"].to_pylist()), key=lambda row: row[::-1])
            values, good = np.array([row[0] for row in found]), np.array([row[1] == 1 for row in found])
            result = [learned(values, good).ravel()] if good.any() and not good.all() else []
            return pa.table({"rows": pa.array([len(found)] * len(result), pa.int64()), "found": pa.array(result, pa.list_(pa.float64()))})

        means = dealt.applyInArrow(run, "rows long, found array<double>").orderBy("rows", "found").collect()
        return np.average([row.found for row in means], axis=0, weights=[row.rows for row in means]) if means else None

    cuts = average(cuts_of)
    if cuts is None:
        return learn(np.zeros((0, width)), np.zeros(0, bool))
    cuts = cuts.reshape(width, STEPS)
    ranking = Ranking(cuts, average(lambda values, good: learn(values, good, cuts).weights), 0.0, 1.0)

    def strengths(batches):
        for batch in batches:
            values = np.array(batch.column(0).to_pylist(), float).reshape(batch.num_rows, width)
            yield pa.RecordBatch.from_arrays([pa.array(ranking.strengths(values)), batch.column(1)], ["strength", "label"])

    found = rows.mapInArrow(strengths, "strength double, label int")
    totals = found.agg(F.stddev_pop("strength").alias("spread"), F.count_if(F.col("label") == 0).alias("poor")).first()
    counts = found.groupBy(F.round(F.col("strength") / FINENESS).alias("step")).agg(F.count("*").alias("n")).orderBy("step").collect()
    ends, levels = np.cumsum([row.n for row in counts]), [row.step * FINENESS for row in counts]
    below, above = np.searchsorted(ends, [totals.poor, totals.poor + 1])
    return Ranking(cuts, ranking.weights, (levels[below] + levels[above]) / 2, max(totals.spread / 2, 1e-6))


def score_texts(documents: DataFrame, ranking: Ranking) -> DataFrame:
    """``doc_id, score`` of every row. Null counts as empty, which is scored like any text.

    Rows that repeat are scored each; other columns are ignored.
    """

    def score(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            rows = feature_rows(texts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ranking.scores(rows))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents, by id, from which no labels are learned."""
    return F.coalesce(id_bucket(doc_id, 5) == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    documents = read_corpus(spark, folder, "documents")
    labels = read_corpus(spark, folder, "labels")
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    known = known.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label")).distinct()
    return score_texts(documents, fit(documents, known)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
