"""Toxic spans by a linear-chain conditional random field.

The field reads a text as words and gives each the probability of being toxic, from features
of the word (the word itself and how it begins) and from its neighbours' labels. It is trained
on labelled tokens. Where only whole documents are labelled, tokens take their labels from
features that stand in many different places of toxic documents and hardly in others.
Forward-backward marginals give the offending spans and the score of a document.
"""

import math
import pickle
import re
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.common import Memory, bound_batches, id_bucket, portions, read_corpus, share_value

#: Labelled documents that a field is trained on at most, toxic and clean ones each.
TRAINING_DOCUMENTS = 1000
#: Characters of a text that it is trained on at most; longer labelled texts are scored, but not learned from.
TRAINING_CHARACTERS = 100_000
#: Windows without toxic words that it is trained on at most, beside all those with some.
CLEAN_WINDOWS = 10_000
#: Score from which a document counts as toxic, and marginal from which a word does.
TOXIC, TOXIC_WORD = 0.7, 0.5
#: Share of a marking feature's places that lie in toxic documents, at least.
MARKING = 0.7
#: Words in a training window, features of a word, rounds of training and the weight of the penalty.
WINDOW, FEATURES, ROUNDS, PENALTY = 24, 6, 80, 0.02

EDGES = re.compile(r"^\W+|\W+$")
SPACES = re.compile(r"\S+")


def features(word: str) -> list[str]:
    """The word in lower case without marks around it, and its beginnings of 3 to 6 letters."""
    core = EDGES.sub("", word.lower())
    return [f"={core}"] + [core[:n] for n in range(3, 7) if len(core) >= n] if core else []


def label_tokens(documents: list[tuple[list[str], int]]) -> set[str]:
    """Features that mark toxic words, learned from documents with labels.

    A feature counts once for each word that it follows, so that copies of a document add
    nothing. It marks toxic words if it is found with toxic documents far more often than
    chance allows, given how many features are tried.
    """
    counts = Counter(feature for words, toxic in documents if toxic for word in words for feature in features(word))
    # A feature that is rarer than this in toxic documents can't mark anything.
    places = tuple({feature: set() for feature, n in counts.items() if n > 3} for _ in range(2))
    tried, total = len(counts), [0, 0]
    del counts
    for words, toxic in documents:
        total[toxic] += len(words)
        for before, word in zip(["", *words], words):
            for feature in features(word):
                if feature in places[toxic]:
                    places[toxic][feature].add(before)
    base = total[1] / max(sum(total), 1)
    least = math.log(tried + 1) + 3
    marks = set()
    for feature, seen in places[1].items():
        yes, no = len(seen), len(places[0][feature])
        share = yes / (yes + no)
        if share > MARKING and yes * math.log(share / base) + no * math.log(max(1 - share, 1e-9) / (1 - base)) > least:
            marks.add(feature)
    return marks


def onward(x: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log-odds that reach the next word when the odds of this one are ``x`` and ``moves[i, j]`` scores i to j."""
    return np.logaddexp(moves[0, 1], moves[1, 1] + x) - np.logaddexp(moves[0, 0], moves[1, 0] + x)


class Field:
    """A field with labels 0 and 1: weights of features, a bias and the scores of label changes."""

    def __init__(self, weights: dict[str, float], bias: float, moves: np.ndarray, scale: tuple[float, float] = (1.0, 0.0)):
        self.weights, self.bias, self.moves, self.scale = weights, bias, moves, scale

    def emission(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features(word))

    def marginals(self, emissions: list[np.ndarray]) -> list[np.ndarray]:
        """Log-odds of label 1 for each word of each text, by forward and backward passes.

        The texts are read side by side, longest first, so that each step is one operation
        on all texts that still have a word there.
        """
        order = sorted(range(len(emissions)), key=lambda i: -len(emissions[i]))
        sizes = np.array([len(emissions[i]) for i in order])
        if not sizes.sum():
            return [np.zeros(0) for _ in emissions]
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        starts = np.concatenate([[0], np.cumsum(active)])
        steps = np.empty(starts[-1])
        for k, i in enumerate(order):
            steps[starts[: len(emissions[i])] + k] = emissions[i]
        forward, backward = steps.copy(), np.zeros(len(steps))
        for t in range(1, len(active)):
            here = slice(starts[t], starts[t + 1])
            forward[here] += onward(forward[starts[t - 1] : starts[t - 1] + active[t]], self.moves)
        for t in range(len(active) - 1, 0, -1):
            here = slice(starts[t], starts[t + 1])
            backward[starts[t - 1] : starts[t - 1] + active[t]] = onward(steps[here] + backward[here], self.moves.T)
        odds, found = forward + backward, [np.zeros(0)] * len(emissions)
        for k, i in enumerate(order):
            found[i] = odds[starts[: len(emissions[i])] + k]
        return found

    def word_odds(self, texts: list[str | None], emission: Memory) -> list[np.ndarray]:
        """``marginals`` of whole texts, with ``emission`` remembering those of words."""
        return self.marginals([np.fromiter(map(emission.__getitem__, (text or "").split()), float) for text in texts])

    def score(self, odds: np.ndarray) -> float:
        """Probability that a text with these marginals is toxic; 0 for a text without words."""
        if not len(odds):
            return 0.0
        clean = -np.logaddexp(0, odds).sum()
        a, b = self.scale
        level = np.log(max(-np.expm1(clean), 1e-12)) - clean
        return float(1 / (1 + np.exp(-np.clip(a * level + b, -30, 30))))


def train_field(documents: list[tuple[list[str], list[int]]]) -> Field:
    """Fit a field to texts with a label for every word, by maximum likelihood with a penalty."""
    numbers: dict[str, int] = {}
    kinds: dict[str, int] = {"": 0}
    table = [[0] * FEATURES]
    windows, labels = [], []
    parts = [(words[i : i + WINDOW], marks[i : i + WINDOW]) for words, marks in documents for i in range(0, len(words), WINDOW)]
    clean = [part for part in parts if not any(part[1])]
    for words, marks in [part for part in parts if any(part[1])] + clean[:: len(clean) // CLEAN_WINDOWS + 1]:
        for word in words:
            if word not in kinds:
                kinds[word] = len(table)
                found = [numbers.setdefault(f, len(numbers) + 1) for f in features(word)]
                table.append(found + [0] * (FEATURES - len(found)))
        windows.append([kinds[w] for w in words] + [0] * (WINDOW - len(words)))
        labels.append(marks + [0] * (WINDOW - len(words)))
    table, words = np.array(table), np.array(windows).reshape(-1, WINDOW)
    truth = np.array(labels, float).reshape(-1, WINDOW)
    weights, bias, moves = np.zeros(len(numbers) + 1), np.zeros(1), np.zeros((2, 2))
    history = [np.full_like(x, 1e-6) for x in (weights, bias, moves)]
    seen = np.array([[((truth[:, :-1] == i) & (truth[:, 1:] == j)).sum() for j in (0, 1)] for i in (0, 1)], float)

    for _ in range(ROUNDS):
        emissions = (weights[table].sum(axis=1) + bias)[words]
        forward, backward = emissions.copy(), np.zeros_like(emissions)
        for t in range(1, WINDOW):
            forward[:, t] += onward(forward[:, t - 1], moves)
            backward[:, -t - 1] = onward(emissions[:, -t] + backward[:, -t], moves.T)
        missed = truth - 1 / (1 + np.exp(-(forward + backward)))
        by_word = np.bincount(words.ravel(), missed.ravel(), len(table))
        left, right = forward[:, :-1], emissions[:, 1:] + backward[:, 1:]
        joint = np.stack([moves[i, j] + i * left + j * right for i in (0, 1) for j in (0, 1)])
        joint = np.exp(joint - np.logaddexp.reduce(joint, axis=0))
        by_feature = np.bincount(table.ravel(), np.repeat(by_word, FEATURES), len(weights))
        by_feature[0] = 0
        slopes = (by_feature - PENALTY * weights, missed.sum()[None], seen - joint.sum(axis=(1, 2)).reshape(2, 2) - PENALTY * moves)
        for value, slope, past in zip((weights, bias, moves), slopes, history):
            past += slope**2
            value += 0.5 * slope / np.sqrt(past)
    known = {feature: float(weights[n]) for feature, n in numbers.items() if abs(weights[n]) > 1e-3}
    return Field(known, float(bias[0]), moves)


def learn(rows: list[tuple[str, int]], toxic_share: float | None = None) -> Field:
    """A field from texts with document labels, with its scores scaled to these labels.

    ``toxic_share`` is the share of toxic documents where it counts, if the sample's differs.
    Without toxic or without clean texts it finds nothing toxic.
    """
    documents = [(list(map(sys.intern, (text or "").split())), int(toxic)) for text, toxic in rows]
    marks = label_tokens(documents)
    if not marks or len({toxic for _, toxic in documents}) < 2:
        return Field({}, -30.0, np.zeros((2, 2)))
    marked = Memory(lambda word: int(not marks.isdisjoint(features(word))))
    field = train_field([(words, [marked[w] if toxic else 0 for w in words]) for words, toxic in documents])
    emission = Memory(field.emission)
    odds = field.marginals([np.array([emission[w] for w in words]) for words, _ in documents])
    scores = np.array([field.score(o) for o in odds])
    level, truth = np.clip(np.log(scores + 1e-12) - np.log(1 - scores + 1e-12), -20, 20), np.array([t for _, t in documents])
    share = toxic_share or truth.mean()
    weight = np.where(truth == 1, share / truth.mean(), (1 - share) / (1 - truth.mean()))
    a, b = 0.5, 0.0
    for _ in range(1000):
        missed = weight * (truth - 1 / (1 + np.exp(-(a * level + b))))
        a, b = max(a + 0.02 * (missed * level).mean(), 0.05), b + 0.5 * missed.mean()
    field.scale = (float(a), float(b))
    return field


def training_rows(documents: DataFrame, labels: DataFrame, label: str, held_out: Column, most: int) -> DataFrame:
    """``text, label`` of up to ``most`` documents of each label, chosen by a hash of their id, without held-out rows.

    They are chosen among the labels alone, so texts are read where they lie and only the chosen ones move.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for value in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1]).distinct()
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text", "label").select("text", "label")


def score_texts(documents: DataFrame, field: Field) -> DataFrame:
    """``doc_id, score, spans`` of every row; ``spans`` are the offending ``(start, end)`` in code points.

    Null and empty texts score 0 and have no spans. Rows that repeat are scored each; other
    columns are ignored.
    """
    bound_batches(documents.sparkSession)
    shared = share_value(documents.sparkSession, field)

    def score(batches):
        field = shared()
        emission = Memory(field.emission)
        for batch in portions(batches, 1):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            odds = field.word_odds(texts, emission)
            spans = []
            for text, found in zip(texts, odds):
                toxic = set(np.flatnonzero(found >= math.log(TOXIC_WORD / (1 - TOXIC_WORD))).tolist())
                words = enumerate(split_spans(text)) if toxic else ()
                spans.append([{"start": a, "end": b} for i, (a, b) in words if i in toxic])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([field.score(o) for o in odds], pa.float64()), pa.array(spans, kind)],
                ["doc_id", "score", "spans"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, score double, spans array<struct<start: long, end: long>>")


def split_spans(text: str) -> list[tuple[int, int]]:
    """Where the words of ``text.split()`` lie."""
    return [m.span() for m in SPACES.finditer(text)]


def fit(documents: DataFrame, labels: DataFrame) -> Field:
    """A field for ``documents`` from those ``labels.toxic`` that are not held out.

    One task learns it from the bounded sample of texts; only the field comes to the driver.
    """
    rows = training_rows(documents, labels, "toxic", held_out(F.col("doc_id")), TRAINING_DOCUMENTS)
    rows = rows.where(F.coalesce(F.length("text"), F.lit(0)) <= TRAINING_CHARACTERS)
    share = labels.where(~held_out(F.col("doc_id"))).agg(F.avg("toxic")).first()[0]

    def train(batches):
        texts = [row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        field = learn(sorted(texts, key=lambda row: (row[0] or "", row[1])), share)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(vars(field))], pa.binary())], ["field"])

    found = rows.repartition(1).mapInArrow(train, "field binary").first()
    return Field(**pickle.loads(found.field)) if found else learn([])


def held_out(doc_id: Column) -> Column:
    """The third of the documents, by id, from which no labels are learned."""
    return F.coalesce(id_bucket(doc_id, 3) == 1, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, verdict and offending spans of every document."""
    documents = read_corpus(spark, folder, "documents")
    return score_texts(documents, fit(documents, read_corpus(spark, folder, "labels"))).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
        "spans",
    )


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that count as toxic.

    Each row is judged by its own text, so rows that share an id or have none may differ.
    """
    bound_batches(documents.sparkSession)
    shared = share_value(documents.sparkSession, fit(documents, labels))
    at = documents.columns.index("text")

    def keep(batches):
        field = shared()
        emission = Memory(field.emission)
        for batch in portions(batches, at):
            odds = field.word_odds(batch.column(at).to_pylist(), emission)
            yield batch.filter(pa.array([field.score(o) < TOXIC for o in odds], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
