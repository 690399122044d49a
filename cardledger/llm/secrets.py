"""Scans for secrets: known forms, and random strings told apart by character Markov models.

Known forms are found by pattern. Beside them, every long run of key characters is judged by
two models of which character follows which: one of random strings, learned from the values
of the known forms, one of ordinary identifiers, learned from the other runs of the corpus.
A run is a secret if the first explains it much better than the second.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.common import read_corpus

#: Known forms in the order in which kinds are listed, with the characters a finding needs.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGNED = 6

#: Runs that the models judge.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CODES = np.zeros(128, np.int64)
CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
STATES = len(ALPHABET)
#: Counts that every pair of characters starts with, and the log-likelihood ratio per character of a secret.
PRIOR, RATIO = 0.5, 0.75


def in_order(span: tuple[int, int, str]) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the known forms as ``(start, end, kind)``, by start and then by kind."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=in_order)


def pairs(run: str) -> np.ndarray:
    codes = CODES[np.frombuffer(run.encode("ascii"), np.uint8)]
    return codes[:-1] * STATES + codes[1:]


def unknown_runs(text: str, spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Long runs of key characters that touch no known span."""
    runs = [m.span() for m in RUN.finditer(text)]
    return [(a, b) for a, b in runs if not any(a < end and start < b for start, end, _ in spans)] if spans else runs


def transition_counts(texts: DataFrame) -> np.ndarray:
    """Character pairs in random strings (row 0) and in ordinary runs (row 1), over all rows."""

    def count(batches):
        counts = np.zeros((2, STATES * STATES), np.int64)
        for batch in batches:
            for text in filter(None, batch.column(0).to_pylist()):
                spans = known_spans(text)
                for start, end, kind in spans:
                    value = ASSIGN.match(text, start)[2] if kind == "assign" else text[start:end]
                    np.add.at(counts[0], pairs(value.replace(".", "")), 1)
                for start, end in unknown_runs(text, spans):
                    np.add.at(counts[1], pairs(text[start:end]), 1)
        label, pair = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (label, pair, counts[label, pair]))], ["label", "pair", "n"])

    found = texts.mapInArrow(count, "label long, pair long, n long").groupBy("label", "pair").agg(F.sum("n"))
    counts = np.zeros((2, STATES * STATES))
    for label, pair, n in found.collect():
        counts[label, pair] = n
    return counts


def likelihood_ratio(counts: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each pair of characters: random strings against ordinary runs."""
    chance = counts.reshape(2, STATES, STATES) + PRIOR
    logs = np.log(chance / chance.sum(axis=2, keepdims=True))
    return (logs[0] - logs[1]).ravel()


def scan_texts(documents: DataFrame, ratio: np.ndarray) -> DataFrame:
    """Secrets of every row: ``doc_id, found`` with ``found`` an array of ``(start, end, kind)``.

    Positions are code points, the end exclusive. Null and empty texts have none. Rows that
    repeat are scanned each, other columns are ignored.
    """

    def scan(batches):
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                spans = known_spans(text or "")
                runs = unknown_runs(text or "", spans)
                spans += [(a, b, "random") for a, b in runs if ratio[pairs(text[a:b])].mean() > RATIO]
                found.append([dict(zip(("start", "end", "kind"), span)) for span in sorted(spans, key=in_order)])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "found"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(scan, "doc_id long, found array<struct<start: long, end: long, kind: string>>")


def corpus_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of them, and all spans as text."""
    documents = read_corpus(spark, folder, "documents")
    found = scan_texts(documents, likelihood_ratio(transition_counts(documents.select("text"))))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("found", lambda s: s.kind != "random")
    return found.select(
        "doc_id", *map(number, KINDS[:3]), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("found")).alias("spans")
    )
