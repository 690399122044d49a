"""Groups equal those of comparing every pair of documents."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from cardledger.llm.common import BATCH_BYTES, PORTION
from cardledger.llm.components import components
from cardledger.llm.ngram_join import (
    Threshold,
    differing_cells,
    drop_near_copies,
    light_boundary,
    near_duplicates,
    sized_sets,
    sketch,
)


def shingles(text, length=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}
    return runs or ({tuple(words)} if words else set())


def brute_force(rows, length=3, percent=90):
    sets = [shingles(text, length) for _, text in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                label[root(i)] = root(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(doc_id)
    smallest = {r: min((d for d in ids if d is not None), default=None) for r, ids in groups.items()}
    return sorted(((d, len(s), smallest[root(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def texts(seed, sizes, copies):
    """Made-up texts of the given sizes with copies that differ in a few words."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    for size in sizes:
        base = draw.choices(words, k=size)
        yield " ".join(base)
        for _ in range(copies):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, size // 50))):
                at = draw.randrange(len(copy))
                copy[at : at + 1] = draw.choice(([], [draw.choice(words)], [copy[at], draw.choice(words)]))
            yield " ".join(copy)


@pytest.mark.parametrize("length,percent", [(3, 90), (5, 80)])
def test_equals_all_pairs(spark, length, percent):
    found = list(texts(1, [*range(1, 45), 60, 90, 150, 300, 700], 6))
    rows = list(enumerate(found + ["The  SAME words\there", "the same words here", None, "", " \n", "two words", "Two words"]))
    rows += [(3, found[3]), (None, found[40]), (None, "no partner at all here"), (9999, "É é " * 50), (9998, "é é " * 50)]
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, n_shingles int, set_id string")
    got = near_duplicates(documents.repartition(5), length, percent).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, length, percent)


def test_partners_on_both_sides_of_the_boundary(spark):
    """Sets of 8 and 10 shingles share 8 of 10, and only those of up to 9 are light."""
    text = " ".join(f"w{i}" for i in range(12))
    documents = spark.createDataFrame([(1, text), (2, f"{text} and more")], "doc_id long, text string")
    assert light_boundary(sized_sets(documents, F.lit(None), 5), Threshold(80)) == 9
    assert sorted(map(tuple, near_duplicates(documents, 5, 80).collect())) == [(1, 8, 1), (2, 10, 1)]


def test_crowded_group(spark):
    """Many different copies of one text, of which only some are linked directly."""
    rows = list(enumerate(texts(5, [140], 250)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(documents).collect()), key=str) == brute_force(rows)


def test_corpus(spark, sf01):
    documents = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    expected = brute_force(rows)
    assert sorted(map(tuple, near_duplicates(documents).collect()), key=str) == expected
    kept = drop_near_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _, c in expected if d == c)


def test_rows_that_share_an_id_are_judged_by_their_texts(spark, tmp_path):
    long, other = " ".join(f"w{i}" for i in range(80)), " ".join(f"v{i}" for i in range(80))
    rows = [(1, long), (2, f"{long} x"), (2, other), (1, f"{long} y"), (None, f"{other} z"), (None, "on its own here"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "rows"))
    kept = [tuple(row) for row in drop_near_copies(spark.read.parquet(str(tmp_path / "rows"))).collect()]
    assert len(kept) == 4
    assert {(2, other), (None, "on its own here"), (3, None)} < set(kept)
    assert len({(1, long), (1, f"{long} y")} & set(kept)) == 1


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    empty.write.parquet(str(tmp_path / "rows"))
    assert drop_near_copies(spark.read.parquet(str(tmp_path / "rows"))).count() == 0


def test_other_columns_stay_as_they_are(spark, tmp_path):
    """Columns named like those of the operator, and a text much longer than others."""
    long = " ".join(f"w{i % 9973}" for i in range(60_000))
    rows = [(1, long, "a", 1), (2, f"{long} more", "b", 2), (3, "some other text", None, 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, place string, _at int")
    documents.write.parquet(str(tmp_path / "rows"))
    kept = drop_near_copies(spark.read.parquet(str(tmp_path / "rows")))
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def test_long_texts_reach_python_a_few_at_a_time(spark):
    """Memory of a task depends on bytes of text, not on how many rows a batch may have."""

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    text = F.repeat(F.concat(F.lit("word "), F.col("id").cast("string")), 20_000)
    documents = spark.range(0, 200, numPartitions=1).select(F.col("id").alias("doc_id"), text.alias("text"))
    spark.conf.unset(BATCH_BYTES)
    near_duplicates(documents.limit(2))
    try:
        assert documents.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 1.1 * PORTION
        spark.conf.set(BATCH_BYTES, "1m")
        near_duplicates(documents.limit(2))
        assert spark.conf.get(BATCH_BYTES) == "1m"
    finally:
        spark.conf.unset(BATCH_BYTES)


def test_linked_sizes_share_blocks_and_classes():
    for percent in (80, 90):
        threshold = Threshold(percent)
        for a in range(1, 400):
            for b in range(a, a * 100 // percent + 1):
                classes = threshold.size_class(a), threshold.size_class(b)
                assert classes[1] - classes[0] <= 1
                assert threshold.blocks(classes[0]) > a + b - 2 * threshold.shared(a, b)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (7, 300), (301, 300)]
    found = components(spark.createDataFrame(edges, "node long, other long")).collect()
    expected = {i: 0 for i in [*range(61), 300, 301]} | {i: 100 for i in range(100, 140)}
    assert {row.node: row.component for row in found} == expected and len(found) == len(expected)


def test_sketches_never_overstate_a_difference(spark):
    draw = np.random.default_rng(5)
    rows = []
    for size, other, shared in ((3, 4, 3), (500, 520, 470), (510, 600, 500), (3000, 3000, 2700), (900, 4000, 900), (5000, 5000, 0)):
        both = np.unique(draw.integers(0, 2**63, size + other - shared).astype(np.uint64))
        a, b = both[:size], both[size - shared :]
        rows.append((sketch(a).tolist(), sketch(b).tolist(), len(both) - shared))
    found = spark.createDataFrame(rows, "a array<long>, b array<long>, differ long")
    found = found.select("differ", differing_cells(found["a"], found["b"]).alias("cells")).collect()
    assert all(0 < r.cells <= r.differ for r in found)
    # Unrelated large sets are told apart without their shingles.
    assert found[-1].cells > 0.4 * 5000
