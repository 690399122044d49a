"""Negatives equal those of scoring every pair."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cardledger.llm import vectors
from cardledger.llm.negatives import hard_negatives


def by_hand(rows, positives, negatives, low, high):
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    expected = []
    for at, (i, v, label) in enumerate(usable):
        if i % 10:
            continue
        others = [(-sum(a * b for a, b in zip(v, w)), j, other) for n, (j, w, other) in enumerate(usable) if n != at and len(w) == len(v)]
        for score, positive, _ in sorted(o for o in others if o[2] == label)[:positives]:
            hard = sorted(o for o in others if o[2] != label and low * -score <= 100 * -o[0] <= high * -score)
            expected += [(i, positive, rank, j, -score, -s) for rank, (s, j, _) in enumerate(hard[:negatives], 1)]
    return sorted(expected)


@pytest.mark.parametrize("block", [vectors.BLOCK_VALUES, 500])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_VALUES", block)
    monkeypatch.setattr(vectors, "QUERY_VALUES", block)
    draw = random.Random(6)
    centers = [[draw.gauss(0, 0.3) for _ in range(20)] for _ in range(4)]
    rows = [(i, [x + draw.choice([0, 0.1, draw.gauss(0, 0.2)]) for x in draw.choice(centers)], draw.randrange(3)) for i in range(400)]
    rows += [(50, rows[50][1], rows[50][2]), (900, None, 1), (950, [0.1, None] * 10, 1), (1000, [float("inf")] * 20, 1)]
    rows += [(None, rows[3][1], 1), (1010, rows[3][1], None), (1020, [0.5, 0.5], 1), (1021, [1.0, 0.5], 1), (1022, [0.5, 0.6], 2), (1030, [], 1)]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, label int, score int")
    found = hard_negatives(frame.repartition(4), F.col("vec_id") % 10 == 0, F.col("label"), 5, 10, (30, 90))
    expected = by_hand(rows, 5, 10, 30, 90)
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert hard_negatives(frame, F.lit(True), F.col("label")).count() == 0
