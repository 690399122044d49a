"""Matches equal those of scoring every pair."""

import math
import random

from pyspark.sql import functions as F

from cardledger.llm.search import top_matches


def test_equals_all_pairs(spark):
    draw = random.Random(4)
    rows = [(i, [draw.choice([-0.5, 0.1, 0.25, draw.random()]) for _ in range(20)]) for i in range(300)]
    rows += [(50, rows[50][1]), (900, None), (950, [0.1, None] * 10), (1000, [float("nan")] * 20), (None, rows[3][1])]
    rows += [(2000, [0.5, 0.5]), (2001, [1.0, -0.3]), (2050, [])]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, score int")
    found = top_matches(frame.repartition(4), F.col("vec_id") % 50 == 0).collect()
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and not any(x is None or x != x for x in v)]
    expected = []
    for at, (i, v) in enumerate(usable):
        if i % 50 == 0:
            others = [(-sum(a * b for a, b in zip(v, w)), j) for n, (j, w) in enumerate(usable) if n != at and len(w) == len(v)]
            expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(sorted(others)[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert top_matches(frame.limit(0), F.lit(True)).count() == 0
