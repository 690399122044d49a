"""Targets equal repeated resharing; the mix comes near them with whole documents."""

import math
import os
import random

from pyspark.sql import functions as F

from cardledger.llm.mixing import mix_documents, sampling_plan, source_targets, with_copies, with_size


def reshared(sizes, weights, most):
    """Targets by giving away the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[n] for n in full)
        open_ = [n for n in names if n not in full]
        target = {n: left * weight[n] / sum(weight[m] for m in open_) for n in open_}
        above = {n for n in open_ if target[n] > most * sizes[n]}
        if not above:
            return target | {n: most * sizes[n] for n in full}
        full |= above


def test_targets_and_words(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice(["a", "b", "é", "zz", "", None]), "w " * draw.randint(0, 60), 4) for i in range(3000)]
    rows += [(9000 + i, "tiny", "one two", 4) for i in range(3)] + [(5, "a", None, 4), (None, "a", "x", 4), (7, "a", "x y", 4)] * 2
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, size int").drop("size")
    sized = with_size(documents).drop("text").checkpoint()
    sizes = {r.source: r.s for r in sized.groupBy("source").agg({"size": "sum"}).withColumnRenamed("sum(size)", "s").collect()}
    plan = sampling_plan(sized, source_targets(sized))
    found = with_copies(sized, plan).collect()
    assert len(found) == len(rows)
    for name, target in reshared(sizes, (5, 2, 1), 3).items():
        own = [r for r in found if r.source == name]
        assert abs(own[0].target - target) < 1e-6 * (target + 1)
        assert abs(sum(r.copies * r["size"] for r in own) - target) <= 3
        assert all(0 <= r.copies <= 3 for r in own)
    again = with_copies(sized.repartition(7), sampling_plan(sized.repartition(5), source_targets(sized))).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_documents_keep_their_columns(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    mixed = mix_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() > 0
    assert mix_documents(documents.limit(0)).count() == 0


def pareto(rows, needed):
    """Ids of ``rows (id, size, drawn)`` in Pareto order, with the words before each and its inclusion probability."""
    classes = {i: 2 ** (math.floor(math.log2(size) * 4) / 4) for i, size, _ in rows}
    low, high = 0.0, 1.0
    for _ in range(200):
        scale = (low + high) / 2
        expected = sum(min(1, scale * classes[i]) * size for i, size, _ in rows)
        low, high = (scale, high) if expected < needed else (low, scale)
    chance = {i: min(1, low * classes[i]) for i, _, _ in rows}
    return sorted(rows, key=lambda r: r[2] / (1 - r[2]) * (1 - chance[r[0]]) / chance[r[0]]), chance


def test_sample_equals_a_plain_ranking(spark):
    draw = random.Random(8)
    rows = [(i, "ab"[i % 2], int(math.exp(draw.uniform(0, 7)))) for i in range(800)] + [(900, "a", 8_000), (901, "a", 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = source_targets(sized)
    found = with_copies(sized, sampling_plan(sized, targets))
    found = found.withColumn("drawn", (F.pmod(F.xxhash64("doc_id", "source", "size", F.lit(7)), F.lit(1 << 52)) + 0.5) / float(1 << 52))
    found = found.collect()
    for source in "ab":
        own = [r for r in found if r.source == source and r["size"]]
        certain = int(own[0].target // own[0].source_size)
        needed = own[0].target - certain * own[0].source_size
        order, chance = pareto([(r.doc_id, r["size"], r.drawn) for r in own], needed)
        taken, words = set(), 0
        for i, size, _ in order:
            if abs(words + size - needed) > abs(words - needed):
                break
            taken.add(i)
            words += size
        mixed = {r.doc_id for r in own if r.copies > certain}
        # One document may change sides to bring the words nearer to the target.
        assert len(mixed ^ taken) <= 1 and len(taken) > 20
        assert {i for i, p in chance.items() if p >= 1 - 1e-9} <= mixed


def test_very_long_text(spark):
    rows = [(1, "a", "w " * 100_000), (2, "a", "w"), (3, "b", "w w")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sized = with_size(documents).drop("text").checkpoint()
    found = {r.doc_id: r for r in with_copies(sized, sampling_plan(sized, source_targets(sized))).collect()}
    assert found[1]["size"] == 100_000 and found[3].copies == 3
