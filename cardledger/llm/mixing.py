"""Mixing sources to target weights by Pareto order sampling.

Every source has a target number of words. The whole part of ``target / source size`` is the number
of copies that each of its documents gets for certain. The words still missing come from one more
copy of some documents. Long ones bring more of them, so a document's inclusion probability grows
with its size, up to 1. Documents are ranked by random odds divided by inclusion odds, and the
first ones are taken until the source's words are reached. The cut in this order is found by narrowing an interval
of ranks with partial sums, so no source is ever sorted or gathered in one place, and the
plan that comes out is one small row per source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.common import WORD, if_small, read_corpus

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Copies of a source that its target may hold at most.
MOST_COPIES = 3.0
#: A rank has STEPS * BITS bits; each step narrows the cut by BITS of them.
BITS, STEPS = 12, 4
RANKS = 1 << (BITS * STEPS)


def with_size(documents: DataFrame) -> DataFrame:
    """``documents`` with ``size``, the number of words of the text (null: 0)."""
    return documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def source_targets(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.0, most: float = MOST_COPIES
) -> DataFrame:
    """``source, source_size, target``: words of each source and the words the mix wants from it.

    ``share`` of all words is dealt by weight; a target stops at ``most`` times its source's
    size and its excess goes to the others by weight. Sources that are filled up are those
    with the smallest ``most * size / weight``: they are found with running sums over the
    table of sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    position = (F.row_number().over(by_name) - 1) % len(weights)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (position + 1).cast("int")))
    sources = sources.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    words = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    # Words for each unit of weight, if every source before this one is full and none after it.
    level = (words - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    sources = sources.withColumn("level", level)
    full = F.col("limit") <= F.col("level") * F.col("weight")
    level = F.max(F.when(~full, F.col("level"))).over(Window.partitionBy())
    return sources.select(
        "source",
        "source_size",
        F.when(full, F.col("limit")).otherwise(level * F.col("weight")).cast("double").alias("target"),
    )


def size_class(size: Column) -> Column:
    """The size that a document's inclusion probability is in proportion to, rounded down to a quarter of an octave."""
    return F.pow(F.lit(2.0), F.floor(F.log2(size) * 4) / 4)


def inclusion_scales(sized: DataFrame, needed: DataFrame) -> DataFrame:
    """``source, scale``: documents are included with probability ``min(1, scale * size class)``.

    ``needed (source, needed)`` says how many words they bring on average. The largest classes may
    reach 1; the scale is the one that fits the classes below.
    """
    classes = sized.where("size > 0").groupBy("source", size_class(F.col("size")).alias("class")).agg(F.sum("size").alias("words"))
    classes = join_sources(classes, needed)
    order = Window.partitionBy("source").orderBy(F.desc("class"))
    larger = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("words") * F.col("class")).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    classes = classes.withColumn("scale", (F.col("needed") - larger) / rest)
    return classes.where(F.col("scale") * F.col("class") <= 1).groupBy("source").agg(F.max_by("scale", "class").alias("scale"))


def rank(seed: int) -> Column:
    """Place of a row in its source's order: random odds over inclusion odds, as an integer.

    The random number comes from the row's own values, so that reruns agree.
    """
    drawn = (F.pmod(F.xxhash64("doc_id", "source", "size", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    chance = F.least(F.col("scale") * size_class(F.col("size")), F.lit(1.0))
    odds = drawn / (1 - drawn) * (1 - chance) / chance
    return F.when((F.col("size") > 0) & (chance > 0), F.least((odds / (1 + odds) * float(RANKS)).cast("long"), F.lit(RANKS - 1)))


def join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source; a null source is a source of its own."""
    named = sources.withColumnRenamed("source", "_source")
    return rows.join(if_small(named), rows["source"].eqNullSafe(named["_source"])).drop("_source")


def sampling_plan(sized: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """One row per source that settles how many copies of each document are taken.

    ``certain`` copies go to every document and one more to those with a rank below ``cut``;
    ``at_cut`` says whether the document at the cut is taken as well. One document per source,
    ``closer``, then changes sides, if that brings the words nearer to the target.
    """
    due = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    plan = targets.withColumn("certain", F.floor(due)).withColumn("needed", (due - F.floor(due)) * F.col("source_size"))
    narrow = sized.select("doc_id", "source", "size")
    scales = inclusion_scales(narrow, plan.select("source", "needed")).withColumnRenamed("source", "_scaled")
    plan = plan.join(scales, F.col("source").eqNullSafe(F.col("_scaled")), "left").drop("_scaled")
    plan = plan.withColumn("cut", F.lit(0).cast("long")).withColumn("below", F.lit(0).cast("long"))
    plan = plan.withColumn("at_size", F.lit(0).cast("long")).checkpoint()
    ranked = join_sources(narrow, plan.select("source", "scale")).withColumn("rank", rank(seed)).drop("scale")
    ranked = ranked.where("rank is not null")

    for step in range(STEPS):
        width = RANKS >> (BITS * (step + 1))
        inside = join_sources(ranked, plan.select("source", "cut", "below", "needed"))
        inside = inside.where(F.col("rank").between(F.col("cut"), F.col("cut") + ((width << BITS) - 1)))
        part = F.floor((F.col("rank") - F.col("cut")) / width) * width + F.col("cut")
        sums = inside.groupBy("source", part.alias("part"), "below", "needed").agg(F.sum("size").alias("words"))
        order = Window.partitionBy("source").orderBy("part")
        sums = sums.withColumn("until", F.col("below") + F.sum("words").over(order))
        crossing = sums.where(F.col("until") > F.col("needed")).groupBy("source").agg(
            F.min(F.struct("part", (F.col("until") - F.col("words")).alias("below"), "words")).alias("at")
        )
        found = crossing.select(F.col("source").alias("_found"), "at")
        plan = plan.join(found, F.col("source").eqNullSafe(F.col("_found")), "left")
        for name, value, none in (("cut", "at.part", RANKS), ("below", "at.below", None), ("at_size", "at.words", 0)):
            plan = plan.withColumn(name, F.coalesce(F.col(value), F.lit(none).cast("long"), F.col(name)))
        plan = plan.drop("_found", "at").checkpoint()

    gap = F.col("needed") - F.col("below")
    plan = plan.withColumn("at_cut", F.col("at_size") - gap < gap)
    plan = plan.withColumn("gap", gap - F.when(F.col("at_cut"), F.col("at_size")).otherwise(0))
    chosen = join_sources(ranked, plan.select("source", "cut", "at_cut", "gap"))
    # A taken document may leave where too many words were taken, another may come where some are missing.
    # Documents that are included for certain, at rank 0, stay.
    moves = chosen.where(F.when(F.col("gap") > 0, ~is_taken()).otherwise(is_taken() & (F.col("rank") > 0)))
    left = F.abs(F.abs("gap") - F.col("size"))
    closer = moves.where(left < F.abs("gap")).groupBy("source").agg(
        F.min(F.struct(left.alias("left"), "rank", "doc_id", "size")).alias("closer")
    )
    closer = closer.withColumnRenamed("source", "_closer")
    plan = plan.join(closer, F.col("source").eqNullSafe(F.col("_closer")), "left").drop("_closer")
    return plan.select("source", "source_size", "target", "certain", "scale", "cut", "at_cut", "closer").checkpoint()


def is_taken() -> Column:
    return (F.col("rank") < F.col("cut")) | ((F.col("rank") == F.col("cut")) & F.col("at_cut"))


def with_copies(sized: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``copies``, how often the mix takes the row."""
    rows = join_sources(sized, plan).withColumn("rank", rank(seed))
    moved = (
        (F.col("rank") == F.col("closer.rank"))
        & F.col("doc_id").eqNullSafe(F.col("closer.doc_id"))
        & (F.col("size") == F.col("closer.size"))
    )
    taken = F.coalesce(is_taken(), F.lit(False)) != F.coalesce(moved, F.lit(False))
    return rows.withColumn("copies", F.col("certain") + taken.cast("long")).drop(
        "rank", "certain", "scale", "cut", "at_cut", "closer"
    )


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, beside its size and its source's target.

    A null text has size 0; a table without words gets targets of 0. Rows that repeat
    another are decided alike.
    """
    documents = read_corpus(spark, folder, "documents").select("doc_id", "source", "text")
    sized = with_size(documents).drop("text").checkpoint()
    plan = sampling_plan(sized, source_targets(sized))
    mixed = with_copies(sized, plan)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """``documents`` as the mix takes them: a row taken twice comes twice, one not taken is left out."""
    rows = documents.select("doc_id", "source", "text", F.struct("*").alias("_row"))
    sized = with_size(rows).select("doc_id", "source", "size").checkpoint()
    plan = sampling_plan(sized, source_targets(sized))
    mixed = with_copies(with_size(rows).drop("text"), plan).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
