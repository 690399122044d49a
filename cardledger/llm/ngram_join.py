"""Jaccard self-join of documents on word shingles, size-aware.

Small sets are light: they enumerate their subsets of the size that a partner must share, so
two of them meet exactly if they are linked. Large sets are heavy: their shingles are dealt
into numbered blocks, one more than the shingles that linked sets may differ in, so that at
least one block of theirs is equal, and inverted lists of equal blocks are scanned. The
boundary between the two is where the estimated cost is least.

A list of near copies is not turned into all its pairs. Its members are first compared with
its most central one, and only members that are still in different components are then
compared with each other. A parity sketch of each set bounds how much two sets differ and
discards pairs before their shingles are compared.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.common import REMEMBERED, bound_batches, if_small, portions, read_corpus, share_value
from cardledger.llm.components import components
from cardledger.llm.digests import U64, bitmap, mix

#: Least and greatest size up to which sets may be light.
LIGHT_FROM, LIGHT_UPTO = 9, 29
#: Cost of scanning one entry of an inverted list, in enumerated subsets.
SCAN_COST = 4
#: 64-bit words of the smallest parity sketch.
SKETCH = 8
#: Where a row is read from.
PLACE = "struct<file: string, row: long>"


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted 64-bit digests of the distinct shingles: runs of ``length`` words, A-Z in lower case.

    Words end at ASCII white space. A text with fewer words is one shingle, one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, U64)
    if len(words) < length:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))], U64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), U64, len(words))
    total = np.zeros(len(words) - length + 1, U64)
    for i in range(length):
        total = mix(total, 1) + hashes[i : len(total) + i]
    return np.unique(mix(total, 2))


class Threshold:
    """What a Jaccard similarity of at least ``percent / 100`` means for the sizes of two sets."""

    def __init__(self, percent: int):
        self.percent = percent
        # Linked sets are in the same or in neighbouring size classes.
        self.ratio = math.log(100 / percent) * 1.0001

    def shared(self, a: int, b: int) -> int:
        """Shingles that linked sets of these sizes share at least."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def size_class(self, size: int) -> int:
        return int(math.log(size) / self.ratio)

    def blocks(self, size_class: int) -> int:
        """Blocks for pairs whose smaller set is in the class: one more than their greatest difference."""
        smaller = math.exp((size_class + 1) * self.ratio)
        return int((smaller + smaller * 100 / self.percent) * (100 - self.percent) / (100 + self.percent) + 1e-6) + 1

    def subset_sizes(self, size: int, upto: int) -> set[int]:
        """Sizes of the subsets that a light set shares with light partners of any fitting size."""
        partners = range(-(-self.percent * size // 100), min(size * 100 // self.percent, upto) + 1)
        return {self.shared(size, partner) for partner in partners}

    def subsets(self, size: int, upto: int) -> int:
        return sum(math.comb(size, shared) for shared in self.subset_sizes(size, upto))


def block_keys(shingles: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Keys of the blocks of a heavy set, for its own size class and for the one below."""
    keys = []
    own = threshold.size_class(len(shingles))
    for size_class in range(max(own - 1, 0), own + 1):
        least = threshold.blocks(size_class)
        spare = 3 + least // 12
        count = least + spare
        numbers = np.arange(count, dtype=U64)
        sums, filled = block_sums(shingles, count, 3)
        keys.append(mix(sums + mix(numbers, 4 + size_class), 5)[filled])
        # Linked sets have more equal blocks than there are spare ones. Only where all of them can be
        # empty, which says little, empty blocks are told apart by the blocks of a second deal.
        for empty in np.flatnonzero(~filled) if count - filled.sum() > spare else ():
            again, _ = block_sums(shingles, count, 6)
            keys.append(mix(again + mix(numbers + U64(count * (int(empty) + 1)), 4 + size_class), 7))
    return np.concatenate(keys)


def block_sums(shingles: np.ndarray, count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    dealt = mix(shingles, seed)
    block = (dealt % U64(count)).astype(np.int64)
    sums = np.zeros(count, U64)
    np.add.at(sums, block, mix(dealt, 8))
    return sums, np.bincount(block, minlength=count) > 0


def subset_keys(shingles: np.ndarray, threshold: Threshold, upto: int) -> np.ndarray:
    """Keys of the subsets that a light set has to enumerate."""
    size, keys = len(shingles), []
    for shared in threshold.subset_sizes(size, upto):
        chosen = np.array(list(combinations(mix(shingles, 9), shared)), U64).reshape(-1, shared)
        keys.append(mix(chosen.sum(axis=1, dtype=U64) + U64(shared), 10))
    return np.concatenate(keys)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles in each of many cells: sets differ in at least as many shingles as cells.

    There are 512 cells or, for larger sets, the power of two that reaches their size.
    """
    cells = 64 * SKETCH
    while cells < len(shingles):
        cells *= 2
    odd = np.bincount((shingles >> U64(20)).astype(np.int64) % cells, minlength=cells) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def differing_cells(a: Column, b: Column) -> Column:
    """Cells in which two sketches differ, the larger one folded to the cells of the smaller."""
    words = F.least(F.size(a), F.size(b))

    def folded(cells: Column, word: Column) -> Column:
        same = F.sequence(word, F.size(cells) - 1, words)
        return F.aggregate(same, F.lit(0).cast("long"), lambda total, i: total.bitwiseXOR(F.get(cells, i)))

    any_size = F.aggregate(
        F.sequence(F.lit(0), words - 1),
        F.lit(0),
        lambda total, word: total + F.bit_count(folded(a, word).bitwiseXOR(folded(b, word))),
    )
    smallest = sum((F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SKETCH)), F.lit(0))
    return F.when(F.greatest(F.size(a), F.size(b)) == SKETCH, smallest).otherwise(any_size)


def lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *(a.view(np.int64) for a in arrays)]))


def set_digest(shingles: np.ndarray) -> int | None:
    """Digest of a whole set; null for an empty one."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def sized_sets(documents: DataFrame, place: Column, length: int) -> DataFrame:
    """``doc_id, place, set_id, n_shingles, sketch`` of every row."""

    def build(batches):
        for batch in portions(batches, 1):
            sets = [shingle_set(text, length) for text in batch.column(1).to_pylist()]
            ids, sizes = pa.array(map(set_digest, sets), pa.int64()), pa.array(list(map(len, sets)), pa.int64())
            columns = [batch.column(0), batch.column(2), ids, sizes, lists([sketch(s) for s in sets])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "place", "set_id", "n_shingles", "sketch"])

    rows = documents.select(F.col("doc_id").cast("long"), "text", place.alias("place"))
    return rows.mapInArrow(build, f"doc_id long, place {PLACE}, set_id long, n_shingles long, sketch array<long>")


def light_boundary(sets: DataFrame, threshold: Threshold) -> int:
    """The size up to which sets are light, by the cost of both ways on the sizes at hand."""
    sizes = sets.where(F.col("n_shingles").between(1, LIGHT_UPTO)).groupBy("n_shingles").count().collect()

    def cost(upto: int) -> int:
        light = sum(row["count"] * threshold.subsets(row.n_shingles, upto) for row in sizes if row.n_shingles <= upto)
        heavy = [row for row in sizes if row.n_shingles >= heavy_from(upto, threshold)]
        return light + SCAN_COST * sum(
            row["count"] * threshold.blocks(threshold.size_class(row.n_shingles)) * 2 for row in heavy
        )

    return min(range(LIGHT_FROM, LIGHT_UPTO + 1), key=cost)


def heavy_from(upto: int, threshold: Threshold) -> int:
    """Heavy sets begin where a set above the boundary can still have a partner."""
    return -(-threshold.percent * (upto + 1) // 100)


def repeated_keys(documents: DataFrame, length: int, threshold: Threshold, upto: int) -> DataFrame:
    """``key, set_id``: the members of every list that holds two different sets at least.

    Entries are shuffled by key once; what is repeated shows within a partition.
    """
    least = heavy_from(upto, threshold)

    def build(batches):
        seen: set[int] = set()
        for batch in portions(batches, 0):
            keys, ids = [np.zeros(0, U64)], [np.zeros(0, np.int64)]
            for text in batch.column(0).to_pylist():
                shingles = shingle_set(text, length)
                digest = set_digest(shingles)
                # Copies have the same keys, so each task gives them once, as far as it remembers.
                if digest is None or digest in seen:
                    continue
                if len(seen) >= REMEMBERED:
                    seen.clear()
                seen.add(digest)
                before = len(keys)
                if len(shingles) <= upto:
                    keys.append(subset_keys(shingles, threshold, upto))
                if len(shingles) >= least:
                    keys.append(block_keys(shingles, threshold))
                ids.append(np.full(sum(map(len, keys[before:])), digest, np.int64))
            columns = np.concatenate(keys).view(np.int64), np.concatenate(ids)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "set_id"])

    entries = documents.select("text").mapInArrow(build, "key long, set_id long")
    same = Window.partitionBy("key")
    entries = entries.withColumns({"a": F.min("set_id").over(same), "b": F.max("set_id").over(same)})
    return entries.where("a != b").select("key", "set_id").distinct().checkpoint()


def shingles_of(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``set_id, shingles`` of the ``wanted`` sets, once each.

    Tasks know the wanted ones from a bitmap, so few others leave them.
    """
    shared = share_value(documents.sparkSession, bitmap(documents.sparkSession, wanted.select(F.col("set_id").alias("key"))))

    def build(batches):
        wanted = shared()
        for batch in portions(batches, 0):
            sets = [s for s in (shingle_set(text, length) for text in batch.column(0).to_pylist()) if len(s)]
            ids = np.array(list(map(set_digest, sets)), np.int64)
            held = wanted.holds(ids.view(U64))
            sets = [s for s, holds in zip(sets, held) if holds]
            yield pa.RecordBatch.from_arrays([pa.array(ids[held]), lists(sets)], ["set_id", "shingles"])

    built = documents.select("text").mapInArrow(build, "set_id long, shingles array<long>")
    found = built.join(if_small(wanted), "set_id")
    return found.groupBy("set_id").agg(F.first("shingles").alias("shingles")).checkpoint()


def may_link(a: str, b: str, threshold: Threshold) -> Column:
    """Whether sizes and sketches of two sets allow a link. It never denies one that exists."""
    total = F.col(f"{a}.n") + F.col(f"{b}.n")
    differ = differing_cells(F.col(f"{a}.sketch"), F.col(f"{b}.sketch"))
    return differ * (100 + threshold.percent) <= total * (100 - threshold.percent)


def linked(pairs: DataFrame, documents: DataFrame, length: int, threshold: Threshold) -> DataFrame:
    """Those of the ``pairs (node, other)`` of sets that reach the similarity. Only their sets are read in full."""
    pairs = pairs.distinct().checkpoint()
    if pairs.isEmpty():
        return pairs
    wanted = pairs.select(F.col("node").alias("set_id")).union(pairs.select("other")).distinct().checkpoint()
    sets = shingles_of(documents, wanted, length)
    a, b = (sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_set")) for name in ("node", "other"))
    both = pairs.join(a, "node").join(b, "other")
    shared = F.size(F.array_intersect("node_set", "other_set"))
    union = F.size("node_set") + F.size("other_set") - shared
    return both.where(100 * shared >= threshold.percent * union).select("node", "other").checkpoint()


def set_links(documents: DataFrame, sets: DataFrame, length: int, threshold: Threshold) -> DataFrame:
    """``node, component`` for every set that is linked with a different one."""
    members = repeated_keys(documents, length, threshold, light_boundary(sets, threshold))
    weight = members.groupBy("set_id").agg(F.count("*").alias("weight"))
    brief = F.first(F.struct(F.col("n_shingles").alias("n"), "sketch")).alias("brief")
    brief = sets.join(weight.select("set_id"), "set_id", "left_semi").groupBy("set_id").agg(brief).checkpoint()

    # The member of a list that is in most lists is closest to all others.
    central = members.join(weight, "set_id").groupBy("key").agg(F.max(F.struct("weight", "set_id")).alias("top"))
    central = central.select("key", F.col("top.set_id").alias("center")).checkpoint()
    stars = members.join(central, "key").where("set_id != center").select("set_id", "center").distinct()
    x, y = (brief.select(F.col("set_id").alias(name), F.col("brief").alias(f"{name}_brief")) for name in ("set_id", "center"))
    stars = stars.join(x, "set_id").join(y, "center").where(may_link("set_id_brief", "center_brief", threshold))
    stars = linked(stars.select(F.col("set_id").alias("node"), F.col("center").alias("other")), documents, length, threshold)
    found = components(stars).checkpoint()

    # What is left: members of one list in different components, one of them outside its center's.
    named = members.join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    mixed = named.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("n"))
    # In a list of two, the center has met the other.
    mixed = mixed.where("a != b and n > 2")
    named = named.join(mixed.select("key"), "key").join(brief, "set_id").checkpoint()
    main = central.join(named.select("key", F.col("set_id").alias("center"), F.col("component").alias("main")), ["key", "center"])
    outside = named.join(main.select("key", "main"), "key").where("component != main")
    apart = outside.alias("x").join(
        named.alias("y"),
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("x.main")) | (F.col("x.set_id") < F.col("y.set_id")))
        & may_link("x.brief", "y.brief", threshold),
    )
    apart = apart.select(F.col("x.set_id").alias("node"), F.col("y.set_id").alias("other"))
    more = linked(apart, documents, length, threshold)
    if more.isEmpty():
        return found
    return components(stars.unionByName(more))


def near_duplicates(documents: DataFrame, length: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Documents link when their sets of ``length``-word shingles have a Jaccard similarity of
    at least ``percent / 100``. ``component_id`` is the smallest ``doc_id`` reachable by links.
    Null texts and texts without words have no shingles and link with nothing. Rows that
    repeat are linked with each other; a row without an id is linked like any other, but
    gives no id to its component. Other columns are ignored, an empty table gives no rows.
    Shingles and sets are compared by 64-bit digests.
    """
    return grouped_rows(documents, F.lit(None).cast(PLACE), length, percent).select("doc_id", "n_shingles", "component_id")


def grouped_rows(documents: DataFrame, place: Column, length: int, percent: int) -> DataFrame:
    """The columns of ``near_duplicates`` with ``place`` and ``kept``.

    ``place (file, row)`` tells all rows apart. ``kept`` marks one row of each component,
    one with the smallest ``doc_id``, and all rows without shingles.
    """
    bound_batches(documents.sparkSession)
    threshold = Threshold(percent)
    sets = sized_sets(documents, place, length).checkpoint()
    rows = sets.select("doc_id", "place", "set_id", "n_shingles")
    found = set_links(documents, sets, length, threshold).withColumnRenamed("node", "set_id")
    keeper = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "set_id", "place")).alias("keeper")
    first = rows.where("set_id is not null").groupBy("set_id").agg(keeper)
    first = first.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")).checkpoint()
    keepers = first.groupBy("component").agg(F.min("keeper").alias("keeper"))
    named = first.select("set_id", "component").join(keepers, "component")
    named = if_small(named.select("set_id", F.col("keeper.doc_id").alias("smallest"), F.col("keeper.place").alias("kept_place")))
    return rows.join(named, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
        (F.col("set_id").isNull() | (F.col("place") == F.col("kept_place"))).alias("kept"),
        "place",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return near_duplicates(read_corpus(spark, folder, "documents"))


def drop_near_copies(documents: DataFrame, length: int = 3, percent: int = 90) -> DataFrame:
    """``documents``, read straight from files, with one row of each group: one with the smallest ``doc_id``.

    Rows are told apart by file and position, so rows that share an id or have none are judged
    each by its own text. Texts without words stay.
    """
    place = F.struct(documents["_metadata.file_path"].alias("file"), documents["_metadata.row_index"].alias("row"))
    found = grouped_rows(documents, place, length, percent).where("not kept")
    copies = if_small(found.select("place").checkpoint())
    return documents.join(copies, place == copies["place"], "left_anti")
