"""Benchmark decontamination by a prefix-filtered set join.

Every benchmark item is cut into windows of ten words, and a window into shingles of three.
A document can only hold a window if it holds all its shingles, so it is enough to look for the
rarest one: shingles are ordered by how often the documents hold them, and each window is joined
by the first in this order. Where that shingle stands in the window fixes where the window would
start in the document, which must leave room for all of its words; they are then compared.

Documents are read where they lie. Only windows that were found are shuffled.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.common import read_corpus

#: Words of a window and of a shingle. Items with fewer words are one window.
WINDOW, SHINGLE = 10, 3
#: Windows that are broadcast at once; more are looked for in several passes over the documents.
WINDOWS = 500_000
#: What separates words: all of ASCII but letters and digits.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # The fast built-in lower() changes A-Z only where a text is all ASCII.
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(lower)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), GAPS), "")


def shingle(words: str, at: Column, length: int = SHINGLE) -> Column:
    """Digest of the ``length`` words from position ``at``; past the end, of those that are left."""
    return F.xxhash64(*(F.get(words, at + i) for i in range(length)))


def item_windows(items: DataFrame, item_id: str = "item_id") -> DataFrame:
    """``window, size, owners``: each different window, its number of words and the ids of its items, sorted as text.

    Items without words have no windows. Items without an id own none, but their windows count.
    """
    cut = items.select(F.col(item_id).cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    cut = cut.where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(1)))
    cut = cut.select("item", "words", F.explode(starts).alias("start"))
    cut = cut.select("item", F.slice("words", F.col("start"), F.lit(WINDOW)).alias("window"))
    owners = F.sort_array(F.collect_set("item")).alias("owners")
    return cut.groupBy("window").agg(owners).withColumn("size", F.size("window"))


def positions(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id, digest, words, at, key``: each place of a document with the shingle of ``length`` words there."""
    words = documents.select("doc_id", F.xxhash64("text").alias("digest"), words_of(F.col("text")).alias("words"))
    placed = words.select("*", F.posexplode("words").alias("at", "word"))
    rest = (F.get("words", F.col("at") + i) for i in range(1, length))
    return placed.withColumn("key", F.xxhash64("word", *rest))


def occurrences(documents: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """``doc_id, digest, start, size, owner_list`` for every place where a document holds a window.

    ``windows`` are few enough to be broadcast and have ``length`` words at least.
    """
    inside = F.explode(F.sequence(F.lit(0), F.col("size") - length)).alias("offset")
    shingles = windows.select("window", "size", "owner_list", inside)
    shingles = shingles.withColumn("key", shingle("window", F.col("offset"), length))
    placed = positions(documents, length)
    frequency = placed.select("key").join(F.broadcast(shingles.select("key").distinct()), "key").groupBy("key").count()
    # A window with a shingle that no document holds is in no document.
    ranked = shingles.join(frequency, "key", "left").groupBy("window", "size", "owner_list").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "key", "offset")).alias("rarest")
    )
    prefixes = ranked.where("rarest.count > 0").select("window", "size", "owner_list", "rarest.key", "rarest.offset").checkpoint()
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.col("size") <= F.size("words"))
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("size")) == F.col("window")
    found = placed.join(F.broadcast(prefixes.withColumnRenamed("key", "prefix")), (F.col("key") == F.col("prefix")) & fits & same)
    return found.select("doc_id", "digest", start.alias("start"), "size", "owner_list")


def covered(places: str) -> Column:
    """Words inside any of the ``places (start, size)``."""

    def add(state: Column, place: Column) -> Column:
        end = place["start"] + place["size"]
        new = F.greatest(end - F.greatest(place["start"], state["until"]), F.lit(0))
        return F.struct((state["words"] + new).alias("words"), F.greatest(end, state["until"]).alias("until"))

    none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("until"))
    return F.aggregate(F.array_sort(places), none, add, lambda state: state["words"].cast("long"))


def contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items, contaminated`` for every row of ``documents``.

    ``n_hit`` counts the words of the document inside any window of an item, ``items`` lists the
    ids of these items as text, sorted, and ``n_items`` counts them. Null and empty texts have
    no words and no hits. Rows that repeat get equal results; an item that repeats counts once, and
    one without an id is left out of ``items``, though its words are hit. Other columns are
    ignored. Without documents there are no rows, without items no hits.
    """
    documents = documents.select("doc_id", "text")
    windows = item_windows(items).withColumn("owner_list", F.xxhash64("owners")).checkpoint()
    owners = windows.select("owner_list", "owners").dropDuplicates(["owner_list"])
    sizes = windows.groupBy(F.least("size", F.lit(SHINGLE)).alias("length")).count().orderBy("length").collect()
    hits = None
    for length, count in sizes:
        fitting = windows.where(F.least("size", F.lit(SHINGLE)) == length)
        passes = -(-count // WINDOWS)
        for part in range(passes):
            some = fitting.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == part)
            found = occurrences(documents, some, length)
            hits = found if hits is None else hits.unionByName(found)
    rows = documents.select("doc_id", F.xxhash64("text").alias("digest"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    if hits is None:
        none = (F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"), F.array().cast("array<string>").alias("items"))
        return rows.select("doc_id", "n_words", *none, F.lit(False).alias("contaminated"))

    hit = hits.groupBy("doc_id", "digest").agg(
        F.collect_set(F.struct("start", "size")).alias("places"), F.sort_array(F.collect_set("owner_list")).alias("lists")
    )
    hit = hit.select("doc_id", "digest", covered("places").alias("n_hit"), "lists").checkpoint()
    # Many documents hold the same passages: the items of each combination are put together once.
    named = hit.select("lists").distinct().select("lists", F.explode("lists").alias("owner_list")).join(owners, "owner_list")
    named = named.groupBy("lists").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("owners")))).alias("items"))
    hit = hit.join(named, "lists").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), "n_hit", "items")
    joined = rows.join(hit, rows["doc_id"].eqNullSafe(hit["_id"]) & (F.col("digest") == F.col("_digest")), "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        items.alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items that it repeats."""
    found = contamination(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")
