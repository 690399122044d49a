"""Phrase collocations by partitioning (SON).

Documents are dealt into shards. A phrase that is frequent in the whole corpus is frequent in one
shard at least, if the support asked for there is lowered to the shard's share of all words. So
every shard is mined completely at its own support, and the phrases found in any shard are then
counted in the whole corpus, exactly.

A shard is no task: its documents stay where they lie, tasks count what they read, and the counts
are summed by shard. Phrases are mined from short to long, since those within a frequent phrase are
frequent as well. Tasks know the shorter ones from a bitmap of bounded size, which may let a rare
phrase through to be counted, but never holds a frequent one back.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.common import if_small, read_corpus, share_value
from cardledger.llm.digests import U64, Bitmap, bitmap, mix

#: Occurrences of a phrase, words in it at most, and phrases reported for each language.
SUPPORT, LONGEST, TOP = 100, 5, 2000
#: Shards that the corpus is dealt into.
SHARDS = 4
#: Characters that a task cuts into words at once.
CHARACTERS = 4_000_000
#: Marks that end a piece become full stops, tabs become spaces.
MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b".......... ")
SPACE, STOP = b" ."
#: Bytes from which a word is hashed on its own.
LONG_WORD = 64
#: Language of texts without one.
UNKNOWN = "und"


class Words:
    """Words of some texts, A-Z in lower case, with a full stop after each piece of a text.

    They stay in one buffer, where ``starts`` and ``ends`` tell them apart. ``digests`` has one for
    each, and 0 for full stops.
    """

    def __init__(self, texts: list[str]):
        # Spaces at the end let the last words be read eight bytes at a time.
        self.raw = ".".join([*texts, " " * 8]).encode().lower().translate(MARKS)
        letters = np.frombuffer(self.raw, np.uint8)
        stops = letters == STOP
        inside = np.concatenate([[False], (letters != SPACE) & ~stops])
        first, after = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        self.starts = np.flatnonzero(first | stops)
        word = ~stops[self.starts]
        self.ends = self.starts + 1
        self.ends[word] = np.flatnonzero(after)
        self.digests = np.zeros(len(word), U64)
        self.digests[word] = self.hashed(self.starts[word], self.ends[word])

    def hashed(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Digests of words, never 0: all words take up their next eight bytes together."""
        eights = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        sizes = ends - starts
        found = mix(sizes.astype(U64))
        more = np.flatnonzero(sizes < LONG_WORD)
        for done in range(0, LONG_WORD, 8):
            more = more[sizes[more] > done]
            unused = 8 * np.maximum(done + 8 - sizes[more], 0).astype(U64)
            found[more] = mix(found[more] ^ (eights[starts[more] + done] << unused), 1)
        for i in np.flatnonzero(sizes >= LONG_WORD).tolist():
            found[i] = xxhash.xxh3_64_intdigest(self.raw[starts[i] : ends[i]])
        return found | U64(1)

    def phrases(self, places: np.ndarray, length: int) -> list[bytes]:
        """The phrases of ``length`` words that start at ``places``, with one space between words."""
        starts, ends = self.starts[places], self.ends[places + length - 1]
        found = [self.raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        return [b" ".join(phrase.split()) if b"  " in phrase else phrase for phrase in found]


def phrase_keys(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``longest``, the places of ``words`` where a phrase starts, and the phrases' digests.

    ``words`` are digests, with 0 after each piece.
    """
    ends = np.flatnonzero(words == 0)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(words))
    keys = mix(words, 1)
    for length in range(1, longest + 1):
        if length > 1:
            keys = mix(keys[: len(words) - length + 1] + words[length - 1 :], length)
        places = np.flatnonzero(left[: len(keys)] >= length)
        yield length, places, keys


def groups(batch: pa.RecordBatch, shards: int) -> Iterator[tuple[str, int, list[str]]]:
    """Texts of a batch by language and shard, some at a time. A text's shard comes from the text itself."""
    found: dict[tuple[str, int], list[str]] = {}
    size = 0
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        found.setdefault((lang, xxhash.xxh3_64_intdigest(text) % shards), []).append(text)
        size += len(text)
        if size > CHARACTERS:
            yield from ((*group, texts) for group, texts in found.items())
            found, size = {}, 0
    yield from ((*group, texts) for group, texts in found.items())


def part_of(lang: str, shard: int, shards: int) -> int:
    """A number for a language's share of a shard. Those of one language follow each other."""
    return (xxhash.xxh3_64_intdigest(lang) >> 16) * shards + shard


def mine(texts: DataFrame, lengths: range, shorter: Bitmap | None, shards: int) -> DataFrame:
    """``part, key, n``: how often each phrase of the ``lengths`` stands in a part, as far as tasks can sum it up.

    Phrases that hold a phrase of the length before ``lengths`` which is not in ``shorter`` are left out.
    """
    shared = share_value(texts.sparkSession, shorter)

    def count(batches):
        shorter = shared()
        for batch in batches:
            counts: dict[int, list[np.ndarray]] = {}
            for lang, shard, some in groups(batch, shards):
                part = part_of(lang, shard, shards)
                frequent = None
                for length, places, keys in phrase_keys(Words(some).digests, lengths[-1]):
                    if length == lengths[0] - 1:
                        frequent = shorter.holds(keys ^ U64(part))
                    if length < lengths[0]:
                        continue
                    if frequent is not None:
                        inner = range(length - lengths[0] + 2)
                        places = places[np.logical_and.reduce([frequent[places + i] for i in inner])]
                    counts.setdefault(part, []).append(keys[places])
            for part, keys in counts.items():
                keys, n = np.unique(np.concatenate(keys), return_counts=True)
                parts = pa.array(np.full(len(keys), part, np.int64))
                yield pa.RecordBatch.from_arrays([parts, pa.array(keys.view(np.int64)), pa.array(n)], ["part", "key", "n"])

    counted = texts.mapInArrow(count, "part long, key long, n long")
    return counted.groupBy("part", "key").agg(F.sum("n").alias("n"))


def frequent_somewhere(texts: DataFrame, support: int, longest: int, shards: int) -> DataFrame:
    """``key`` of every word and phrase that is frequent in a shard."""
    words = mine(texts, range(1, 2), None, shards).checkpoint()
    share = words.groupBy("part").agg(F.sum("n").alias("words"))
    total = F.sum("words").over(Window.partitionBy(F.expr(f"part div {shards}")))
    # A part's share of the support, rounded up.
    least = F.expr(f"cast((cast({support} as decimal(20, 0)) * words + total - 1) div total as long)")
    share = share.withColumn("total", total).select("part", least.alias("least")).checkpoint()

    def frequent(counts: DataFrame) -> DataFrame:
        return counts.join(if_small(share), "part").where("n >= least").select("part", "key").checkpoint()

    found = [frequent(words)]
    steps = [range(2, 3), range(3, 4), range(4, longest + 1)] if longest > 3 else [range(n, n + 1) for n in range(2, longest + 1)]
    for lengths in steps:
        here = found[-1].select(F.col("key").bitwiseXOR(F.col("part")).alias("key"))
        found.append(frequent(mine(texts, lengths, bitmap(texts.sparkSession, here), shards)))
    keys = found[0]
    for more in found[1:]:
        keys = keys.unionByName(more)
    return keys.select("key").distinct()


def count_phrases(texts: DataFrame, candidates: Bitmap, support: int, longest: int) -> DataFrame:
    """``lang, phrase, size, a`` of every phrase and word that stands ``support`` times in its language, counted by its text.

    A row of size 0 without a phrase counts all words of the language.
    """
    shared = share_value(texts.sparkSession, candidates)
    names = ["lang", "phrase", "size", "n"]

    def count(batches):
        candidates = shared()
        for batch in batches:
            for lang, _, some in groups(batch, 1):
                words = Words(some)
                total = pa.array([np.count_nonzero(words.digests)])
                yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.nulls(1, pa.string()), pa.array([0], pa.int32()), total], names)
                for length, places, keys in phrase_keys(words.digests, longest):
                    places = places[candidates.holds(keys[places])]
                    _, first, n = np.unique(keys[places], return_index=True, return_counts=True)
                    columns = [
                        pa.array([lang] * len(n), pa.string()),
                        pa.array(words.phrases(places[first], length), pa.binary()).cast(pa.string()),
                        pa.array(np.full(len(n), length, np.int32)),
                        pa.array(n),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names)

    counted = texts.mapInArrow(count, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("a")).where((F.col("size") == 0) | (F.col("a") >= support))


def part_phrase(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(
    documents: DataFrame, support: int = SUPPORT, top: int = TOP, longest: int = LONGEST, shards: int = SHARDS
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of two words or more for each language.

    ``a`` is how often the phrase stands in texts of its language, within pieces that end at
    ``.,;:!?`` and line ends, and ``n`` the number of all words. Each cut of a phrase into two
    scores ``floor(1000 * a * n / (l * r))``, where ``l`` and ``r`` are the occurrences of both parts; its
    lowest score counts, of equal ones that with the shortest first part. Phrases with fewer than
    ``support`` occurrences are left out, and those that always stand within a longer one.

    Null texts count as empty; texts without a language have one of their own, ``und``. Texts that
    repeat count each time. Other columns are ignored, an empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text is not null")
    candidates = frequent_somewhere(texts, support, longest, shards)
    found = count_phrases(texts, bitmap(spark, candidates), support, longest).checkpoint()
    words = found.where("size = 0").select("lang", F.col("a").alias("n"))

    phrases = found.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", part_phrase(F.lit(1), F.col("k")))
    cuts = cuts.withColumn("rest", part_phrase(F.col("k") + 1, F.col("size") - F.col("k"))).drop("words")
    parts = if_small(found.where("size > 0").select("lang", "phrase", "a"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    cuts = cuts.join(if_small(words), "lang")
    exact = "cast({} as decimal(19, 0))"
    score = F.expr(f"(1000 * {exact.format('a')} * {exact.format('n')}) div ({exact.format('l')} * {exact.format('r')})")
    cuts = cuts.withColumn("score", score.cast("long"))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inner = inner.select("lang", part_phrase(F.col("start"), F.col("length")).alias("phrase"), F.col("a").alias("longer"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where("longer is null or longer < a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the corpus."""
    return collocations(read_corpus(spark, folder, "documents"))
