"""Byte-pair encoding and decoding with a byte-level tokenizer file.

Frequent words of the corpus are encoded once and compiled into a lexicon (see
``lexicon``), which every worker maps into memory. Words that it lacks are merged pair by
pair. Both ways give the ids that the tokenizer's own library gives.
"""

import heapq
import json
import mmap
import os
import re
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from cardledger.llm.common import bound_batches, read_corpus, share_file, share_value
from cardledger.llm.lexicon import Lexicon, compile_lexicon

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Words in the lexicon, the most frequent of the corpus.
LEXICON_WORDS = 100_000
#: Chunks of text whose ids a worker remembers, at some 300 bytes each. More of them save no time.
REMEMBERED = 150_000
#: Characters of text that are cut into chunks at once.
AT_ONCE = 1_000_000
#: Bytes from which a word's pairs are kept in a heap.
LONG_WORD = 48
#: Words of one length from which they are merged side by side instead of one by one.
SIDE_BY_SIDE = 30
TOKEN_BITS = 24
TOKEN = (1 << TOKEN_BITS) - 1
NO_MERGE = 1 << 62

#: How byte-level tokenizers cut a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Runs of white space, except the last character of a run that a word follows.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
GAPS = re.compile(rf"({SPACE}+(?={SPACE}[^{SPACE[1:-1]}])|{SPACE}{SPACE}+\Z)")


def byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """Merges and ids of a byte-level BPE tokenizer file, with an optional lexicon file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else m for m in spec["model"]["merges"]]
        #: Pair of ids -> order of the merge in the high bits, id of the merged token in the low ones.
        self.merges = {
            (vocabulary[a], vocabulary[b]): order << TOKEN_BITS | vocabulary[a + b]
            for order, (a, b) in enumerate(merges)
        }
        #: The same in arrays, sorted by pair; the last entry is greater than any pair.
        pairs = np.array([a << TOKEN_BITS | b for a, b in self.merges] + [NO_MERGE])
        self.pairs, self.orders = np.sort(pairs), np.array([*self.merges.values(), NO_MERGE])[np.argsort(pairs)]
        self.byte_ids = [vocabulary[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.pieces = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.pieces |= {i: token.encode() for token, i in self.added.items()}
        #: Bytes by id; the last entry, empty, stands for unknown ids.
        self.table = [self.pieces.get(i, b"") for i in range(max(self.pieces) + 2)]
        self.lexicon_file = self.lexicon = None
        self.forget()

    def forget(self) -> None:
        """Chunks follow a space, except those in tuples, which begin a text or stand for white space."""
        self.memory = {(token,): array("i", [i]).tobytes() for token, i in self.added.items()}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"lexicon": None}

    def open(self) -> "Tokenizer":
        """Map the lexicon file into memory, once in a worker."""
        if self.lexicon_file and self.lexicon is None:
            with open(SparkFiles.get(self.lexicon_file), "rb") as file:
                self.lexicon = Lexicon(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        return self

    def merge(self, word: bytes) -> bytes:
        """Ids of one word: the earliest merge first, the leftmost of equal ones."""
        ids = [self.byte_ids[b] for b in word]
        if len(ids) > LONG_WORD:
            return self.merge_long(ids)
        order = self.merges.get
        waiting = [order(pair, NO_MERGE) for pair in pairwise(ids)]
        while waiting and (best := min(waiting)) != NO_MERGE:
            i = waiting.index(best)
            ids[i] = best & TOKEN
            del ids[i + 1], waiting[i]
            if i:
                waiting[i - 1] = order((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(waiting):
                waiting[i] = order((ids[i], ids[i + 1]), NO_MERGE)
        return array("i", ids).tobytes()

    def merge_long(self, ids: list[int]) -> bytes:
        """As ``merge``, for long words: pairs wait in a heap, and merged tokens are linked over."""
        merges, end = self.merges, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(merges[pair], i, pair) for i, pair in enumerate(pairwise(ids)) if pair in merges]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] is None or j >= end or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = merges[pair] & TOKEN, None
            after[i] = after[j]
            if after[j] < end:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < end and (new := (ids[left], ids[after[left]])) in merges:
                    heapq.heappush(heap, (merges[new], left, new))
        return array("i", [i for i in ids if i is not None]).tobytes()

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as by ``merge``."""
        merged, lengths = [b""] * len(words), {}
        for i, word in enumerate(words):
            lengths.setdefault(len(word), []).append(i)
        for length, places in lengths.items():
            group = [words[i] for i in places]
            many = len(group) >= SIDE_BY_SIDE and 0 < length <= LONG_WORD
            for i, ids in zip(places, self.merge_side_by_side(group) if many else map(self.merge, group)):
                merged[i] = ids
        return merged

    def merge_side_by_side(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of one length. Each step merges one pair of every word that still has any."""
        letters = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
        ids, rows, merged = np.array(self.byte_ids)[letters], np.arange(len(words)), [b""] * len(words)
        waiting = self.order(ids[:, :-1], ids[:, 1:])
        while len(rows):
            width = ids.shape[1]
            at = waiting.argmin(axis=1) if width > 1 else np.zeros(len(rows), np.int64)
            best = waiting[np.arange(len(rows)), at] if width > 1 else np.full(len(rows), NO_MERGE)
            more = best != NO_MERGE
            packed = ids[~more].astype(np.int32).tobytes()
            for i, row in enumerate(rows[~more].tolist()):
                merged[row] = packed[4 * width * i : 4 * width * (i + 1)]
            ids, waiting, rows, at, best = ids[more], waiting[more], rows[more], at[more], best[more]
            if not len(rows):
                break
            # The merged token takes the place of the left one; the right one and the pair go.
            here = np.arange(len(rows))
            ids[here, at] = best & TOKEN
            ids = ids[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
            waiting = waiting[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
            for inside, left in ((at > 0, at - 1), (at < width - 2, at)):
                row, left = here[inside], left[inside]
                waiting[row, left] = self.order(ids[row, left], ids[row, left + 1])
        return merged

    def order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The entries of ``merges`` for pairs of ids, or ``NO_MERGE``."""
        pairs = left << TOKEN_BITS | right
        found = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[found] == pairs, self.orders[found], NO_MERGE)

    def chunks(self, text: str) -> list[str | tuple[str]]:
        """Cut a text at places where words never span. Strings of added tokens are chunks of their own."""
        for token in self.added:
            if token in text:
                before, *others = map(self.chunks, text.split(token))
                return before + [chunk for other in others for chunk in [(token,), *other]]
        # With as many characters of white space as gaps between words there are no longer gaps.
        words = text.split()
        plain = len(text) - len("".join(words)) == len(words) - 1
        found = []
        for i, part in enumerate([text] if plain else GAPS.split(text)):
            if i % 2:
                found.append((part,))
            elif part:
                first, *rest = part.split(" ")
                if first:
                    found.append((first,))
                found += rest
        return found

    def learn(self, chunks: set) -> None:
        """Remember the ids of new chunks: words in the lexicon are looked up, others merged."""
        words = {chunk: WORDS.findall(chunk[0] if isinstance(chunk, tuple) else " " + chunk) for chunk in chunks}
        ids = dict.fromkeys(word for found in words.values() for word in found)
        raw = [word.encode() for word in ids]
        known = self.lexicon.find(raw) if self.lexicon and raw else [None] * len(raw)
        ids.update((word, found) for word, found in zip(ids, known) if found is not None)
        others = [word for word, found in ids.items() if found is None]
        ids.update(zip(others, self.merge_all([word.encode() for word in others])))
        self.memory.update((chunk, b"".join(map(ids.__getitem__, found))) for chunk, found in words.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts, some at a time so that few chunks are held at once."""
        encoded, start = [], 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and size < AT_ONCE:
                size += len(texts[end])
                end += 1
            chunks = [self.chunks(text) for text in texts[start:end]]
            if len(self.memory) > REMEMBERED:
                self.forget()
            self.learn(set().union(*chunks) - self.memory.keys())
            encoded += [b"".join(map(self.memory.__getitem__, found)) for found in chunks]
            start = end
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; unknown ids are left out, broken UTF-8 becomes replacement characters."""
        known = np.where((ids >= 0) & (ids < len(self.table)), ids, -1).tolist()
        return b"".join(map(self.table.__getitem__, known)).decode("utf-8", "replace")


def frequent_words(texts: DataFrame, words: int = LEXICON_WORDS) -> list[str]:
    """Words of the most frequent pieces between spaces, counted over all rows of one text column."""
    pieces = texts.select(F.explode(F.split(texts[texts.columns[0]], " ")).alias("piece"))
    counted = pieces.groupBy("piece").count().where("count > 1").checkpoint()
    # The least count that is frequent enough, from how many pieces have each count.
    spread = counted.groupBy("count").agg(F.count("*").alias("pieces"))
    spread = spread.withColumn("above", F.sum("pieces").over(Window.orderBy(F.desc("count"))))
    least = spread.where(F.col("above") <= words).agg(F.min("count")).first()[0]
    frequent = counted.where(F.col("count") >= F.lit(least)).orderBy(F.desc("count"), "piece").collect()
    found = dict.fromkeys(word for row in frequent for word in WORDS.findall(" " + row.piece))
    return list(found)[:words]


def lengths(ids: pa.ListArray) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)


class Codec:
    """Column functions that encode and decode with one tokenizer file on all executors."""

    def __init__(self, spark: SparkSession, path: str, words: list[str] = ()):
        bound_batches(spark)
        tokenizer = Tokenizer(path)
        if words:
            raw = [word.encode() for word in words]
            block = compile_lexicon(dict(zip(raw, tokenizer.merge_all(raw))))
            tokenizer.lexicon_file = share_file(spark, block, f"lexicon-{os.urandom(6).hex()}.bin")
        shared = share_value(spark, tokenizer)

        def encode(texts):
            tokenizer = shared().open()
            ids = tokenizer.encode([text or "" for text in texts.to_pylist()])
            offsets = np.cumsum([0] + [len(x) // 4 for x in ids], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            return pa.ListArray.from_arrays(pa.array(offsets), values, mask=texts.is_null())

        def decode(ids):
            tokenizer = shared()
            parts = np.split(ids.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths(ids))[:-1])
            return pa.array(map(tokenizer.decode, parts), pa.string(), mask=ids.is_null().to_numpy(False))

        def both(texts):
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

        self.encode_udf = F.arrow_udf(encode, ArrayType(IntegerType()), F.ArrowUDFType.SCALAR)
        self.decode_udf = F.arrow_udf(decode, StringType(), F.ArrowUDFType.SCALAR)
        self.both_udf = F.arrow_udf(both, "ids array<int>, decoded string", F.ArrowUDFType.SCALAR)

    def encode(self, text: Column) -> Column:
        """Token ids of a text as an array; null stays null."""
        return self.encode_udf(text)

    def decode(self, ids: Column) -> Column:
        """Text of token ids; null stays null."""
        return self.decode_udf(ids)

    def round_trip(self, text: Column) -> Column:
        """Token ids of a text and what they decode to, as a struct ``ids, decoded``.

        Spark would encode twice if ``decode`` and something else used the same ``encode``.
        """
        return self.both_udf(text)


def tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids, decoded``.

    A null text counts as empty, which has no tokens. Rows that repeat an id or a text are
    encoded each on its own, other columns are ignored, and an empty table gives no rows.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    codec = Codec(documents.sparkSession, path or tokenizer_path(), frequent_words(rows.select("text")))
    coded = rows.select("doc_id", codec.round_trip(F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


def encoded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    return encode_documents(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
