"""Token counts by greedy longest match, without building the pieces.

The vocabulary becomes a trie. Where a word leaves the trie, its node's failure link says
where to go on, and how many pieces are finished by then is known in advance. So each byte is
read once, however often the longest match has to fall back.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.bpe import Tokenizer, tokenizer_path
from cardledger.llm.common import Memory, read_corpus, share_value

ROOT, NONE = 0, -1


class PieceCounter:
    """Counts the greedy pieces of a word, given all pieces as bytes.

    A piece that may only begin a word starts with a space, as the word does.
    """

    def __init__(self, pieces):
        self.moves: dict[int, int] = {}
        nodes, accepting = [(NONE, 0)], set()
        for piece in pieces:
            node = ROOT
            for byte in piece:
                key = node << 8 | byte
                if key not in self.moves:
                    self.moves[key] = len(nodes)
                    nodes.append((node, byte))
                node = self.moves[key]
            if node != ROOT:
                accepting.add(node)
        #: Where to go on when a node has no fitting move, and the pieces finished on the way.
        self.failure, self.popped = [NONE] * len(nodes), [0] * len(nodes)
        for node in self.by_depth(nodes):
            parent, byte = nodes[node]
            if node in accepting:
                self.failure[node], self.popped[node] = ROOT, 1
                continue
            back, count = self.failure[parent], self.popped[parent]
            while back != NONE and (back << 8 | byte) not in self.moves:
                count += self.popped[back]
                back = self.failure[back]
            if back != NONE:
                self.failure[node], self.popped[node] = self.moves[back << 8 | byte], count

    @staticmethod
    def by_depth(nodes: list[tuple[int, int]]) -> list[int]:
        depth = [0] * len(nodes)
        for node in range(1, len(nodes)):
            depth[node] = depth[nodes[node][0]] + 1
        return sorted(range(1, len(nodes)), key=depth.__getitem__)

    def count(self, word: bytes) -> int:
        """Number of pieces of ``word``; 0 if some part of it matches no piece."""
        moves, failure, popped = self.moves, self.failure, self.popped
        node, count = ROOT, 0
        for byte in word:
            while (following := moves.get(node << 8 | byte)) is None:
                count += popped[node]
                node = failure[node]
                if node == NONE:
                    return 0
            node = following
        while node != ROOT:
            count += popped[node]
            node = failure[node]
            if node == NONE:
                return 0
        return count


def count_pieces(documents: DataFrame, pieces: list[bytes]) -> DataFrame:
    """``doc_id, n_words, n_tokens, n_unknown`` of every row of ``documents``.

    Words are separated by ASCII white space and matched on their own, in UTF-8. A word that
    the vocabulary cannot spell counts as one token and as unknown. Null and empty texts
    have zeros; other columns are ignored, repeated rows are counted each.
    """
    shared = share_value(documents.sparkSession, PieceCounter(pieces))

    def count(batches):
        counter = shared()
        lengths = Memory(lambda word: counter.count(b" " + word))
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                counts = [lengths[word] for word in (text or "").encode().split()]
                unknown = counts.count(0)
                rows.append((len(counts), sum(counts) + unknown, unknown))
            columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["doc_id", "n_words", "n_tokens", "n_unknown"]
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(count, "doc_id long, n_words long, n_tokens long, n_unknown long")


def corpus_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy token counts of every document with the pieces of the byte-level tokenizer file."""
    pieces = Tokenizer(tokenizer_path()).pieces.values()
    return count_pieces(read_corpus(spark, folder, "documents"), list(pieces))
