"""Counts equal those of a plain greedy longest match."""

from hypothesis import given
from hypothesis import strategies as st

from cardledger.llm.wordpiece import PieceCounter, corpus_token_counts, count_pieces


def greedy(pieces: set[bytes], word: bytes) -> int:
    count = at = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 0
        at, count = end, count + 1
    return count


words = st.binary(min_size=1, max_size=7).map(lambda b: bytes(97 + x % 3 for x in b))


@given(st.sets(words, max_size=12), st.sets(words, max_size=6), st.lists(words, max_size=20))
def test_counts_equal_greedy_matching(inner, starts, tried):
    pieces = inner | {b" " + w for w in starts} | {b" "}
    counter = PieceCounter(pieces)
    for word in tried:
        assert counter.count(b" " + word) == greedy(pieces, b" " + word)


def test_odd_rows(spark):
    rows = [(1, "ab abc x", 5), (2, None, 5), (3, " \n ", 5), (None, "ab", 5), (1, "ab abc x", 5), (4, "ab" * 50_000, 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = count_pieces(documents, [b" ab", b"ab", b"c"])
    expected = [(1, 3, 4, 1), (2, 0, 0, 0), (3, 0, 0, 0), (None, 1, 1, 0), (1, 3, 4, 1), (4, 1, 50_000, 0)]
    assert [tuple(row) for row in found.collect()] == expected
    assert count_pieces(documents.limit(0), [b"a"]).count() == 0


def test_corpus(spark, sf001):
    found = corpus_token_counts(spark, sf001).collect()
    assert len(found) == 200
    assert all(row.n_words <= row.n_tokens and row.n_unknown == 0 for row in found)
