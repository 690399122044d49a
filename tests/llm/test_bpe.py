"""Encoding and decoding agree with the tokenizer's own library, for any text."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer as Library

import corpus_pipeline
from cardledger.llm.bpe import Codec, Tokenizer, encode_documents, encoded_corpus, frequent_words, tokenizer_path
from cardledger.llm.lexicon import Lexicon, compile_lexicon


@pytest.fixture(scope="module")
def library():
    return Library.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(tokenizer_path()).open()


def ids(tokenizer, text):
    return list(memoryview(tokenizer.encode([text])[0]).cast("i"))


ODD = [
    "",
    " ",
    "   ",
    "a  b   c \n d\n\n  e  ",
    " x\x1c y\x1d\x1d z\x85\x85q\u3000\u3000 w",
    "c\xa0d\xa0e \xa0 \xa0 \xa0b",
    "a\tb\tc\td\te     f",
    "it's they'll 'tis don't  's",
    "made <|endoftext|> up <|endoftext|><|endoftext|>",
    "x" * 5000,
    "ab" * 3000 + "é" * 500,
    "\0\0 � 😀😀 12 345 ½²",
]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(library, tokenizer, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert ids(tokenizer, text) == expected
    assert tokenizer.decode(np.array(expected, int)) == library.decode(expected, skip_special_tokens=False) == text


def test_every_character_is_cut_as_the_library_cuts_it(library, tokenizer):
    letters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(letters), 4096):
        text = "".join(f"a{c}b {c}  {c}1" for c in letters[start : start + 4096])
        assert ids(tokenizer, text) == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab the'sé \n\t .,1Ω😀"), max_size=200))
def test_random_texts(library, tokenizer, text):
    assert ids(tokenizer, text) == library.encode(text, add_special_tokens=False).ids


@given(st.dictionaries(st.binary(max_size=6), st.binary(max_size=3).map(lambda b: b * 4), max_size=60), st.binary())
def test_lexicon_holds_exactly_its_words(entries, other):
    lexicon = Lexicon(compile_lexicon(entries))
    assert lexicon.find([*entries, other]) == [*entries.values(), entries.get(other)]


def test_lexicon_shares_endings():
    words = [a + b for a in ("un", "re", "over") for b in ("load", "loading", "loaded")]
    block = compile_lexicon({w.encode(): b"1234" for w in words})
    apart = sum(len(compile_lexicon({w.encode(): b"1234"})) for w in words)
    assert len(block) < apart / 2


def test_documents(spark, library):
    texts = [None, "", "the cat and the cat", "the cat and the cat", "zyxxyz <|endoftext|> unseen", "long " * 20_000]
    rows = [(i, text, "kept apart", 7) for i, text in enumerate(texts)] + [(None, "the", "", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")
    found = {row.doc_id: row for row in encode_documents(documents).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert (found[i].n_tokens, found[i].ids, found[i].decoded) == (len(expected), expected, text or "")
    assert encode_documents(documents.limit(0)).count() == 0


def test_prepared_corpus_holds_token_ids(spark, library, tmp_path):
    documents = spark.createDataFrame([(1, "the cat"), (2, None)], "doc_id long, text string")
    corpus_pipeline.encoded(spark, documents, "").write.parquet(str(tmp_path / "encoded"))
    found = {row.doc_id: row.ids for row in spark.read.parquet(str(tmp_path / "encoded")).collect()}
    assert found == {1: library.encode("the cat", add_special_tokens=False).ids, 2: []}


def test_columns_keep_null_and_return_ids(spark):
    codec = Codec(spark, tokenizer_path())
    rows = spark.createDataFrame([("the cat",), (None,)], "text string")
    coded = rows.select("text", codec.encode(rows.text).alias("ids"))
    assert [r.ids for r in coded.collect()] == [[1169, 3797], None]
    assert [r.back for r in coded.select(codec.decode(coded.ids).alias("back")).collect()] == ["the cat", None]


def test_frequent_words_come_from_all_rows(spark):
    texts = spark.createDataFrame([("the cat the",), (None,), ("cat a the cat",), ("a the b",)], "text string").repartition(3)
    assert frequent_words(texts, 2) == [" the", " cat"]


def test_corpus_round_trip(spark, library, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    expected = {}
    for row in documents.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        digests = (hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), row.text or ""))
        expected[row.doc_id] = (len(ids), *digests)
    found = encoded_corpus(spark, sf001).collect()
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in found} == expected


def test_words_merged_side_by_side(library, tokenizer):
    words = [f"{a}{b}{'ing' * c}é".encode() for a in ("walk", "xq", "Th") for b in range(40) for c in range(20)]
    words += [b"a", b"", *(bytes([n]) for n in range(97, 123)), *([b"again"] * 40)]
    merged = tokenizer.merge_all(words)
    assert merged == [tokenizer.merge(word) for word in words]
    letters = [i for i, word in enumerate(words) if word.startswith(b"walk0i")]
    assert letters
    for i in letters:
        found = list(memoryview(tokenizer.encode([words[i].decode()])[0]).cast("i"))
        assert found == library.encode(words[i].decode(), add_special_tokens=False).ids


def test_memory_of_many_different_words_is_bounded(tokenizer):
    texts = [" ".join(f"{i:x}z" for i in range(start, start + 20_000)) for start in range(0, 600_000, 20_000)]
    sizes = []
    for text in texts:
        tokenizer.encode([text])
        sizes.append(len(tokenizer.memory))
    assert max(sizes) < 200_000
