import random
import re

import pytest

from cardledger.llm.contamination import WINDOW, contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def by_hand(text, items):
    """Every window of every item compared with every place of the text."""
    mine, hit, found = words(text), set(), set()
    for item_id, item in items:
        whole = words(item)
        for window in [whole[i : i + WINDOW] for i in range(max(len(whole) - WINDOW + 1, 1))] if whole else []:
            for at in range(len(mine) - len(window) + 1):
                if mine[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found |= {str(item_id)} - {"None"}
    return len(mine), len(hit), sorted(found), bool(hit)


def check(spark, documents, items):
    docs = spark.createDataFrame(documents, "doc_id long, text string, window string")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(docs, table).collect()
    assert len(found) == len(documents)
    got = sorted((repr(r.doc_id), r.n_words, r.n_hit, r["items"], r.contaminated) for r in found)
    assert got == sorted((repr(i), *by_hand(text, items)) for i, text, _ in documents)
    assert all(r.n_items == len(r["items"]) for r in found)


def test_odd_rows(spark):
    passage = "One two three, four FIVE six-seven eight nine ten eleven Élan twelve"
    items = [
        (1, passage),
        (1, passage),
        (10, passage + " and more"),
        (2, "short item"),
        (3, "Single"),
        (4, None),
        (5, " ,. "),
        (None, "an item without an id has words of its own to be found"),
        (6, "the the the the the the the the the the the the"),
    ]
    documents = [
        (1, passage, "a"),
        (1, passage, "a"),
        (2, "x " + passage.lower() + " y " + passage, None),
        (3, None, None),
        (4, "", None),
        (None, "A short item. single", None),
        (None, "nothing of that", None),
        (5, "an item without an id has words of its own to be", None),
        (6, "the " * 40, None),
        (7, passage.replace("Élan", "élan"), None),
        (8, "filler " * 30_000 + passage, None),
    ]
    check(spark, documents, items)


def test_random_texts(spark):
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choice("abc") for _ in range(n))
    items = [(i, text(draw.choice([1, 4, 11, 14]) if i else 13)) for i in range(6)]
    documents = [(i, text(draw.randint(0, 400)), None) for i in range(60)]
    check(spark, documents, items)
    check(spark, documents, [item for item in items if len(item[1]) > 20])


@pytest.mark.parametrize("documents, items", [([], [(1, "a b")]), ([(1, "a b", None)], [])])
def test_empty_tables(spark, documents, items):
    check(spark, documents, items)
