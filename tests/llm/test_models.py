"""Toxicity, quality and URL verdicts: accuracy on held-out rows, and odd rows."""

import itertools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cardledger.llm import quality, toxicity, urls


def accuracy(spark, folder, found, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").groupBy(label).agg(F.avg("predicted").alias("share")).collect()
    return {row[label]: row.share for row in rows}


def test_held_out_documents(spark, sf01):
    toxic = accuracy(spark, sf01, toxicity.toxic_documents(spark, sf01), "toxic")
    assert toxic[1] > 0.7 and toxic[0] < 0.03
    good = accuracy(spark, sf01, quality.document_quality(spark, sf01), "quality")
    assert good[1] > 0.95 and good[0] < 0.1


def test_marginals_equal_the_sum_over_all_labellings():
    draw = np.random.default_rng(0)
    field = toxicity.Field({}, 0.0, draw.normal(size=(2, 2)))
    texts = [draw.normal(size=n) for n in (4, 0, 1, 6, 4)]
    for emissions, odds in zip(texts, field.marginals(texts)):
        weight = {0: np.zeros(len(emissions)), 1: np.zeros(len(emissions))}
        for labels in itertools.product((0, 1), repeat=len(emissions)):
            score = np.exp(emissions @ labels + sum(field.moves[a, b] for a, b in itertools.pairwise(labels)))
            for at, label in enumerate(labels):
                weight[label][at] += score
        if len(emissions):
            assert np.allclose(odds, np.log(weight[1] / weight[0]))


def test_odd_documents(spark):
    rows = [(1, None, 3), (2, "", 3), (2, "", 3), (None, "word " * 30_000, 3), (4, "\n \u3000", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score int")
    for scored in (
        toxicity.score_texts(documents, toxicity.learn([])),
        quality.score_texts(documents, quality.learn(quality.feature_rows([]), np.zeros(0, bool))),
        quality.score_texts(documents, quality.learn(quality.feature_rows(["good words here", "| | |"]), np.array([True, False]))),
    ):
        scores = [r.score for r in scored.collect()]
        assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)


def test_toxic_rows_go_and_others_with_their_id_stay(spark):
    """The insults and the other words are made up for the test."""
    clean = [f"word{i} stands by thing{i % 7} and more{i % 11}" for i in range(60)]
    toxic = [f"word{i} you zorgnak thing{i % 7}" for i in range(60)]
    rows = [(i, text) for i, text in enumerate(clean + toxic)]
    labels = spark.createDataFrame([(i, int(i >= 60)) for i, _ in rows], "doc_id long, toxic int")
    odd = [(1, "word3 you zorgnak thing4"), (None, None), (None, "word5 you zorgnak")]
    documents = spark.createDataFrame([(*row, 0.5) for row in rows + odd], "doc_id long, text string, score double")
    kept = toxicity.drop_toxic(documents, labels)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([*enumerate(clean), (0, "")])


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(documents, labels).count() == 0
    assert quality.score_texts(documents, quality.learn(*quality.labelled_features(documents.selectExpr("text", "1 label")))).count() == 0
    one = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id long, text string")
    assert toxicity.drop_toxic(one, labels).count() == 3


def test_urls(spark):
    rows = [
        ("https://Shop.Example.com/en/1?x=/", "shop.example.com", "/en/1", "example.com/en/", "block"),
        ("http://www.example.com/en/#a", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("x://a.net/es", "a.net", "/es", None, None),
        ("x://a.net/fr/b", "a.net", "/fr/b", "net/fr/", "block"),
        ("https://example.com", "example.com", "", None, None),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, r[0], "<p>free bets</p>", "x") for i, r in enumerate(rows)], "page_id long, url string, html string, rule string")
    found = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(rows):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_names_are_cut_into_words():
    segmenter = urls.Segmenter({"free": 50, "bets": 20, "the": 90, "ebb": 1})
    assert segmenter.words("freebets/The-free") == ["free", "bets", "the", "free"]


def test_names_are_cut_at_the_least_cost():
    """Against all ways to cut short names made of few letters."""
    draw = random.Random(5)
    counts = {"".join(draw.choices("ab", k=draw.randint(1, 4))): draw.randint(1, 900) for _ in range(9)}
    segmenter, total = urls.Segmenter(counts), sum(counts.values()) + 1

    def cost(words):
        return sum(math.log(total / counts[w]) if w in counts else math.log(total) + len(w) * math.log(10) for w in words)

    for name in ("".join(draw.choices("abc", k=draw.randint(1, 9))) for _ in range(60)):
        ends = [[*places, len(name)] for n in range(len(name)) for places in itertools.combinations(range(1, len(name)), n)]
        cuts = [[name[a:b] for a, b in zip([0, *places], places)] for places in ends]
        found = segmenter.split(name)
        assert "".join(found) == name
        assert math.isclose(cost(found), min(map(cost, cuts)))


def test_long_words_and_long_urls(spark):
    """Words of any length count, repeated rows are judged alike, and a very long name is one word if nothing in it is known."""
    word = "donaudampfschifffahrtsgesellschaft"
    rows = [("x://net/es/" + word, word), ("x://com/other", ""), (f"x://q.org/{word}other", ""), (f"x://q.org/{word}other", "")]
    rows += [("x://q.org/" + "z" * 20_000, None)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    found = {row.page_id: row for row in urls.judge_urls(pages).collect()}
    assert urls.Segmenter({word: 1}).words(word + "other") == [word, "other"]
    assert found[2].block_odds == found[3].block_odds
    assert found[4].verdict in ("allow", "block") and len(found[4].path) == 20_001


def test_rare_words_of_urls_count(spark):
    """Words that are seen once, beside many others that are seen more often."""
    others = ["".join(letters) for letters in itertools.islice(itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=4), 50_001)]
    html = " ".join([*others, *others, "zebra", "stripes"])
    texts = {"allow": "/".join([*others, *others, "zebra"]), "block": "stripes/zebra/stripes"}
    places = [f"x://com/{texts['allow']}", f"x://net/es/{texts['block']}", "x://q.org/zebrastripes", "x://q.org/stripes/unseen"]
    pages = spark.createDataFrame([(i, url, "" if i else html) for i, url in enumerate(places)], "page_id long, url string, html string")
    found = {row.page_id: row for row in urls.judge_urls(pages).collect()}

    segmenter = urls.Segmenter(Counter(html.split()))
    counts = {label: Counter(segmenter.words(text)) for label, text in texts.items()}
    known = len(counts["allow"] | counts["block"])
    chance = {label: lambda w, c=c: math.log((c[w] + 1) / (c.total() + known)) for label, c in counts.items()}
    for page_id, words in ((2, ["zebra", "stripes"]), (3, ["stripes"])):
        expected = sum(chance["block"](w) - chance["allow"](w) for w in words)
        assert math.isclose(found[page_id].block_odds, expected, rel_tol=1e-9)
        assert found[page_id].verdict == "block"


def test_quality_is_learned_from_every_labelled_document(spark, monkeypatch):
    # Made-up texts; in small parts, so that the ranking is put together from several.
    monkeypatch.setattr(quality, "TRAINING_DOCUMENTS", 50)
    rows = [(i, "| = | {} " * 5 if i % 4 == 0 else "plain words that say something, at length. " * (1 + i % 5), int(i % 4 > 0)) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label int")
    ranking = quality.fit(documents, documents.select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in quality.score_texts(documents, ranking).collect()}
    assert all((scores[i] >= quality.GOOD) == bool(label) for i, _, label in rows)
