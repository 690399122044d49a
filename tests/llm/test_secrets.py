"""Known forms and random strings. All credentials here are made up for the test."""

import random

from cardledger.llm.secrets import known_spans, likelihood_ratio, scan_texts, transition_counts


def test_known_forms():
    assert known_spans('my Password: "abc123x" ok') == [(3, 21, "assign")]
    assert known_spans("secret: token: abcdefgh") == []
    assert known_spans("api_key=" + "0a" * 12) == [(0, 32, "assign"), (8, 32, "hex")]
    assert known_spans("xAKIA" + "A1" * 8) == [(1, 21, "access")]
    assert known_spans("AKIAABC " + "f" * 23 + " to\u212aen=abcdefgh") == []


def test_random_strings(spark):
    draw = random.Random(1)
    keys = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(200)]
    plain = [" ".join(f"{a}_{b}_handler_value" for a in ("read", "write") for b in ("user", "order", "price"))] * 50
    hidden = "".join(draw.choices("0123456789abcdef", k=22))
    texts = [f"é token = {key}" for key in keys] + plain + [f"see {hidden} here", None, ""]
    documents = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, found string")
    ratio = likelihood_ratio(transition_counts(documents.select("text")))
    found = {r.doc_id: [tuple(s) for s in r.found] for r in scan_texts(documents, ratio).collect()}
    assert found[0] == [(2, 50, "assign"), (10, 50, "hex")]
    assert found[250] == [(4, 26, "random")]
    assert not any(found[i] for i in [*range(200, 250), 251, 252])
    empty = documents.limit(0)
    assert scan_texts(empty, likelihood_ratio(transition_counts(empty.select("text")))).count() == 0
