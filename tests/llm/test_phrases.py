import random
import re
from collections import Counter, defaultdict

import numpy as np

from cardledger.llm.phrases import Words, collocations

LOWER = {c: c + 32 for c in range(65, 91)}


def by_hand(rows, support, top, longest=5):
    """All phrases counted, cut and compared one by one."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                counts[lang or "und"].update(tuple(words[i:j]) for j in range(i + 1, min(i + longest, len(words)) + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        kept = []
        for p, a in candidates.items():
            inside = any(
                b >= a and len(q) > len(p) and p in [q[i : i + len(p)] for i in range(len(q))] for q, b in candidates.items()
            )
            if not inside:
                cuts = [(1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(found)


def check(spark, rows, support, top=2000, shards=4):
    table = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, phrase string")
    found = sorted(tuple(row) for row in collocations(table, support, top, shards=shards).collect())
    assert found == by_hand(rows, support, top)
    return found


def test_random_texts(spark):
    draw = random.Random(5)
    words = ["the", "The", "of", "a", "é", "É", "x.y", "end.", "stop!", "ten", "tab\ttab", "line\nline", "—"]
    text = lambda: " ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randint(0, 60)))
    rows = [(draw.choice(["en", "fr", None]), text()) for _ in range(200)]
    assert len(check(spark, rows, 6)) > 100
    check(spark, rows, 20, top=5, shards=7)
    check(spark, rows, 1000)


def test_odd_rows(spark):
    copy = "one two three four five six seven"
    rows = [("en", copy)] * 5 + [("en", None), ("en", ""), (None, ".,;"), (None, copy), ("und", copy), ("fr", "word " * 50_000)]
    found = check(spark, rows, 2)
    assert ("und", 1) in {row[:2] for row in found}


def test_empty_table(spark):
    check(spark, [], 1)


def test_words_are_hashed_side_by_side():
    letters = ["a", "B", "\0", "é", "x" * 7, "-" * 63]
    texts = ["".join(random.Random(i).choices(letters, k=i % 12 + 1)) for i in range(3000)]
    texts += ["a", "a\0", "\0a", "", "Two  words.\t\tone", *("y" * n for n in range(1, 200))]
    words = Words(texts)
    found = words.phrases(np.arange(len(words.starts)), 1)
    assert found == re.findall(rb"[^ .\t]+|\.", ".".join([*texts, ""]).encode().lower())
    digests = dict(zip(found, words.digests.tolist()))
    assert [digests[word] for word in found] == words.digests.tolist()
    assert len(set(digests.values())) == len(digests)
    assert digests[b"."] == 0
    assert words.phrases(np.array([found.index(b"two")]), 2) == [b"two words"]
