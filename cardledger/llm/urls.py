"""URL filter: rules first, then a classifier on the words in hosts and paths.

Names such as ``freebets`` are cut into words by a unigram model: of all ways to cut, the one
with the most probable words wins (Viterbi). Word frequencies come from the text of the pages
themselves. URLs that no rule covers are judged by multinomial naive Bayes on these words,
trained on the URLs that the rules decide. Both models keep every word: their counts stay in
tables, which are joined with the different names of the URLs.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.common import if_small, read_corpus

ALLOW, BLOCK = "allow", "block"
#: Verdicts for hosts with their subdomains and the paths below; the longest rule that fits wins.
RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)
#: First letters of a word by which names are searched for it.
KEY = 24

TAGS = re.compile(r"<(script|style)\b.*?</\1>|<[^>]*>", re.DOTALL | re.IGNORECASE)
LETTERS = re.compile(r"[a-z]+")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, CAPITALS, CAPITALS.lower()), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for decision, name in sorted(rules, key=lambda r: len(r[1])):
        domain, _, below = name.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{below}")
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def count_words(html: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs in all pages, given as a table of one column."""

    def count(batches):
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(page_words(text or ""))
        columns = pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())
        yield pa.RecordBatch.from_arrays(list(columns), ["word", "n"])

    return html.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def page_words(html: str) -> list[str]:
    return LETTERS.findall(TAGS.sub(" ", html).lower())


class Segmenter:
    """Cuts names into the most probable words, given how often words occur.

    ``counts`` may lack words that are no part of the names, if ``total`` says how many there are in all.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None):
        total = (sum(counts.values()) if total is None else total) + 1
        self.costs = {word: math.log(total / n) for word, n in counts.items()}
        self.lengths = sorted({len(word) for word in counts}, reverse=True)
        # An unseen word costs more with each letter than any cut into seen ones is likely to.
        self.unseen, self.letter = math.log(total), math.log(10)

    def split(self, name: str) -> list[str]:
        best, cut = [0.0], [0]
        # Where an unseen word had best begin: the cost up to there, less that of the letters before it.
        begin = (0.0, 0)
        for end in range(1, len(name) + 1):
            options = [(begin[0] + self.unseen + self.letter * end, begin[1])]
            for length in self.lengths:
                if length <= end and (word := name[end - length : end]) in self.costs:
                    options.append((best[end - length] + self.costs[word], end - length))
            cost, start = min(options)
            best.append(cost)
            cut.append(start)
            begin = min(begin, (cost - self.letter * end, end))
        words, end = [], len(name)
        while end:
            words.append(name[cut[end] : end])
            end = cut[end]
        return words[::-1]

    def words(self, names: str) -> list[str]:
        """Words of all the names in a text."""
        return [word for name in LETTERS.findall(names.lower()) for word in self.split(name)]


def names_in(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("([a-z]+)"))


def words_in_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``names (id, name, allow, block)`` with ``word``: a row for each word that a name is cut into."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    ends = F.expr(f"transform(sequence(1, length(name)), start -> substring(name, start, {KEY}))")
    ends = names.select("id", F.explode(ends).alias("rest"))
    pieces = ends.select("id", F.explode(F.expr("transform(sequence(1, length(rest)), size -> left(rest, size))")).alias("key"))
    # A longer word is found by its first letters; if the name goes on differently, it is of no use there, nor harm.
    known = counts.withColumn("key", F.left("word", F.lit(KEY))).join(if_small(pieces), "key")
    known = known.groupBy("id").agg(F.collect_set(F.struct("word", "n")).alias("known"))

    def cut(batches):
        for batch in batches:
            found = [
                Segmenter({word["word"]: word["n"] for word in known or ()}, total).split(name)
                for name, known in zip(*(batch.column(c).to_pylist() for c in ("name", "known")))
            ]
            columns = [batch.column(c) for c in ("name", ALLOW, BLOCK)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(pa.string()))], ["name", ALLOW, BLOCK, "cut"])

    rows = names.join(known, "id", "left").mapInArrow(cut, f"name string, {ALLOW} long, {BLOCK} long, cut array<string>")
    return rows.select("name", ALLOW, BLOCK, F.explode("cut").alias("word"))


def name_odds(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name, odds``: what the words of a name add to the log-odds that its URL is to be blocked.

    ``names (id, name, allow, block)`` says how often a name is in allowed and in blocked URLs.
    Every word has one added count for each verdict; words in neither say nothing.
    """
    words = words_in_names(names, counts).checkpoint()
    seen = words.groupBy("word").agg(F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK))
    seen = seen.where(F.col(ALLOW) + F.col(BLOCK) > 0).checkpoint()
    known, *totals = seen.agg(F.count("*"), F.sum(ALLOW), F.sum(BLOCK)).first()
    allow, block = (F.log((F.col(c) + 1) / F.lit((n or 0) + known)) for c, n in zip((ALLOW, BLOCK), totals))
    odds = words.join(if_small(seen.select("word", (block - allow).alias("odds"))), "word", "left")
    return odds.groupBy("name").agg(F.sum(F.coalesce("odds", F.lit(0.0))).alias("odds"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_odds`` for each row of ``pages`` (``page_id, url, html``).

    ``verdict`` is that of the longest rule that fits, else the classifier's: block where the
    log-odds are above 0. A null URL and one without ``://`` have an empty host and path and
    are judged by the classifier's prior. Rows that repeat are judged each, other columns
    are ignored, an empty table gives no rows.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumn("rule", rule).withColumn("ruling", verdict)
    ruled = ruled.withColumn("names", F.concat(F.regexp_replace("host", r"[^.]*$", ""), "path"))
    # Rows may repeat: the number of a row, settled by the checkpoint, tells them apart.
    ruled = ruled.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    # What a rule names itself says nothing about other URLs: learn from the rest of the host and path.
    rest = F.concat(
        F.expr("left(host, length(host) - length(substring_index(rule, '/', 1)))"),
        F.expr("substring(path, length(rule) - instr(rule, '/') + 2)"),
    )
    decided = ruled.where("ruling is not null")
    urls = {row.ruling: row["count"] for row in decided.groupBy("ruling").count().collect()}
    prior = math.log((urls.get(BLOCK, 0) + 1) / (urls.get(ALLOW, 0) + 1))
    learned = [(F.col("ruling") == label).cast("long").alias(label) for label in (ALLOW, BLOCK)]
    others = [F.lit(0).cast("long").alias(label) for label in (ALLOW, BLOCK)]
    names = decided.select(F.explode(names_in(rest)).alias("name"), *learned).unionByName(
        ruled.select(F.explode(names_in(F.col("names"))).alias("name"), *others)
    )
    names = names.groupBy("name").agg(F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK))
    names = names.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    odds = name_odds(names, count_words(pages.select("html")).checkpoint()).checkpoint()

    parts = ruled.select("row", F.explode(names_in(F.col("names"))).alias("name"))
    sums = parts.join(if_small(odds), "name").groupBy("row").agg(F.sum("odds").alias("odds"))
    judged = ruled.join(sums, "row", "left").withColumn("block_odds", F.coalesce("odds", F.lit(0.0)) + prior)
    own = F.when(F.col("block_odds") > 0, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruling", own).alias("verdict"), "block_odds")


def filtered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(read_corpus(spark, folder, "pages"))
