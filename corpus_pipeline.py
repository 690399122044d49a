"""Preparation of a training corpus, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with their
columns; the last one returns their encoding. Between stages the documents are written as
Parquet and read again, so that each stage starts from files.
"""

from pyspark.sql import DataFrame, SparkSession

from cardledger.llm.bpe import encode_documents
from cardledger.llm.common import read_corpus
from cardledger.llm.exact import drop_exact_copies
from cardledger.llm.mixing import mix_documents
from cardledger.llm.ngram_join import drop_near_copies
from cardledger.llm.toxicity import drop_toxic
from cardledger.session import new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, as learned from the ``labels`` of the corpus."""
    return drop_toxic(docs, read_corpus(spark, folder, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of identical documents."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: 80 % of their five-word shingles are shared."""
    return drop_near_copies(docs, length=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of what is left, with their number and the text that they decode to."""
    return encode_documents(docs)


STAGES = [
    ("drop toxic documents", without_toxic),
    ("drop exact copies", without_copies),
    ("drop near copies", without_near_copies),
    ("mix sources", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
