"""Exact groups: which copy stays, and contents that share a digest."""

from pyspark.sql import functions as F

from cardledger.llm.exact import drop_exact_copies, exact_duplicates

ROWS = [(1, "a", 9), (7, "a", 9), (3, "a", 9), (4, None, 9), (5, "", 9), (6, "b", 9), (6, "b", 9), (None, "c", 9), (8, "x" * 300_000, 9)]


def written(spark, folder, rows):
    path = str(folder / "documents")
    spark.createDataFrame(rows, "doc_id long, text string, group_size int").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def summary(found):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()), key=str)


EXPECTED = sorted(
    [(1, 7, 3, False), (7, 7, 3, True), (3, 7, 3, False), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 2, False),
     (6, 6, 2, True), (None, None, 1, True), (8, 8, 1, True)],
    key=str,
)


def test_groups(spark, tmp_path):
    documents = written(spark, tmp_path, ROWS)
    assert summary(exact_duplicates(documents)) == EXPECTED
    kept = drop_exact_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["5", "6", "7", "8", "None"]


def test_texts_decide_where_digests_collide(spark, tmp_path):
    weak = exact_duplicates(written(spark, tmp_path, ROWS), lambda text: F.length(text).cast("string").cast("binary"))
    assert summary(weak) == EXPECTED


def test_empty_table(spark, tmp_path):
    assert exact_duplicates(written(spark, tmp_path, [])).count() == 0
