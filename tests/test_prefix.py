"""Two-level running totals split a hot group over many chunks and still add up exactly."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardledger.operators.prefix import range_chunks, running_ranges


def _rows(spark):
    # Made-up rows for this test: group "hot" holds a third of them, with ties broken by seq.
    hot = spark.range(0, 30000).select(F.lit("hot").alias("g"), F.col("id").alias("seq"), (F.col("id") % 5).alias("q"))
    cold = spark.range(0, 60000).select(
        F.concat(F.lit("k"), (F.col("id") % 997).cast("string")).alias("g"), F.col("id").alias("seq"),
        (F.col("id") % 3).alias("q"),
    )
    return hot.unionByName(cold)


def test_hot_group_spreads_over_chunks(spark):
    chunked = range_chunks(_rows(spark), ["g", "seq"], chunks=16)
    hot_chunks = chunked.where("g = 'hot'").select("_chunk").distinct().count()
    assert hot_chunks >= 4


def test_ranges_equal_plain_running_sum(spark):
    from pyspark.sql import Window

    rows = _rows(spark)
    got = running_ranges(rows, ["g"], ["seq"], "q", chunks=16).select("g", "seq", "lo", "hi")
    w = Window.partitionBy("g").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = rows.select("g", "seq", (F.sum("q").over(w) - F.col("q")).alias("lo"), F.sum("q").over(w).alias("hi"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rows_between_passes_take_little_space(spark):
    rows = _rows(spark).withColumn("g", F.concat("g", F.lit(" of a set with a long name" * 4)))
    before = _shared_bytes(spark)
    range_chunks(rows, ["g", "seq"], chunks=4)
    assert _shared_bytes(spark) - before < 40 * rows.count()


def _shared_bytes(spark) -> int:
    path = spark._jvm.org.apache.hadoop.fs.Path(spark.sparkContext.getCheckpointDir())
    return path.getParent().getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path.getParent()).getLength()
