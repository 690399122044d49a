"""Exact deduplication with keyed streaming state on disk.

Arrivals (digest, document id, content locator) stream into state that is kept per digest
without expiry in RocksDB: how often the content came, the largest document id that holds
it, and where that row's content lies. A digest that came more than once is a hit, and every
hit is confirmed by comparing full texts. Contents that differ under one digest are told
apart by the texts themselves.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.common import if_small, read_corpus
from cardledger.session import new_work_dir

#: State on disk, without space set aside in advance: there is a small store for each partition.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: Copies of one text that are compared with their keeper in one group.
GROUP_ROWS = 1000


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def keyed_state(arrivals: DataFrame, work_dir: str) -> DataFrame:
    """Stream ``arrivals`` into state per digest: ``digest, keeper (doc_id, place), group_size``.

    Calling it again with the same ``work_dir`` resumes: only arrivals that are new to the
    checkpoint are consumed, and the state found there is carried on.
    """
    spark = arrivals.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        seen = arrivals.groupBy("digest").agg(
            F.max(F.struct("doc_id", "place")).alias("keeper"), F.count("*").alias("group_size")
        )
        query = (
            seen.writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        state = spark.read.format("statestore").load(f"{work_dir}/checkpoint")
        return state.select(
            "key.digest", F.col("value.max").alias("keeper"), F.col("value.count").alias("group_size")
        ).checkpoint()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def exact_duplicates(documents: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, keep_id, group_size, kept, text_sha256, place``.

    ``documents`` is read straight from files and has ``doc_id`` and ``text``; other columns
    are ignored. A null text counts as empty, and empty texts equal each other. Of equal
    texts the row with the largest ``doc_id`` stays (null ids come last; of rows that repeat
    an id, the last by file and position), so exactly one row of a group is ``kept``.
    ``place`` (file and row) names a row even where ids repeat. An empty table gives no rows.
    """
    spark = documents.sparkSession
    work_dir = new_work_dir(spark, "exact")
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    content = documents.select(
        documents["doc_id"], F.coalesce(documents["text"], F.lit("")).alias("text"), place.alias("place")
    ).withColumn("digest", digest(F.col("text")))

    log = f"{work_dir}/arrivals"
    content.select("digest", "doc_id", "place", F.sha2("text", 256).alias("text_sha256")).write.parquet(log)
    arrivals = spark.read.parquet(log)
    state = keyed_state(spark.readStream.schema(arrivals.schema).parquet(log), work_dir)

    collided = differing_digests(content, state).checkpoint()
    groups = arrivals.join(state, "digest")
    if not collided.isEmpty():
        shared = content.join(F.broadcast(collided) if collided.count() <= GROUP_ROWS else collided, "digest")
        by_text = shared.groupBy("text").agg(
            F.max(F.struct("doc_id", "place")).alias("keeper"), F.count("*").alias("group_size")
        )
        apart = shared.join(by_text, "text").withColumn("text_sha256", F.sha2("text", 256))
        groups = groups.join(collided, "digest", "left_anti").unionByName(apart.select(groups.columns))
    return groups.select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("keeper.place")).alias("kept"),
        "text_sha256",
        "place",
    )


def differing_digests(content: DataFrame, state: DataFrame) -> DataFrame:
    """Digests whose rows do not all hold the same bytes.

    Only rows whose digest came more than once are read for it. Each is compared with its
    keeper's text; a large group is cut into parts, each with its own copy of that text.
    """
    hits = state.where("group_size > 1").withColumn("parts", F.ceil(F.col("group_size") / GROUP_ROWS))
    rows = content.join(if_small(hits), "digest").select(
        "digest", "text", "parts", "place", (F.col("place") == F.col("keeper.place")).alias("is_keeper")
    )
    keepers = rows.where("is_keeper").select(
        "digest", F.col("text").alias("kept_text"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    copies = rows.where("not is_keeper").withColumn("part", F.pmod(F.xxhash64("place"), F.col("parts")))
    return copies.join(keepers, ["digest", "part"]).where("text != kept_text").select("digest").distinct()


def exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical documents of the whole corpus, with the document of each that stays."""
    found = exact_duplicates(read_corpus(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """``documents`` without copies: the rows that ``exact_duplicates`` keeps, unchanged."""
    place = F.struct(documents["_metadata.file_path"].alias("file"), documents["_metadata.row_index"].alias("row"))
    copies = if_small(exact_duplicates(documents).where("not kept").select("place").checkpoint())
    return documents.join(copies, place == copies["place"], "left_anti")
