"""Exact deduplication with a stream whose state never forgets a text."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.text import ascii_lower, if_small, pick
from basketry.session import materialize, work_dir

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ARRIVALS = "text_sha256 string, doc_id long, file string"

class DigestCollision(ValueError):
    """Two different texts have the same digest."""


def normalized() -> Column:
    """The text as copies are compared: A-Z lower-cased, null as empty."""
    return ascii_lower(F.coalesce(F.col("text"), F.lit("")))


def arrivals(docs: DataFrame) -> DataFrame:
    """Digest, id and file (where its bytes lie) of each document."""
    return pick(docs, "doc_id", "text").select(
        F.sha2(normalized(), 256).alias("text_sha256"), "doc_id", F.input_file_name().alias("file")
    )


def remember(spark: SparkSession, folder: str) -> DataFrame:
    """Read what is new in ``folder``/arrivals into the keyed state and return the state.

    The state has no expiry and lies on disk: per digest the largest doc_id
    with its file, and the number of documents.  Its checkpoint is in
    ``folder``, so a stopped run goes on where it was and a later one adds to it.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Without this every state partition reserves several megabytes of disk.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    seen = session.readStream.schema(ARRIVALS).parquet(f"{folder}/arrivals")
    groups = seen.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "file")).alias("keeper"), F.count("*").alias("group_size")
    )
    (groups.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{folder}/state")
     .trigger(availableNow=True).start().awaitTermination())
    groups = f"{folder}/groups/{uuid4().hex}"
    state = session.read.format("statestore").load(f"{folder}/state").select("key.*", "value.*")
    state.toDF("text_sha256", "keeper", "group_size").write.parquet(groups)
    return spark.read.parquet(groups)


def check_bytes(docs: DataFrame, repeated: DataFrame) -> None:
    """Compare the whole texts behind every digest in ``repeated``; raise if two differ."""
    texts = pick(docs, "text").select(normalized().alias("text"), F.sha2(normalized(), 256).alias("text_sha256"))
    keys = if_small(repeated.select(F.xxhash64("text_sha256").alias("key")))
    different = (
        texts.join(keys, F.xxhash64("text_sha256") == F.col("key"), "left_semi")
        .groupBy("text_sha256").agg(F.min("text").alias("least"), F.max("text").alias("most"))
        .filter("least != most").select("text_sha256").first()
    )
    if different:
        raise DigestCollision(f"different texts have the digest {different[0]}")


def mark_copies(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """For each document the copy of its text that stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    and ``keep_file``, the file with the text that stays.  Texts are equal
    when identical after lower-casing A-Z; null counts as empty.  Of equal
    texts the largest ``doc_id`` stays; rows that share it stay together.

    ``folder`` on shared storage holds the state.  Give the same one again
    with a new delivery of documents, and these are compared with all
    earlier ones too.  By default every call starts afresh.  Where a digest
    has been seen before, the bytes of this delivery's texts are compared.
    """
    spark = docs.sparkSession
    folder = folder or work_dir(spark, "copies")
    arrivals(docs).write.mode("append").parquet(f"{folder}/arrivals")
    seen = remember(spark, folder)
    check_bytes(docs, seen.filter("group_size > 1"))
    return arrivals(docs).join(seen, "text_sha256").select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size",
        (F.col("doc_id") == F.col("keeper.doc_id")).alias("kept"), "text_sha256", F.col("keeper.file").alias("keep_file"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text.

    Rows are told apart by ``doc_id`` and text: another text with the
    ``doc_id`` of a copy stays, and of rows that arrived repeatedly one does.
    """
    copies = materialize(mark_copies(docs).filter("group_size > 1").select(
        F.col("doc_id").alias("id"), F.xxhash64("text_sha256").alias("digest"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    ))
    repeated = copies.filter("kept").groupBy("id", "digest").count().filter("count > 1").select("id", "digest")
    digest = F.xxhash64(F.sha2(normalized(), 256))

    def rows(how: str, keys: DataFrame) -> DataFrame:
        keys = if_small(keys)
        return docs.join(keys, docs["doc_id"].eqNullSafe(keys["id"]) & (digest == keys["digest"]), how)

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    one = rows("left_semi", repeated).groupBy("doc_id", digest).agg(F.min_by(row, F.struct("text")).alias("row")).select("row.*")
    return rows("left_anti", copies.filter("not kept").select("id", "digest").unionAll(repeated)).unionAll(one)
