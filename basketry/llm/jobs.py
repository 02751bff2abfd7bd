"""Named jobs over a folder of corpus tables, each ``job(spark, data_dir)``.

The folder holds ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import bpe, contamination, exact_copies, line_windows, near_copies, repeats, sharding, token_counts, toxicity, whitening
from basketry.sources.lines import table_path

VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: Tokens that a training sequence holds.
TOKEN_LIMIT = 4096


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default that in ``TOKENIZER_DIR``."""
    return bpe.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that has seen two thirds of the labels.

    ``held_out`` marks the other third, where results can be measured.
    ``toxic`` judges the score by the threshold of the document's language.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model, by_lang = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model, by_lang).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "threshold", "toxic",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.round_trip(table(spark, data_dir, "documents"), vocabulary())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark."""
    found = contamination.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of nearly equal size for all documents."""
    return sharding.shard_plan(table(spark, data_dir, "documents"), 40)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    left = repeats.remove_repeats(table(spark, data_dir, "documents"), 400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without three-line runs that an earlier document has."""
    return line_windows.drop_repeated_lines(table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 % the same."""
    return near_copies.near_copies(table(spark, data_dir, "documents"), n=4, percent=85)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy of its text that stays."""
    return exact_copies.mark_copies(table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates on the 32 directions of largest variance, one row for each."""
    found = whitening.whiten(table(spark, data_dir, "embeddings"), 32)
    rows = found.select("vec_id", "n", "deviation", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"), "identity_error")
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error"
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one training sequence."""
    model = token_counts.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    counted = token_counts.count_tokens(table(spark, data_dir, "documents"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
