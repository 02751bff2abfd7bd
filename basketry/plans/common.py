"""Shared plumbing of the named jobs: input tables and optional output."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.cleaning import clean_transactions, prepare_lines
from basketry.sources.lines import read_feed, read_lines, table_path


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales ledger of ``data_dir``, fixed schema, NaN prices as NULL."""
    return read_lines(spark, table_path(data_dir, "invoice_lines"))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw line feed of ``data_dir``, fixed schema, NaN prices as NULL."""
    return read_feed(spark, table_path(data_dir, "line_feed"))


def prepared_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines with guest lines dropped and descriptions filled."""
    return prepare_lines(ledger(spark, data_dir))


def cleaned_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines after all cleaning rules."""
    return clean_transactions(ledger(spark, data_dir))


def save(df: DataFrame, out: str | None) -> DataFrame:
    """Write ``df`` as Parquet to ``out`` (replacing it) and read it back; no-op without ``out``."""
    if out is None:
        return df
    df.write.mode("overwrite").parquet(out)
    return df.sparkSession.read.parquet(out)


def publish(df: DataFrame, base: str) -> DataFrame:
    """Replace the table at ``base`` by ``df`` as one change.

    The rows are first written in full to a folder of their own.  Then one small
    file that names this version appears under ``_published``.  Readers of
    :func:`latest` follow the newest of these pointers, so they see the whole old
    table or the whole new one; earlier versions stay readable.
    """
    version = time.time_ns()
    df.write.parquet(f"{base}/version={version}")
    pointer = df.sparkSession.createDataFrame([(version,)], "version bigint")
    pointer.coalesce(1).write.mode("append").parquet(f"{base}/_published")
    return latest(df.sparkSession, base)


def latest(spark: SparkSession, base: str) -> DataFrame:
    """The newest version of a table written with :func:`publish`."""
    newest = spark.read.parquet(f"{base}/_published").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{base}/version={newest}")
