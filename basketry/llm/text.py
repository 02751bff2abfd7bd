"""Column expressions for text that the jobs of this package share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import if_small

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; other letters keep their case."""
    return F.translate(text, UPPER, UPPER.lower())


def pick(docs: DataFrame, *columns: str) -> DataFrame:
    """Only ``columns`` of ``docs``, so that other columns can have any name."""
    return docs.select(*[F.col(f"`{c}`") for c in columns])


#: Rows of text that go to a Python worker at a time.
TEXT_ROWS = 500


def whole_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Only ``columns`` of ``docs``, to be read by Python functions in small batches.

    Texts can be long, and a batch is held several times on its way.  The size of a
    batch is a setting of the session; a smaller one stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(docs.sparkSession.conf.get(name)) <= TEXT_ROWS:
        docs.sparkSession.conf.set(name, TEXT_ROWS)
    return pick(docs, *columns)


def give_back() -> None:
    """Return memory that this Python process no longer uses to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def tidy(work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``work``, after which its Python process gives unused memory back to the system.

    Spark keeps such processes for later tasks, beside the JVM in an executor's memory.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from work(frames)
        give_back()

    return run


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside release their shuffle files as soon as they end.

    For steps whose result is checkpointed.  Otherwise the files of every step stay
    on the executors' disks until the garbage collector finds them unused.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` except those whose ``doc_id`` is in the ``doc_id`` column of ``dropped``."""
    return docs.join(if_small(dropped.select("doc_id")), "doc_id", "left_anti").select(docs.columns)
