"""Session-level helpers: shared work folders and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if the session has one."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        root = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        root = None
    if root:
        return root
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables a job writes, under the shared checkpoint folder.

    Jobs that must write tables (streaming sinks, upserts, saved models)
    and are not given an explicit location use this; without a checkpoint
    folder the session's table warehouse is used.  A new folder is taken
    for every call, so concurrent runs never collide.
    """
    root = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/basketry-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` so iterative jobs do not grow their plans.

    Uses a reliable ``checkpoint`` when the session names a shared
    checkpoint folder; otherwise the rows are persisted (memory, then
    disk) and can still be recomputed from lineage if an executor is lost.
    """
    if checkpoint_root(df.sparkSession):
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


#: Rows of one or two numbers that may be sent to every task at once (some 100 MB).
BROADCAST_ROWS = 4_000_000


def if_small(keys: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``keys`` marked for a broadcast join if there are at most ``rows`` of them.

    A larger table is returned as it is and joined with a shuffle.
    """
    return F.broadcast(keys) if keys.limit(rows + 1).count() <= rows else keys


def run_concurrently(tasks: list, max_workers: int = 4) -> list:
    """Run independent zero-argument callables as concurrent Spark jobs.

    Small iterative fits (one per k, say) each leave most of the cluster
    idle; submitting them from a few driver threads lets the scheduler run
    their tasks side by side.  Results keep the order of ``tasks``.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
