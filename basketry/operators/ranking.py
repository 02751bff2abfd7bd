"""Dense 1-based ranks within groups without holding a group in one task.

A window partitioned by the group key sorts each whole group inside a
single task; with few large groups (two customer segments, say) that task
holds half of the table.  Instead the rows are range-partitioned on
(group, order keys), so every partition is a bounded slice of the global
order; a window over each slice gives local positions, and per-slice row
counts (a few numbers per partition) give each slice's offset within its
group.  The rank is the offset plus the local position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.session import materialize


def rank_within(df: DataFrame, group: str, order: list[Column], name: str = "Rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``group``
    under ``order`` (which must make the order total, e.g. end with a key)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group).asc(), *order]
    # Slices are fixed once, so the counts and the positions see the same split.
    sliced = materialize(df.repartitionByRange(n_parts, *keys).withColumn("__slice", F.spark_partition_id()))
    local_w = Window.partitionBy("__slice", group).orderBy(*order)
    local = sliced.withColumn("__local", F.row_number().over(local_w))
    sizes = (
        sliced.groupBy("__slice", group).agg(F.count(F.lit(1)).alias("__n")).collect()
    )
    offsets = {}
    running: dict = {}
    for r in sorted(sizes, key=lambda r: (r["__slice"],)):
        g = r[group]
        offsets[(r["__slice"], g)] = running.get(g, 0)
        running[g] = running.get(g, 0) + r["__n"]
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("int"))
    rows = [(s, g, o) for (s, g), o in offsets.items()]
    gtype = df.schema[group].dataType.simpleString()
    off_df = spark.createDataFrame(rows, f"__slice INT, {group} {gtype}, __offset BIGINT")
    return (
        local.join(F.broadcast(off_df), ["__slice", group])
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("int"))
        .drop("__slice", "__local", "__offset")
    )
