"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import brief_shuffles
from basketry.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it can reach, for each node of ``edges`` (a, b).

    Alternates two steps until nothing changes: each node tells its larger
    neighbours, then its smaller ones, about the smallest node that it knows.
    Every step is a grouped minimum and a join.
    """
    def star(edges: DataFrame) -> DataFrame:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.filter("least < a").select("a", F.col("least").alias("b"))
        return larger.unionAll(own).filter("a != b").distinct()

    def hook(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        down = edges.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return down.unionAll(least.select("a", F.col("least").alias("b"))).distinct()

    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    with brief_shuffles(edges.sparkSession):
        current, before = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()), None
        while (now := current.agg(state).first()[0]) != before:
            current, before = materialize(hook(star(current))), now
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionAll(roots.select(F.col("root").alias("node"), "root").distinct())
