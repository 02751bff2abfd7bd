"""Sharding of documents into contiguous runs of nearly equal size."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.text import pick

GROUP_BITS = 14
SLICES = 64
ROW_BYTES = 16


def greedy_ends(totals: list[int], capacity: int, shards: int) -> list[int] | None:
    """Ends of runs filled as far as ``capacity`` allows; None if ``shards`` runs don't hold all.

    ``totals`` are the running totals of the group sizes, starting with 0.
    """
    ends, at = [], 0
    for _ in range(shards):
        at = bisect_right(totals, totals[at] + capacity) - 1
        ends.append(at)
    return ends if at == len(totals) - 1 else None


def smallest_capacity(totals: list[int], shards: int) -> int:
    """The smallest capacity with which ``shards`` contiguous runs hold every group."""
    low, high = -(-totals[-1] // shards), totals[-1]
    while low < high:
        middle = (low + high) // 2
        if greedy_ends(totals, middle, shards):
            high = middle
        else:
            low = middle + 1
    return low


def cut(sizes: list[int], shards: int) -> list[int]:
    """End (exclusive) of each of ``shards`` contiguous runs of ``sizes``.

    The largest run is as small as possible.  Among such cuts each run ends
    as near as possible to an equal share of what is left, so that one huge
    group doesn't leave other shards empty.
    """
    totals = [0, *accumulate(sizes)]
    capacity = smallest_capacity(totals, shards)
    backward = [0, *accumulate(reversed(sizes))]
    latest = [len(sizes) - e for e in greedy_ends(backward, capacity, shards)]
    ends, at = [], 0
    for k in range(shards):
        left = shards - k
        goal = totals[at] + (totals[-1] - totals[at]) / left
        near = bisect_right(totals, goal) - 1
        if near + 1 < len(totals) and totals[near + 1] - goal < goal - totals[near]:
            near += 1
        furthest = bisect_right(totals, totals[at] + capacity) - 1
        least = latest[left - 2] if left > 1 else len(sizes)
        at = min(max(near, least, at), furthest)
        ends.append(at)
    return ends


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 16; a null text counts as an
    empty one.  Equal texts share a shard.  Documents are ordered by a hash
    of the text and cut into ``shards`` contiguous runs whose largest is as
    small as possible; ``slot`` counts a shard's documents from 0 without
    gaps.  Repeated rows each get a slot; with fewer groups than shards some
    shards stay empty.  Columns of ``docs`` with these names are replaced.

    The atomic groups are the 16,384 values of the first 14 bits of that hash,
    so what reaches the driver is one size per group, whatever the input.  No
    window covers a shard: each group is numbered in 64 slices, after the
    rows of the slices before it.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.withColumns({
        "size": F.octet_length(text).cast("long") + ROW_BYTES,
        "text_crc32": F.crc32(text),
        "__group": F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).cast("int"),
        "__slice": F.pmod(F.xxhash64(F.col(f"`{id_col}`"), F.lit("slice")), F.lit(SLICES)).cast("int"),
    })
    cells = rows.groupBy("__group", "__slice").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    groups = {r[0]: r[1] for r in cells.groupBy("__group").agg(F.sum("bytes")).collect()}
    ordered = sorted(groups)
    ends = cut([groups[g] for g in ordered], shards)
    starts = [0, *ends[:-1]]
    spark = docs.sparkSession
    shard_of = spark.createDataFrame(
        [(ordered[i], k) for k, (a, b) in enumerate(zip(starts, ends, strict=True)) for i in range(a, b)],
        "__group int, shard int",
    )
    before = Window.partitionBy("shard").orderBy("__group", "__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.join(F.broadcast(shard_of), "__group").select(
        "__group", "__slice", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__before")
    )
    within = Window.partitionBy("__group", "__slice").orderBy(F.col(f"`{id_col}`"))
    numbered = rows.drop("shard", "slot").withColumn("__nth", F.row_number().over(within) - 1)
    return (
        numbered.join(offsets, ["__group", "__slice"])
        .withColumn("slot", F.col("__before") + F.col("__nth"))
        .drop("__group", "__slice", "__nth", "__before")
    )


def shard_plan(docs: DataFrame, shards: int) -> DataFrame:
    """Where :func:`shard_documents` puts each document, without the texts."""
    return shard_documents(pick(docs, "doc_id", "text"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
