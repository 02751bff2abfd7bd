"""Line-feed messages: deduplication, merging into the ledger, lateness.

The feed is delivered at least once: a message (``EventId``) may arrive
several times, every copy carrying the same line.  Deduplication is a
grouped aggregate on ``EventId`` keeping the earliest-arriving copy; the
aggregate combines partially within each task first, so even a message
repeated a great many times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.functions.calendar import line_total
from basketry.sources.lines import LINE_COLUMNS


def first_copies(feed: DataFrame) -> DataFrame:
    """One row per EventId: the earliest-arriving copy (EventId, ArrivedAt, line)."""
    line = F.struct(*[F.col(c) for c in LINE_COLUMNS])
    agg = feed.groupBy("EventId").agg(
        F.min("ArrivedAt").alias("ArrivedAt"),
        F.min_by(line, F.col("ArrivedAt")).alias("line"),
    )
    return agg.select("EventId", "ArrivedAt", *[F.col(f"line.{c}").alias(c) for c in LINE_COLUMNS])


def messages(feed: DataFrame) -> DataFrame:
    """One row per EventId with its eight line columns."""
    return first_copies(feed).select("EventId", *LINE_COLUMNS)


def merged_lines(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """The ledger (EventId NULL) plus one row per feed message."""
    return ledger.select(*LINE_COLUMNS, F.lit(None).cast("bigint").alias("EventId")).unionByName(
        messages(feed).select(*LINE_COLUMNS, "EventId")
    )


def new_messages(feed: DataFrame, existing: DataFrame) -> DataFrame:
    """Messages of ``feed`` whose EventId is not yet in ``existing``."""
    ids = existing.select("EventId").filter(F.col("EventId").isNotNull())
    return messages(feed).join(ids, "EventId", "left_anti")


def arrival_high_water(rows: DataFrame) -> DataFrame:
    """Per distinct ArrivedAt: the largest InvoiceDate of all rows that
    arrived strictly earlier (``PriorMax``; NULL for the first arrival).

    Rows are first reduced to one per arrival time.  The running maximum is
    split in two levels so no single task sees the whole history: arrival
    times are grouped into minute buckets; a window over the bucket maxima
    (one row per minute of the span) gives the maximum of all earlier
    buckets, and a window within each bucket gives the maximum of earlier
    arrivals in it.
    """
    per_arrival = rows.groupBy("ArrivedAt").agg(F.max("InvoiceDate").alias("MaxInv"))
    per_arrival = per_arrival.withColumn("Bucket", F.date_trunc("minute", F.col("ArrivedAt")))
    buckets = per_arrival.groupBy("Bucket").agg(F.max("MaxInv").alias("BucketMax"))
    earlier_buckets = buckets.select(
        "Bucket",
        F.max("BucketMax")
        .over(Window.orderBy("Bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("BeforeBucket"),
    )
    within = per_arrival.select(
        "ArrivedAt",
        "Bucket",
        F.max("MaxInv")
        .over(Window.partitionBy("Bucket").orderBy("ArrivedAt").rowsBetween(Window.unboundedPreceding, -1))
        .alias("BeforeInBucket"),
    )
    joined = within.join(earlier_buckets, "Bucket")
    prior = F.when(F.col("BeforeBucket").isNull(), F.col("BeforeInBucket")).when(
        F.col("BeforeInBucket").isNull(), F.col("BeforeBucket")
    ).otherwise(F.greatest("BeforeBucket", "BeforeInBucket"))
    return joined.select("ArrivedAt", prior.alias("PriorMax"))


def on_time(first: DataFrame, all_rows: DataFrame, allowed_hours: int = 2) -> DataFrame:
    """First copies whose InvoiceDate is not more than ``allowed_hours`` before
    the largest InvoiceDate that arrived strictly earlier."""
    hw = arrival_high_water(all_rows)
    limit = F.col("PriorMax") - F.expr(f"INTERVAL {int(allowed_hours)} HOURS")
    return (
        first.join(hw, "ArrivedAt", "left")
        .filter(F.col("PriorMax").isNull() | (F.col("InvoiceDate") >= limit))
        .drop("PriorMax")
    )


def hourly_revenue(rows: DataFrame) -> DataFrame:
    """Lines and revenue per hourly window [h, h + 1 hour) of InvoiceDate."""
    w = F.window("InvoiceDate", "1 hour")
    return (
        rows.withColumn("__v", line_total())
        .groupBy(w.alias("w"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("Lines"), F.coalesce(F.sum("__v"), F.lit(0.0)).alias("Revenue"))
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("WindowStart"),
            F.col("w.end").cast("timestamp_ntz").alias("WindowEnd"),
            "Lines",
            F.col("Revenue").cast("double"),
        )
    )
