"""Segment reports: line-level breakdowns and customer profiles per cluster.

Line counts attach each cleaned line's cluster with a left join on the
customer key (the segment table is one row per customer; adaptive
execution broadcasts it when small and shuffles otherwise), then count
lines, not customers.  Calendar breakdowns report every month or weekday
of every cluster, zero when empty, by left-joining the counts onto a small
generated grid of (calendar key, cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.functions.calendar import day_name, month_name
from basketry.operators.quantiles import exact_quantiles
from basketry.operators.rfm import RFM_COLUMNS
from basketry.session import if_small


def attach_segments(lines: DataFrame, segments: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Every line with its customer's Cluster (NULL for customers without one).

    The clusters go to every task where they are few enough, so that the wide lines stay where they are."""
    return lines.join(if_small(segments.select(key, "Cluster")), key, "left").select(*lines.columns, "Cluster")


def _clusters_grid(segments: DataFrame, values: list[int], name: str) -> DataFrame:
    clusters = segments.select("Cluster").distinct()
    return clusters.select(F.explode(F.array(*[F.lit(v) for v in values])).alias(name), "Cluster")


def lines_by(segmented: DataFrame, key: F.Column, name: str) -> DataFrame:
    """Lines per (key, Cluster) with at least one line, skipping unclustered lines."""
    return (
        segmented.filter(F.col("Cluster").isNotNull())
        .groupBy(key.alias(name), "Cluster")
        .agg(F.count(F.lit(1)).cast("bigint").alias("Lines"))
    )


def lines_by_month(segmented: DataFrame, segments: DataFrame) -> DataFrame:
    """Lines per calendar month and cluster, all twelve months, calendar order."""
    counts = lines_by(segmented, F.month("InvoiceDate"), "InvoiceMonth")
    grid = _clusters_grid(segments, list(range(1, 13)), "InvoiceMonth")
    return (
        grid.join(counts, ["InvoiceMonth", "Cluster"], "left")
        .select(
            "InvoiceMonth",
            month_name(F.col("InvoiceMonth")).alias("InvoiceMonthName"),
            "Cluster",
            F.coalesce(F.col("Lines"), F.lit(0)).cast("bigint").alias("Lines"),
        )
        .orderBy("InvoiceMonth", "Cluster")
    )


def lines_by_weekday(segmented: DataFrame, segments: DataFrame) -> DataFrame:
    """Lines per weekday and cluster, all seven days, Monday first."""
    counts = lines_by(segmented, F.weekday("InvoiceDate"), "InvoiceDayOfWeek")
    grid = _clusters_grid(segments, list(range(7)), "InvoiceDayOfWeek")
    return (
        grid.join(counts, ["InvoiceDayOfWeek", "Cluster"], "left")
        .select(
            "InvoiceDayOfWeek",
            day_name(F.col("InvoiceDayOfWeek")).alias("InvoiceDayName"),
            "Cluster",
            F.coalesce(F.col("Lines"), F.lit(0)).cast("bigint").alias("Lines"),
        )
        .orderBy("InvoiceDayOfWeek", "Cluster")
    )


def revenue_by_segment_month(segmented: DataFrame, segments: DataFrame) -> DataFrame:
    """Lines and revenue per cluster and calendar month, empty pairs as 0."""
    sums = (
        segmented.filter(F.col("Cluster").isNotNull())
        .groupBy("Cluster", F.month("InvoiceDate").alias("InvoiceMonth"))
        .agg(F.count(F.lit(1)).alias("Lines"), F.sum("TotalValue").alias("Revenue"))
    )
    grid = _clusters_grid(segments, list(range(1, 13)), "InvoiceMonth")
    return grid.join(sums, ["Cluster", "InvoiceMonth"], "left").select(
        "Cluster",
        "InvoiceMonth",
        month_name(F.col("InvoiceMonth")).alias("InvoiceMonthName"),
        F.coalesce(F.col("Lines"), F.lit(0)).cast("bigint").alias("Lines"),
        F.coalesce(F.col("Revenue"), F.lit(0.0)).cast("double").alias("Revenue"),
    )


def segment_means(segments: DataFrame) -> DataFrame:
    """Mean Recency, Frequency and MonetaryValue per cluster."""
    return (
        segments.groupBy("Cluster")
        .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in RFM_COLUMNS])
        .orderBy("Cluster")
    )


def segment_profile(segments: DataFrame) -> DataFrame:
    """Customers, and mean, Q1 and Q3 of each metric, per cluster.

    Quartiles are exact order statistics (see ``exact_quantiles``); no
    task gathers more than a bounded number of a cluster's values.
    """
    long = segments.select(
        "Cluster", *[F.col(c).cast("double").alias(c) for c in RFM_COLUMNS]
    ).unpivot(["Cluster"], RFM_COLUMNS, "Feature", "Value")
    q = exact_quantiles(long, "Value", [0.25, 0.75], ["Cluster", "Feature"])
    means = segments.groupBy("Cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("Customers"),
        *[F.avg(F.col(c).cast("double")).alias(f"{c}_mean") for c in RFM_COLUMNS],
    )
    rows = []
    for r in means.collect():
        row = [r["Cluster"], r["Customers"]]
        for c in RFM_COLUMNS:
            q1, q3 = q.get((r["Cluster"], c), {"q": [None, None]})["q"]
            row += [r[f"{c}_mean"], q1, q3]
        rows.append(tuple(row))
    schema = "Cluster INT, Customers BIGINT, " + ", ".join(
        f"{c}_mean DOUBLE, {c}_q1 DOUBLE, {c}_q3 DOUBLE" for c in RFM_COLUMNS
    )
    return segments.sparkSession.createDataFrame(rows, schema).orderBy("Cluster")


def top_per_segment(segments: DataFrame, n: int = 3, by: str = "MonetaryValue", key: str = "CustomerID") -> DataFrame:
    """The ``n`` highest rows by ``by`` in each cluster, ties by ``key``, with Rank.

    The rank filter lets Spark cut each task's rows to ``n`` per cluster
    before the shuffle (a window group limit), so a large cluster never
    moves whole.
    """
    w = Window.partitionBy("Cluster").orderBy(F.col(by).desc(), F.col(key).asc())
    return (
        segments.withColumn("Rank", F.row_number().over(w).cast("int"))
        .filter(F.col("Rank") <= n)
        .select("Cluster", "Rank", key, *RFM_COLUMNS)
    )


def segment_counts_by_country(segmented: DataFrame) -> DataFrame:
    """Lines per (Country, Cluster), skipping lines without a cluster."""
    return lines_by(segmented, F.col("Country"), "Country")


def segment_counts_by_hour(segmented: DataFrame) -> DataFrame:
    """Lines per (InvoiceHour, Cluster) for hours with lines."""
    return lines_by(segmented, F.hour("InvoiceDate"), "InvoiceHour")


def segment_counts_by_month(segmented: DataFrame, segments: DataFrame) -> DataFrame:
    """Lines per calendar month and cluster, all twelve months."""
    return lines_by_month(segmented, segments)


def segment_counts_by_weekday(segmented: DataFrame, segments: DataFrame) -> DataFrame:
    """Lines per weekday and cluster, all seven days, Monday first."""
    return lines_by_weekday(segmented, segments)


def segment_points(segments: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Untransformed coordinates with labels, for scatter plots."""
    return segments.select("CustomerID", *(cols or RFM_COLUMNS), "Cluster")
