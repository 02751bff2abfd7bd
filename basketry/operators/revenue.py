"""Revenue reports over cleaned invoice lines.

All are grouped sums of the line total with partial aggregation before the
shuffle; the grouping keys (country, month, weekday, customer) produce small
results except the per-customer one, which is reduced with a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.functions.calendar import day_name, month_name
from basketry.operators.rfm import with_line_total


def _revenue() -> F.Column:
    return F.coalesce(F.sum("TotalValue"), F.lit(0.0)).cast("double").alias("Revenue")


def revenue_by_country(lines: DataFrame) -> DataFrame:
    """Revenue per country (compared exactly), largest first, ties by country."""
    return (
        with_line_total(lines)
        .groupBy("Country")
        .agg(_revenue())
        .orderBy(F.col("Revenue").desc(), F.col("Country").asc())
    )


def revenue_by_month(lines: DataFrame, order: str = "calendar") -> DataFrame:
    """Revenue per calendar month pooled over years.

    ``order`` is ``calendar`` (January first) or ``name`` (alphabetical).
    """
    out = (
        with_line_total(lines)
        .groupBy(F.month("InvoiceDate").alias("InvoiceMonth"))
        .agg(_revenue())
        .select("InvoiceMonth", month_name(F.col("InvoiceMonth")).alias("InvoiceMonthName"), "Revenue")
    )
    return out.orderBy("InvoiceMonthName" if order == "name" else "InvoiceMonth")


def revenue_by_weekday(lines: DataFrame, order: str = "calendar") -> DataFrame:
    """Revenue per weekday (Monday 0); days without lines have no row."""
    out = (
        with_line_total(lines)
        .groupBy(F.weekday("InvoiceDate").alias("InvoiceDayOfWeek"))
        .agg(_revenue())
        .select("InvoiceDayOfWeek", day_name(F.col("InvoiceDayOfWeek")).alias("InvoiceDayName"), "Revenue")
    )
    return out.orderBy("InvoiceDayName" if order == "name" else "InvoiceDayOfWeek")


def mean_revenue_by_weekday(lines: DataFrame, per_week: bool = True) -> DataFrame:
    """Mean of weekday totals.

    With ``per_week`` (the default) revenue is first totalled per (ISO week
    number, weekday) -- equal week numbers of different years pooled -- and
    then averaged per weekday, with ``Weeks`` the number of such totals.
    Without it the weekday totals are regrouped on the same key, so the
    mean equals the total.
    """
    lines = with_line_total(lines)
    keys = [F.weekday("InvoiceDate").alias("InvoiceDayOfWeek")]
    if per_week:
        keys.append(F.weekofyear("InvoiceDate").alias("Week"))
    totals = lines.groupBy(*keys).agg(F.coalesce(F.sum("TotalValue"), F.lit(0.0)).alias("Total"))
    return (
        totals.groupBy("InvoiceDayOfWeek")
        .agg(F.count(F.lit(1)).cast("bigint").alias("Weeks"), F.avg("Total").alias("MeanRevenue"))
        .select(
            "InvoiceDayOfWeek",
            day_name(F.col("InvoiceDayOfWeek")).alias("InvoiceDayName"),
            "Weeks",
            "MeanRevenue",
        )
        .orderBy("InvoiceDayOfWeek")
    )


def revenue_by_country_month(lines: DataFrame) -> DataFrame:
    """Lines and revenue per (Country, year, month) with at least one line."""
    return (
        with_line_total(lines)
        .groupBy(
            "Country",
            F.year("InvoiceDate").alias("InvoiceYear"),
            F.month("InvoiceDate").alias("InvoiceMonth"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("Lines"), _revenue())
    )


def ranked_top(df: DataFrame, value: str, n: int, key: str = "CustomerID") -> DataFrame:
    """The ``n`` rows with the highest ``value``, ties by ``key``, with Rank 1..n.

    ``orderBy().limit()`` runs as a per-task top-k followed by one merge of
    at most n rows per task.
    """
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("Rank"), *df.columns)


def top_customers_by_revenue(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue: Rank, CustomerID, Revenue."""
    per_customer = (
        with_line_total(lines)
        .filter(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(_revenue())
    )
    return ranked_top(per_customer, "Revenue", n)


def top_inlier_customers(customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-spending customers: Rank, CustomerID, MonetaryValue."""
    return ranked_top(customers.select("CustomerID", "MonetaryValue"), "MonetaryValue", n)
