"""Recency, frequency and monetary value (RFM) per customer.

* Recency: calendar days from the customer's last purchase date to the
  reference date (the day after the latest cleaned purchase), so >= 1.
* Frequency: the customer's lines with an invoice number -- lines, not
  distinct invoices; a repeated row counts each time.
* MonetaryValue: the sum of line totals, 0 when there is none.

The lines are aggregated once per customer (partial aggregation before the
shuffle keeps a very active account cheap).  The reference date is the
maximum of the customers' last dates, read back as one scalar from the much
smaller customer table, so no cross join and no second scan of the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.functions.calendar import line_total
from basketry.session import materialize

RFM_COLUMNS = ["Recency", "Frequency", "MonetaryValue"]


def with_line_total(lines: DataFrame) -> DataFrame:
    """Add ``TotalValue`` = Quantity x UnitPrice (double) unless present."""
    if "TotalValue" in lines.columns:
        return lines
    return lines.withColumn("TotalValue", line_total())


def reference_date(lines: DataFrame) -> DataFrame:
    """One row, RefDate: the latest calendar date of InvoiceDate plus one day."""
    return lines.agg(F.date_add(F.max(F.to_date("InvoiceDate")), 1).alias("RefDate"))


def customer_activity(lines: DataFrame, frequency_col: str | None = "InvoiceNo") -> DataFrame:
    """Per customer: LastDay, Frequency and MonetaryValue.

    ``frequency_col`` names the column whose non-NULL values are counted;
    ``None`` counts every line.
    """
    lines = with_line_total(lines)
    freq = F.count(F.lit(1)) if frequency_col is None else F.count(frequency_col)
    return (
        lines.filter(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(
            F.max(F.to_date("InvoiceDate")).alias("LastDay"),
            freq.cast("bigint").alias("Frequency"),
            F.coalesce(F.sum("TotalValue"), F.lit(0.0)).cast("double").alias("MonetaryValue"),
        )
    )


def rfm(lines: DataFrame, as_of: dt.date | None = None, frequency_col: str | None = "InvoiceNo") -> DataFrame:
    """RFM table: CustomerID, Recency, Frequency, MonetaryValue.

    ``as_of`` defaults to the reference date of ``lines``.
    """
    activity = materialize(customer_activity(lines, frequency_col))
    if as_of is None:
        last = activity.agg(F.max("LastDay")).first()[0]
        if last is None:
            as_of = dt.date(1970, 1, 2)
        else:
            as_of = last + dt.timedelta(days=1)
    return activity.select(
        "CustomerID",
        F.datediff(F.lit(as_of), F.col("LastDay")).cast("int").alias("Recency"),
        "Frequency",
        "MonetaryValue",
    )


def rfm_as_of_month_ends(lines: DataFrame) -> DataFrame:
    """RFM snapshots at the start of every month after each month of the span.

    For each calendar month from the first to the last purchase, ``AsOf`` is
    the first day of the next month and the snapshot uses only lines dated
    before it.  Lines are first reduced to one row per (customer, month);
    running totals over a customer's months then give every snapshot, so a
    customer's window holds at most one row per month of the span.
    """
    lines = with_line_total(lines)
    monthly = (
        lines.filter(F.col("CustomerID").isNotNull())
        .withColumn("Month", F.trunc(F.to_date("InvoiceDate"), "month"))
        .groupBy("CustomerID", "Month")
        .agg(
            F.max(F.to_date("InvoiceDate")).alias("LastDay"),
            F.count(F.lit(1)).alias("Lines"),
            F.sum("TotalValue").alias("Value"),
        )
    )
    monthly = materialize(monthly)
    span = monthly.agg(F.max("Month").alias("last")).first()
    if span["last"] is None:
        return monthly.sparkSession.createDataFrame(
            [], "AsOf DATE, CustomerID BIGINT, Recency INT, Frequency BIGINT, MonetaryValue DOUBLE"
        )
    last_month = span["last"]
    firsts = monthly.groupBy("CustomerID").agg(F.min("Month").alias("First"))
    grid = firsts.select(
        "CustomerID",
        F.explode(F.sequence(F.col("First"), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("Month"),
    )
    w = Window.partitionBy("CustomerID").orderBy("Month").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(monthly, ["CustomerID", "Month"], "left")
    running = filled.select(
        "CustomerID",
        F.add_months(F.col("Month"), 1).alias("AsOf"),
        F.max("LastDay").over(w).alias("LastDay"),
        F.sum(F.coalesce(F.col("Lines"), F.lit(0))).over(w).alias("Frequency"),
        F.sum("Value").over(w).alias("Value"),
    )
    return running.select(
        "AsOf",
        "CustomerID",
        F.datediff(F.col("AsOf"), F.col("LastDay")).cast("int").alias("Recency"),
        F.col("Frequency").cast("bigint").alias("Frequency"),
        F.coalesce(F.col("Value"), F.lit(0.0)).cast("double").alias("MonetaryValue"),
    )
