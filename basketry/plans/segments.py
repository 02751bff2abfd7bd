"""Named segment reports over the reproducible segmentation.

The segment table comes from
:func:`basketry.plans.segmentation.segment_customers_deterministic`; line
reports join it to the enriched cleaned lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators import segments as seg
from basketry.plans.common import cleaned_ledger, save
from basketry.plans.ledger import enrich
from basketry.plans.segmentation import DETERMINISTIC_SEGMENTS_CTE, KEEP, deterministic_segments
from basketry.session import materialize


def segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialized reproducible segments: RFM values, Cluster, Distance2."""
    _, _, segments = deterministic_segments(spark, data_dir)
    return materialize(segments.select(*KEEP, "Cluster", "Distance2"))


def segmented_lines(spark: SparkSession, data_dir: str, segments: DataFrame | None = None) -> DataFrame:
    """Enriched cleaned lines with their customer's cluster."""
    segments = segment_table(spark, data_dir) if segments is None else segments
    return seg.attach_segments(enrich(cleaned_ledger(spark, data_dir)), segments)


# Enriched cleaned lines with their customer's reproducible cluster, in SQL.
SEGMENTED_LINES_CTE = DETERMINISTIC_SEGMENTS_CTE + """,
seg_lines AS (
  SELECT v.InvoiceNo, v.StockCode, v.Description, v.Quantity, v.InvoiceDate, v.UnitPrice, v.CustomerID, v.Country,
         CAST(v.InvoiceDate AS DATE) AS InvoiceDateDay,
         strftime(v.InvoiceDate, '%H:%M:%S') AS InvoiceDateTime,
         CAST(year(v.InvoiceDate) AS INTEGER) AS InvoiceYear,
         CAST(month(v.InvoiceDate) AS INTEGER) AS InvoiceMonth,
         monthname(v.InvoiceDate) AS InvoiceMonthName,
         CAST(day(v.InvoiceDate) AS INTEGER) AS InvoiceDay,
         dayname(v.InvoiceDate) AS InvoiceDayName,
         CAST(isodow(v.InvoiceDate) - 1 AS INTEGER) AS InvoiceDayOfWeek,
         CAST(weekofyear(v.InvoiceDate) AS INTEGER) AS InvoiceWeekOfYear,
         CAST(hour(v.InvoiceDate) AS INTEGER) AS InvoiceHour,
         v.TotalValue, s.Cluster
  FROM valued v LEFT JOIN segments s ON v.CustomerID = s.CustomerID
),
month_names AS (
  SELECT m AS InvoiceMonth, monthname(make_date(2000, m, 1)) AS InvoiceMonthName FROM range(1, 13) t(m)
),
day_names AS (
  SELECT d AS InvoiceDayOfWeek, dayname(make_date(2024, 1, 1) + CAST(d AS INTEGER)) AS InvoiceDayName FROM range(0, 7) t(d)
),
clusters AS (SELECT DISTINCT Cluster FROM segments)
"""

SEGMENT_INVOICE_LINES_SQL = "WITH " + SEGMENTED_LINES_CTE + "SELECT * FROM seg_lines"

SEGMENT_LINES_BY_COUNTRY_SQL = "WITH " + SEGMENTED_LINES_CTE + """
SELECT Country, Cluster, CAST(count(*) AS BIGINT) AS Lines FROM seg_lines WHERE Cluster IS NOT NULL GROUP BY 1, 2
"""

SEGMENT_LINES_BY_HOUR_SQL = "WITH " + SEGMENTED_LINES_CTE + """
SELECT InvoiceHour, Cluster, CAST(count(*) AS BIGINT) AS Lines FROM seg_lines WHERE Cluster IS NOT NULL GROUP BY 1, 2
"""

SEGMENT_LINES_BY_MONTH_SQL = "WITH " + SEGMENTED_LINES_CTE + """
SELECT CAST(mn.InvoiceMonth AS INTEGER) AS InvoiceMonth, mn.InvoiceMonthName, c.Cluster,
       CAST(count(l.Cluster) AS BIGINT) AS Lines
FROM month_names mn CROSS JOIN clusters c
LEFT JOIN seg_lines l ON l.InvoiceMonth = mn.InvoiceMonth AND l.Cluster = c.Cluster
GROUP BY 1, 2, 3 ORDER BY 1, 3
"""

SEGMENT_LINES_BY_WEEKDAY_SQL = "WITH " + SEGMENTED_LINES_CTE + """
SELECT CAST(dn.InvoiceDayOfWeek AS INTEGER) AS InvoiceDayOfWeek, dn.InvoiceDayName, c.Cluster,
       CAST(count(l.Cluster) AS BIGINT) AS Lines
FROM day_names dn CROSS JOIN clusters c
LEFT JOIN seg_lines l ON l.InvoiceDayOfWeek = dn.InvoiceDayOfWeek AND l.Cluster = c.Cluster
GROUP BY 1, 2, 3 ORDER BY 1, 3
"""

REVENUE_BY_SEGMENT_MONTH_SQL = "WITH " + SEGMENTED_LINES_CTE + """
SELECT c.Cluster, CAST(mn.InvoiceMonth AS INTEGER) AS InvoiceMonth, mn.InvoiceMonthName,
       CAST(count(l.Cluster) AS BIGINT) AS Lines, CAST(coalesce(sum(l.TotalValue), 0) AS DOUBLE) AS Revenue
FROM month_names mn CROSS JOIN clusters c
LEFT JOIN seg_lines l ON l.InvoiceMonth = mn.InvoiceMonth AND l.Cluster = c.Cluster
GROUP BY 1, 2, 3
"""

SEGMENT_PROFILE_SQL = "WITH " + DETERMINISTIC_SEGMENTS_CTE + """
SELECT Cluster, CAST(count(*) AS BIGINT) AS Customers,
       avg(Recency) AS Recency_mean, quantile_cont(CAST(Recency AS DOUBLE), 0.25) AS Recency_q1,
       quantile_cont(CAST(Recency AS DOUBLE), 0.75) AS Recency_q3,
       avg(Frequency) AS Frequency_mean, quantile_cont(CAST(Frequency AS DOUBLE), 0.25) AS Frequency_q1,
       quantile_cont(CAST(Frequency AS DOUBLE), 0.75) AS Frequency_q3,
       avg(MonetaryValue) AS MonetaryValue_mean, quantile_cont(MonetaryValue, 0.25) AS MonetaryValue_q1,
       quantile_cont(MonetaryValue, 0.75) AS MonetaryValue_q3
FROM segments GROUP BY Cluster ORDER BY Cluster
"""

SEGMENT_MEANS_SQL = "WITH " + DETERMINISTIC_SEGMENTS_CTE + """
SELECT Cluster, avg(Recency) AS Recency, avg(Frequency) AS Frequency, avg(MonetaryValue) AS MonetaryValue
FROM segments GROUP BY Cluster ORDER BY Cluster
"""

TOP_CUSTOMERS_PER_SEGMENT_SQL = "WITH " + DETERMINISTIC_SEGMENTS_CTE + """
SELECT Cluster, Rank, CustomerID, Recency, Frequency, MonetaryValue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY Cluster ORDER BY MonetaryValue DESC, CustomerID) AS INTEGER) AS Rank
  FROM segments
) WHERE Rank <= 3
"""


def segment_invoice_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every enriched cleaned line plus Cluster (NULL for outlier customers)."""
    return save(segmented_lines(spark, data_dir), out)


def segment_lines_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines per country and cluster."""
    return seg.lines_by(segmented_lines(spark, data_dir), F.col("Country"), "Country")


def segment_lines_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines per hour of day and cluster."""
    return seg.lines_by(segmented_lines(spark, data_dir), F.hour("InvoiceDate"), "InvoiceHour")


def segment_lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines per month and cluster, every month and cluster present."""
    segments = segment_table(spark, data_dir)
    return seg.lines_by_month(segmented_lines(spark, data_dir, segments), segments)


def segment_lines_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines per weekday and cluster, every weekday and cluster present."""
    segments = segment_table(spark, data_dir)
    return seg.lines_by_weekday(segmented_lines(spark, data_dir, segments), segments)


def revenue_by_segment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per cluster and calendar month."""
    segments = segment_table(spark, data_dir)
    return seg.revenue_by_segment_month(segmented_lines(spark, data_dir, segments), segments)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and mean, Q1, Q3 of each metric per cluster."""
    return seg.segment_profile(segment_table(spark, data_dir))


def segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each metric per cluster."""
    return seg.segment_means(segment_table(spark, data_dir))


def top_customers_per_segment(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The three highest-spending customers of each cluster."""
    return seg.top_per_segment(segment_table(spark, data_dir), n)


RECOMMEND_PRODUCTS_BY_SEGMENT_SQL = "WITH " + SEGMENTED_LINES_CTE + """,
bought AS (
  SELECT DISTINCT CustomerID, Cluster, StockCode FROM seg_lines
  WHERE Cluster IS NOT NULL AND regexp_matches(StockCode, '^[0-9]')
),
popular AS (SELECT Cluster, StockCode, count(*) AS Buyers FROM bought GROUP BY 1, 2),
ranked AS (
  SELECT s.CustomerID, s.Cluster, p.StockCode, p.Buyers,
         CAST(row_number() OVER (PARTITION BY s.CustomerID ORDER BY p.Buyers DESC, p.StockCode) AS INTEGER) AS Rank
  FROM segments s JOIN popular p ON p.Cluster = s.Cluster
  WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.CustomerID = s.CustomerID AND b.StockCode = p.StockCode)
)
SELECT CustomerID, Rank, Cluster, StockCode, Buyers FROM ranked WHERE Rank <= 3
"""


def recommend_products_by_segment(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """For every customer the three products most bought in its segment that it has not bought.

    Codes that don't start with a digit are charges, not products.  A
    customer with n products finds its three among the first n + 3 of its
    segment, so the work grows with the purchases, not with customers times
    products.
    """
    segments = segment_table(spark, data_dir).select("CustomerID", "Cluster")
    products = cleaned_ledger(spark, data_dir).filter(F.col("StockCode").rlike("^[0-9]")).select("CustomerID", "StockCode")
    bought = materialize(products.distinct().join(segments, "CustomerID"))
    popular = bought.groupBy("Cluster", "StockCode").agg(F.count("*").alias("Buyers")).withColumn(
        "Place", F.row_number().over(Window.partitionBy("Cluster").orderBy(F.desc("Buyers"), "StockCode"))
    )
    own = bought.groupBy("CustomerID").agg(F.count("*").cast("int").alias("n"))
    places = F.sequence(F.lit(1), F.coalesce("n", F.lit(0)) + 3)
    rank = F.row_number().over(Window.partitionBy("CustomerID").orderBy("Place")).alias("Rank")
    return save(
        segments.join(own, "CustomerID", "left").select("CustomerID", "Cluster", F.explode(places).alias("Place"))
        .join(popular, ["Cluster", "Place"])
        .join(bought.select("CustomerID", "StockCode"), ["CustomerID", "StockCode"], "left_anti")
        .select("CustomerID", rank, "Cluster", "StockCode", "Buyers").filter("Rank <= 3"), out)
