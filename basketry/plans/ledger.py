"""Named jobs over the sales ledger: cleaning, enrichment, RFM, revenue, profiles.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds
``invoice_lines.parquet``, and returns a DataFrame; jobs that produce a
table accept ``out`` to write it.  The ``*_SQL`` constants state the same
results in plain SQL over a view named ``invoice_lines`` and serve as
independent checks of the DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import calendar_columns
from basketry.operators import cleaning, profiling, revenue
from basketry.operators import rfm as rfm_ops
from basketry.plans.common import cleaned_ledger, ledger, prepared_ledger, save
from basketry.sources.lines import LINE_COLUMNS, LINE_SCHEMA, table_path

# Cleaned ledger lines, in SQL: the four cleaning rules in order.
CLEANED_LINES_CTE = """
raw_lines AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
         CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
         CustomerID, Country
  FROM invoice_lines
),
prepared AS (
  SELECT InvoiceNo, StockCode, coalesce(Description, '') AS Description, Quantity,
         InvoiceDate, UnitPrice, CustomerID, Country
  FROM raw_lines WHERE CustomerID IS NOT NULL
),
cancel_keys AS (
  SELECT DISTINCT CustomerID, StockCode, -Quantity AS Quantity FROM prepared WHERE Quantity < 0
),
uncancelled AS (
  SELECT p.* FROM prepared p
  WHERE NOT coalesce(p.Quantity < 0, false)
    AND NOT EXISTS (SELECT 1 FROM cancel_keys k
                    WHERE k.CustomerID = p.CustomerID AND k.StockCode = p.StockCode
                      AND k.Quantity = p.Quantity)
),
cleaned AS (
  SELECT * FROM uncancelled WHERE UnitPrice IS NULL OR UnitPrice <> 0
),
valued AS (
  SELECT *, CAST(Quantity AS DOUBLE) * UnitPrice AS TotalValue FROM cleaned
)
"""

CLEAN_INVOICE_LINES_SQL = "WITH " + CLEANED_LINES_CTE + "SELECT * FROM cleaned"


def clean_invoice_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cleaned ledger lines (guests dropped, descriptions filled, cancellations
    and their counterparts removed, zero prices dropped)."""
    return save(cleaned_ledger(spark, data_dir), out)


ENRICH_INVOICE_LINES_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       CAST(InvoiceDate AS DATE) AS InvoiceDateDay,
       strftime(InvoiceDate, '%H:%M:%S') AS InvoiceDateTime,
       CAST(year(InvoiceDate) AS INTEGER) AS InvoiceYear,
       CAST(month(InvoiceDate) AS INTEGER) AS InvoiceMonth,
       monthname(InvoiceDate) AS InvoiceMonthName,
       CAST(day(InvoiceDate) AS INTEGER) AS InvoiceDay,
       dayname(InvoiceDate) AS InvoiceDayName,
       CAST(isodow(InvoiceDate) - 1 AS INTEGER) AS InvoiceDayOfWeek,
       CAST(weekofyear(InvoiceDate) AS INTEGER) AS InvoiceWeekOfYear,
       CAST(hour(InvoiceDate) AS INTEGER) AS InvoiceHour,
       TotalValue
FROM valued
"""


def enrich(lines: DataFrame) -> DataFrame:
    """Add the ten calendar features and TotalValue to cleaned lines."""
    return rfm_ops.with_line_total(lines.withColumns(calendar_columns("InvoiceDate"))).select(
        *LINE_COLUMNS, *calendar_columns().keys(), "TotalValue"
    )


def enrich_invoice_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cleaned lines with calendar features and the line total."""
    return save(enrich(cleaned_ledger(spark, data_dir)), out)


CUSTOMER_RFM_SQL = "WITH " + CLEANED_LINES_CTE + """,
ref AS (SELECT max(CAST(InvoiceDate AS DATE)) + 1 AS d FROM cleaned)
SELECT CustomerID,
       CAST(date_diff('day', max(CAST(InvoiceDate AS DATE)), (SELECT d FROM ref)) AS INTEGER) AS Recency,
       CAST(count(InvoiceNo) AS BIGINT) AS Frequency,
       CAST(coalesce(sum(TotalValue), 0) AS DOUBLE) AS MonetaryValue
FROM valued GROUP BY CustomerID
"""


def customer_rfm(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per customer of the cleaned lines: Recency, Frequency, MonetaryValue."""
    return save(rfm_ops.rfm(cleaned_ledger(spark, data_dir)), out)


REFERENCE_DATE_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT CAST(max(CAST(InvoiceDate AS DATE)) + 1 AS DATE) AS RefDate FROM cleaned
"""


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day after the latest cleaned purchase."""
    return rfm_ops.reference_date(cleaned_ledger(spark, data_dir))


REVENUE_BY_COUNTRY_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT Country, CAST(coalesce(sum(TotalValue), 0) AS DOUBLE) AS Revenue
FROM valued GROUP BY Country ORDER BY Revenue DESC, Country
"""


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned revenue per country, largest first."""
    return revenue.revenue_by_country(cleaned_ledger(spark, data_dir))


REVENUE_BY_MONTH_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT CAST(month(InvoiceDate) AS INTEGER) AS InvoiceMonth, monthname(min(InvoiceDate)) AS InvoiceMonthName,
       CAST(coalesce(sum(TotalValue), 0) AS DOUBLE) AS Revenue
FROM valued GROUP BY 1 ORDER BY 1
"""


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned revenue per calendar month, pooled over years."""
    return revenue.revenue_by_month(cleaned_ledger(spark, data_dir))


REVENUE_BY_WEEKDAY_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT CAST(isodow(InvoiceDate) - 1 AS INTEGER) AS InvoiceDayOfWeek, dayname(min(InvoiceDate)) AS InvoiceDayName,
       CAST(coalesce(sum(TotalValue), 0) AS DOUBLE) AS Revenue
FROM valued GROUP BY 1 ORDER BY 1
"""


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned revenue per day of the week, Monday 0."""
    return revenue.revenue_by_weekday(cleaned_ledger(spark, data_dir))


MEAN_WEEKLY_REVENUE_BY_WEEKDAY_SQL = "WITH " + CLEANED_LINES_CTE + """,
weekly AS (
  SELECT CAST(isodow(InvoiceDate) - 1 AS INTEGER) AS d, weekofyear(InvoiceDate) AS w,
         coalesce(sum(TotalValue), 0) AS total, dayname(min(InvoiceDate)) AS name
  FROM valued GROUP BY 1, 2
)
SELECT d AS InvoiceDayOfWeek, min(name) AS InvoiceDayName, CAST(count(*) AS BIGINT) AS Weeks,
       CAST(avg(total) AS DOUBLE) AS MeanRevenue
FROM weekly GROUP BY d ORDER BY d
"""


def mean_weekly_revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over ISO week numbers of each weekday's revenue total."""
    return revenue.mean_revenue_by_weekday(cleaned_ledger(spark, data_dir), per_week=True)


TOP_CUSTOMERS_BY_REVENUE_SQL = "WITH " + CLEANED_LINES_CTE + """,
per AS (SELECT CustomerID, CAST(coalesce(sum(TotalValue), 0) AS DOUBLE) AS Revenue FROM valued GROUP BY CustomerID)
SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, CustomerID) AS INTEGER) AS Rank, CustomerID, Revenue
FROM per ORDER BY Revenue DESC, CustomerID LIMIT 10
"""


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest cleaned revenue."""
    return revenue.top_customers_by_revenue(cleaned_ledger(spark, data_dir), 10)


REVENUE_BY_COUNTRY_MONTH_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT Country, CAST(year(InvoiceDate) AS INTEGER) AS InvoiceYear, CAST(month(InvoiceDate) AS INTEGER) AS InvoiceMonth,
       CAST(count(*) AS BIGINT) AS Lines, CAST(coalesce(sum(TotalValue), 0) AS DOUBLE) AS Revenue
FROM valued GROUP BY 1, 2, 3
"""


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned revenue and lines per country and calendar month."""
    return revenue.revenue_by_country_month(cleaned_ledger(spark, data_dir))


PREVIEW_LINES_SQL = """
SELECT * FROM invoice_lines
ORDER BY InvoiceDate NULLS FIRST, InvoiceNo NULLS FIRST, StockCode NULLS FIRST, Description NULLS FIRST,
         Quantity NULLS FIRST, UnitPrice NULLS FIRST, CustomerID NULLS FIRST, Country NULLS FIRST
LIMIT 5
"""


def preview_lines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw lines by date, then every other column; nothing cleaned."""
    raw = spark.read.schema(LINE_SCHEMA).parquet(table_path(data_dir, "invoice_lines"))
    order = ["InvoiceDate"] + [c for c in LINE_COLUMNS if c != "InvoiceDate"]
    return profiling.preview(raw, order, n)


NULL_COUNTS_SQL = "WITH " + CLEANED_LINES_CTE + """,
stages AS (
  SELECT 'raw' AS Stage, * FROM raw_lines
  UNION ALL SELECT 'cleaned', * FROM cleaned
)
SELECT Stage, ColumnName, CAST(Missing AS BIGINT) AS Missing FROM (
  SELECT Stage,
         count(*) FILTER (WHERE InvoiceNo IS NULL) AS InvoiceNo,
         count(*) FILTER (WHERE StockCode IS NULL) AS StockCode,
         count(*) FILTER (WHERE Description IS NULL) AS Description,
         count(*) FILTER (WHERE Quantity IS NULL) AS Quantity,
         count(*) FILTER (WHERE InvoiceDate IS NULL) AS InvoiceDate,
         count(*) FILTER (WHERE UnitPrice IS NULL) AS UnitPrice,
         count(*) FILTER (WHERE CustomerID IS NULL) AS CustomerID,
         count(*) FILTER (WHERE Country IS NULL) AS Country
  FROM stages GROUP BY Stage
) UNPIVOT (Missing FOR ColumnName IN (InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
                                      UnitPrice, CustomerID, Country))
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column, raw and cleaned."""
    raw = ledger(spark, data_dir)
    parts = [
        profiling.null_counts(raw).select(F.lit("raw").alias("Stage"), "*"),
        profiling.null_counts(cleaning.clean_transactions(raw)).select(F.lit("cleaned").alias("Stage"), "*"),
    ]
    return parts[0].unionByName(parts[1])


TOTAL_NULLS_SQL = "WITH nc AS (" + NULL_COUNTS_SQL + """)
SELECT Stage, CAST(sum(Missing) AS BIGINT) AS TotalMissing FROM nc GROUP BY Stage
"""


def total_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells over the whole table, raw and cleaned."""
    raw = ledger(spark, data_dir)
    return (
        profiling.total_nulls(raw)
        .select(F.lit("raw").alias("Stage"), "TotalMissing")
        .unionByName(
            profiling.total_nulls(cleaning.clean_transactions(raw)).select(
                F.lit("cleaned").alias("Stage"), "TotalMissing"
            )
        )
    )


TABLE_INFO_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT 'invoice_lines' AS TableName, 'InvoiceNo' AS ColumnName, 'string' AS DataType,
       CAST(count(*) AS BIGINT) AS Rows, CAST(count(InvoiceNo) AS BIGINT) AS NonMissing FROM raw_lines
UNION ALL
SELECT 'invoice_lines' AS TableName, 'StockCode' AS ColumnName, 'string' AS DataType,
       CAST(count(*) AS BIGINT) AS Rows, CAST(count(StockCode) AS BIGINT) AS NonMissing FROM raw_lines
UNION ALL
SELECT 'invoice_lines' AS TableName, 'Description' AS ColumnName, 'string' AS DataType,
       CAST(count(*) AS BIGINT) AS Rows, CAST(count(Description) AS BIGINT) AS NonMissing FROM raw_lines
UNION ALL
SELECT 'invoice_lines' AS TableName, 'Quantity' AS ColumnName, 'bigint' AS DataType,
       CAST(count(*) AS BIGINT) AS Rows, CAST(count(Quantity) AS BIGINT) AS NonMissing FROM raw_lines
UNION ALL
SELECT 'invoice_lines' AS TableName, 'InvoiceDate' AS ColumnName, 'timestamp_ntz' AS DataType,
       CAST(count(*) AS BIGINT) AS Rows, CAST(count(InvoiceDate) AS BIGINT) AS NonMissing FROM raw_lines
UNION ALL
SELECT 'invoice_lines' AS TableName, 'UnitPrice' AS ColumnName, 'double' AS DataType,
       CAST(count(*) AS BIGINT) AS Rows, CAST(count(UnitPrice) AS BIGINT) AS NonMissing FROM raw_lines
UNION ALL
SELECT 'invoice_lines' AS TableName, 'CustomerID' AS ColumnName, 'bigint' AS DataType,
       CAST(count(*) AS BIGINT) AS Rows, CAST(count(CustomerID) AS BIGINT) AS NonMissing FROM raw_lines
UNION ALL
SELECT 'invoice_lines' AS TableName, 'Country' AS ColumnName, 'string' AS DataType,
       CAST(count(*) AS BIGINT) AS Rows, CAST(count(Country) AS BIGINT) AS NonMissing FROM raw_lines
UNION ALL
SELECT 'customer_rfm', 'CustomerID', 'bigint', CAST(count(DISTINCT CustomerID) AS BIGINT),
       CAST(count(DISTINCT CustomerID) AS BIGINT) FROM cleaned
UNION ALL
SELECT 'customer_rfm', 'Recency', 'int', CAST(count(DISTINCT CustomerID) AS BIGINT),
       CAST(count(DISTINCT CustomerID) AS BIGINT) FROM cleaned
UNION ALL
SELECT 'customer_rfm', 'Frequency', 'bigint', CAST(count(DISTINCT CustomerID) AS BIGINT),
       CAST(count(DISTINCT CustomerID) AS BIGINT) FROM cleaned
UNION ALL
SELECT 'customer_rfm', 'MonetaryValue', 'double', CAST(count(DISTINCT CustomerID) AS BIGINT),
       CAST(count(DISTINCT CustomerID) AS BIGINT) FROM cleaned
"""


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column types and non-missing counts of the ledger and the RFM table."""
    raw = ledger(spark, data_dir)
    customers = rfm_ops.rfm(cleaning.clean_transactions(raw))
    return profiling.table_info(raw, "invoice_lines").unionByName(
        profiling.table_info(customers, "customer_rfm")
    )


NONPOSITIVE_QUANTITY_COUNT_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT CAST(count(*) FILTER (WHERE Quantity <= 0) AS BIGINT) AS Rows FROM uncancelled
"""


def nonpositive_quantity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with quantity <= 0 left after cancellations are removed."""
    uncancelled = cleaning.remove_cancellations(prepared_ledger(spark, data_dir))
    return profiling.count_where(uncancelled, F.col("Quantity") <= 0)


CANCELLATION_AUDIT_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT CAST(count(*) FILTER (WHERE Quantity < 0) AS BIGINT) AS NegativeLines,
       CAST((SELECT count(*) FROM prepared) - (SELECT count(*) FROM uncancelled)
            - count(*) FILTER (WHERE Quantity < 0) AS BIGINT) AS CounterpartLines,
       CAST((SELECT count(*) FROM prepared) - (SELECT count(*) FROM uncancelled) AS BIGINT) AS RemovedLines
FROM prepared
"""


def cancellation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative lines, their counterparts, and all lines cancellation removes."""
    return profiling.cancellation_audit(prepared_ledger(spark, data_dir))


CANCELLATION_LINES_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT CustomerID, StockCode, Quantity FROM prepared WHERE Quantity < 0
ORDER BY Quantity, CustomerID, StockCode
"""


def cancellation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, product and quantity of every negative line, most negative first."""
    return cleaning.cancellation_lines(prepared_ledger(spark, data_dir))


CANCELLATION_CANDIDATES_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT * FROM prepared
WHERE CustomerID IN (SELECT CustomerID FROM prepared WHERE Quantity < 0)
  AND StockCode IN (SELECT StockCode FROM prepared WHERE Quantity < 0)
"""


def cancellation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose customer and whose product each have some cancellation."""
    return cleaning.cancellation_candidates(prepared_ledger(spark, data_dir))


CANCELLATION_COUNTERPARTS_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT p.* FROM prepared p
WHERE EXISTS (SELECT 1 FROM cancel_keys k WHERE k.CustomerID = p.CustomerID
              AND k.StockCode = p.StockCode AND k.Quantity = p.Quantity)
"""


def cancellation_counterparts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines a cancellation matches (same customer and product, opposite quantity)."""
    return cleaning.cancellation_counterparts(prepared_ledger(spark, data_dir))


RFM_AS_OF_MONTH_ENDS_SQL = "WITH " + CLEANED_LINES_CTE + """,
months AS (
  SELECT CAST(m AS DATE) + INTERVAL 1 MONTH AS AsOf
  FROM (SELECT unnest(generate_series(date_trunc('month', min(InvoiceDate)),
                                      date_trunc('month', max(InvoiceDate)), INTERVAL 1 MONTH)) AS m
        FROM cleaned)
)
SELECT CAST(m.AsOf AS DATE) AS AsOf, v.CustomerID,
       CAST(date_diff('day', max(CAST(v.InvoiceDate AS DATE)), CAST(m.AsOf AS DATE)) AS INTEGER) AS Recency,
       CAST(count(*) AS BIGINT) AS Frequency,
       CAST(coalesce(sum(v.TotalValue), 0) AS DOUBLE) AS MonetaryValue
FROM months m JOIN valued v ON v.InvoiceDate < m.AsOf
GROUP BY 1, 2
"""


def rfm_as_of_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM of every customer as of the start of each month after the first."""
    return rfm_ops.rfm_as_of_month_ends(cleaned_ledger(spark, data_dir))


def approx_customers_by_country(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per country (HyperLogLog++, ~1% error).

    The sketch is built per task and merged, so neither repeated rows nor
    a very active customer make one task hold all of a country's keys.
    """
    return (
        cleaned_ledger(spark, data_dir)
        .groupBy("Country")
        .agg(F.approx_count_distinct("CustomerID", rsd).cast("bigint").alias("Customers"))
    )


EXACT_CUSTOMERS_BY_COUNTRY_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT Country, CAST(count(DISTINCT CustomerID) AS BIGINT) AS Customers FROM cleaned GROUP BY Country
"""


COHORT_RETENTION_SQL = "WITH " + CLEANED_LINES_CTE + """,
months AS (
  SELECT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS Month, sum(TotalValue) AS Revenue
  FROM valued GROUP BY 1, 2
),
firsts AS (SELECT CustomerID, min(Month) AS CohortMonth FROM months GROUP BY 1),
cohorts AS (SELECT CohortMonth, count(*) AS CohortSize FROM firsts GROUP BY 1),
calendar AS (
  SELECT CohortMonth, CohortSize, CAST(unnest(range(0, 1 + datediff('month', CohortMonth, (SELECT max(Month) FROM months)))) AS INTEGER) AS MonthsSince
  FROM cohorts
),
active AS (
  SELECT CohortMonth, datediff('month', CohortMonth, Month) AS MonthsSince, count(*) AS ActiveCustomers, sum(Revenue) AS Revenue
  FROM months JOIN firsts USING (CustomerID) GROUP BY 1, 2
)
SELECT CohortMonth, MonthsSince, CohortSize, coalesce(ActiveCustomers, 0) AS ActiveCustomers,
       coalesce(ActiveCustomers, 0) / CohortSize AS Retention, coalesce(Revenue, 0) AS Revenue
FROM calendar LEFT JOIN active USING (CohortMonth, MonthsSince)
"""


def cohort_retention(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """How many customers of each first-purchase month still buy in every later month, and for how much.

    Months without activity are included, up to the latest month of any
    cleaned line.
    """
    month = F.trunc("InvoiceDate", "month").alias("Month")
    value = F.col("Quantity").cast("double") * F.col("UnitPrice")
    months = cleaned_ledger(spark, data_dir).groupBy("CustomerID", month).agg(F.sum(value).alias("Revenue"))
    months = months.withColumn("CohortMonth", F.min("Month").over(Window.partitionBy("CustomerID")))
    since = F.months_between("Month", "CohortMonth").cast("int").alias("MonthsSince")
    active = months.groupBy("CohortMonth", since).agg(F.count("*").alias("ActiveCustomers"), F.sum("Revenue").alias("Revenue"))
    # One row per cohort and month from here on.
    latest = active.agg(F.max(F.add_months("CohortMonth", F.col("MonthsSince"))).alias("Latest"))
    calendar = (
        active.filter("MonthsSince = 0").select("CohortMonth", F.col("ActiveCustomers").alias("CohortSize"))
        .crossJoin(F.broadcast(latest))
        .select("CohortMonth", "CohortSize", F.explode(F.sequence(F.lit(0), F.months_between("Latest", "CohortMonth").cast("int"))).alias("MonthsSince"))
    )
    customers = F.coalesce("ActiveCustomers", F.lit(0))
    return save(calendar.join(active, ["CohortMonth", "MonthsSince"], "left").select(
        "CohortMonth", "MonthsSince", "CohortSize", customers.alias("ActiveCustomers"),
        (customers / F.col("CohortSize")).alias("Retention"), F.coalesce("Revenue", F.lit(0.0)).alias("Revenue"),
    ), out)
