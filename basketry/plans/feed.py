"""Named jobs over the line feed and the export files, and jobs that
combine every sales channel.

Streaming jobs consume the feed folder with Structured Streaming into a
message table (exactly one row per EventId) under a fresh folder of the
session's shared checkpoint location, then report from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import feed as feed_ops
from basketry.operators import outliers
from basketry.operators.cleaning import clean_transactions
from basketry.operators.rfm import rfm
from basketry.plans.common import feed, ledger, publish, save
from basketry.plans.segmentation import KEEP, SegmentationModel, deterministic_segmentation
from basketry.session import materialize, work_dir
from basketry.sources.exports import ingest_exports, parse_export_rows, read_export_rows
from basketry.sources.lines import LINE_COLUMNS, table_path
from basketry.streaming.feed_stream import hourly_revenue_by_arrival_day, read_messages, run_feed_ingest, run_sales_totals, sales_totals


def merge_feed_into(spark: SparkSession, lines_path: str, feed_df: DataFrame) -> None:
    """Upsert feed messages into the lines table at ``lines_path``, keyed by EventId.

    Only EventIds not yet in the table are appended, so a rerun, a restart
    or an overlapping feed adds nothing twice; ledger rows are never
    rewritten.
    """
    existing = spark.read.parquet(lines_path)
    feed_ops.new_messages(feed_df, existing).select(*LINE_COLUMNS, "EventId").write.mode("append").parquet(lines_path)


def merge_line_feed(spark: SparkSession, data_dir: str, lines_path: str | None = None) -> DataFrame:
    """The ledger plus exactly one row per feed message, as a stored table.

    Without ``lines_path`` the messages get a table of their own in a fresh
    work folder, and the ledger stays where it is; with it, the feed is upserted
    into that existing table.
    """
    if lines_path is None:
        stored = ledger(spark, data_dir).select(*LINE_COLUMNS, F.lit(None).cast("bigint").alias("EventId"))
        messages_path = work_dir(spark, "messages")
        stored.limit(0).write.parquet(messages_path)
        merge_feed_into(spark, messages_path, feed(spark, data_dir))
        return stored.unionAll(spark.read.parquet(messages_path))
    merge_feed_into(spark, lines_path, feed(spark, data_dir))
    return spark.read.parquet(lines_path)


def refreshed_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM over the cleaned ledger merged with the deduplicated feed."""
    merged = feed_ops.merged_lines(ledger(spark, data_dir), feed(spark, data_dir))
    return rfm(clean_transactions(merged))


def refresh_rfm_after_feed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Customer RFM after merging the feed into the ledger, published as one change.

    ``out`` is the customer table that other jobs read with
    :func:`basketry.plans.common.latest`; without it a new table is made.
    """
    return publish(refreshed_rfm(spark, data_dir), out or work_dir(spark, "customers"))


def resegment_after_feed(
    spark: SparkSession, data_dir: str, out: str | None = None, model_out: str | None = None
) -> DataFrame:
    """Refit the reproducible segmentation on the refreshed customer table.

    The new model is written to ``model_out`` (a new folder by default), so
    an earlier model stays readable where it was saved.
    """
    kept, _ = outliers.sequential_fences(refreshed_rfm(spark, data_dir))
    kept = materialize(kept)
    model, points = deterministic_segmentation(kept)
    model.save(spark, model_out or work_dir(spark, "segment-model"))
    result = model.clusters.assign(points, "Cluster", "Distance2").select(*KEEP, "Cluster", "Distance2")
    return save(result, out)


def _ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> str:
    base = state_dir or work_dir(spark, "feed")
    messages_path = f"{base}/messages"
    run_feed_ingest(spark, table_path(data_dir, "line_feed"), messages_path, f"{base}/checkpoint")
    return messages_path


def streamed_messages(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed into the message table and return that table.

    ``state_dir`` holds the message table and the stream checkpoint; a later
    run with the same folder resumes where the previous one stopped and
    only adds messages that arrived since.  Without it a fresh folder is used.
    """
    return read_messages(spark, _ingest(spark, data_dir, state_dir))


def cleaned_feed(messages: DataFrame) -> DataFrame:
    """Cleaning rules over the message table as one table; EventId kept."""
    return clean_transactions(messages.select("EventId", *LINE_COLUMNS))


def stream_clean_line_feed(
    spark: SparkSession, data_dir: str, out: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """Cleaned feed messages: one row per surviving EventId."""
    return save(cleaned_feed(streamed_messages(spark, data_dir, state_dir)), out)


def streamed_totals(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Sales totals of the streamed feed, by customer, product, size and country.

    ``state_dir`` keeps them between runs: a later run with the same folder
    reads only files that came since.  Without it a fresh folder is used.
    """
    base = state_dir or work_dir(spark, "totals")
    run_sales_totals(spark, table_path(data_dir, "line_feed"), base)
    return sales_totals(spark, base)


def stream_revenue_by_country(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Revenue and lines per country over the cleaned streamed feed, from totals that are kept."""
    return streamed_totals(spark, data_dir, state_dir).groupBy("Country").agg(
        F.coalesce(F.sum("Revenue"), F.lit(0.0)).alias("Revenue"), F.sum("Lines").alias("Lines")
    )


def stream_customer_rfm(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Customer RFM over the cleaned streamed feed alone, from totals that are kept."""
    customers = streamed_totals(spark, data_dir, state_dir).groupBy("CustomerID").agg(
        F.to_date(F.max("LastSale")).alias("Last"), F.sum("Lines").alias("Frequency"),
        F.coalesce(F.sum("Revenue"), F.lit(0.0)).alias("MonetaryValue"),
    )
    latest = F.broadcast(customers.agg(F.max("Last").alias("Latest")))
    return customers.crossJoin(latest).select(
        "CustomerID", (F.date_diff("Latest", "Last") + 1).alias("Recency"), "Frequency", "MonetaryValue"
    )


def stream_hourly_revenue_watermarked(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Closed hourly windows of a stream that takes the feed day by day behind a two-hour watermark.

    Unlike :func:`stream_hourly_revenue`, lateness is judged by the days that
    came before, and each window comes out once, when it can't change any more.
    """
    return hourly_revenue_by_arrival_day(spark, feed(spark, data_dir), state_dir or work_dir(spark, "hourly"))


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, allowed_hours: int = 2, state_dir: str | None = None
) -> DataFrame:
    """Hourly event-time revenue of on-time feed lines (no cleaning).

    A message's first copy is late when its InvoiceDate is more than
    ``allowed_hours`` before the largest InvoiceDate that arrived strictly
    earlier; late copies are left out and each window is reported once.
    """
    msgs = streamed_messages(spark, data_dir, state_dir)
    kept = feed_ops.on_time(msgs, msgs, allowed_hours)
    return feed_ops.hourly_revenue(kept)


def score_feed_customers(
    spark: SparkSession, data_dir: str, model_path: str | None = None, out: str | None = None
) -> DataFrame:
    """Label feed customers with the segmentation learned on the ledger.

    With ``model_path`` the saved model is loaded; otherwise it is fitted on
    the ledger, saved to a new folder and loaded back, so scoring always
    uses the stored model and never refits on the feed.  The scored table is
    written to ``out``, or to a new folder.
    """
    if model_path is None:
        from basketry.plans.customers import inlier_table

        kept, _ = inlier_table(spark, data_dir)
        model, _ = deterministic_segmentation(kept)
        model_path = work_dir(spark, "segment-model")
        model.save(spark, model_path)
    model = SegmentationModel.load(spark, model_path)
    customers = stream_customer_rfm(spark, data_dir)
    return save(model.score(customers), out or work_dir(spark, "scored"))


def valid_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid export lines in the line schema, with source file and line."""
    good, _ = parse_export_rows(read_export_rows(spark, table_path(data_dir, "export_rows")))
    return good


def ingest_export_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The table of valid export lines after taking up the export files.

    Valid lines are added to ``{out}/lines`` and the others, with their raw text, to
    ``{out}/quarantine``; lines that are already there are skipped, so a rerun
    adds nothing.  Without ``out`` a new folder is used.
    """
    base = out or work_dir(spark, "exports")
    ingest_exports(read_export_rows(spark, table_path(data_dir, "export_rows")), f"{base}/lines", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/lines")


def quarantined_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that failed validation, with file, line number and raw text."""
    _, bad = parse_export_rows(read_export_rows(spark, table_path(data_dir, "export_rows")))
    return bad


def customer_rfm_all_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer RFM over ledger, valid export lines and deduplicated feed together."""
    exports = valid_export_lines(spark, data_dir).select(*LINE_COLUMNS)
    msgs = feed_ops.messages(feed(spark, data_dir)).select(*LINE_COLUMNS)
    lines = ledger(spark, data_dir).select(*LINE_COLUMNS).unionByName(exports).unionByName(msgs)
    return rfm(clean_transactions(lines))


# One row per feed message (its earliest copy), NaN prices as NULL, in SQL.
FEED_MESSAGES_CTE = """
feed_copies AS (
  SELECT EventId, ArrivedAt, InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
         CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice, CustomerID, Country,
         row_number() OVER (PARTITION BY EventId ORDER BY ArrivedAt) AS copy_no
  FROM line_feed
),
feed_messages AS (
  SELECT EventId, ArrivedAt, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
  FROM feed_copies WHERE copy_no = 1
),
merged_lines AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
         CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice, CustomerID, Country,
         CAST(NULL AS BIGINT) AS EventId
  FROM invoice_lines
  UNION ALL
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, EventId
  FROM feed_messages
)
"""

MERGE_LINE_FEED_SQL = "WITH " + FEED_MESSAGES_CTE + "SELECT * FROM merged_lines"

# The cleaning rules applied to a table named by the placeholder {src}.
_CLEAN_TEMPLATE = """
{p}prepared AS (
  SELECT * REPLACE (coalesce(Description, '') AS Description) FROM {src} WHERE CustomerID IS NOT NULL
),
{p}keys AS (
  SELECT DISTINCT CustomerID, StockCode, -Quantity AS Quantity FROM {p}prepared WHERE Quantity < 0
),
{p}cleaned AS (
  SELECT t.* FROM {p}prepared t
  WHERE NOT coalesce(t.Quantity < 0, false)
    AND NOT EXISTS (SELECT 1 FROM {p}keys k WHERE k.CustomerID = t.CustomerID AND k.StockCode = t.StockCode
                    AND k.Quantity = t.Quantity)
    AND (t.UnitPrice IS NULL OR t.UnitPrice <> 0)
)
"""

_RFM_TEMPLATE = """
SELECT CustomerID,
       CAST(date_diff('day', max(CAST(InvoiceDate AS DATE)),
                      (SELECT max(CAST(InvoiceDate AS DATE)) + 1 FROM {src})) AS INTEGER) AS Recency,
       CAST({freq} AS BIGINT) AS Frequency,
       CAST(coalesce(sum(CAST(Quantity AS DOUBLE) * UnitPrice), 0) AS DOUBLE) AS MonetaryValue
FROM {src} GROUP BY CustomerID
"""

REFRESH_RFM_AFTER_FEED_SQL = (
    "WITH "
    + FEED_MESSAGES_CTE
    + ","
    + _CLEAN_TEMPLATE.format(p="m_", src="merged_lines")
    + _RFM_TEMPLATE.format(src="m_cleaned", freq="count(InvoiceNo)")
)

STREAM_CLEAN_LINE_FEED_SQL = (
    "WITH "
    + FEED_MESSAGES_CTE
    + ", msg AS (SELECT * EXCLUDE (ArrivedAt) FROM feed_messages),"
    + _CLEAN_TEMPLATE.format(p="f_", src="msg")
    + "SELECT * FROM f_cleaned"
)

STREAM_REVENUE_BY_COUNTRY_SQL = (
    "WITH "
    + FEED_MESSAGES_CTE
    + ", msg AS (SELECT * EXCLUDE (ArrivedAt) FROM feed_messages),"
    + _CLEAN_TEMPLATE.format(p="f_", src="msg")
    + """
SELECT Country, CAST(coalesce(sum(CAST(Quantity AS DOUBLE) * UnitPrice), 0) AS DOUBLE) AS Revenue,
       CAST(count(*) AS BIGINT) AS Lines
FROM f_cleaned GROUP BY Country
"""
)

STREAM_CUSTOMER_RFM_SQL = (
    "WITH "
    + FEED_MESSAGES_CTE
    + ", msg AS (SELECT * EXCLUDE (ArrivedAt) FROM feed_messages),"
    + _CLEAN_TEMPLATE.format(p="f_", src="msg")
    + _RFM_TEMPLATE.format(src="f_cleaned", freq="count(*)")
)

STREAM_HOURLY_REVENUE_SQL = "WITH " + FEED_MESSAGES_CTE + """,
per_arrival AS (SELECT ArrivedAt, max(InvoiceDate) AS m FROM line_feed GROUP BY ArrivedAt),
prior AS (
  SELECT ArrivedAt, max(m) OVER (ORDER BY ArrivedAt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM per_arrival
),
on_time AS (
  SELECT f.* FROM feed_messages f JOIN prior p USING (ArrivedAt)
  WHERE p.prior_max IS NULL OR f.InvoiceDate >= p.prior_max - INTERVAL 2 HOUR
)
SELECT date_trunc('hour', InvoiceDate) AS WindowStart, date_trunc('hour', InvoiceDate) + INTERVAL 1 HOUR AS WindowEnd,
       CAST(count(*) AS BIGINT) AS Lines, CAST(coalesce(sum(CAST(Quantity AS DOUBLE) * UnitPrice), 0) AS DOUBLE) AS Revenue
FROM on_time GROUP BY 1, 2
"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (cluster on the ledger, cluster after the feed refresh).

    Both segmentations are the reproducible one; a NULL cluster means the
    customer was not segmented on that side (an outlier, or an account that
    appears only in the feed).  Shows how segments move as new sales arrive.
    """
    from basketry.plans.segmentation import deterministic_segments

    _, _, before = deterministic_segments(spark, data_dir)
    after = resegment_after_feed(spark, data_dir)
    joined = before.select("CustomerID", F.col("Cluster").alias("OldCluster")).join(
        after.select("CustomerID", F.col("Cluster").alias("NewCluster")), "CustomerID", "full"
    )
    return joined.groupBy("OldCluster", "NewCluster").agg(F.count(F.lit(1)).cast("bigint").alias("Customers"))


def _deterministic_cte_over(source_cte: str, source: str) -> str:
    """The reproducible segmentation SQL with its ledger replaced by ``source``."""
    from basketry.plans.segmentation import DETERMINISTIC_SEGMENTS_CTE

    return source_cte + ",\n" + DETERMINISTIC_SEGMENTS_CTE.replace("FROM invoice_lines", f"FROM {source}")


RESEGMENT_AFTER_FEED_SQL = (
    "WITH "
    + _deterministic_cte_over(
        FEED_MESSAGES_CTE
        + """,
merged_src AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM merged_lines
)""",
        "merged_src",
    )
    + "SELECT * FROM segments"
)

# Feed customers scored with the ledger's reproducible model, in SQL: the
# ledger's lambdas, both z-score steps and final centres applied unchanged.
SCORE_FEED_CUSTOMERS_SQL = (
    "WITH "
    + _deterministic_cte_over(FEED_MESSAGES_CTE, "invoice_lines")
    + ", msg AS (SELECT * EXCLUDE (ArrivedAt) FROM feed_messages),"
    + _CLEAN_TEMPLATE.format(p="f_", src="msg")
    + ", feed_rfm AS ("
    + _RFM_TEMPLATE.format(src="f_cleaned", freq="count(*)")
    + """),
z1_stats AS (SELECT feat, avg(y) AS m1, stddev_pop(y) AS s1 FROM yj GROUP BY feat),
z2_stats AS (SELECT feat, avg(z) AS m2, stddev_pop(z) AS s2 FROM z1 GROUP BY feat),
feed_long AS (
  SELECT CustomerID, 'Recency' AS feat, CAST(Recency AS DOUBLE) AS x FROM feed_rfm
  UNION ALL SELECT CustomerID, 'Frequency', CAST(Frequency AS DOUBLE) FROM feed_rfm
  UNION ALL SELECT CustomerID, 'MonetaryValue', MonetaryValue FROM feed_rfm
),
feed_y AS (
  SELECT f.CustomerID, f.feat,
         CASE WHEN x >= 0 THEN (CASE WHEN lam = 0 THEN ln(1 + x) ELSE (pow(x + 1, lam) - 1) / lam END)
              ELSE (CASE WHEN lam = 2 THEN -ln(1 - x) ELSE -(pow(1 - x, 2 - lam) - 1) / (2 - lam) END) END AS y
  FROM feed_long f JOIN best_lam b USING (feat)
),
feed_z AS (
  SELECT y.CustomerID, y.feat,
         CASE WHEN s2 = 0 THEN 0.0 ELSE
           (CASE WHEN s1 = 0 THEN 0.0 ELSE (y.y - m1) / s1 END - m2) / s2 END AS z
  FROM feed_y y JOIN z1_stats USING (feat) JOIN z2_stats USING (feat)
),
feed_pts AS (
  SELECT r.CustomerID, r.Recency, r.Frequency, r.MonetaryValue,
         max(z) FILTER (WHERE feat = 'Recency') AS r_, max(z) FILTER (WHERE feat = 'Frequency') AS f_,
         max(z) FILTER (WHERE feat = 'MonetaryValue') AS m_
  FROM feed_rfm r JOIN feed_z USING (CustomerID)
  GROUP BY r.CustomerID, r.Recency, r.Frequency, r.MonetaryValue
),
feed_d AS (
  SELECT p.*,
    (p.r_ - c.r0) * (p.r_ - c.r0) + (p.f_ - c.f0) * (p.f_ - c.f0) + (p.m_ - c.m0) * (p.m_ - c.m0) AS d0,
    (p.r_ - c.r1) * (p.r_ - c.r1) + (p.f_ - c.f1) * (p.f_ - c.f1) + (p.m_ - c.m1) * (p.m_ - c.m1) AS d1
  FROM feed_pts p, c5 c
)
SELECT CustomerID, Recency, Frequency, MonetaryValue,
       CAST(CASE WHEN (SELECT s FROM swap) THEN 1 - (CASE WHEN d0 <= d1 THEN 0 ELSE 1 END)
                 ELSE (CASE WHEN d0 <= d1 THEN 0 ELSE 1 END) END AS INTEGER) AS Cluster,
       CASE WHEN d0 <= d1 THEN d0 ELSE d1 END AS Distance2
FROM feed_d
"""
)


# Export lines split into fields by a quoting-aware pattern, unquoted and
# validated, in SQL.
EXPORT_FIELDS_CTE = r"""
ex_base AS (
  SELECT file_name AS SourceFile, line_no AS SourceLine, regexp_replace(line, '\r$', '') AS text
  FROM export_rows WHERE line_no <> 1
),
ex_split AS (
  SELECT *, regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw
  FROM ex_base WHERE text <> ''
),
ex_fields AS (
  SELECT SourceFile, SourceLine, text, raw,
         list_transform(raw, lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM ex_split
),
ex_checked AS (
  SELECT *,
    array_to_string(raw, ',') || ',' = text || ','
    AND len(f) = 8
    AND f[1] <> '' AND f[2] <> '' AND f[8] <> ''
    AND (f[4] = '' OR (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL))
    AND regexp_full_match(f[5], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
    AND try_strptime(f[5], '%m/%d/%Y %H:%M') IS NOT NULL
    AND (f[6] = '' OR regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?'))
    AND (f[7] = '' OR (regexp_full_match(f[7], '[0-9]+(\.0)?')
                       AND TRY_CAST(regexp_replace(f[7], '\.0$', '') AS BIGINT) IS NOT NULL)) AS ok
  FROM ex_fields
)
"""

INGEST_EXPORT_FILES_SQL = "WITH " + EXPORT_FIELDS_CTE + """
SELECT f[1] AS InvoiceNo, f[2] AS StockCode, nullif(f[3], '') AS Description,
       CAST(nullif(f[4], '') AS BIGINT) AS Quantity,
       CAST(try_strptime(f[5], '%m/%d/%Y %H:%M') AS TIMESTAMP) AS InvoiceDate,
       CAST(nullif(f[6], '') AS DOUBLE) AS UnitPrice,
       CAST(regexp_replace(nullif(f[7], ''), '\\.0$', '') AS BIGINT) AS CustomerID,
       f[8] AS Country, SourceFile, SourceLine
FROM ex_checked WHERE ok
"""

QUARANTINED_EXPORT_LINES_SQL = "WITH " + EXPORT_FIELDS_CTE + """
SELECT SourceFile, SourceLine, text AS RawText FROM ex_checked WHERE NOT coalesce(ok, false)
"""

CUSTOMER_RFM_ALL_CHANNELS_SQL = (
    "WITH "
    + FEED_MESSAGES_CTE
    + ","
    + EXPORT_FIELDS_CTE
    + """,
all_src AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM merged_lines
  UNION ALL
  SELECT f[1], f[2], nullif(f[3], ''), CAST(nullif(f[4], '') AS BIGINT),
         CAST(try_strptime(f[5], '%m/%d/%Y %H:%M') AS TIMESTAMP), CAST(nullif(f[6], '') AS DOUBLE),
         CAST(regexp_replace(nullif(f[7], ''), '\\.0$', '') AS BIGINT), f[8]
  FROM ex_checked WHERE ok
),"""
    + _CLEAN_TEMPLATE.format(p="a_", src="all_src")
    + _RFM_TEMPLATE.format(src="a_cleaned", freq="count(InvoiceNo)")
)


def _ledger_segments_sql() -> str:
    from basketry.plans.segmentation import SEGMENT_CUSTOMERS_DETERMINISTIC_SQL

    return SEGMENT_CUSTOMERS_DETERMINISTIC_SQL


SEGMENT_MIGRATION_SQL = (
    "SELECT OldCluster, NewCluster, CAST(count(*) AS BIGINT) AS Customers FROM (\n"
    "  SELECT b.Cluster AS OldCluster, a.Cluster AS NewCluster FROM (\n"
    + _ledger_segments_sql()
    + "\n  ) b FULL OUTER JOIN (\n"
    + RESEGMENT_AFTER_FEED_SQL
    + "\n  ) a ON a.CustomerID = b.CustomerID\n) GROUP BY OldCluster, NewCluster\n"
)
