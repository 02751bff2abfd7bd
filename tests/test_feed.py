"""Feed deduplication, upserts, lateness, streaming restarts and export parsing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketry.operators import feed as feed_ops
from basketry.operators.cleaning import clean_transactions
from basketry.plans import feed as feed_plans
from basketry.sources.exports import ingest_exports, parse_export_rows
from basketry.sources.lines import FEED_SCHEMA, LINE_SCHEMA
from basketry.streaming.feed_stream import read_messages, run_feed_ingest

T = dt.datetime


def feed_rows():
    base = T(2024, 1, 1, 12, 0)
    line = ("5001", "A", "mug", 2, base, 2.5, 7, "UK")
    return [
        (1, base, *line),
        (1, base + dt.timedelta(hours=1), *line),  # redelivered copy
        (1, base, *line),  # stored twice
        (2, base + dt.timedelta(minutes=5), "5002", "B", "bag", 1, base + dt.timedelta(minutes=4), 4.0, 8, "UK"),
        (3, base + dt.timedelta(hours=5), "5003", "C", "box", 3, base + dt.timedelta(hours=5), 1.0, 8, "UK"),
        # arrives late: InvoiceDate is more than two hours before what arrived earlier
        (4, base + dt.timedelta(hours=6), "5004", "C", "box", 1, base + dt.timedelta(hours=1), 1.0, 9, "UK"),
        (5, base + dt.timedelta(hours=7), "C5005", "A", "mug", -2, base + dt.timedelta(hours=7), 2.5, 7, "UK"),
    ]


@pytest.fixture()
def feed_df(spark):
    return spark.createDataFrame(feed_rows(), FEED_SCHEMA)


def test_first_copies_one_row_per_event(feed_df):
    first = feed_ops.first_copies(feed_df).orderBy("EventId").collect()
    assert [r.EventId for r in first] == [1, 2, 3, 4, 5]
    assert first[0].ArrivedAt == T(2024, 1, 1, 12, 0)


def test_lateness_rule(feed_df):
    first = feed_ops.first_copies(feed_df)
    kept = {r.EventId for r in feed_ops.on_time(first, feed_df).collect()}
    assert kept == {1, 2, 3, 5}
    hourly = {r.WindowStart: (r.Lines, r.Revenue) for r in feed_ops.hourly_revenue(feed_ops.on_time(first, feed_df)).collect()}
    assert hourly[T(2024, 1, 1, 12, 0)] == (2, pytest.approx(9.0))


def test_merge_is_idempotent(spark, feed_df):
    ledger = spark.createDataFrame([("1", "A", "mug", 1, T(2023, 1, 1), 1.0, 7, "UK")], LINE_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "lines")
    ledger.withColumn("EventId", F.lit(None).cast("bigint")).write.parquet(path)
    feed_plans.merge_feed_into(spark, path, feed_df)
    feed_plans.merge_feed_into(spark, path, feed_df)
    merged = spark.read.parquet(path)
    assert merged.count() == 1 + 5
    assert merged.filter(F.col("EventId").isNotNull()).select("EventId").distinct().count() == 5


def test_stream_resumes_without_duplicates(spark, feed_df):
    root = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(root, "in")
    rows = feed_rows()
    spark.createDataFrame(rows[:3], FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "part1"))
    msgs, ckpt = os.path.join(root, "messages"), os.path.join(root, "ckpt")
    run_feed_ingest(spark, src + "/part1", msgs, ckpt)
    first_run = read_messages(spark, msgs).count()
    # The same checkpoint and message table: a rerun adds nothing.
    run_feed_ingest(spark, src + "/part1", msgs, ckpt)
    assert first_run == 1 and read_messages(spark, msgs).count() == 1
    # New files arrive with a redelivered copy of message 1.
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(src, "all"))
    run_feed_ingest(spark, src + "/all", msgs, os.path.join(root, "ckpt2"))
    out = read_messages(spark, msgs)
    assert sorted(r.EventId for r in out.collect()) == [1, 2, 3, 4, 5]
    cleaned = clean_transactions(out.select("EventId", *[f.name for f in LINE_SCHEMA.fields]))
    assert sorted(r.EventId for r in cleaned.collect()) == [2, 3, 4]


# Export lines below are made up for the test, including the broken ones.
EXPORT_LINES = [
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
    "8000001,10001,PLAIN MUG,6,1/21/2022 11:29,2.3,12345.0,United Kingdom",
    '8000001,10002,"MUG, ""BIG""",1,1/21/2022 11:29,4.98,,France\r',
    "8000001,10003,,,12/31/2023 0:05,,,Spain",
    "8000002,10004,SHORT LINE,1,1/21/2022 11:29",
    "8000002,10005,BAD DATE,1,31/31/2023 25:99,1.0,,UK",
    "8000002,10006,UNIT QTY,12 pcs,1/21/2022 11:29,1.0,,UK",
    '8000002,10007,COMMA PRICE,1,1/21/2022 11:29,"2,55",,UK',
    "",
    "8000002,10008,FEB 30,1,2/30/2023 10:00,1.0,,UK",
    "8000002,10009,EXTRA,1,1/21/2022 11:29,1.0,,UK,more",
]


def test_export_parsing(spark):
    rows = [("exports/a.csv", i + 1, text) for i, text in enumerate(EXPORT_LINES)]
    df = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")
    good, bad = parse_export_rows(df)
    g = {r.SourceLine: r for r in good.collect()}
    assert sorted(g) == [2, 3, 4]
    assert g[2].CustomerID == 12345 and g[2].InvoiceDate == T(2022, 1, 21, 11, 29)
    assert g[3].Description == 'MUG, "BIG"' and g[3].CustomerID is None and g[3].Country == "France"
    assert g[4].Description is None and g[4].Quantity is None and g[4].UnitPrice is None
    assert sorted(r.SourceLine for r in bad.collect()) == [5, 6, 7, 8, 10, 11]


def test_export_ingest_rerun_adds_nothing(spark):
    rows = [("exports/a.csv", i + 1, text) for i, text in enumerate(EXPORT_LINES)]
    df = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")
    root = tempfile.mkdtemp(prefix="exports-")
    lines, quarantine = os.path.join(root, "lines"), os.path.join(root, "quarantine")
    ingest_exports(df, lines, quarantine)
    ingest_exports(df, lines, quarantine)
    assert spark.read.parquet(lines).count() == 3
    assert spark.read.parquet(quarantine).count() == 6


def test_watermarked_hourly_stream_runs(spark):
    from basketry.streaming.feed_stream import start_hourly_revenue_stream

    root = tempfile.mkdtemp(prefix="hourly-")
    src = os.path.join(root, "in")
    spark.createDataFrame(feed_rows(), FEED_SCHEMA).coalesce(1).write.parquet(src)
    q = start_hourly_revenue_stream(spark, src, os.path.join(root, "out"), os.path.join(root, "ckpt"), available_now=True)
    q.awaitTermination()
    out = spark.read.parquet(os.path.join(root, "out"))
    assert set(out.columns) == {"WindowStart", "WindowEnd", "Lines", "Revenue"}


def test_stream_jobs_resume_from_state_dir(spark):
    root = tempfile.mkdtemp(prefix="resume-")
    data = os.path.join(root, "data")
    spark.createDataFrame(feed_rows(), FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(data, "line_feed.parquet"))
    state = os.path.join(root, "state")
    first = feed_plans.stream_clean_line_feed(spark, data, state_dir=state).count()
    again = feed_plans.stream_clean_line_feed(spark, data, state_dir=state).count()
    assert first == again == 3
    totals = {r.Country: r.Lines for r in feed_plans.stream_revenue_by_country(spark, data, state_dir=state).collect()}
    assert totals == {"UK": 3}


def test_jobs_write_their_tables_once(spark, sf_small, tmp_path):
    out = str(tmp_path)
    first = feed_plans.ingest_export_files(spark, sf_small, out).count()
    assert feed_plans.ingest_export_files(spark, sf_small, out).count() == first > 0
    bad = feed_plans.quarantined_export_lines(spark, sf_small).count()
    assert spark.read.parquet(f"{out}/quarantine").count() == bad > 0
    scored = feed_plans.score_feed_customers(spark, sf_small, out=f"{out}/scored").count()
    assert spark.read.parquet(f"{out}/scored").count() == scored > 0


def test_published_versions(spark):
    from basketry.plans.common import latest, publish

    base = os.path.join(tempfile.mkdtemp(prefix="publish-"), "customers")
    first = spark.createDataFrame([(1, 10.0), (2, 20.0)], "CustomerID BIGINT, MonetaryValue DOUBLE")
    second = spark.createDataFrame([(1, 11.0)], "CustomerID BIGINT, MonetaryValue DOUBLE")
    publish(first, base)
    assert latest(spark, base).count() == 2
    out = publish(second, base)
    assert [tuple(r) for r in out.collect()] == [(1, 11.0)]
    assert spark.read.parquet(base).select("version").distinct().count() == 2


def test_segment_migration_accounts_for_every_customer(spark, sf_small):
    from basketry.plans.segmentation import segment_customers_deterministic

    rows = feed_plans.segment_migration(spark, sf_small).collect()
    before = segment_customers_deterministic(spark, sf_small).count()
    after = feed_plans.resegment_after_feed(spark, sf_small).count()
    assert sum(r.Customers for r in rows if r.OldCluster is not None) == before
    assert sum(r.Customers for r in rows if r.NewCluster is not None) == after


def test_command_line_writes_a_job_result(spark, sf_small):
    from basketry.__main__ import find_job, main

    assert find_job("revenue_by_country").__name__ == "revenue_by_country"
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "revenue")
    main(["revenue_by_country", sf_small, out])
    assert spark.read.parquet(out).count() > 0


def test_export_parsing_round_trips_csv_writer_output(spark):
    import csv
    import io
    import random

    rng = random.Random(5)
    alphabet = 'AB ,"xé-'
    rows = []
    for i in range(300):
        desc = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))).strip() or None
        qty = rng.choice([None, rng.randint(-50, 5000)])
        price = rng.choice([None, round(rng.uniform(-5, 50), rng.choice([2, 3]))])
        cust = rng.choice([None, rng.randint(10000, 99999)])
        ts = dt.datetime(2022, rng.randint(1, 12), rng.randint(1, 28), rng.randint(0, 23), rng.randint(0, 59))
        country = rng.choice(["United Kingdom", "France", "EIRE", "united kingdom "])
        rows.append((f"{800000 + i}", f"{rng.randint(10000, 99999)}{rng.choice(['', 'A', 'b'])}", desc, qty, ts, price, cust, country))
    lines = ["InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"]
    for r in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow([
            r[0], r[1], r[2] or "", "" if r[3] is None else r[3],
            f"{r[4].month}/{r[4].day}/{r[4].year} {r[4].hour}:{r[4].minute:02d}",
            "" if r[5] is None else repr(r[5]), "" if r[6] is None else f"{r[6]}.0", r[7],
        ])
        lines.append(buf.getvalue())
    df = spark.createDataFrame([("exports/gen.csv", i + 1, t) for i, t in enumerate(lines)], "file_name STRING, line_no BIGINT, line STRING")
    good, bad = parse_export_rows(df)
    assert bad.count() == 0
    got = sorted(
        ((r.InvoiceNo, r.StockCode, r.Description, r.Quantity, r.InvoiceDate, r.UnitPrice, r.CustomerID, r.Country)
         for r in good.collect()),
        key=lambda r: r[0],
    )
    assert got == sorted(rows, key=lambda r: r[0])


def test_export_lines_need_eight_fields(spark):
    from basketry.sources.exports import parse_export_rows

    # Invented export lines with 8, 9, 10 and 7 fields.
    good = "1,A,MUG,2,1/2/2023 10:00,1.5,12345.0,France"
    lines = [good, good + ",", good + ",,x", good.rsplit(",", 1)[0]]
    rows = spark.createDataFrame([("f", n + 2, line) for n, line in enumerate(lines)], "file_name string, line_no long, line string")
    valid, broken = parse_export_rows(rows)
    assert [r.SourceLine for r in valid.collect()] == [2]
    assert sorted(r.SourceLine for r in broken.collect()) == [3, 4, 5]
