"""Streams over the feed that keep state: closed windows, and totals that take back cancelled sales."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from compare import assert_same, duckdb_rows
from pyspark.sql import functions as F

from basketry.plans import feed as plans
from basketry.plans.common import feed

HOURS = dt.timedelta(hours=2)


def bounds(rows):
    """For each window the lines that must and that may count, and the largest time seen."""
    days = defaultdict(dict)
    seen = set()
    for r in sorted(rows, key=lambda r: r.ArrivedAt):
        if r.EventId not in seen:
            days[r.ArrivedAt.date()][r.EventId] = r.InvoiceDate
        seen.add(r.EventId)
    latest = before = dt.datetime.min + HOURS
    must, may = defaultdict(int), defaultdict(int)
    for day in sorted(days):
        for at in days[day].values():
            start = at.replace(minute=0, second=0)
            must[start] += at > latest - HOURS
            may[start] += start + dt.timedelta(hours=1) > before - HOURS
        before, latest = latest, max(latest, *days[day].values())
    return must, may, latest


def test_closed_windows_come_once(spark, sf_small, tmp_path):
    lines = feed(spark, sf_small)
    early = lines.filter(F.to_date("ArrivedAt") < F.lit(dt.date(2023, 12, 16)))
    for part in (early.filter(F.to_date("ArrivedAt") < F.lit(dt.date(2023, 12, 13))), early, early):
        found = plans.hourly_revenue_by_arrival_day(spark, part, str(tmp_path)).collect()
        must, may, latest = bounds(part.collect())
        closed = {w for w in may if w + dt.timedelta(hours=1) <= latest - HOURS}
        counts = {r.WindowStart: r.Lines for r in found}
        assert len(found) == len(counts) and set(counts) <= closed
        assert all(must[w] <= counts.get(w, 0) <= may[w] for w in closed)
        assert all(r.WindowEnd - r.WindowStart == dt.timedelta(hours=1) for r in found)


def test_totals_go_on_with_new_files(spark, sf_small, tmp_path):
    lines = spark.read.parquet(f"{sf_small}/line_feed.parquet")
    source, state = tmp_path / "line_feed.parquet", str(tmp_path / "state")
    parts = lines.randomSplit([0.3, 0.4, 0.3], seed=5)
    for part in [*parts[:2], parts[2].unionAll(parts[0])]:
        part.write.mode("append").parquet(str(source))
        plans.stream_customer_rfm(spark, str(tmp_path), state)
    read = [r.n for r in spark.read.parquet(f"{state}/totals").groupBy("batch").agg(F.sum("Lines").alias("n")).collect()]
    assert len(read) == 3
    assert_same(plans.stream_customer_rfm(spark, str(tmp_path), state), duckdb_rows(plans.STREAM_CUSTOMER_RFM_SQL, sf_small))
    assert_same(plans.stream_revenue_by_country(spark, str(tmp_path), state), duckdb_rows(plans.STREAM_REVENUE_BY_COUNTRY_SQL, sf_small))
    assert spark.read.parquet(f"{state}/totals").select("batch").distinct().count() == 3


@pytest.mark.parametrize("job", ["stream_customer_rfm", "stream_revenue_by_country"])
def test_totals_of_odd_rows(spark, odd_dir, job):
    assert_same(getattr(plans, job)(spark, odd_dir), duckdb_rows(getattr(plans, job.upper() + "_SQL"), odd_dir))
