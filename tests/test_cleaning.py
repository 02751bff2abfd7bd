"""Cleaning and RFM on hand-made lines covering the edge cases of the rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.operators import cleaning, profiling, revenue
from basketry.operators.rfm import reference_date, rfm
from basketry.operators.segments import attach_segments
from basketry.sources.lines import LINE_SCHEMA, conform_lines

T = dt.datetime

ROWS = [
    ("1001", "A", "mug", 2, T(2010, 12, 1, 8, 26), 2.50, 1, "UK"),  # matched by the cancellation below
    ("1002", "A", "mug", 2, T(2011, 1, 2, 9, 0), 3.00, 1, "UK"),  # also matched: later and dearer
    ("C1003", "A", "mug", -2, T(2010, 12, 5, 10, 0), 2.50, 1, "UK"),  # negative
    ("1004", "A", "mug", 5, T(2011, 1, 2, 10, 0), 2.50, 1, "UK"),  # other quantity: kept
    ("1004", "B", None, 1, T(2011, 1, 2, 10, 0), 4.00, 1, "UK"),  # description filled
    ("1005", "A", "mug", 2, T(2011, 1, 3, 23, 59, 59), 2.50, 2, "France"),  # other customer
    ("1005", "A", "mug", 2, T(2011, 1, 3, 23, 59, 59), 2.50, 2, "France"),  # exact repeat, kept twice
    ("C1006", "B", "bag", -9, T(2011, 12, 30, 12, 0), 4.00, 2, "France"),  # unmatched negative
    ("1007", "C", "gift", 3, T(2011, 12, 31, 12, 0), 0.00, 3, "Spain"),  # zero price
    ("1008", "B", "bag", 1, T(2011, 12, 31, 13, 0), 4.00, None, "UK"),  # guest line
    ("1009", "B", "bag", 0, T(2011, 2, 1, 0, 0), 4.00, 4, "UK"),  # zero quantity stays
    ("1010", "D", "adjust", 1, T(2011, 2, 10, 15, 30), -1.00, 4, "UK"),  # negative price stays
    (None, "B", "bag", 2, T(2011, 2, 11, 11, 0), 4.00, 5, None),  # no invoice number or country
    ("1011", "B", "bag", None, T(2011, 2, 12, 11, 0), 4.00, 6, "UK"),  # NULL quantity
    ("1012", "B", "bag", 1, T(2011, 2, 12, 12, 0), None, 6, "UK"),  # NULL price
    ("1013", "b", "bag", 9, T(2011, 2, 1, 9, 0), float("nan"), 2, "France"),  # NaN price, other code case
]


@pytest.fixture(scope="module")
def lines(spark):
    return conform_lines(spark.createDataFrame(ROWS, LINE_SCHEMA))


def test_clean_keeps_expected_rows(lines):
    kept = sorted(
        (r.InvoiceNo or "", r.StockCode) for r in cleaning.clean_transactions(lines).collect()
    )
    assert kept == sorted(
        [
            ("1004", "A"), ("1004", "B"), ("1005", "A"), ("1005", "A"), ("1009", "B"),
            ("1010", "D"), ("", "B"), ("1011", "B"), ("1012", "B"), ("1013", "b"),
        ]
    )


def test_clean_laws(lines):
    out = cleaning.clean_transactions(lines)
    assert out.filter(F.col("CustomerID").isNull() | F.col("Description").isNull()).count() == 0
    assert out.filter(F.col("Quantity") < 0).count() == 0
    again = cleaning.clean_transactions(out)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, out.collect()), key=repr)
    nan_row = out.filter(F.col("InvoiceNo") == "1013").first()
    assert nan_row.UnitPrice is None


def test_reference_date_and_rfm(lines):
    cleaned = cleaning.clean_transactions(lines)
    assert reference_date(cleaned).first()[0] == dt.date(2011, 2, 13)
    got = {r.CustomerID: (r.Recency, r.Frequency, round(r.MonetaryValue, 6)) for r in rfm(cleaned).collect()}
    assert got[1] == (42, 2, 16.5)
    assert got[2] == (12, 3, 10.0)
    assert got[4] == (3, 2, -1.0)
    assert got[5] == (2, 0, 8.0)
    assert got[6] == (1, 2, 0.0)


def test_revenue_by_country_skips_null_country_only_as_its_own_group(lines):
    rows = {r.Country: r.Revenue for r in revenue.revenue_by_country(cleaning.clean_transactions(lines)).collect()}
    assert rows["UK"] == pytest.approx(15.5)
    assert rows["France"] == pytest.approx(10.0)


def test_cancellation_audit_counts(lines):
    prepared = cleaning.prepare_lines(lines)
    row = profiling.cancellation_audit(prepared).first()
    assert (row.NegativeLines, row.CounterpartLines, row.RemovedLines) == (2, 2, 4)
    assert cleaning.cancellation_counterparts(prepared).count() == 2
    assert cleaning.cancellation_candidates(prepared).count() == 8


def test_calendar_features_iso_week(spark):
    from basketry.plans.ledger import enrich

    df = conform_lines(spark.createDataFrame([ROWS[3]], LINE_SCHEMA))
    r = enrich(df).first()
    assert (r.InvoiceDayName, r.InvoiceDayOfWeek, r.InvoiceWeekOfYear) == ("Sunday", 6, 52)
    assert (r.InvoiceMonthName, r.InvoiceDateTime, r.InvoiceHour) == ("January", "10:00:00", 10)
    assert r.TotalValue == pytest.approx(12.5)


def _row_key(r):
    return tuple((x is None, str(x)) for x in r)


def _brute_clean(rows):
    """The cleaning rules, one row at a time, as a reader would apply them."""
    prepared = [r for r in rows if r[6] is not None]
    prepared = [(r[0], r[1], "" if r[2] is None else r[2], *r[3:]) for r in prepared]
    negatives = [r for r in prepared if r[3] is not None and r[3] < 0]
    keep = []
    for r in prepared:
        if r[3] is not None and r[3] < 0:
            continue
        if any(n[6] == r[6] and n[1] == r[1] and r[3] is not None and -n[3] == r[3] for n in negatives):
            continue
        price = None if r[5] is None or r[5] != r[5] else r[5]
        if price == 0:
            continue
        keep.append((*r[:5], price, *r[6:]))
    return keep


def test_clean_matches_brute_force_on_random_tables(spark):
    import random

    rng = random.Random(17)
    for _ in range(12):
        rows = [
            (
                str(rng.randint(1, 5)),
                rng.choice(["A", "B", "a", "A "]),
                rng.choice(["mug", None]),
                rng.choice([None, -3, -2, -1, 0, 1, 2, 3]),
                T(2011, 1, rng.randint(1, 28), 10, 0),
                rng.choice([None, 0.0, 1.5, -1.0, float("nan")]),
                rng.choice([None, 1, 2, 3]),
                "UK",
            )
            for _ in range(rng.randint(1, 40))
        ]
        got = cleaning.clean_transactions(conform_lines(spark.createDataFrame(rows, LINE_SCHEMA))).collect()
        assert sorted(map(tuple, got), key=_row_key) == sorted(_brute_clean(rows), key=_row_key)


def test_cleaning_filters_reach_the_scan(spark, sf_small):
    from basketry.operators.cleaning import clean_transactions
    from basketry.sources.lines import read_lines, table_path

    cleaned = clean_transactions(read_lines(spark, table_path(sf_small, "invoice_lines")))
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all("IsNotNull(CustomerID)" in line and "Quantity" in line.split("PushedFilters")[1] for line in pushed)


def test_ledger_from_csv(spark, tmp_path):
    import pytest

    from basketry.sources.lines import LINE_COLUMNS, read_lines

    # Invented ledger lines.
    row = '1,A,"MUG, ""BIG"", RED",2,2023-01-01T10:00:00,1.5,12345.0,France\n'
    (tmp_path / "good.csv").write_text(",".join(LINE_COLUMNS) + "\n" + row)
    (line,) = read_lines(spark, str(tmp_path / "good.csv"), "csv").collect()
    assert (line.Description, line.Quantity, line.CustomerID, line.Country) == ('MUG, "BIG", RED', 2, 12345, "France")
    (tmp_path / "bad.csv").write_text(",".join(reversed(LINE_COLUMNS)) + "\n" + row)
    with pytest.raises(Exception, match="(?i)header|schema"):
        read_lines(spark, str(tmp_path / "bad.csv"), "csv").collect()


def test_lines_stay_where_they_are_when_keys_are_few(spark):
    line = ("1", "A", "mug", 1, None, 1.0, 7, "UK")
    rows = [line, (*line[:3], -1, *line[4:]), (*line[:6], 8, "UK")]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    clusters = spark.createDataFrame([(7, 1)], "CustomerID long, Cluster int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = [cleaning.cancellation_candidates(lines), attach_segments(lines, clusters)]
        assert [len(df.collect()) for df in found] == [2, 3]
        for df in found:
            assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
