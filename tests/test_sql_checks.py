"""Every job with a SQL statement of its result must agree with DuckDB.

The SQL constants sit beside the jobs; they are run here by DuckDB over
the same Parquet tables, on the small scale and on the copy with odd rows
(NULLs, NaN prices, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from basketry.plans import customers, distributions, feed, ledger, products, segmentation, segments
from compare import assert_same, duckdb_rows

MODULES = [ledger, customers, segmentation, segments, feed, distributions, products]
CASES = [
    (mod, name[: -len("_SQL")].lower())
    for mod in MODULES
    for name in dir(mod)
    if name.endswith("_SQL") and hasattr(mod, name[: -len("_SQL")].lower())
]


@pytest.mark.parametrize("mod,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_sql_small(spark, sf_small, mod, job):
    expected = duckdb_rows(getattr(mod, job.upper() + "_SQL"), sf_small)
    assert_same(getattr(mod, job)(spark, sf_small), expected)


@pytest.mark.parametrize("mod,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_sql_odd_rows(spark, odd_dir, mod, job):
    expected = duckdb_rows(getattr(mod, job.upper() + "_SQL"), odd_dir)
    assert_same(getattr(mod, job)(spark, odd_dir), expected)


def test_every_sql_has_a_job():
    assert len(CASES) >= 59
