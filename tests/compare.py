"""Compare a Spark result with rows computed independently (DuckDB or NumPy)."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["invoice_lines", "line_feed", "export_rows"]


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the data folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _plain(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_plain(x) for x in v.tolist()) if hasattr(v, "__len__") else _plain(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _plain(v.item())
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_plain(v) for v in row) for row in pdf.itertuples(index=False)]


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = float(f"{x:.5g}")
        out.append((x is None, type(x).__name__, x if x is not None else 0))
    return tuple(out)


def _close(a, b, rel):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-7, ordered: bool = False):
    """Same columns, same multiset of rows (or same sequence with ``ordered``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = _rows(got), _rows(expected)
    assert len(g) == len(e), (len(g), len(e))
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    for i, (a, b) in enumerate(zip(g, e)):
        assert _close(a, b, rel), (i, a, b)
