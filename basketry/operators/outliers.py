"""Interquartile-range outlier fences and the sequential outlier filter.

Fences are ``Q1 - t*IQR`` and ``Q3 + t*IQR`` with linearly interpolated
quartiles; a row stays when its value lies within them, ends included.
The sequential filter applies the fences of Recency, then Frequency, then
MonetaryValue, each computed on the rows the previous step kept, so later
fences depend on earlier removals.  Fences are computed as a small
aggregate, returned to the driver as two numbers, and applied as literal
predicates, so the plan does not grow with the number of steps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.quantiles import approx_quantiles, exact_quantiles
from basketry.operators.rfm import RFM_COLUMNS


@dataclass(frozen=True)
class Fences:
    feature: str
    rows_in: int
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None


def iqr_fences(df: DataFrame, col: str, threshold: float = 1.5, epsilon: float | None = None) -> Fences:
    """Quartiles and fences of ``col``; exact unless ``epsilon`` asks for a sketch."""
    if epsilon is None:
        q = exact_quantiles(df, col, [0.25, 0.75])[()]
    else:
        q = approx_quantiles(df, col, [0.25, 0.75], epsilon)[()]
    q1, q3 = q["q"]
    if q1 is None:
        return Fences(col, q["n"], None, None, None, None)
    iqr = q3 - q1
    return Fences(col, q["n"], q1, q3, q1 - threshold * iqr, q3 + threshold * iqr)


def within(fences: Fences):
    """Predicate keeping rows inside the fences (ends included)."""
    c = F.col(fences.feature)
    if fences.lower is None:
        return F.lit(True)
    return c.between(F.lit(fences.lower), F.lit(fences.upper))


def remove_outliers(df: DataFrame, col: str, threshold: float = 1.5) -> DataFrame:
    """Rows of ``df`` whose ``col`` lies within its IQR fences."""
    return df.filter(within(iqr_fences(df, col, threshold)))


def sequential_fences(
    df: DataFrame,
    cols: list[str] | None = None,
    threshold: float = 1.5,
    epsilon: float | None = None,
) -> tuple[DataFrame, list[tuple[Fences, int]]]:
    """Apply the fences of each column in turn, recomputed on the survivors.

    Returns the surviving rows and, per step, its fences and the number of
    rows it removed.
    """
    fence_list = []
    current = df
    for col in cols or RFM_COLUMNS:
        fences = iqr_fences(current, col, threshold, epsilon)
        fence_list.append(fences)
        current = current.filter(within(fences))
    # Each step's input size is the next step's RowsIn; one count closes the chain.
    sizes = [f.rows_in for f in fence_list[1:]] + [current.count()]
    steps = [(f, f.rows_in - n_out) for f, n_out in zip(fence_list, sizes)]
    return current, steps


def remove_outliers_sequential(df: DataFrame, cols: list[str] | None = None, threshold: float = 1.5) -> DataFrame:
    """Rows surviving the fences of every column, applied in order."""
    return sequential_fences(df, cols, threshold)[0]


AUDIT_SCHEMA = (
    "Step INT, Feature STRING, RowsIn BIGINT, Q1 DOUBLE, Q3 DOUBLE, Lower DOUBLE, Upper DOUBLE, Removed BIGINT"
)


def outlier_audit_frame(spark: SparkSession, steps: list[tuple[Fences, int]]) -> DataFrame:
    """The per-step fences and removals as a DataFrame."""
    rows = [
        (i + 1, f.feature, f.rows_in, f.q1, f.q3, f.lower, f.upper, removed)
        for i, (f, removed) in enumerate(steps)
    ]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def fences_frame(spark: SparkSession, fences: list[Fences]) -> DataFrame:
    """Feature, Q1, Q3, Lower, Upper as a DataFrame."""
    rows = [(f.feature, f.q1, f.q3, f.lower, f.upper) for f in fences]
    return spark.createDataFrame(rows, "Feature STRING, Q1 DOUBLE, Q3 DOUBLE, Lower DOUBLE, Upper DOUBLE")
