"""Feature transforms as native column expressions.

All transforms return doubles.  Values outside a transform's domain give
NULL (never NaN), so later aggregates skip them rather than propagate NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(x: Column) -> Column:
    return x.cast("double")


def log_expr(x: Column, inverse: bool = False) -> Column:
    """Natural log (NULL for x <= 0); the inverse is exp."""
    x = _d(x)
    return F.exp(x) if inverse else F.when(x > 0, F.log(x))


def sqrt_expr(x: Column, inverse: bool = False) -> Column:
    """Square root (NULL for x < 0); the inverse is the square."""
    x = _d(x)
    return x * x if inverse else F.when(x >= 0, F.sqrt(x))


def cbrt_expr(x: Column, inverse: bool = False) -> Column:
    """Real cube root (negative for negative x); the inverse is the cube."""
    x = _d(x)
    return x * x * x if inverse else F.cbrt(x)


def boxcox_expr(x: Column, lam: float) -> Column:
    """Box-Cox: (x^l - 1)/l, ln x at l = 0; NULL for x <= 0."""
    x = _d(x)
    if lam == 0:
        y = F.log(x)
    else:
        y = F.expm1(F.lit(float(lam)) * F.log(x)) / F.lit(float(lam))
    return F.when(x > 0, y)


def yeojohnson_expr(x: Column, lam: float) -> Column:
    """Yeo-Johnson for values of any sign.

    ((x+1)^l - 1)/l for x >= 0 (ln(x+1) at l = 0) and
    -((1-x)^(2-l) - 1)/(2-l) for x < 0 (-ln(1-x) at l = 2).
    """
    x = _d(x)
    if lam == 0:
        pos = F.log1p(x)
    else:
        pos = F.expm1(F.lit(float(lam)) * F.log1p(x)) / F.lit(float(lam))
    if lam == 2:
        neg = -F.log1p(-x)
    else:
        neg = -F.expm1(F.lit(2.0 - lam) * F.log1p(-x)) / F.lit(2.0 - lam)
    return F.when(x >= 0, pos).when(x < 0, neg)


def zscore_expr(x: Column, mean: float, std: float) -> Column:
    """(x - mean)/std; a constant column (std 0) becomes 0."""
    x = _d(x)
    if std is None or std == 0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(mean))) / F.lit(float(std))


TRANSFORMS = {"log": log_expr, "sqrt": sqrt_expr, "cbrt": cbrt_expr}
