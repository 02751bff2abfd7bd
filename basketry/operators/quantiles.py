"""Exact and approximate quantiles without gathering a column in one task.

Exact quantiles use linear interpolation at position ``p * (n - 1)`` of the
sorted values (the NumPy default).  Spark's exact ``percentile`` aggregate merges
every distinct value of a group into one buffer, which does not hold for very
large tables.  Instead the wanted order statistics are selected by counting:

1. a sketch proposes some values of the column as pivots;
2. one pass counts the values at and between the pivots, and takes the least and
   the largest of each range;
3. a rank that falls on a pivot or on an end of a range is found; any other is
   sought the same way inside its range.

A range never holds its pivots, so every round has fewer values left and the
search ends whatever the sketch proposes.  Small tables need one round.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accuracy of the sketch that proposes pivots, and their number in later rounds.
ACCURACY = 10_000
PIVOTS = 200


def _same(group_cols: list[str], key: tuple) -> Column:
    """Whether a row belongs to the group ``key``."""
    return reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(group_cols, key)], F.lit(True))


def _propose(data: DataFrame, by: list[str], probs: list[float]) -> dict[tuple, tuple[int, list[float]]]:
    """Number of values and pivots near ``probs``, for each group."""
    sketch = F.percentile_approx("__v", F.array(*[F.lit(p) for p in probs]), ACCURACY)
    rows = data.groupBy(*by).agg(F.count("__v").alias("__n"), sketch.alias("__q")).collect()
    return {tuple(r[c] for c in by): (r["__n"], sorted(set(r["__q"] or []))) for r in rows}


def _count(data: DataFrame, pivots: list[list[float]]) -> list[list[tuple[int, int, float, float]]]:
    """Values at and between the ``pivots`` of each range ``__r``: place, number, least and largest, in order.

    A pivot has an odd place, the values between two pivots an even one.
    """
    own = F.array(*[F.array(*[F.lit(float(v)) for v in p]) for p in pivots])[F.col("__r")]
    below = F.size(F.filter(own, lambda p: p < F.col("__v"))) + F.size(F.filter(own, lambda p: p <= F.col("__v")))
    rows = data.groupBy("__r", below.alias("__b")).agg(F.count("__v").alias("n"), F.min("__v").alias("lo"), F.max("__v").alias("hi"))
    found: list[list] = [[] for _ in pivots]
    for r in sorted(rows.collect(), key=lambda r: r["__b"]):
        found[r["__r"]].append((r["__b"], r["n"], r["lo"], r["hi"]))
    return found


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    group_cols: list[str] | None = None,
) -> dict[tuple, dict]:
    """Exact interpolated quantiles of ``value`` per group.

    Returns ``{group key tuple: {"n": count, "q": [one value per prob]}}``;
    NULL values are ignored and a group without values gets ``None``
    quantiles.  The number of groups must be small (their pivots are part of
    the plan).
    """
    group_cols = group_cols or []
    data = df.select(*group_cols, F.col(value).cast("double").alias("__v"))
    if group_cols:
        data = data.filter("__v is not null")
    near = {min(max(p + d / ACCURACY, 0.0), 1.0) for p in probs for d in (-2, 0, 2)}
    groups = _propose(data, group_cols, sorted(near))
    ranks = {key: {min(math.floor(p * (n - 1)) + up, n - 1) for p in probs for up in (0, 1)} for key, (n, _) in groups.items() if n}
    found: dict[tuple, dict[int, float]] = {key: {} for key in ranks}
    # Ranges still to search: group, condition, number of values below it, its wanted ranks and its pivots.
    ranges = [(key, _same(group_cols, key), 0, sorted(ranks[key]), groups[key][1]) for key in ranks]
    data = data.filter("__v is not null")
    while ranges:
        place = F.coalesce(*[F.when(inside, F.lit(i)) for i, (_, inside, *_) in enumerate(ranges)])
        placed = data.select("__v", place.alias("__r")).filter("__r is not null")
        if any(not pivots for *_, pivots in ranges):
            proposed = _propose(placed, ["__r"], [i / PIVOTS for i in range(1, PIVOTS)])
            ranges = [(*r[:4], proposed[(i,)][1]) for i, r in enumerate(ranges)]
        further = []
        for (key, inside, below, wanted, pivots), counted in zip(ranges, _count(placed, [r[4] for r in ranges])):
            ends = [below + n for n in accumulate(n for _, n, _, _ in counted)]
            left: dict[int, list[int]] = {}
            for rank in wanted:
                at = bisect_right(ends, rank)
                _, n, lo, hi = counted[at]
                if lo == hi or rank in (ends[at] - n, ends[at] - 1):
                    found[key][rank] = lo if rank == ends[at] - n else hi
                else:
                    left.setdefault(at, []).append(rank)
            for at, some in left.items():
                _, n, lo, hi = counted[at]
                further.append((key, inside & (F.col("__v") >= lo) & (F.col("__v") <= hi), ends[at] - n, some, []))
        ranges = further
    result = {key: {"n": n, "q": [None] * len(probs)} for key, (n, _) in groups.items()}
    for key, values in found.items():
        n = groups[key][0]
        for i, p in enumerate(probs):
            rank, part = int(p * (n - 1)), p * (n - 1) % 1
            low, high = values[rank], values[min(rank + 1, n - 1)]
            result[key]["q"][i] = low + part * (high - low) if part else low
    return result


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    epsilon: float,
    group_cols: list[str] | None = None,
) -> dict[tuple, dict]:
    """Quantiles with rank error at most ``epsilon * n`` (Greenwald-Khanna sketch).

    Each returned value is a value of the column.  One pass; the sketch is
    merged across tasks, so no task holds the column.
    """
    group_cols = group_cols or []
    acc = int(math.ceil(1.0 / epsilon)) * 2
    pa = F.percentile_approx(F.col(value).cast("double"), F.array(*[F.lit(p) for p in probs]), acc)
    base = df.filter(F.col(value).isNotNull())
    if group_cols:
        rows = base.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n"), pa.alias("__q")).collect()
    else:
        rows = base.agg(F.count(F.lit(1)).alias("__n"), pa.alias("__q")).collect()
    return {
        tuple(r[c] for c in group_cols): {"n": int(r["__n"]), "q": list(r["__q"]) if r["__q"] else [None] * len(probs)}
        for r in rows
    }
