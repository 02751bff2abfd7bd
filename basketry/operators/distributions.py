"""Distribution summaries of feature columns: box plots, histograms,
kernel densities and normal fits.

Inputs are long tables: group columns (for example Stage and Feature) and a
``Value`` column.  Per-group parameters (range, quartiles, bin counts) are
small aggregates computed first; the per-value work then runs as one
grouped aggregation per summary, with parameters attached by a broadcast
join of the parameter table (one row per group, so its size is bounded by
the number of groups, not by the data).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.quantiles import exact_quantiles
from basketry.session import materialize


def _params_frame(spark: SparkSession, group_cols: list[str], rows: list[tuple], extra: str) -> DataFrame:
    schema = ", ".join(f"{c} STRING" for c in group_cols) + ", " + extra
    return spark.createDataFrame(rows, schema)


def _ranges(df: DataFrame, group_cols: list[str]) -> dict[tuple, dict]:
    rows = df.groupBy(*group_cols).agg(
        F.count("Value").alias("n"),
        F.min("Value").alias("lo"),
        F.max("Value").alias("hi"),
        F.avg("Value").alias("mean"),
        F.stddev_pop("Value").alias("sd_pop"),
        F.stddev_samp("Value").alias("sd_samp"),
    ).collect()
    return {tuple(r[c] for c in group_cols): r.asDict() for r in rows}


def box_stats(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """N, Q1, Median, Q3, whiskers and outlier count per group."""
    spark = df.sparkSession
    q = exact_quantiles(df, "Value", [0.25, 0.5, 0.75], group_cols)
    rows = []
    for key, entry in q.items():
        q1, med, q3 = entry["q"]
        iqr = q3 - q1
        rows.append((*key, entry["n"], q1, med, q3, q1 - 1.5 * iqr, q3 + 1.5 * iqr))
    params = _params_frame(
        spark, group_cols, rows, "N BIGINT, Q1 DOUBLE, Median DOUBLE, Q3 DOUBLE, lo_f DOUBLE, hi_f DOUBLE"
    )
    v = F.col("Value")
    inside = v.between(F.col("lo_f"), F.col("hi_f"))
    agg = (
        df.join(F.broadcast(params), group_cols)
        .groupBy(*group_cols, "N", "Q1", "Median", "Q3")
        .agg(
            F.min(F.when(v >= F.col("lo_f"), v)).alias("LowerWhisker"),
            F.max(F.when(v <= F.col("hi_f"), v)).alias("UpperWhisker"),
            F.count_if(~inside).cast("bigint").alias("Outliers"),
        )
    )
    return agg.select(*group_cols, "N", "Q1", "Median", "Q3", "LowerWhisker", "UpperWhisker", "Outliers")


def _bin_counts(df: DataFrame, group_cols: list[str], params: DataFrame) -> DataFrame:
    """Counts per (group, Bin) for equal-width bins given lo, hi, B per group.

    A value's bin is first estimated arithmetically and then corrected
    against the exact edges ``lo + i * (hi - lo) / B`` so that it satisfies
    ``E_i <= x < E_(i+1)``; the last bin also holds ``hi``.
    """
    v = F.col("Value")
    lo, hi, nb = F.col("lo"), F.col("hi"), F.col("B")
    width_ok = hi > lo
    est = F.least(F.greatest(F.floor((v - lo) / (hi - lo) * nb), F.lit(0)), nb - 1).cast("int")

    def edge(i):
        return lo + i * (hi - lo) / nb

    b0 = F.when(width_ok, est).otherwise(F.lit(0))
    b1 = F.when(width_ok & (v < edge(b0)) & (b0 > 0), b0 - 1).otherwise(b0)
    b2 = F.when(width_ok & (b1 < nb - 1) & (v >= edge(b1 + 1)), b1 + 1).otherwise(b1)
    return (
        df.join(F.broadcast(params), group_cols)
        .withColumn("Bin", b2)
        .groupBy(*group_cols, "Bin")
        .agg(F.count(F.lit(1)).cast("bigint").alias("Count"))
    )


def _bin_grid(params: DataFrame, group_cols: list[str]) -> DataFrame:
    lo, hi, nb = F.col("lo"), F.col("hi"), F.col("B")
    grid = params.select(*group_cols, "lo", "hi", "B", F.explode(F.sequence(F.lit(0), nb - 1)).alias("Bin"))
    return grid.select(
        *group_cols,
        "Bin",
        "lo",
        "hi",
        "B",
        F.when(hi > lo, lo + F.col("Bin") * (hi - lo) / nb).otherwise(lo).alias("BinStart"),
        F.when(hi > lo, lo + (F.col("Bin") + 1) * (hi - lo) / nb).otherwise(hi).alias("BinEnd"),
    )


def histogram_with_bins(df: DataFrame, group_cols: list[str], bins: dict[tuple, int], ranges: dict | None = None) -> DataFrame:
    """Equal-width histogram per group with the given bin counts; empty bins reported."""
    spark = df.sparkSession
    ranges = ranges if ranges is not None else _ranges(df, group_cols)
    rows = []
    for key, r in ranges.items():
        if r["n"] == 0:
            continue
        b = 1 if r["hi"] == r["lo"] else int(bins[key])
        rows.append((*key, float(r["lo"]), float(r["hi"]), b))
    params = _params_frame(spark, group_cols, rows, "lo DOUBLE, hi DOUBLE, B INT")
    counts = _bin_counts(df, group_cols, params)
    grid = _bin_grid(params, group_cols)
    return grid.join(counts, [*group_cols, "Bin"], "left").select(
        *group_cols,
        F.col("Bin").cast("int"),
        "BinStart",
        "BinEnd",
        F.coalesce(F.col("Count"), F.lit(0)).cast("bigint").alias("Count"),
        "lo",
        "hi",
        "B",
    )


def histogram(df: DataFrame, group_cols: list[str], bins: int = 50) -> DataFrame:
    """Equal-width histogram with ``bins`` bins from min to max per group."""
    ranges = _ranges(df, group_cols)
    h = histogram_with_bins(df, group_cols, {k: bins for k in ranges}, ranges)
    return h.select(*group_cols, "Bin", "BinStart", "BinEnd", "Count")


def auto_bins(n: int, lo: float, hi: float, iqr: float) -> int:
    """Bin count of NumPy's "auto" rule: the Freedman-Diaconis width, at least
    range/(2 sqrt n), capped by the Sturges width."""
    rng = hi - lo
    if rng == 0 or n == 0:
        return 1
    fd = 2.0 * iqr / n ** (1.0 / 3.0)
    width = min(max(fd, rng / (2.0 * math.sqrt(n))), rng / (math.log2(n) + 1.0))
    return max(1, int(math.ceil(rng / width)))


def histogram_auto(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Histogram with an automatically chosen bin count per group."""
    ranges = _ranges(df, group_cols)
    q = exact_quantiles(df, "Value", [0.25, 0.75], group_cols)
    bins = {}
    for key, r in ranges.items():
        if r["n"]:
            q1, q3 = q[key]["q"]
            bins[key] = auto_bins(r["n"], r["lo"], r["hi"], q3 - q1)
    h = histogram_with_bins(df, group_cols, bins, ranges)
    return h.select(*group_cols, "Bin", "BinStart", "BinEnd", "Count")


def kde(df: DataFrame, group_cols: list[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max.

    Bandwidth ``h = stddev_samp * n^(-1/5)``; NULL densities when h = 0.
    Equal values are counted first.  Each distinct value then meets the grid through
    an in-pipeline generator, and the kernel sums are grouped per grid point
    with partial aggregation.
    """
    spark = df.sparkSession
    ranges = _ranges(df, group_cols)
    rows = []
    for key, r in ranges.items():
        n = r["n"]
        if n == 0:
            continue
        sd = r["sd_samp"]
        h = sd * n ** (-0.2) if sd is not None else None
        step = (r["hi"] - r["lo"]) / (points - 1) if points > 1 else 0.0
        rows.append((*key, float(r["lo"]), float(step), h if h else None, int(n)))
    params = _params_frame(spark, group_cols, rows, "lo DOUBLE, step DOUBLE, h DOUBLE, n BIGINT")
    grid_x = F.col("lo") + F.col("Point") * F.col("step")
    values = df.groupBy(*group_cols, "Value").agg(F.count(F.lit(1)).alias("times")).repartition(df.sparkSession.sparkContext.defaultParallelism)
    expanded = values.join(F.broadcast(params), group_cols).select(
        *group_cols, "Value", "times", "lo", "step", "h", "n", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("Point")
    )
    z = (grid_x - F.col("Value")) / F.col("h")
    sums = expanded.groupBy(*group_cols, "Point", "lo", "step", "h", "n").agg(
        F.sum(F.when(F.col("h").isNotNull(), F.col("times") * F.exp(-0.5 * z * z))).alias("k")
    )
    density = F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi)))
    return sums.select(
        *group_cols,
        F.col("Point").cast("int"),
        (F.col("lo") + F.col("Point") * F.col("step")).alias("X"),
        F.when(F.col("h").isNotNull(), density).alias("Density"),
    )


def normal_fit(df: DataFrame, group_cols: list[str], max_bins: int = 50) -> DataFrame:
    """Density histogram (Freedman-Diaconis bins, at most ``max_bins``) beside
    the fitted normal density at each bin's midpoint."""
    ranges = _ranges(df, group_cols)
    q = exact_quantiles(df, "Value", [0.25, 0.75], group_cols)
    bins = {}
    for key, r in ranges.items():
        n = r["n"]
        if not n:
            continue
        q1, q3 = q[key]["q"]
        iqr = q3 - q1
        rng = r["hi"] - r["lo"]
        if iqr == 0:
            b = min(max_bins, int(math.floor(math.sqrt(n))))
        else:
            b = min(max_bins, int(math.ceil(rng / (2.0 * iqr * n ** (-1.0 / 3.0)))))
        bins[key] = max(1, b)
    h = histogram_with_bins(df, group_cols, bins, ranges)
    spark = df.sparkSession
    stats = _params_frame(
        spark,
        group_cols,
        [(*k, int(r["n"]), r["mean"], r["sd_pop"]) for k, r in ranges.items() if r["n"]],
        "n BIGINT, Mean DOUBLE, StdDev DOUBLE",
    )
    width = (F.col("hi") - F.col("lo")) / F.col("B")
    mid = (F.col("BinStart") + F.col("BinEnd")) / 2.0
    sd = F.col("StdDev")
    normal = F.when(
        sd > 0,
        F.exp(-0.5 * ((mid - F.col("Mean")) / sd) * ((mid - F.col("Mean")) / sd)) / (sd * F.lit(math.sqrt(2 * math.pi))),
    )
    return h.join(F.broadcast(stats), group_cols).select(
        *group_cols,
        "Bin",
        "BinStart",
        "BinEnd",
        F.when(width > 0, F.col("Count") / (F.col("n") * width)).alias("Density"),
        normal.alias("NormalDensity"),
        "Mean",
        "StdDev",
    )


def compare_transforms(df: DataFrame, cols: list[str], key: str = "CustomerID") -> DataFrame:
    """Normal fits of each column under Box-Cox (z-scored), log, sqrt and cube root.

    Values a transform leaves NULL are skipped; Box-Cox is left out for a
    column holding a value <= 0.
    """
    from basketry.functions.transforms import TRANSFORMS
    from basketry.operators.power import BOX_COX, fit_feature_model

    mins = df.agg(*[F.min(c).alias(c) for c in cols]).first()
    positive = [c for c in cols if mins[c] is not None and mins[c] > 0]
    parts = []
    if positive:
        model = fit_feature_model(df, {c: (c, [BOX_COX, "zscore"]) for c in positive}, key=key)
        t = model.transform(df)
        parts.append(t.select(F.lit("boxcox").alias("Transform"), *[F.col(c) for c in positive]).unpivot(["Transform"], positive, "Feature", "Value"))
    for kind in ("log", "sqrt", "cbrt"):
        fn = TRANSFORMS[kind]
        t = df.select(F.lit(kind).alias("Transform"), *[fn(F.col(c)).alias(c) for c in cols])
        parts.append(t.unpivot(["Transform"], cols, "Feature", "Value"))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    return normal_fit(materialize(values.filter(F.col("Value").isNotNull())), ["Transform", "Feature"])
