"""Named distribution summaries of the customer metrics.

Stage ``all`` is every customer of the RFM table; stage ``inliers`` the
customers left by the sequential outlier filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import distributions as dist
from basketry.operators import outliers
from basketry.operators.rfm import RFM_COLUMNS
from basketry.plans.customers import INLIERS_CTE, inlier_table, long_features
from basketry.session import materialize

GROUPS = ["Stage", "Feature"]


def staged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Stage, Feature, Value) for all customers and for inliers, materialized."""
    from basketry.plans.customers import rfm_table

    customers = rfm_table(spark, data_dir)
    kept, _ = outliers.sequential_fences(customers)
    both = long_features(customers).select(F.lit("all").alias("Stage"), "Feature", "Value").unionByName(
        long_features(kept).select(F.lit("inliers").alias("Stage"), "Feature", "Value")
    )
    return materialize(both)


def rfm_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of each metric before and after outlier removal."""
    return dist.box_stats(staged_values(spark, data_dir), GROUPS)


def rfm_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Fifty-bin histograms of each metric before and after outlier removal."""
    return dist.histogram(staged_values(spark, data_dir), GROUPS, bins)


def rfm_histograms_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms with automatic bin counts, before and after outlier removal."""
    return dist.histogram_auto(staged_values(spark, data_dir), GROUPS)


def rfm_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density curves before and after outlier removal."""
    return dist.kde(staged_values(spark, data_dir), GROUPS, points)


def rfm_normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of each inlier metric beside a fitted normal curve."""
    kept, _ = inlier_table(spark, data_dir)
    return dist.normal_fit(long_features(kept), ["Feature"])


def transform_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal fits of each inlier metric under Box-Cox, log, sqrt and cube root."""
    kept, _ = inlier_table(spark, data_dir)
    return dist.compare_transforms(kept, RFM_COLUMNS)


# Customer metrics of both stages as (Stage, Feature, v), in SQL.
STAGED_CTE = INLIERS_CTE + """,
staged AS (
  SELECT 'all' AS Stage, 'Recency' AS Feature, CAST(Recency AS DOUBLE) AS v FROM rfm
  UNION ALL SELECT 'all', 'Frequency', CAST(Frequency AS DOUBLE) FROM rfm
  UNION ALL SELECT 'all', 'MonetaryValue', MonetaryValue FROM rfm
  UNION ALL SELECT 'inliers', 'Recency', CAST(Recency AS DOUBLE) FROM inliers
  UNION ALL SELECT 'inliers', 'Frequency', CAST(Frequency AS DOUBLE) FROM inliers
  UNION ALL SELECT 'inliers', 'MonetaryValue', MonetaryValue FROM inliers
),
stats AS (
  SELECT Stage, Feature, count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd,
         avg(v) AS mean, stddev_pop(v) AS sd_pop,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3
  FROM staged GROUP BY Stage, Feature
)
"""


def _histogram_sql(bins_expr: str, groups: str = "Stage, Feature", values: str = "staged") -> str:
    """Equal-width histogram over ``values`` with the bin count ``bins_expr`` of ``stats``."""
    return f"""
params AS (SELECT {groups}, lo, hi, n, mean, sd_pop, CASE WHEN hi = lo THEN 1 ELSE {bins_expr} END AS B FROM stats),
est AS (
  SELECT {groups}, v, lo, hi, B,
         CASE WHEN hi > lo THEN CAST(least(greatest(floor((v - lo) / (hi - lo) * B), 0), B - 1) AS INTEGER) ELSE 0 END AS b0
  FROM {values} JOIN params USING ({groups})
),
fix1 AS (
  SELECT *, CASE WHEN hi > lo AND b0 > 0 AND v < lo + b0 * (hi - lo) / B THEN b0 - 1 ELSE b0 END AS b1 FROM est
),
fix2 AS (
  SELECT *, CASE WHEN hi > lo AND b1 < B - 1 AND v >= lo + (b1 + 1) * (hi - lo) / B THEN b1 + 1 ELSE b1 END AS Bin
  FROM fix1
),
counts AS (SELECT {groups}, Bin, count(*) AS c FROM fix2 GROUP BY {groups}, Bin),
grid AS (SELECT {groups}, lo, hi, B, n, mean, sd_pop, unnest(range(B)) AS Bin FROM params),
hist AS (
  SELECT g.*, CASE WHEN hi > lo THEN lo + g.Bin * (hi - lo) / B ELSE lo END AS BinStart,
         CASE WHEN hi > lo THEN lo + (g.Bin + 1) * (hi - lo) / B ELSE hi END AS BinEnd,
         CAST(coalesce(c.c, 0) AS BIGINT) AS Count
  FROM grid g LEFT JOIN counts c USING ({groups}, Bin)
)
"""


RFM_HISTOGRAMS_SQL = "WITH " + STAGED_CTE + "," + _histogram_sql("50") + """
SELECT Stage, Feature, CAST(Bin AS INTEGER) AS Bin, BinStart, BinEnd, Count FROM hist
"""

_AUTO_BINS = (
    "CAST(ceil((hi - lo) / least(greatest(2.0 * (q3 - q1) / pow(n, 1.0 / 3.0), (hi - lo) / (2.0 * sqrt(n))),"
    " (hi - lo) / (log2(n) + 1.0))) AS INTEGER)"
)

RFM_HISTOGRAMS_AUTO_SQL = "WITH " + STAGED_CTE + "," + _histogram_sql(_AUTO_BINS) + """
SELECT Stage, Feature, CAST(Bin AS INTEGER) AS Bin, BinStart, BinEnd, Count FROM hist
"""

RFM_BOX_STATS_SQL = "WITH " + STAGED_CTE + """
SELECT s.Stage, s.Feature, CAST(st.n AS BIGINT) AS N, st.q1 AS Q1, st.med AS Median, st.q3 AS Q3,
       min(v) FILTER (WHERE v >= st.q1 - 1.5 * (st.q3 - st.q1)) AS LowerWhisker,
       max(v) FILTER (WHERE v <= st.q3 + 1.5 * (st.q3 - st.q1)) AS UpperWhisker,
       CAST(count(*) FILTER (WHERE v < st.q1 - 1.5 * (st.q3 - st.q1) OR v > st.q3 + 1.5 * (st.q3 - st.q1)) AS BIGINT)
         AS Outliers
FROM staged s JOIN stats st USING (Stage, Feature)
GROUP BY s.Stage, s.Feature, st.n, st.q1, st.med, st.q3
"""

RFM_DENSITY_SQL = "WITH " + STAGED_CTE + """,
kp AS (SELECT Stage, Feature, n, lo, (hi - lo) / 199 AS step, sd * pow(n, -0.2) AS h FROM stats),
grid AS (SELECT Stage, Feature, n, lo, step, h, unnest(range(200)) AS Point FROM kp)
SELECT g.Stage, g.Feature, CAST(g.Point AS INTEGER) AS Point, g.lo + g.Point * g.step AS X,
       CASE WHEN g.h IS NULL OR g.h = 0 THEN NULL
            ELSE sum(exp(-0.5 * ((g.lo + g.Point * g.step - s.v) / g.h) * ((g.lo + g.Point * g.step - s.v) / g.h)))
                 / (g.n * g.h * sqrt(2 * pi())) END AS Density
FROM grid g JOIN staged s USING (Stage, Feature)
GROUP BY g.Stage, g.Feature, g.Point, g.lo, g.step, g.h, g.n
"""

_FD_BINS = (
    "CASE WHEN q3 = q1 THEN least(50, CAST(floor(sqrt(n)) AS INTEGER))"
    " ELSE least(50, CAST(ceil((hi - lo) / (2.0 * (q3 - q1) * pow(n, -1.0 / 3.0))) AS INTEGER)) END"
)

RFM_NORMAL_FIT_SQL = "WITH " + INLIERS_CTE + """,
vals AS (
  SELECT 'Recency' AS Feature, CAST(Recency AS DOUBLE) AS v FROM inliers
  UNION ALL SELECT 'Frequency', CAST(Frequency AS DOUBLE) FROM inliers
  UNION ALL SELECT 'MonetaryValue', MonetaryValue FROM inliers
),
stats AS (
  SELECT Feature, count(*) AS n, min(v) AS lo, max(v) AS hi, avg(v) AS mean, stddev_pop(v) AS sd_pop,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM vals GROUP BY Feature
),""" + _histogram_sql(f"greatest(1, {_FD_BINS})", groups="Feature", values="vals") + """
SELECT Feature, CAST(Bin AS INTEGER) AS Bin, BinStart, BinEnd,
       CASE WHEN hi > lo THEN Count / (n * ((hi - lo) / B)) END AS Density,
       CASE WHEN sd_pop > 0 THEN exp(-0.5 * (((BinStart + BinEnd) / 2.0 - mean) / sd_pop)
                                    * (((BinStart + BinEnd) / 2.0 - mean) / sd_pop)) / (sd_pop * sqrt(2 * pi())) END
         AS NormalDensity,
       mean AS Mean, sd_pop AS StdDev
FROM hist
"""
