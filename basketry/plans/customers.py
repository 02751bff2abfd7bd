"""Named jobs over the customer RFM table: outliers, transforms, features.

Inputs are derived from the ledger in ``data_dir``: the RFM table of the
cleaned lines and its inlier subset after the sequential IQR filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.transforms import TRANSFORMS
from basketry.operators import outliers
from basketry.operators.power import BOX_COX, YEO_JOHNSON, FeatureModel, fit_feature_model, moments
from basketry.operators.quantiles import approx_quantiles, exact_quantiles
from basketry.operators.revenue import top_inlier_customers as top_inliers
from basketry.operators.rfm import RFM_COLUMNS, rfm
from basketry.plans.common import cleaned_ledger, save
from basketry.plans.ledger import CLEANED_LINES_CTE
from basketry.session import materialize


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM of every customer of the cleaned ledger (materialized)."""
    return rfm(cleaned_ledger(spark, data_dir))


def long_features(df: DataFrame, cols: list[str] | None = None, name: str = "Feature") -> DataFrame:
    """Unpivot feature columns to (CustomerID, Feature, Value)."""
    cols = cols or RFM_COLUMNS
    return df.select(
        "CustomerID", *[F.col(c).cast("double").alias(c) for c in cols]
    ).unpivot(["CustomerID"], cols, name, "Value")


def inlier_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list]:
    """Inlier customers and the per-step fences of the sequential filter."""
    customers = rfm_table(spark, data_dir)
    kept, steps = outliers.sequential_fences(customers)
    return materialize(kept), steps


_CUSTOMER_RFM_BODY = """
ref AS (SELECT max(CAST(InvoiceDate AS DATE)) + 1 AS d FROM cleaned),
rfm AS (
  SELECT CustomerID,
         CAST(date_diff('day', max(CAST(InvoiceDate AS DATE)), (SELECT d FROM ref)) AS INTEGER) AS Recency,
         CAST(count(InvoiceNo) AS BIGINT) AS Frequency,
         CAST(coalesce(sum(TotalValue), 0) AS DOUBLE) AS MonetaryValue
  FROM valued GROUP BY CustomerID
),
f1 AS (
  SELECT quantile_cont(CAST(Recency AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(Recency AS DOUBLE), 0.75) AS q3 FROM rfm
),
s1 AS (
  SELECT rfm.* FROM rfm, f1 WHERE Recency BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
),
f2 AS (
  SELECT quantile_cont(CAST(Frequency AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(Frequency AS DOUBLE), 0.75) AS q3 FROM s1
),
s2 AS (
  SELECT s1.* FROM s1, f2 WHERE Frequency BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
),
f3 AS (
  SELECT quantile_cont(MonetaryValue, 0.25) AS q1, quantile_cont(MonetaryValue, 0.75) AS q3 FROM s2
),
inliers AS (
  SELECT s2.* FROM s2, f3 WHERE MonetaryValue BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
)
"""

# Customers and inlier customers of the cleaned ledger, as SQL views.
INLIERS_CTE = CLEANED_LINES_CTE + "," + _CUSTOMER_RFM_BODY

RFM_INLIERS_SQL = "WITH " + INLIERS_CTE + "SELECT * FROM inliers"


def rfm_inliers(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Customers left after the Recency, Frequency and MonetaryValue fences, in turn."""
    return save(inlier_table(spark, data_dir)[0], out)


IQR_FENCES_SQL = "WITH " + INLIERS_CTE + """,
long AS (
  SELECT 'Recency' AS Feature, CAST(Recency AS DOUBLE) AS v FROM rfm
  UNION ALL SELECT 'Frequency', CAST(Frequency AS DOUBLE) FROM rfm
  UNION ALL SELECT 'MonetaryValue', MonetaryValue FROM rfm
),
q AS (SELECT Feature, quantile_cont(v, 0.25) AS Q1, quantile_cont(v, 0.75) AS Q3 FROM long GROUP BY Feature)
SELECT Feature, Q1, Q3, Q1 - 1.5 * (Q3 - Q1) AS Lower, Q3 + 1.5 * (Q3 - Q1) AS Upper FROM q
"""


def iqr_fences(spark: SparkSession, data_dir: str, threshold: float = 1.5) -> DataFrame:
    """Quartiles and fences of each RFM metric over all customers."""
    customers = rfm_table(spark, data_dir)
    q = exact_quantiles(long_features(customers), "Value", [0.25, 0.75], ["Feature"])
    fences = []
    for c in RFM_COLUMNS:
        entry = q.get((c,), {"n": 0, "q": [None, None]})
        q1, q3 = entry["q"]
        if q1 is None:
            fences.append(outliers.Fences(c, 0, None, None, None, None))
        else:
            iqr = q3 - q1
            fences.append(outliers.Fences(c, entry["n"], q1, q3, q1 - threshold * iqr, q3 + threshold * iqr))
    return outliers.fences_frame(spark, fences)


OUTLIER_AUDIT_SQL = "WITH " + INLIERS_CTE + """
SELECT 1 AS Step, 'Recency' AS Feature, CAST((SELECT count(*) FROM rfm) AS BIGINT) AS RowsIn,
       q1 AS Q1, q3 AS Q3, q1 - 1.5 * (q3 - q1) AS Lower, q3 + 1.5 * (q3 - q1) AS Upper,
       CAST((SELECT count(*) FROM rfm) - (SELECT count(*) FROM s1) AS BIGINT) AS Removed FROM f1
UNION ALL
SELECT 2, 'Frequency', CAST((SELECT count(*) FROM s1) AS BIGINT), q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1),
       CAST((SELECT count(*) FROM s1) - (SELECT count(*) FROM s2) AS BIGINT) FROM f2
UNION ALL
SELECT 3, 'MonetaryValue', CAST((SELECT count(*) FROM s2) AS BIGINT), q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1),
       CAST((SELECT count(*) FROM s2) - (SELECT count(*) FROM inliers) AS BIGINT) FROM f3
"""


def outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences and removed customers at each step of the sequential filter."""
    _, steps = inlier_table(spark, data_dir)
    return outliers.outlier_audit_frame(spark, steps)


def approx_outlier_fences(spark: SparkSession, data_dir: str, epsilon: float = 0.001) -> DataFrame:
    """The sequential filter with sketch quartiles of rank error <= ``epsilon``.

    Each step is one sketch pass plus one count; suited to customer tables
    too large for exact order statistics.
    """
    customers = rfm_table(spark, data_dir)
    _, steps = outliers.sequential_fences(customers, epsilon=epsilon / 2)
    return outliers.outlier_audit_frame(spark, steps)


def approx_rfm_quartiles(spark: SparkSession, data_dir: str, epsilon: float = 0.01) -> DataFrame:
    """Sketch quartiles (rank error <= ``epsilon``) of each RFM metric."""
    customers = rfm_table(spark, data_dir)
    q = approx_quantiles(long_features(customers), "Value", [0.25, 0.5, 0.75], epsilon / 2, ["Feature"])
    rows = [(c, *q.get((c,), {"q": [None] * 3})["q"]) for c in RFM_COLUMNS]
    return spark.createDataFrame(rows, "Feature STRING, Q1 DOUBLE, Median DOUBLE, Q3 DOUBLE")


TOP_INLIER_CUSTOMERS_SQL = "WITH " + INLIERS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY MonetaryValue DESC, CustomerID) AS INTEGER) AS Rank,
       CustomerID, MonetaryValue
FROM inliers ORDER BY MonetaryValue DESC, CustomerID LIMIT 10
"""


def top_inlier_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-spending inlier customers."""
    return top_inliers(inlier_table(spark, data_dir)[0], 10)


def _simple_transform(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    kept, _ = inlier_table(spark, data_dir)
    fn = TRANSFORMS[kind]
    return kept.select("CustomerID", *[fn(F.col(c)).alias(c) for c in RFM_COLUMNS])


LOG_TRANSFORM_RFM_SQL = "WITH " + INLIERS_CTE + """
SELECT CustomerID,
       CASE WHEN Recency > 0 THEN ln(Recency) END AS Recency,
       CASE WHEN Frequency > 0 THEN ln(Frequency) END AS Frequency,
       CASE WHEN MonetaryValue > 0 THEN ln(MonetaryValue) END AS MonetaryValue
FROM inliers
"""


def log_transform_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural log of each inlier metric; NULL for values <= 0."""
    return _simple_transform(spark, data_dir, "log")


SQRT_TRANSFORM_RFM_SQL = "WITH " + INLIERS_CTE + """
SELECT CustomerID,
       CASE WHEN Recency >= 0 THEN sqrt(Recency) END AS Recency,
       CASE WHEN Frequency >= 0 THEN sqrt(Frequency) END AS Frequency,
       CASE WHEN MonetaryValue >= 0 THEN sqrt(MonetaryValue) END AS MonetaryValue
FROM inliers
"""


def sqrt_transform_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square root of each inlier metric; NULL for negative values."""
    return _simple_transform(spark, data_dir, "sqrt")


CBRT_TRANSFORM_RFM_SQL = "WITH " + INLIERS_CTE + """
SELECT CustomerID, cbrt(Recency) AS Recency, cbrt(Frequency) AS Frequency, cbrt(MonetaryValue) AS MonetaryValue
FROM inliers
"""


def cbrt_transform_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real cube root of each inlier metric."""
    return _simple_transform(spark, data_dir, "cbrt")


STANDARDIZE_RFM_SQL = "WITH " + INLIERS_CTE + """,
m AS (SELECT avg(Recency) AS mr, stddev_pop(Recency) AS sr, avg(Frequency) AS mf, stddev_pop(Frequency) AS sf,
             avg(MonetaryValue) AS mm, stddev_pop(MonetaryValue) AS sm FROM inliers)
SELECT CustomerID,
       CASE WHEN sr = 0 THEN 0.0 ELSE (Recency - mr) / sr END AS Recency,
       CASE WHEN sf = 0 THEN 0.0 ELSE (Frequency - mf) / sf END AS Frequency,
       CASE WHEN sm = 0 THEN 0.0 ELSE (MonetaryValue - mm) / sm END AS MonetaryValue
FROM inliers, m
"""


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-score of each inlier metric."""
    kept, _ = inlier_table(spark, data_dir)
    model = fit_feature_model(kept, {c: (c, ["zscore"]) for c in RFM_COLUMNS})
    return model.transform(kept)


def power_model(kept: DataFrame, method: str, lambda_mode: str = "search") -> FeatureModel:
    """Power transform then z-score of each RFM metric."""
    return fit_feature_model(kept, {c: (c, [method, "zscore"]) for c in RFM_COLUMNS}, lambda_mode)


def boxcox_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-Cox (fitted lambda) then z-score of each inlier metric.

    Raises ``ValueError`` naming a metric that holds a value <= 0.
    """
    kept, _ = inlier_table(spark, data_dir)
    return power_model(kept, BOX_COX).transform(kept)


def yeo_johnson_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yeo-Johnson (fitted lambda) then z-score of each inlier metric."""
    kept, _ = inlier_table(spark, data_dir)
    return power_model(kept, YEO_JOHNSON).transform(kept)


def power_transform_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted lambda and the following mean and deviation per method and metric."""
    kept, _ = inlier_table(spark, data_dir)
    mins = kept.agg(*[F.min(c).alias(c) for c in RFM_COLUMNS]).first()
    rows = []
    for method in (BOX_COX, YEO_JOHNSON):
        usable = []
        for c in RFM_COLUMNS:
            if method == BOX_COX and (mins[c] is None or mins[c] <= 0):
                rows.append((method, c, None, None, None))
            else:
                usable.append(c)
        if not usable:
            continue
        model = fit_feature_model(kept, {c: (c, [method]) for c in usable})
        stats = moments(kept, {c: model.column(c) for c in usable})
        for c in usable:
            lam = model.features[c]["steps"][0][1]["lambda"]
            rows.append((method, c, float(lam), stats[c][0], stats[c][1]))
    return spark.createDataFrame(rows, "Method STRING, Feature STRING, Lambda DOUBLE, Mean DOUBLE, StdDev DOUBLE")


# Step chains of the two feature presets.
BOXCOX_CBRT_SPEC = {
    "f_Frequency": ("Frequency", [BOX_COX, "zscore", "zscore"]),
    "f_Recency": ("Recency", ["cbrt", "zscore"]),
    "f_MonetaryValue": ("MonetaryValue", ["cbrt", "zscore"]),
}
YEO_JOHNSON_SPEC = {
    "f_Recency": ("Recency", [YEO_JOHNSON, "zscore", "zscore"]),
    "f_Frequency": ("Frequency", [YEO_JOHNSON, "zscore", "zscore"]),
    "f_MonetaryValue": ("MonetaryValue", [YEO_JOHNSON, "zscore", "zscore"]),
}
PRESETS = {"boxcox_cbrt": BOXCOX_CBRT_SPEC, "yeo_johnson": YEO_JOHNSON_SPEC}


def preprocess(kept: DataFrame, preset: str, lambda_mode: str = "search") -> FeatureModel:
    """Fit the feature model of a preset on inlier customers."""
    return fit_feature_model(kept, PRESETS[preset], lambda_mode)


def preprocess_boxcox_cbrt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-Cox Frequency and cube-root Recency and MonetaryValue, all z-scored."""
    kept, _ = inlier_table(spark, data_dir)
    return preprocess(kept, "boxcox_cbrt").transform(kept)


def preprocess_yeo_johnson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yeo-Johnson on all three metrics, z-scored twice."""
    kept, _ = inlier_table(spark, data_dir)
    return preprocess(kept, "yeo_johnson").transform(kept)
