"""Named jobs that cluster inlier customers and evaluate the clusters.

A segmentation is a fitted :class:`~basketry.operators.power.FeatureModel`
(transforms and z-scores) plus k-means centres in the scaled space.  Both
are small and are kept together as a :class:`SegmentationModel`, which can
be saved to shared storage and later used to score new customers without
refitting.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import kmeans, silhouette
from basketry.operators.ranking import rank_within
from basketry.operators.power import FeatureModel
from basketry.operators.rfm import RFM_COLUMNS
from basketry.plans.common import save
from basketry.plans.customers import INLIERS_CTE, inlier_table, preprocess
from basketry.session import materialize, run_concurrently

KEEP = ["CustomerID", *RFM_COLUMNS]


@dataclass
class SegmentationModel:
    """Feature model plus k-means centres; labels follow the centre order."""

    features: FeatureModel
    clusters: kmeans.KMeansResult

    def points(self, customers: DataFrame) -> DataFrame:
        """Customers with their RFM values and scaled features."""
        return self.features.transform(customers, keep=KEEP)

    def score(self, customers: DataFrame) -> DataFrame:
        """RFM values, Cluster and Distance2 (squared distance to its centre)."""
        pts = self.points(customers)
        return self.clusters.assign(pts, "Cluster", "Distance2").select(*KEEP, "Cluster", "Distance2")

    def to_json(self) -> str:
        return json.dumps({"features": json.loads(self.features.to_json()), "clusters": json.loads(self.clusters.to_json())})

    @classmethod
    def from_json(cls, text: str) -> "SegmentationModel":
        obj = json.loads(text)
        return cls(
            FeatureModel.from_json(json.dumps(obj["features"])),
            kmeans.KMeansResult.from_json(json.dumps(obj["clusters"])),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON text file under ``path`` (replacing it)."""
        spark.createDataFrame([(self.to_json(),)], "model STRING").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentationModel":
        return cls.from_json(spark.read.text(path).first()[0])


def fit_segmentation(
    customers: DataFrame,
    preset: str,
    k: int = 2,
    mode: str = "mllib",
    lambda_mode: str = "search",
    seed: int = 97,
    steps: int = 5,
) -> tuple[SegmentationModel, DataFrame]:
    """Fit features and k-means on ``customers``; returns the model and the
    materialized scaled points (with RFM columns)."""
    features = preprocess(customers, preset, lambda_mode)
    points = materialize(features.transform(customers, keep=KEEP))
    cols = list(features.features)
    result = kmeans.fit(points, cols, k, mode=mode, seed=seed, steps=steps)
    result = kmeans.renumber(result, points)
    return SegmentationModel(features, result), points


def deterministic_segmentation(customers: DataFrame, k: int = 2) -> tuple[SegmentationModel, DataFrame]:
    """Yeo-Johnson features with grid lambdas, MD5 start and five rounded Lloyd steps."""
    return fit_segmentation(customers, "yeo_johnson", k, mode="deterministic", lambda_mode="grid")


def _segments(spark: SparkSession, data_dir: str, preset: str) -> DataFrame:
    kept, _ = inlier_table(spark, data_dir)
    model, points = fit_segmentation(kept, preset)
    return model.clusters.assign(points, "Cluster").select(*KEEP, "Cluster")


def segment_customers_boxcox_cbrt(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Two clusters of inlier customers on Box-Cox and cube-root features."""
    return save(_segments(spark, data_dir, "boxcox_cbrt"), out)


def segment_customers_yeo_johnson(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Two clusters of inlier customers on Yeo-Johnson features."""
    return save(_segments(spark, data_dir, "yeo_johnson"), out)


def deterministic_segments(spark: SparkSession, data_dir: str) -> tuple[SegmentationModel, DataFrame, DataFrame]:
    """(model, scaled points, segment table) of the reproducible segmentation."""
    kept, _ = inlier_table(spark, data_dir)
    model, points = deterministic_segmentation(kept)
    segments = model.clusters.assign(points, "Cluster", "Distance2")
    return model, points, segments


def segment_customers_deterministic(
    spark: SparkSession, data_dir: str, out: str | None = None, model_out: str | None = None
) -> DataFrame:
    """Reproducible two-cluster segmentation with Distance2 to the own centre.

    ``model_out`` keeps the lambdas, scalings and centres for later scoring.
    """
    model, _, segments = deterministic_segments(spark, data_dir)
    if model_out:
        model.save(spark, model_out)
    return save(segments.select(*KEEP, "Cluster", "Distance2"), out)


def kmeans_centres(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Centres, sizes and inertia of two-means on the Yeo-Johnson features."""
    kept, _ = inlier_table(spark, data_dir)
    model, points = fit_segmentation(kept, "yeo_johnson", k)
    names = [f"C_{c}" for c in RFM_COLUMNS]
    order = [model.clusters.cols.index(f"f_{c}") for c in RFM_COLUMNS]
    reordered = kmeans.KMeansResult(
        [model.clusters.cols[i] for i in order], [[c[i] for i in order] for c in model.clusters.centres]
    )
    return kmeans.cluster_summary(spark, reordered, points, names)


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance of every inlier customer to every centre."""
    model, points, _ = deterministic_segments(spark, data_dir)
    res = model.clusters
    lab, _ = kmeans.nearest(res.cols, res.centres)
    return points.select(
        "CustomerID",
        lab.cast("int").alias("Cluster"),
        kmeans.distances(res.cols, res.centres).alias("Distances"),
    )


def elbow_curve(customers: DataFrame, preset: str, ks: list[int], seed: int = 97) -> list[tuple[int, float]]:
    """Inertia per k on a preset's features; the features are fitted once, and all k together."""
    features = preprocess(customers, preset)
    points = materialize(features.transform(customers, keep=["CustomerID"]))
    fits = kmeans.fit_each(points, list(features.features), ks, seed)
    return [(k, fits[k][1]) for k in ks]


def elbow_curve_boxcox_cbrt(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means inertia for k = 2..14 on the Box-Cox/cube-root features."""
    kept, _ = inlier_table(spark, data_dir)
    return spark.createDataFrame(elbow_curve(kept, "boxcox_cbrt", list(range(2, 15))), "K INT, Inertia DOUBLE")


def elbow_curve_yeo_johnson(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means inertia for k = 1..10 on the Yeo-Johnson features."""
    kept, _ = inlier_table(spark, data_dir)
    return spark.createDataFrame(elbow_curve(kept, "yeo_johnson", list(range(1, 11))), "K INT, Inertia DOUBLE")


def segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untransformed RFM coordinates with the reproducible segment label."""
    _, _, segments = deterministic_segments(spark, data_dir)
    return segments.select(*KEEP, "Cluster")


def _deterministic_points(spark: SparkSession, data_dir: str) -> tuple[SegmentationModel, DataFrame]:
    model, points, segments = deterministic_segments(spark, data_dir)
    pts = silhouette.as_points(segments, "CustomerID", model.clusters.cols, ["Cluster"])
    return model, pts


def silhouette_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact silhouette of every inlier customer in the reproducible segmentation."""
    _, pts = _deterministic_points(spark, data_dir)
    return silhouette.silhouette_samples(pts).select(
        F.col("id").alias("CustomerID"), F.col("own").alias("Cluster"), "Silhouette"
    )


def silhouette_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouettes ranked within each cluster, with cluster size and overall mean.

    Ranks come from a range-partitioned sort (no task holds a whole
    cluster); cluster sizes and the overall mean are small aggregates.
    """
    samples = materialize(silhouette_samples(spark, data_dir))
    ranked = rank_within(samples, "Cluster", [F.col("Silhouette").asc(), F.col("CustomerID").asc()], "RankInCluster")
    sizes = samples.groupBy("Cluster").agg(F.count(F.lit(1)).cast("bigint").alias("ClusterSize"))
    overall = samples.agg(F.avg("Silhouette")).first()[0]
    return ranked.join(F.broadcast(sizes), "Cluster").select(
        "CustomerID", "Cluster", "Silhouette", "RankInCluster", "ClusterSize",
        F.lit(overall).cast("double").alias("OverallMean"),
    )


def approx_silhouette_score(spark: SparkSession, data_dir: str, sample_size: int = 4000) -> DataFrame:
    """Mean silhouette estimated from a hash-chosen sample of customers,
    each scored against all customers."""
    _, pts = _deterministic_points(spark, data_dir)
    samples = silhouette.sampled_silhouette(pts, sample_size)
    return samples.agg(F.avg("Silhouette").alias("Score"), F.count(F.lit(1)).cast("bigint").alias("SampleSize"))


SPACES = ("raw", "scaled", "centroid_distance")


def silhouette_by_k(
    customers: DataFrame, ks: list[int], preset: str, spaces: tuple[str, ...] = ("scaled",)
) -> dict[tuple[str, int], float | None]:
    """Mean silhouette per (space, k) of the reproducible k-means with k centres.

    The preset's features are fitted once; one reproducible fit per k runs
    as concurrent Spark jobs.  ``space`` is where silhouettes are scored:
    ``raw`` (untransformed RFM), ``scaled`` (the clustering features) or
    ``centroid_distance`` (each customer's vector of distances to the k
    centres).  Labellings that share a space share one pairwise pass.  A
    score is ``None`` for k < 2 or when fewer than 2 or more than n - 1
    clusters are non-empty.
    """
    unknown = set(spaces) - set(SPACES)
    if unknown:
        raise ValueError(f"unknown silhouette spaces {sorted(unknown)}")
    features = preprocess(customers, preset)
    cols = list(features.features)
    points = materialize(features.transform(customers, keep=KEEP))
    multi = [k for k in ks if k >= 2]
    fits = dict(zip(multi, run_concurrently([(lambda k=k: kmeans.fit_deterministic(points, cols, k)) for k in multi])))
    parts = []
    groups = {}
    labelled = points
    for k in multi:
        labelled = labelled.withColumn(f"k{k}", kmeans.nearest(cols, fits[k].centres)[0])
    label_cols = [f"k{k}" for k in multi]
    if multi:
        labelled = materialize(labelled)
    for space in spaces:
        if not multi:
            break
        if space in ("raw", "scaled"):
            g = len(groups)
            groups[g] = (space, multi)
            parts.append(silhouette.as_points(labelled, "CustomerID", RFM_COLUMNS if space == "raw" else cols, label_cols, g))
        else:
            for k in multi:
                g = len(groups)
                groups[g] = (space, [k])
                parts.append(
                    labelled.select(
                        F.lit(g).alias("g"),
                        F.col("CustomerID").cast("bigint").alias("id"),
                        kmeans.distances(cols, fits[k].centres).alias("x"),
                        F.array(F.col(f"k{k}").cast("int")).alias("labels"),
                    )
                )
    scores: dict[tuple[str, int], float | None] = {(space, k): None for space in spaces for k in ks}
    if parts:
        pts = parts[0]
        for p in parts[1:]:
            pts = pts.unionByName(p)
        for r in silhouette.mean_scores(silhouette.silhouette_samples(pts)).collect():
            space, group_ks = groups[r["g"]]
            scores[(space, group_ks[r["j"]])] = r["Score"]
    return scores


def silhouette_sweep(spark: SparkSession, data_dir: str, ks: list[int] | None = None) -> DataFrame:
    """Mean silhouette per k on the Yeo-Johnson features, in raw and scaled space."""
    ks = ks or list(range(1, 11))
    kept, _ = inlier_table(spark, data_dir)
    scores = silhouette_by_k(kept, ks, "yeo_johnson", ("raw", "scaled"))
    rows = [(k, scores[("raw", k)], scores[("scaled", k)]) for k in ks]
    return spark.createDataFrame(rows, "K INT, RawScore DOUBLE, ScaledScore DOUBLE")


def silhouette_sweep_boxcox_cbrt(spark: SparkSession, data_dir: str, ks: list[int] | None = None) -> DataFrame:
    """Mean silhouette per k on the Box-Cox/cube-root features, scoring each
    customer by its vector of distances to the k centres."""
    ks = ks or [2, 3, 4, 5]
    kept, _ = inlier_table(spark, data_dir)
    scores = silhouette_by_k(kept, ks, "boxcox_cbrt", ("centroid_distance",))
    return spark.createDataFrame([(k, scores[("centroid_distance", k)]) for k in ks], "K INT, Score DOUBLE")


def _lloyd_sql(prev: str, out: str) -> str:
    return f"""
{out}_lab AS (
  SELECT p.*, CASE WHEN
      (p.r - c.r0) * (p.r - c.r0) + (p.f - c.f0) * (p.f - c.f0) + (p.m - c.m0) * (p.m - c.m0)
      <= (p.r - c.r1) * (p.r - c.r1) + (p.f - c.f1) * (p.f - c.f1) + (p.m - c.m1) * (p.m - c.m1)
    THEN 0 ELSE 1 END AS k
  FROM pts p, {prev} c
),
{out} AS (
  SELECT coalesce((SELECT round(avg(r), 9) FROM {out}_lab WHERE k = 0), c.r0) AS r0,
         coalesce((SELECT round(avg(f), 9) FROM {out}_lab WHERE k = 0), c.f0) AS f0,
         coalesce((SELECT round(avg(m), 9) FROM {out}_lab WHERE k = 0), c.m0) AS m0,
         coalesce((SELECT round(avg(r), 9) FROM {out}_lab WHERE k = 1), c.r1) AS r1,
         coalesce((SELECT round(avg(f), 9) FROM {out}_lab WHERE k = 1), c.f1) AS f1,
         coalesce((SELECT round(avg(m), 9) FROM {out}_lab WHERE k = 1), c.m1) AS m1
  FROM {prev} c
)"""


# The reproducible two-cluster segmentation in SQL: Yeo-Johnson lambdas from
# the fixed grid, two z-scores, MD5 start, five rounded Lloyd steps, and
# clusters renumbered by ascending mean MonetaryValue.
DETERMINISTIC_SEGMENTS_CTE = INLIERS_CTE + """,
yj_in AS (
  SELECT CustomerID, 'Recency' AS feat, CAST(Recency AS DOUBLE) AS x FROM inliers
  UNION ALL SELECT CustomerID, 'Frequency', CAST(Frequency AS DOUBLE) FROM inliers
  UNION ALL SELECT CustomerID, 'MonetaryValue', MonetaryValue FROM inliers
),
lam_grid AS (SELECT i / 100.0 AS lam FROM range(-300, 301) t(i)),
llf AS (
  SELECT feat, lam,
         (lam - 1) * sum(sign(x) * ln(1 + abs(x)))
         - count(*) / 2.0 * ln(var_pop(
             CASE WHEN x >= 0 THEN (CASE WHEN lam = 0 THEN ln(1 + x) ELSE (pow(x + 1, lam) - 1) / lam END)
                  ELSE (CASE WHEN lam = 2 THEN -ln(1 - x) ELSE -(pow(1 - x, 2 - lam) - 1) / (2 - lam) END) END)) AS ll
  FROM yj_in, lam_grid GROUP BY feat, lam
),
best_lam AS (
  SELECT feat, lam FROM (
    SELECT feat, lam, row_number() OVER (PARTITION BY feat ORDER BY ll DESC, lam ASC) AS rn FROM llf
  ) WHERE rn = 1
),
yj AS (
  SELECT y.CustomerID, y.feat,
         CASE WHEN x >= 0 THEN (CASE WHEN lam = 0 THEN ln(1 + x) ELSE (pow(x + 1, lam) - 1) / lam END)
              ELSE (CASE WHEN lam = 2 THEN -ln(1 - x) ELSE -(pow(1 - x, 2 - lam) - 1) / (2 - lam) END) END AS y
  FROM yj_in y JOIN best_lam b USING (feat)
),
z1 AS (
  SELECT CustomerID, feat,
         CASE WHEN stddev_pop(y) OVER w = 0 THEN 0.0 ELSE (y - avg(y) OVER w) / stddev_pop(y) OVER w END AS z
  FROM yj WINDOW w AS (PARTITION BY feat)
),
z2 AS (
  SELECT CustomerID, feat,
         CASE WHEN stddev_pop(z) OVER w = 0 THEN 0.0 ELSE (z - avg(z) OVER w) / stddev_pop(z) OVER w END AS z
  FROM z1 WINDOW w AS (PARTITION BY feat)
),
pts AS (
  SELECT i.CustomerID, i.Recency, i.Frequency, i.MonetaryValue,
         max(z) FILTER (WHERE feat = 'Recency') AS r,
         max(z) FILTER (WHERE feat = 'Frequency') AS f,
         max(z) FILTER (WHERE feat = 'MonetaryValue') AS m
  FROM inliers i JOIN z2 USING (CustomerID)
  GROUP BY i.CustomerID, i.Recency, i.Frequency, i.MonetaryValue
),
starts AS (
  SELECT r, f, m, row_number() OVER (ORDER BY md5(CAST(CustomerID AS VARCHAR))) - 1 AS idx
  FROM pts ORDER BY md5(CAST(CustomerID AS VARCHAR)) LIMIT 2
),
c0 AS (
  SELECT max(r) FILTER (WHERE idx = 0) AS r0, max(f) FILTER (WHERE idx = 0) AS f0, max(m) FILTER (WHERE idx = 0) AS m0,
         max(r) FILTER (WHERE idx = 1) AS r1, max(f) FILTER (WHERE idx = 1) AS f1, max(m) FILTER (WHERE idx = 1) AS m1
  FROM starts
),""" + ",".join(_lloyd_sql(f"c{i}", f"c{i + 1}") for i in range(5)) + """,
final_lab AS (
  SELECT p.*,
    (p.r - c.r0) * (p.r - c.r0) + (p.f - c.f0) * (p.f - c.f0) + (p.m - c.m0) * (p.m - c.m0) AS d0,
    (p.r - c.r1) * (p.r - c.r1) + (p.f - c.f1) * (p.f - c.f1) + (p.m - c.m1) * (p.m - c.m1) AS d1
  FROM pts p, c5 c
),
labelled AS (SELECT *, CASE WHEN d0 <= d1 THEN 0 ELSE 1 END AS k FROM final_lab),
swap AS (
  SELECT coalesce(avg(MonetaryValue) FILTER (WHERE k = 0), 'infinity'::DOUBLE)
         > coalesce(avg(MonetaryValue) FILTER (WHERE k = 1), 'infinity'::DOUBLE) AS s
  FROM labelled
),
segments AS (
  SELECT CustomerID, Recency, Frequency, MonetaryValue,
         CAST(CASE WHEN (SELECT s FROM swap) THEN 1 - k ELSE k END AS INTEGER) AS Cluster,
         CASE WHEN k = 0 THEN d0 ELSE d1 END AS Distance2
  FROM labelled
)
"""

SEGMENT_CUSTOMERS_DETERMINISTIC_SQL = "WITH " + DETERMINISTIC_SEGMENTS_CTE + "SELECT * FROM segments"

SEGMENT_POINTS_SQL = (
    "WITH " + DETERMINISTIC_SEGMENTS_CTE + "SELECT CustomerID, Recency, Frequency, MonetaryValue, Cluster FROM segments"
)


def segment_customers(
    lines: DataFrame, preset: str = "yeo_johnson", k: int = 2, seed: int = 97, mode: str = "mllib"
) -> tuple[SegmentationModel, DataFrame]:
    """End to end from raw invoice lines: clean, score RFM, drop outliers,
    fit the preset's features and k-means, and label every inlier customer.

    ``mode`` is ``mllib`` or ``deterministic`` (which also uses the fixed
    lambda grid).  Returns the fitted model and the segment table
    (RFM values, Cluster, Distance2).
    """
    from basketry.operators import outliers
    from basketry.operators.cleaning import clean_transactions
    from basketry.operators.rfm import rfm

    kept, _ = outliers.sequential_fences(rfm(clean_transactions(lines)))
    kept = materialize(kept)
    lambda_mode = "grid" if mode == "deterministic" else "search"
    model, points = fit_segmentation(kept, preset, k, mode=mode, lambda_mode=lambda_mode, seed=seed)
    return model, model.clusters.assign(points, "Cluster", "Distance2").select(*KEEP, "Cluster", "Distance2")


CENTROID_DISTANCES_SQL = "WITH " + DETERMINISTIC_SEGMENTS_CTE + """
SELECT CustomerID,
       CAST(CASE WHEN (SELECT s FROM swap) THEN 1 - k ELSE k END AS INTEGER) AS Cluster,
       CASE WHEN (SELECT s FROM swap) THEN [sqrt(d1), sqrt(d0)] ELSE [sqrt(d0), sqrt(d1)] END AS Distances
FROM labelled
"""

# Exact silhouettes over all pairs of inlier customers in the scaled space.
SILHOUETTES_CTE = DETERMINISTIC_SEGMENTS_CTE + """,
seg_pts AS (
  SELECT l.CustomerID, s.Cluster, l.r, l.f, l.m FROM labelled l JOIN segments s USING (CustomerID)
),
pair_sums AS (
  SELECT a.CustomerID, a.Cluster AS own, b.Cluster AS other,
         sum(sqrt((a.r - b.r) * (a.r - b.r) + (a.f - b.f) * (a.f - b.f) + (a.m - b.m) * (a.m - b.m))) AS s,
         count(*) AS n
  FROM seg_pts a JOIN seg_pts b ON true
  GROUP BY a.CustomerID, a.Cluster, b.Cluster
),
per_point AS (
  SELECT CustomerID, own,
         max(CASE WHEN other = own THEN s END) AS s_own, max(CASE WHEN other = own THEN n END) AS n_own,
         min(CASE WHEN other <> own THEN s / n END) AS b
  FROM pair_sums GROUP BY CustomerID, own
),
silhouettes AS (
  SELECT CustomerID, CAST(own AS INTEGER) AS Cluster,
         CASE WHEN b IS NULL THEN NULL
              WHEN n_own <= 1 THEN 0.0
              WHEN greatest(s_own / (n_own - 1), b) = 0 THEN 0.0
              ELSE (b - s_own / (n_own - 1)) / greatest(s_own / (n_own - 1), b) END AS Silhouette
  FROM per_point
)
"""

SILHOUETTE_SAMPLES_SQL = "WITH " + SILHOUETTES_CTE + "SELECT * FROM silhouettes"

SILHOUETTE_PROFILE_SQL = "WITH " + SILHOUETTES_CTE + """
SELECT CustomerID, Cluster, Silhouette,
       CAST(row_number() OVER (PARTITION BY Cluster ORDER BY Silhouette, CustomerID) AS INTEGER) AS RankInCluster,
       CAST(count(*) OVER (PARTITION BY Cluster) AS BIGINT) AS ClusterSize,
       avg(Silhouette) OVER () AS OverallMean
FROM silhouettes
"""
