"""Quantiles, outlier fences, transforms, distributions, k-means and
silhouettes against independent NumPy computations on small tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketry.operators import distributions as dist
from basketry.operators import kmeans, outliers
from basketry.operators.power import BOX_COX, YEO_JOHNSON, fit_feature_model, fit_lambdas
from basketry.operators.quantiles import approx_quantiles, exact_quantiles


def frame(spark, **cols):
    names = list(cols)
    rows = list(zip(*[cols[n] for n in names]))
    return spark.createDataFrame(rows, ", ".join(f"{n} DOUBLE" for n in names))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.lognormal(3, 1, 3000), np.full(500, 5.0), rng.integers(0, 10, 800)])
    df = frame(spark, Value=vals.tolist())
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, "Value", probs)[()]["q"]
    assert got == pytest.approx(np.quantile(vals, probs).tolist(), rel=1e-12)


def test_quantiles_match_numpy_whatever_the_sketch_proposes(spark, monkeypatch):
    import basketry.operators.quantiles as qmod

    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.normal(0, 1, 4000), np.full(1500, 0.25), [1e300, -1e300]])
    rows = [("x", float(v)) for v in vals] + [("y", float(v)) for v in range(7)] + [(None, 3.0), (None, None), ("z", None)]
    df = spark.createDataFrame(rows, "g STRING, Value DOUBLE")
    probs = [0.25, 0.5, 0.75]
    propose, rounds = qmod._propose, []

    def poor(data, by, wanted):
        """The right counts, but only the least value as a pivot in the first round, and few later."""
        rounds.append(by)
        found = propose(data, by, [0.0] if by == ["g"] else wanted[::60])
        return found

    monkeypatch.setattr(qmod, "_propose", poor)
    q = qmod.exact_quantiles(df, "Value", probs, ["g"])
    assert len(rounds) > 3
    assert q[("x",)]["q"] == pytest.approx(np.quantile(vals, probs).tolist(), rel=1e-12)
    assert q[("y",)]["q"] == pytest.approx(np.quantile(np.arange(7.0), probs).tolist())
    assert q[(None,)] == {"n": 1, "q": [3.0] * 3}


def test_grouped_exact_quantiles_with_ties(spark):
    rows = [("a", float(v)) for v in [1, 1, 1, 1, 2, 9]] + [("b", 3.0)]
    df = spark.createDataFrame(rows, "g STRING, Value DOUBLE")
    q = exact_quantiles(df, "Value", [0.25, 0.75], ["g"])
    assert q[("a",)]["q"] == pytest.approx(np.quantile([1, 1, 1, 1, 2, 9], [0.25, 0.75]).tolist())
    assert q[("b",)]["q"] == [3.0, 3.0]


def test_approx_quantiles_rank_error(spark):
    vals = np.arange(10000, dtype=float)
    df = frame(spark, Value=vals.tolist())
    q = approx_quantiles(df, "Value", [0.25, 0.5, 0.75], 0.005)[()]["q"]
    for p, v in zip([0.25, 0.5, 0.75], q):
        below = (vals < v).sum()
        at_most = (vals <= v).sum()
        assert below <= p * 10000 + 0.01 * 10000 and at_most >= p * 10000 - 0.01 * 10000


def test_sequential_fences_recompute_on_survivors(spark):
    a = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    b = [1, 2, 3, 4, 5, 6, 7, 12, 13]
    df = spark.createDataFrame([(i + 1, float(x), float(y)) for i, (x, y) in enumerate(zip(a, b))], "id INT, a DOUBLE, b DOUBLE")
    assert outliers.remove_outliers(df, "b").count() == 9
    kept, steps = outliers.sequential_fences(df, ["a", "b"])
    assert sorted(r.id for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert steps[1][0].q1 == pytest.approx(2.75) and steps[1][0].q3 == pytest.approx(6.25)
    assert [removed for _, removed in steps] == [1, 1]


def _boxcox_llf(x, lam):
    y = np.log(x) if lam == 0 else (x ** lam - 1) / lam
    return (lam - 1) * np.log(x).sum() - len(x) / 2 * np.log(y.var())


def _yj(x, lam):
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if lam == 0 else ((x[pos] + 1) ** lam - 1) / lam
    out[~pos] = -np.log1p(-x[~pos]) if lam == 2 else -(((1 - x[~pos]) ** (2 - lam)) - 1) / (2 - lam)
    return out


def _yj_llf(x, lam):
    return (lam - 1) * (np.sign(x) * np.log1p(np.abs(x))).sum() - len(x) / 2 * np.log(_yj(x, lam).var())


def _golden_max(f, lo=-5.0, hi=5.0, tol=1e-9):
    g = (math.sqrt(5) - 1) / 2
    a, b = lo, hi
    while b - a > tol:
        c, d = b - g * (b - a), a + g * (b - a)
        if f(c) > f(d):
            b = d
        else:
            a = c
    return (a + b) / 2


def test_boxcox_lambda_matches_brute_force(spark):
    x = np.array([1, 2, 3, 5, 8, 13, 40], dtype=float)
    lam = fit_lambdas(frame(spark, x=x.tolist()), ["x"], BOX_COX)["x"]
    assert lam == pytest.approx(_golden_max(lambda l: _boxcox_llf(x, l)), abs=1e-4)
    assert lam == pytest.approx(-0.1323, abs=1e-4)


@pytest.mark.parametrize("method", [BOX_COX, YEO_JOHNSON])
def test_far_lambda_is_found(spark, method):
    x = 100 - np.random.default_rng(4).exponential(1.0, 400)
    logs = np.log(x) if method == BOX_COX else np.log1p(x)
    scaled = logs - logs.mean()
    best = _golden_max(lambda l: -np.log(np.var(np.expm1(l * scaled) / l)), 1.0, 400.0)
    assert best > 50
    assert fit_lambdas(frame(spark, x=x.tolist()), ["x"], method)["x"] == pytest.approx(best, abs=1e-4)


def test_yeo_johnson_lambda_of_negative_values(spark):
    x = -np.random.default_rng(5).lognormal(1.0, 0.7, 300)
    lam = fit_lambdas(frame(spark, x=x.tolist()), ["x"], YEO_JOHNSON)["x"]
    assert lam == pytest.approx(_golden_max(lambda l: _yj_llf(x, l)), abs=1e-4)


def test_yeo_johnson_lambda_matches_brute_force(spark):
    x = np.array([-3, -1, 0, 1, 2, 5, 20], dtype=float)
    lam = fit_lambdas(frame(spark, x=x.tolist()), ["x"], YEO_JOHNSON)["x"]
    assert lam == pytest.approx(_golden_max(lambda l: _yj_llf(x, l)), abs=1e-4)
    assert lam == pytest.approx(0.4450, abs=1e-4)


def test_fixed_grid_takes_best_grid_point(spark):
    x = np.array([1, 2, 3, 5, 8, 13, 40], dtype=float)
    lam = fit_lambdas(frame(spark, x=x.tolist()), ["x"], BOX_COX, mode="grid")["x"]
    grid = [i / 100 for i in range(-300, 301)]
    assert lam == max(grid, key=lambda l: (_boxcox_llf(x, l), -l))


def test_boxcox_rejects_non_positive(spark):
    with pytest.raises(ValueError, match="x"):
        fit_lambdas(frame(spark, x=[0.0, 1.0, 2.0]), ["x"], BOX_COX)


def test_zscore_uses_population_deviation_and_constant_column(spark):
    df = spark.createDataFrame([(i, float(v), 3.0) for i, v in enumerate([1, 2, 3, 5, 8, 13, 40])], "CustomerID INT, x DOUBLE, c DOUBLE")
    model = fit_feature_model(df, {"x": ("x", ["zscore"]), "c": ("c", ["zscore"])})
    out = model.transform(df).toPandas()
    x = np.array([1, 2, 3, 5, 8, 13, 40], dtype=float)
    assert out["x"].tolist() == pytest.approx(((x - x.mean()) / x.std()).tolist())
    assert out["c"].tolist() == [0.0] * 7


def test_transform_inverse_round_trip(spark):
    from basketry.functions.transforms import cbrt_expr, log_expr, sqrt_expr

    df = frame(spark, x=[-8.0, -1.0, 0.0, 0.5, 2.0, 27.0])
    for fn, domain in [(log_expr, lambda v: v > 0), (sqrt_expr, lambda v: v >= 0), (cbrt_expr, lambda v: True)]:
        rows = df.select("x", fn(fn(F.col("x")), inverse=True).alias("back"), fn(F.col("x")).alias("t")).collect()
        for r in rows:
            if domain(r.x):
                assert r.back == pytest.approx(r.x, abs=1e-12)
            else:
                assert r.t is None


def test_histogram_and_density_match_numpy(spark):
    x = np.array([1, 2, 3, 5, 8, 13, 40], dtype=float)
    df = spark.createDataFrame([("f", float(v)) for v in x], "Feature STRING, Value DOUBLE")
    h = dist.histogram(df, ["Feature"], 3).orderBy("Bin").collect()
    assert [r.Count for r in h] == [6, 0, 1]
    assert [r.BinStart for r in h] == pytest.approx([1, 14, 27])
    k = dist.kde(df, ["Feature"], 200).orderBy("Point").collect()
    h_bw = x.std(ddof=1) * len(x) ** -0.2
    assert h_bw == pytest.approx(9.305042, abs=1e-6)
    grid = np.linspace(x.min(), x.max(), 200)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h_bw) ** 2).sum(1) / (len(x) * h_bw * math.sqrt(2 * math.pi))
    assert [r.Density for r in k] == pytest.approx(dens.tolist(), rel=1e-9)
    assert [r.X for r in k] == pytest.approx(grid.tolist(), rel=1e-12)


def test_histogram_constant_column_has_one_bin(spark):
    df = spark.createDataFrame([("f", 4.0)] * 5, "Feature STRING, Value DOUBLE")
    h = dist.histogram(df, ["Feature"], 50).collect()
    assert [(r.Bin, r.BinStart, r.BinEnd, r.Count) for r in h] == [(0, 4.0, 4.0, 5)]


def test_box_stats_and_normal_fit(spark):
    x = np.array([1, 2, 3, 5, 8, 13, 40], dtype=float)
    df = spark.createDataFrame([("f", float(v)) for v in x], "Feature STRING, Value DOUBLE")
    b = dist.box_stats(df, ["Feature"]).first()
    assert (b.Q1, b.Median, b.Q3) == (2.5, 5.0, 10.5)
    assert (b.LowerWhisker, b.UpperWhisker, b.Outliers) == (1.0, 13.0, 1)
    nf = dist.normal_fit(df, ["Feature"]).orderBy("Bin").collect()
    widths = [r.BinEnd - r.BinStart for r in nf]
    assert sum(r.Density * w for r, w in zip(nf, widths)) == pytest.approx(1.0)
    assert nf[0].Mean == pytest.approx(10.285714, abs=1e-6) and nf[0].StdDev == pytest.approx(12.713483, abs=1e-6)


def _brute_silhouette(x, labels):
    x = np.asarray(x, dtype=float).reshape(len(labels), -1)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = []
    for i, li in enumerate(labels):
        own = [j for j, lj in enumerate(labels) if lj == li and j != i]
        if not own:
            out.append(0.0)
            continue
        a = d[i, own].mean()
        b = min(d[i, [j for j, lj in enumerate(labels) if lj == c]].mean() for c in set(labels) if c != li)
        out.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return out


def test_kmeans_fixed_point_laws(spark):
    xs = [0.0, 1.0, 5.0, 6.0, 20.0]
    df = spark.createDataFrame([(i, x, x * 10.0) for i, x in enumerate(xs)], "CustomerID BIGINT, x DOUBLE, MonetaryValue DOUBLE")
    res = kmeans.renumber(kmeans.fit_mllib(df, ["x"], 3), df)
    assert sorted(c[0] for c in res.centres) == pytest.approx([0.5, 5.5, 20.0])
    assert res.inertia(df) == pytest.approx(1.0)
    assert [c[0] for c in res.centres] == pytest.approx([0.5, 5.5, 20.0])
    assert kmeans.total_variance_inertia(df, ["x"]) == pytest.approx(len(xs) * np.var(xs))


def test_deterministic_kmeans_is_reproducible(spark):
    rng = np.random.default_rng(5)
    pts = rng.normal(0, 1, (200, 2))
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "CustomerID BIGINT, a DOUBLE, b DOUBLE")
    r1 = kmeans.fit_deterministic(df, ["a", "b"], 3)
    r2 = kmeans.fit_deterministic(df.repartition(7), ["a", "b"], 3)
    assert r1.centres == r2.centres


def test_rank_within_matches_window(spark):
    from pyspark.sql.window import Window

    from basketry.operators.ranking import rank_within

    rng = np.random.default_rng(9)
    rows = [(i, int(rng.integers(0, 3)), float(rng.integers(0, 20))) for i in range(500)]
    df = spark.createDataFrame(rows, "id BIGINT, g INT, v DOUBLE")
    order = [F.col("v").asc(), F.col("id").asc()]
    got = {r.id: r.Rank for r in rank_within(df, "g", order, partitions=7).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    expect = {r.id: r.r for r in df.withColumn("r", F.row_number().over(w)).collect()}
    assert got == expect


def test_end_to_end_segmentation_matches_job(spark, sf_small):
    from basketry.plans.common import ledger
    from basketry.plans.segmentation import segment_customers, segment_customers_deterministic

    _, segs = segment_customers(ledger(spark, sf_small), mode="deterministic")
    job = segment_customers_deterministic(spark, sf_small)
    a = sorted((r.CustomerID, r.Cluster) for r in segs.collect())
    b = sorted((r.CustomerID, r.Cluster) for r in job.collect())
    assert a == b


def test_segmentation_model_round_trip(spark, sf_small):
    import os
    import tempfile

    from basketry.plans.customers import inlier_table
    from basketry.plans.segmentation import SegmentationModel, deterministic_segmentation

    kept, _ = inlier_table(spark, sf_small)
    model, _ = deterministic_segmentation(kept)
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    model.save(spark, path)
    loaded = SegmentationModel.load(spark, path)
    a = sorted(map(tuple, model.score(kept).collect()))
    b = sorted(map(tuple, loaded.score(kept).collect()))
    assert a == b


def test_mllib_segments_satisfy_kmeans_laws(spark, sf_small):
    from basketry.plans.customers import inlier_table
    from basketry.plans.segmentation import fit_segmentation

    kept, _ = inlier_table(spark, sf_small)
    model, points = fit_segmentation(kept, "boxcox_cbrt")
    cols = model.clusters.cols
    pdf = model.clusters.assign(points, "Cluster").toPandas()
    x = pdf[cols].to_numpy()
    centres = np.array(model.clusters.centres)
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    assert (d.argmin(1) == pdf["Cluster"].to_numpy()).all()
    for k in range(len(centres)):
        assert x[pdf["Cluster"].to_numpy() == k].mean(0) == pytest.approx(centres[k], abs=1e-6)
    means = pdf.groupby("Cluster")["MonetaryValue"].mean().to_numpy()
    assert (np.diff(means) > 0).all()


def test_k_means_of_every_k_rest_together(spark):
    rng = np.random.default_rng(8)
    points = np.concatenate([rng.normal(m, 0.3, (400, 2)) for m in (0, 5, 9)])
    df = frame(spark, a=points[:, 0].tolist(), b=points[:, 1].tolist())
    fits = kmeans.fit_each(df, ["a", "b"], [1, 2, 3, 5])
    assert fits[1][1] == pytest.approx(1200 * points.var(axis=0).sum())
    for k, (fit, inertia) in fits.items():
        far = np.square(points[:, None] - np.array(fit.centres)).sum(axis=2)
        assert inertia == pytest.approx(far.min(axis=1).sum())
        for i, centre in enumerate(fit.centres):
            assert centre == pytest.approx(points[far.argmin(axis=1) == i].mean(axis=0), abs=1e-6)
    assert fits[3][1] == pytest.approx(sum(400 * p.var(axis=0).sum() for p in np.split(points, 3)))


def test_k_means_of_a_large_table_start_on_a_sample(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "START_SAMPLE", 20)
    values = np.random.default_rng(9).lognormal(0, 1, 2000)
    fit, inertia = kmeans.fit_each(frame(spark, a=values.tolist()), ["a"], [4])[4]
    far = np.square(values[:, None] - np.array(fit.centres)[:, 0])
    assert [c[0] for c in fit.centres] == pytest.approx([values[far.argmin(axis=1) == i].mean() for i in range(4)], abs=1e-6)
    assert kmeans.fit_each(frame(spark, a=[1.0, 1.0]), ["a"], [3])[3][1] == 0


def test_k_means_steps_between_passes_equal_plain_steps(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "START_SAMPLE", 300)
    monkeypatch.setattr(kmeans, "NEAR", 2000)
    passes, move = [], kmeans.move_together
    monkeypatch.setattr(kmeans, "move_together", lambda *a: passes.append(1) or move(*a))
    points = np.random.default_rng(4).normal(0, 1, (6000, 2))
    df = frame(spark, a=points[:, 0].tolist(), b=points[:, 1].tolist()).orderBy(F.xxhash64("a", "b"), "a", "b")
    fits = kmeans.fit_each(df, ["a", "b"], [1, 6, 9])
    start, steps = np.array([list(r) for r in df.limit(300).collect()]), {6: 0, 9: 0}
    for k in (6, 9):
        centres, before = kmeans.sample_centres(start, k, 97), None
        while before is None or not np.allclose(centres, before, rtol=0, atol=1e-9):
            label = np.square(points[:, None] - centres).sum(axis=2).argmin(axis=1)
            before, centres = centres, np.stack([points[label == i].mean(axis=0) for i in range(k)])
            steps[k] += 1
        assert np.array(fits[k][0].centres) == pytest.approx(centres, abs=1e-7)
        assert fits[k][1] == pytest.approx(np.square(points[:, None] - centres).sum(axis=2).min(axis=1).sum())
    assert len(passes) * 3 < max(steps.values())


def test_k_means_start_on_many_points_where_each_is_repeated(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "START_SAMPLE", 40)
    starts, begin = [], kmeans.sample_centres
    monkeypatch.setattr(kmeans, "sample_centres", lambda sample, *a: starts.append(sample) or begin(sample, *a))
    df = spark.range(4000).select(F.col("id").alias("CustomerID"), F.sqrt(F.col("id") % 50).alias("a"))
    kmeans.fit_each(df, ["a"], [3])
    assert len(starts[0]) == 40 and len(np.unique(starts[0])) >= 15
