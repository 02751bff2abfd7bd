"""Fitted features, segments and silhouettes of the inlier customers against NumPy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from compare import duckdb_rows
from test_numerics import _boxcox_llf, _golden_max, _yj, _yj_llf

from basketry.plans import customers, segmentation

RFM = ["Recency", "Frequency", "MonetaryValue"]
SCALED = [f"f_{c}" for c in RFM]


@pytest.fixture(scope="module")
def inliers(sf_small):
    return duckdb_rows(customers.RFM_INLIERS_SQL, sf_small).set_index("CustomerID")[RFM].astype(float)


def standard(values):
    return (values - values.mean(axis=0)) / values.std(axis=0)


def box_cox(x):
    power = _golden_max(lambda p: _boxcox_llf(x, p), -10, 10)
    return standard((x**power - 1) / power)


def yeo_johnson(x):
    return standard(_yj(x, _golden_max(lambda p: _yj_llf(x, p), -10, 10)))


def features(inliers, preset):
    if preset == "yeo_johnson":
        return np.stack([yeo_johnson(inliers[c].to_numpy()) for c in RFM], axis=1)
    roots = standard(np.cbrt(inliers.to_numpy()))
    return np.stack([roots[:, 0], box_cox(inliers["Frequency"].to_numpy()), roots[:, 2]], axis=1)


def columns(frame, inliers):
    """The transformed metrics of ``frame`` in the order of ``inliers``."""
    found = frame.toPandas().set_index("CustomerID").loc[inliers.index]
    return found[SCALED if SCALED[0] in found else RFM].to_numpy()


def test_preset_of_cube_roots(spark, sf_small, inliers):
    assert columns(customers.preprocess_boxcox_cbrt(spark, sf_small), inliers) == pytest.approx(features(inliers, "boxcox_cbrt"), abs=1e-3)


@pytest.mark.parametrize("job,fit", [(customers.boxcox_rfm, box_cox), (customers.yeo_johnson_rfm, yeo_johnson)])
def test_power_features(spark, sf_small, inliers, job, fit):
    expected = np.stack([fit(inliers[c].to_numpy()) for c in RFM], axis=1)
    assert columns(job(spark, sf_small), inliers) == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("job,preset", [
    (segmentation.segment_customers_boxcox_cbrt, "boxcox_cbrt"), (segmentation.segment_customers_yeo_johnson, "yeo_johnson"),
])
def test_segments_are_nearest_to_their_means(spark, sf_small, inliers, job, preset):
    found = job(spark, sf_small).toPandas().set_index("CustomerID").loc[inliers.index]
    own, x = found["Cluster"].to_numpy(), features(inliers, preset)
    assert set(own) == {0, 1}
    money = [inliers["MonetaryValue"][own == i].mean() for i in (0, 1)]
    assert money == sorted(money)
    far = np.stack([np.square(x - x[own == i].mean(axis=0)).sum(axis=1) for i in (0, 1)], axis=1)
    clear = np.abs(far[:, 0] - far[:, 1]) > 0.01
    assert (far.argmin(axis=1) == own)[clear].all() and clear.mean() > 0.9


def test_elbow_curve_falls(spark, sf_small, inliers):
    rows = segmentation.elbow_curve_boxcox_cbrt(spark, sf_small).orderBy("K").collect()
    assert [r.K for r in rows] == list(range(2, 15))
    inertia = [3 * len(inliers), *[r.Inertia for r in rows]]
    assert all(a > b for a, b in zip(inertia[::2], inertia[2::2]))


def labels_and_centres(x, keys, k):
    """Reproducible k-means: the keys with the least MD5 digests start, then five rounded steps."""
    start = sorted(range(len(keys)), key=lambda i: hashlib.md5(str(keys[i]).encode()).hexdigest())[:k]
    centres = x[start]
    nearest = lambda: np.square(x[:, None] - centres).sum(axis=2).argmin(axis=1)
    for _ in range(5):
        own = nearest()
        centres = np.stack([np.round(x[own == i].mean(axis=0), 9) if (own == i).any() else c for i, c in enumerate(centres)])
    return nearest(), centres


def silhouette(x, own):
    far = np.sqrt(np.square(x[:, None] - x).sum(axis=2))
    sums = np.stack([far[:, own == i].sum(axis=1) for i in np.unique(own)], axis=1)
    sizes = np.array([(own == i).sum() for i in np.unique(own)])
    at = np.searchsorted(np.unique(own), own)
    rows = np.arange(len(x))
    inner = sums[rows, at] / np.maximum(sizes[at] - 1, 1)
    means = sums / sizes
    means[rows, at] = np.inf
    outer = means.min(axis=1)
    return np.where(sizes[at] > 1, (outer - inner) / np.maximum(outer, inner), 0).mean()


def test_silhouette_sweeps(spark, sf_small, inliers):
    x = customers.preprocess_yeo_johnson(spark, sf_small).toPandas().set_index("CustomerID").loc[inliers.index][SCALED].to_numpy()
    for r in segmentation.silhouette_sweep(spark, sf_small, [1, 2, 3, 5]).collect():
        if r.K == 1:
            assert r.RawScore is r.ScaledScore is None
            continue
        own, _ = labels_and_centres(x, list(inliers.index), r.K)
        assert r.RawScore == pytest.approx(silhouette(inliers.to_numpy(), own), abs=2e-3)
        assert r.ScaledScore == pytest.approx(silhouette(x, own), abs=2e-3)
    x = customers.preprocess_boxcox_cbrt(spark, sf_small).toPandas().set_index("CustomerID").loc[inliers.index][SCALED].to_numpy()
    for r in segmentation.silhouette_sweep_boxcox_cbrt(spark, sf_small, [2, 4]).collect():
        own, centres = labels_and_centres(x, list(inliers.index), r.K)
        assert r.Score == pytest.approx(silhouette(np.sqrt(np.square(x[:, None] - centres).sum(axis=2)), own), abs=2e-3)
