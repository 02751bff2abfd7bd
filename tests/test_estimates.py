"""Jobs whose result is an estimate or a local optimum, checked by their
guarantees against exact values computed independently."""

from __future__ import annotations

import math

import numpy as np
import pytest

from basketry.plans import customers, distributions, ledger, segmentation
from compare import duckdb_rows

from test_numerics import _boxcox_llf, _golden_max, _yj_llf


@pytest.fixture(scope="module")
def rfm_rows(sf_small):
    return duckdb_rows("WITH " + customers.INLIERS_CTE + "SELECT * FROM rfm", sf_small)


@pytest.fixture(scope="module")
def inlier_rows(sf_small):
    return duckdb_rows(customers.RFM_INLIERS_SQL, sf_small)


def _rank_ok(values, v, p, eps):
    """Rank-error guarantee; sums from the two engines may differ in the last bits."""
    n = len(values)
    nearest = values[np.abs(values - v).argmin()]
    if not math.isclose(nearest, v, rel_tol=1e-9, abs_tol=1e-9):
        return False
    below = (values < nearest).sum()
    at_most = (values <= nearest).sum()
    return below <= p * n + eps * n and at_most >= p * n - eps * n


def test_approx_customers_by_country(spark, sf_small):
    exact = duckdb_rows(ledger.EXACT_CUSTOMERS_BY_COUNTRY_SQL, sf_small).set_index("Country")["Customers"]
    got = {r.Country: r.Customers for r in ledger.approx_customers_by_country(spark, sf_small).collect()}
    assert set(got) == set(exact.index)
    for country, n in exact.items():
        assert abs(got[country] - n) <= math.ceil(0.05 * n)


def test_approx_rfm_quartiles_rank_error(spark, sf_small, rfm_rows):
    for r in customers.approx_rfm_quartiles(spark, sf_small).collect():
        values = rfm_rows[r.Feature].to_numpy(dtype=float)
        for p, v in zip([0.25, 0.5, 0.75], [r.Q1, r.Median, r.Q3]):
            assert _rank_ok(values, v, p, 0.01)


def test_approx_outlier_fences_follow_returned_quartiles(spark, sf_small, rfm_rows):
    steps = customers.approx_outlier_fences(spark, sf_small).orderBy("Step").collect()
    current = rfm_rows.copy()
    for s in steps:
        values = current[s.Feature].to_numpy(dtype=float)
        assert s.RowsIn == len(values)
        assert _rank_ok(values, s.Q1, 0.25, 0.001) and _rank_ok(values, s.Q3, 0.75, 0.001)
        assert s.Lower == pytest.approx(s.Q1 - 1.5 * (s.Q3 - s.Q1))
        keep = (values >= s.Lower - 1e-9 * abs(s.Lower)) & (values <= s.Upper + 1e-9 * abs(s.Upper))
        assert s.Removed == int((~keep).sum())
        current = current[keep]


def test_power_transform_lambdas_are_maximizers(spark, sf_small, inlier_rows):
    rows = customers.power_transform_lambdas(spark, sf_small).collect()
    for r in rows:
        x = inlier_rows[r.Feature].to_numpy(dtype=float)
        if r.Method == "box-cox":
            if (x <= 0).any():
                assert r.Lambda is None
                continue
            best = _golden_max(lambda lam: _boxcox_llf(x, lam), -10, 10)
        else:
            best = _golden_max(lambda lam: _yj_llf(x, lam), -10, 10)
        assert r.Lambda == pytest.approx(best, abs=1e-4)


def test_preprocess_yeo_johnson_is_standardized(spark, sf_small):
    pdf = customers.preprocess_yeo_johnson(spark, sf_small).toPandas()
    for c in ["f_Recency", "f_Frequency", "f_MonetaryValue"]:
        assert pdf[c].mean() == pytest.approx(0.0, abs=1e-9)
        assert pdf[c].std(ddof=0) == pytest.approx(1.0, abs=1e-9)


def test_elbow_curve_starts_at_total_variance(spark, sf_small, inlier_rows):
    rows = {r.K: r.Inertia for r in segmentation.elbow_curve_yeo_johnson(spark, sf_small).collect()}
    assert sorted(rows) == list(range(1, 11))
    assert rows[1] == pytest.approx(3 * len(inlier_rows), rel=1e-9)
    assert rows[2] < rows[1]


def test_kmeans_centres_laws(spark, sf_small):
    rows = segmentation.kmeans_centres(spark, sf_small).orderBy("Cluster").collect()
    assert [r.Cluster for r in rows] == [0, 1]
    feats = customers.preprocess_yeo_johnson(spark, sf_small).toPandas()
    x = feats[["f_Recency", "f_Frequency", "f_MonetaryValue"]].to_numpy()
    centres = np.array([[r.C_Recency, r.C_Frequency, r.C_MonetaryValue] for r in rows])
    labels = ((x[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
    assert sum(r.Size for r in rows) == len(x)
    for k, r in enumerate(rows):
        assert r.Size == int((labels == k).sum())
        assert x[labels == k].mean(0) == pytest.approx(centres[k], abs=1e-6)
        assert r.Inertia == pytest.approx(((x[labels == k] - centres[k]) ** 2).sum(), rel=1e-9)


def test_silhouette_sweep_shape_and_range(spark, sf_small):
    rows = segmentation.silhouette_sweep(spark, sf_small).orderBy("K").collect()
    assert [r.K for r in rows] == list(range(1, 11))
    assert rows[0].RawScore is None and rows[0].ScaledScore is None
    for r in rows[1:]:
        for v in (r.RawScore, r.ScaledScore):
            assert v is None or -1.0 <= v <= 1.0


def test_approx_silhouette_is_exact_on_small_tables(spark, sf_small):
    exact = duckdb_rows(segmentation.SILHOUETTE_SAMPLES_SQL, sf_small)["Silhouette"].mean()
    row = segmentation.approx_silhouette_score(spark, sf_small).first()
    assert abs(row.Score - exact) <= 0.02


def test_transform_comparison_density_integrates_to_one(spark, sf_small):
    pdf = distributions.transform_comparison(spark, sf_small).toPandas()
    pdf["w"] = pdf["BinEnd"] - pdf["BinStart"]
    for _, g in pdf.groupby(["Transform", "Feature"]):
        assert (g["Density"] * g["w"]).sum() == pytest.approx(1.0)
