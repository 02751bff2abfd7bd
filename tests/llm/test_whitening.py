"""Whitening against a dense eigendecomposition, on made-up vectors."""

from __future__ import annotations

import numpy as np

from basketry.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_whitening_equals_dense_decomposition(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 60)) * np.linspace(1, 4, 60)
    vectors[:, 7] = 2.0  # a dimension without variance
    vectors[:5] = vectors[5]
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0], [None] * 60, [float("nan")] * 60, [float("inf")] * 60]
    found = whitening.whiten(spark.createDataFrame(rows + [(-1, v, None) for v in odd], SCHEMA), 8).toPandas().sort_values("vec_id")
    x = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int) + 1_000_000
    deviations = len(x) * x - x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = deviations / len(x) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert list(found["vec_id"]) == list(range(300)) and set(found["n"]) == {300}
    assert list(found["deviation"]) == list((deviations**2).sum(axis=1))
    np.testing.assert_allclose(np.abs(np.stack(found["whitened"])), np.abs(expected), atol=1e-9)
    np.testing.assert_allclose(found["explained"].iloc[0], values[::-1][:8] / values.sum(), rtol=1e-9)
    assert found["identity_error"].max() < 1e-9


def test_few_directions_and_none(spark):
    flat = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [3.0, 2.0], ""), (2, [3.0, 2.0], "")], SCHEMA)
    rows = whitening.whiten(flat).collect()
    assert [len(r.whitened) for r in rows] == [1, 1, 1] and abs(rows[0].explained[0] - 1) < 1e-9
    assert [len(r.whitened) for r in whitening.whiten(flat.filter("vec_id = 2")).collect()] == [0, 0]
    assert whitening.whiten(flat.limit(0)).count() == 0
