"""Euclidean k-means on customer feature tables.

Centres are few (k rows of d numbers), so every step works the same way:
the centres travel to the executors as literals inside a column
expression that finds each point's nearest centre (ties to the lower
index), and a grouped average per label brings the new centres back.
One Lloyd step is one distributed aggregation over the points.

Two fitting modes:

* ``mllib``: Spark MLlib's k-means (k-means|| start, seed, up to 300
  iterations), followed by Lloyd steps until the assignment is stable, so
  that every centre is the mean of its points and every point is nearest
  its own centre.
* ``deterministic``: a reproducible fit for audits: the start is the
  points of the k keys with the smallest MD5 digests, then a fixed number
  of Lloyd steps with centres rounded to 9 decimals; an empty cluster
  keeps its centre.

In both modes clusters are finally renumbered by ascending mean of a
ranking column (MonetaryValue), so labels have a business meaning.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Points on which the centres of :func:`fit_each` start.
START_SAMPLE = 10_000
#: Points near the borders between centres that one pass of :func:`fit_each` gathers, for each k.
NEAR = 50_000


def squared_distance(cols: list[str], centre: list[float]) -> Column:
    total = None
    for c, v in zip(cols, centre):
        term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        total = term if total is None else total + term
    return total


def nearest(cols: list[str], centres: list[list[float]]) -> tuple[Column, Column]:
    """(label, squared distance) of the nearest centre, ties to the lower index.

    The squared distances form one array; the label is the first position
    of its minimum.  This keeps the expression linear in k (a chain of
    comparisons against the minimum grows with k squared).
    """
    d2 = [squared_distance(cols, c) for c in centres]
    if len(d2) == 1:
        return F.lit(0), d2[0]
    arr = F.array(*d2)
    best = F.array_min(arr)
    return (F.array_position(arr, best) - 1).cast("int"), best


def distances(cols: list[str], centres: list[list[float]]) -> Column:
    """Array of Euclidean distances to every centre, in centre order."""
    return F.array(*[F.sqrt(squared_distance(cols, c)) for c in centres])


@dataclass
class KMeansResult:
    cols: list[str]
    centres: list[list[float]]

    def assign(self, df: DataFrame, label: str = "Cluster", dist2: str | None = None) -> DataFrame:
        lab, d2 = nearest(self.cols, self.centres)
        out = df.withColumn(label, lab.cast("int"))
        if dist2:
            out = out.withColumn(dist2, d2)
        return out

    def inertia(self, df: DataFrame) -> float:
        _, d2 = nearest(self.cols, self.centres)
        v = df.agg(F.sum(d2)).first()[0]
        return float(v or 0.0)

    def to_json(self) -> str:
        return json.dumps({"cols": self.cols, "centres": self.centres})

    @classmethod
    def from_json(cls, text: str) -> "KMeansResult":
        obj = json.loads(text)
        return cls(obj["cols"], obj["centres"])


def lloyd_step(points: DataFrame, cols: list[str], centres: list[list[float]], digits: int | None = None):
    """One assignment plus update step; returns (new centres, sizes)."""
    lab, _ = nearest(cols, centres)
    rows = (
        points.select(lab.alias("__k"), *cols)
        .groupBy("__k")
        .agg(F.count(F.lit(1)).alias("__n"), *[F.avg(c).alias(c) for c in cols])
        .collect()
    )
    new = [list(c) for c in centres]
    sizes = [0] * len(centres)
    for r in rows:
        k = int(r["__k"])
        sizes[k] = int(r["__n"])
        vals = [float(r[c]) for c in cols]
        if digits is not None:
            vals = [round(v, digits) for v in vals]
        new[k] = vals
    return new, sizes


def md5_start(points: DataFrame, cols: list[str], k: int, key: str = "CustomerID") -> list[list[float]]:
    """The points of the ``k`` keys with the smallest MD5 hex digest of the key
    written in decimal, smallest first (a top-k, not a sort)."""
    rows = (
        points.select(F.md5(F.col(key).cast("string")).alias("__h"), *cols)
        .orderBy("__h")
        .limit(k)
        .collect()
    )
    return [[float(r[c]) for c in cols] for r in rows]


def fit_deterministic(
    points: DataFrame, cols: list[str], k: int, steps: int = 5, digits: int = 9, key: str = "CustomerID"
) -> KMeansResult:
    """MD5 start, ``steps`` Lloyd steps, centres rounded to ``digits``."""
    centres = md5_start(points, cols, k, key)
    for _ in range(steps):
        centres, _ = lloyd_step(points, cols, centres, digits)
    return KMeansResult(cols, centres)


def fit_mllib(
    points: DataFrame,
    cols: list[str],
    k: int,
    seed: int = 97,
    max_iter: int = 300,
) -> KMeansResult:
    """MLlib k-means, then Lloyd steps until no centre moves.

    MLlib stops once centres move less than its tolerance; the Lloyd steps
    then reach the exact fixed point where every centre is the mean of its
    points and every point is nearest its own centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=cols, outputCol="__features").transform(points.select(*cols))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="__features").fit(vec)
    centres = [[float(v) for v in c] for c in model.clusterCenters()]
    moved = 1.0
    while moved > 1e-9:
        new, _ = lloyd_step(points, cols, centres)
        moved = max(abs(a - b) for c0, c1 in zip(centres, new) for a, b in zip(c0, c1))
        centres = new
    return KMeansResult(cols, centres)


def sample_centres(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` centres for ``sample``: spread-out points (k-means++), then Lloyd steps until they rest."""
    random = np.random.default_rng(seed)
    centres = sample[[random.integers(len(sample))]]
    while len(centres) < k:
        far = np.square(sample[:, None] - centres).sum(axis=2).min(axis=1)
        if not far.any():
            return np.concatenate([centres, centres[[0] * (k - len(centres))]])
        centres = np.concatenate([centres, sample[[random.choice(len(sample), p=far / far.sum())]]])
    while True:
        label = np.square(sample[:, None] - centres).sum(axis=2).argmin(axis=1)
        new = np.stack([sample[label == i].mean(axis=0) if (label == i).any() else c for i, c in enumerate(centres)])
        if np.allclose(new, centres, rtol=0, atol=1e-9):
            return new
        centres = new


def settle(data: np.ndarray, centres: np.ndarray, reach: float, sizes: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, bool]:
    """Lloyd steps from ``centres`` until they rest, or until one has moved by more than ``reach``.

    ``data`` are the points near a border.  All others keep their centre as long as no
    centre moves further, so ``sizes`` and ``sums`` stand for them.
    """
    start, k = centres, len(centres)
    while True:
        label = sum(np.square(data[:, [j]] - centres[:, j]) for j in range(data.shape[1])).argmin(axis=1)
        count = sizes + np.bincount(label, minlength=k)
        total = sums + np.stack([np.bincount(label, column, k) for column in data.T], axis=1)
        new = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
        if np.allclose(new, centres, rtol=0, atol=1e-9):
            return new, True
        centres = new
        if np.sqrt(np.square(centres - start).sum(axis=1)).max() > reach:
            return centres, False


def move_together(points: DataFrame, cols: list[str], moving: dict[int, np.ndarray], widths: dict[int, float]) -> dict[int, tuple[np.ndarray, bool]]:
    """New centres for each ``k`` of ``moving`` after one pass over all points, and whether they rest.

    A point whose two nearest centres differ in distance by more than ``widths[k]``
    can't change its centre while these move by less than half of that.  Such points
    are added up within the tasks; only those near a border are gathered, for each ``k``.
    """
    def divide(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            data, found = frame.to_numpy(float), []
            for k, centres in moving.items():
                far = np.sqrt(sum(np.square(data[:, [j]] - centres[:, j]) for j in range(len(cols))))
                label = far.argmin(axis=1)
                two = np.partition(far, 1, axis=1) if k > 1 else np.zeros((len(far), 2))
                near = two[:, 1] - two[:, 0] <= widths[k]
                sure, own = data[~near], label[~near]
                sums = np.stack([np.bincount(own, minlength=k), *[np.bincount(own, column, k) for column in sure.T]])
                found.append((k, sums.astype(float).tobytes(), data[near].tobytes()))
            yield pd.DataFrame(found, columns=["k", "sums", "near"])

    def move(parts: pd.DataFrame) -> pd.DataFrame:
        k = int(parts["k"].iloc[0])
        sums = sum(np.frombuffer(part).reshape(-1, k) for part in parts["sums"])
        near = np.frombuffer(b"".join(parts["near"])).reshape(-1, len(cols))
        centres, rest = settle(near, moving[k], widths[k] / 2, sums[0], sums[1:].T)
        return pd.DataFrame({"k": [k], "centres": [centres.tobytes()], "rest": [rest]})

    parts = points.select(*[F.col(c).cast("double") for c in cols]).mapInPandas(divide, "k int, sums binary, near binary")
    rows = parts.repartition(len(moving), "k").groupBy("k").applyInPandas(move, "k int, centres binary, rest boolean").collect()
    return {r.k: (np.frombuffer(r.centres).reshape(r.k, -1), r.rest) for r in rows}


def fit_each(points: DataFrame, cols: list[str], ks: list[int], seed: int = 97) -> dict[int, tuple[KMeansResult, float]]:
    """k-means for every number of centres in ``ks`` together, with its inertia.

    The centres start where they rest on a sample of at most ``START_SAMPLE``
    points.  Each pass over all points then moves the centres of every ``k``
    at once, by as many Lloyd steps as about ``NEAR`` points near the borders
    can decide, until each is the mean of its points.
    """
    total = points.count()
    # Hashed with their keys, so that many equal points don't fill the sample.
    chosen = points.orderBy(F.xxhash64(*points.columns), *cols).limit(START_SAMPLE).select(*cols)
    sample = chosen.orderBy(F.xxhash64(*cols), *cols).collect()
    if not sample:
        return {k: (KMeansResult(cols, []), 0.0) for k in ks}
    start = np.array([[float(v) for v in r] for r in sample])
    moving, found = {k: sample_centres(start, k, seed) for k in ks}, {}
    while moving:
        widths = {}
        for k, centres in moving.items():
            far = np.sort(np.sqrt(np.square(start[:, None] - centres).sum(axis=2)), axis=1)
            widths[k] = float(np.quantile(far[:, 1] - far[:, 0], NEAR / total)) if k > 1 and total > NEAR else math.inf if k > 1 else -1.0
        for k, (centres, rest) in move_together(points, cols, moving, widths).items():
            moving[k] = centres
            if rest:
                found[k] = KMeansResult(cols, moving.pop(k).tolist())
    inertia = points.agg(*[F.sum(nearest(cols, found[k].centres)[1]) for k in ks]).first()
    return {k: (found[k], float(d2)) for k, d2 in zip(ks, inertia)}


def fit(points: DataFrame, cols: list[str], k: int, mode: str = "mllib", seed: int = 97, steps: int = 5, key: str = "CustomerID") -> KMeansResult:
    """Fit k-means in ``mode`` (``mllib`` or ``deterministic``)."""
    if mode == "mllib":
        return fit_mllib(points, cols, k, seed)
    if mode == "deterministic":
        return fit_deterministic(points, cols, k, steps, key=key)
    raise ValueError(f"unknown k-means mode {mode!r}")


def renumber(result: KMeansResult, points: DataFrame, by: str = "MonetaryValue") -> KMeansResult:
    """Reorder centres by ascending mean of ``by`` over their points.

    Empty clusters sort last, keeping their relative order.
    """
    lab, _ = nearest(result.cols, result.centres)
    means = {
        int(r["__k"]): r["__m"]
        for r in points.select(lab.alias("__k"), F.col(by)).groupBy("__k").agg(F.avg(by).alias("__m")).collect()
    }
    order = sorted(
        range(len(result.centres)),
        key=lambda i: (means.get(i) is None, means.get(i) if means.get(i) is not None else 0.0, i),
    )
    return KMeansResult(result.cols, [result.centres[i] for i in order])


def total_variance_inertia(points: DataFrame, cols: list[str]) -> float:
    """Inertia of one cluster: n times the sum of population variances."""
    row = points.agg(F.count(F.lit(1)).alias("n"), *[F.var_pop(c).alias(c) for c in cols]).first()
    return float(row["n"]) * sum(float(row[c] or 0.0) for c in cols)


def cluster_summary(spark: SparkSession, result: KMeansResult, points: DataFrame, names: list[str]) -> DataFrame:
    """One row per cluster: centre coordinates, Size and Inertia."""
    lab, d2 = nearest(result.cols, result.centres)
    rows = {
        int(r["__k"]): (int(r["__n"]), float(r["__i"]))
        for r in points.select(lab.alias("__k"), d2.alias("__d"))
        .groupBy("__k")
        .agg(F.count(F.lit(1)).alias("__n"), F.sum("__d").alias("__i"))
        .collect()
    }
    out = []
    for i, c in enumerate(result.centres):
        n, inertia = rows.get(i, (0, 0.0))
        out.append((i, *[float(v) for v in c], n, inertia))
    schema = "Cluster INT, " + ", ".join(f"{n} DOUBLE" for n in names) + ", Size BIGINT, Inertia DOUBLE"
    return spark.createDataFrame(out, schema)


def kmeans_fit(features: DataFrame, cols: list[str], k: int = 2, seed: int = 97, mode: str = "mllib") -> KMeansResult:
    """Fit Euclidean k-means on ``cols`` (``mllib`` or ``deterministic`` mode)."""
    return fit(features, cols, k, mode=mode, seed=seed)


def assign_clusters(model: KMeansResult, customers: DataFrame, label: str = "Cluster") -> DataFrame:
    """Label each row with its nearest centre (ties to the lower index)."""
    return model.assign(customers, label)


def centroid_distances(model: KMeansResult, customers: DataFrame, name: str = "Distances") -> DataFrame:
    """Add the array of Euclidean distances to every centre."""
    return customers.withColumn(name, distances(model.cols, model.centres))
