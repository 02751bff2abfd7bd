"""Principal whitening of embeddings by Chebyshev-filtered subspace iteration.

Vectors are turned into whole numbers first, so that means and deviations are
exact.  The covariance matrix itself is never built: each step multiplies it
with a narrow block of directions in one pass over the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import brief_shuffles, pick
from basketry.session import materialize

#: Degree of the filter, and directions carried beyond those that are asked for.
DEGREE = 8
SPARE = 24
#: A direction is certified if its residual is this small against the largest variance.
TOLERANCE = 1e-12
#: Directions with less than this share of the largest variance count as constant.
CONSTANT = 1e-10
#: Filters after which the search ends with an error.
ROUNDS = 300


def whole(vector: Column) -> Column:
    """Each entry in steps of 1/64, moved so that usual values are positive."""
    return F.transform(vector, lambda c: (F.floor(c.cast("double") * 64) + 1_000_000).cast("long"))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and whole-number ``x`` of the vectors that have all entries.

    A vector shorter than the longest one lacks entries.
    """
    finite = lambda c: c.isNotNull() & (F.abs(c) < float("inf"))
    found = pick(vectors, "vec_id", "embedding").filter(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    longest = found.agg(F.max(F.size("embedding"))).first()[0] or 0
    return found.filter((F.size("embedding") == longest) & (F.size("embedding") > 0)).select("vec_id", whole(F.col("embedding")).alias("x"))


@dataclass
class Fit:
    """What whitening needs: count, sums by dimension, directions, their variances, and their total."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums`` in whole numbers, one row for each vector."""
        return self.n * x - self.sums

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n @ self.directions / np.sqrt(self.variances)


def packed(x: DataFrame) -> DataFrame:
    """Vectors in blocks of up to a thousand: ``size``, ``block`` (64-bit whole numbers) and ``sums`` by dimension."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1000):
                block = np.stack(frame["x"].iloc[at : at + 1000])
                yield pd.DataFrame({"size": [len(block)], "block": [block.tobytes()], "sums": [block.sum(axis=0)]})

    return materialize(x.select("x").mapInPandas(pack, "size int, block binary, sums array<long>"))


def sum_of(blocks: DataFrame, width: int, term: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the matrices ``term(x)``, ``width`` columns wide, over all blocks of vectors.

    Every task adds up its own blocks, and Spark adds those sums row by row.  What
    reaches the driver has the size of one such matrix.
    """

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for frame in frames:
            for size, block in zip(frame["size"], frame["block"], strict=True):
                total = total + term(np.frombuffer(block, np.int64).reshape(size, -1))
        if np.ndim(total):
            yield pd.DataFrame({"i": range(len(total)), "row": list(total)})

    rows = blocks.select("size", "block").mapInPandas(partial, "i int, row array<double>")
    sums = rows.groupBy("i").agg(F.array(*[F.sum(F.col("row")[j]) for j in range(width)]).alias("row")).collect()
    return np.array([r.row for r in sorted(sums, key=lambda r: r.i)])


def filtered(multiply: Callable[[np.ndarray], np.ndarray], q: np.ndarray, vq: np.ndarray, ritz: np.ndarray) -> np.ndarray:
    """A Chebyshev polynomial of the covariance matrix, applied to the directions ``q``.

    It is small on the variances from 0 to the least one in ``ritz``, and grows
    steeply above them.  ``vq`` is the matrix times ``q``.  The recurrence is
    scaled to 1 at the largest variance.
    """
    middle = half = max(ritz[-1], CONSTANT * ritz[0]) / 2
    first = scale = half / (ritz[0] - middle)
    before, now = q, (vq - middle * q) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (multiply(now) - middle * now) - scale * following * before
        scale = following
    return now


def fit_whitening(blocks: DataFrame, components: int) -> Fit:
    """The directions of largest variance, each certified by its residual.

    Directions without variance are left out, so there can be fewer.  Equal
    vectors or no vectors have none.
    """
    n = blocks.agg(F.sum("size")).first()[0] or 0
    sums = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    fit = Fit(n, np.array([r.sum for r in sums], np.int64), np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    if not n:
        return fit
    centred = lambda x: fit.deviations(x) / n
    fit.total = sum_of(blocks, 1, lambda x: np.array([[np.square(centred(x)).sum()]]))[0, 0] / n
    if not fit.total:
        return fit
    width = min(len(sums), components + SPARE)

    def multiply(q: np.ndarray) -> np.ndarray:
        return sum_of(blocks, width, lambda x: centred(x).T @ (centred(x) @ q)) / n

    q = np.linalg.qr(np.random.default_rng(0).standard_normal((len(sums), width)))[0]
    for _ in range(ROUNDS):
        vq = multiply(q)
        small = q.T @ vq
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        residuals = np.linalg.norm(vq - q * ritz, axis=0)[:components]
        if residuals.max() <= TOLERANCE * ritz[0]:
            kept = ritz[:components] > CONSTANT * ritz[0]
            fit.directions, fit.variances = q[:, :components][:, kept], ritz[:components][kept]
            return fit
        q = np.linalg.qr(filtered(multiply, q, vq, ritz))[0]
    raise RuntimeError(f"directions not certified after {ROUNDS} rounds; residual {residuals.max() / ritz[0]:.1e}")


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened coordinates of every usable vector, fitted on all of them.

    Vectors that are null or hold null or non-finite entries are dropped.  Columns:
    ``vec_id``; ``n``, the number of vectors; ``deviation``, the sum of squares of
    ``n * x - sums`` (null beyond 64 bits); ``whitened``, an array of up to
    ``components`` coordinates; ``explained``, their shares of all variance; and
    ``identity_error``, the largest difference between the covariance of the
    coordinates and the identity matrix.
    """
    vec_id = vectors.schema["vec_id"].dataType.simpleString()
    x = usable(vectors)
    with brief_shuffles(vectors.sparkSession):
        blocks = packed(x)
        fit = fit_whitening(blocks, components)
        found = len(fit.variances)
        covariance = sum_of(blocks, found, lambda x: fit.whiten(x).T @ fit.whiten(x)) / fit.n if found else np.zeros((0, 0))
    error = float(np.abs(covariance - np.eye(found)).max()) if found else 0.0

    def coordinates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1000):
                some = frame.iloc[at : at + 1000]
                x = np.stack(some["x"])
                deviations = fit.deviations(x)
                fits = np.square(deviations.astype(float)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                squares = pd.Series(np.square(deviations).sum(axis=1), dtype="Int64").where(fits)
                yield pd.DataFrame({"vec_id": some["vec_id"].to_numpy(), "deviation": squares, "whitened": list(fit.whiten(x))})

    return x.mapInPandas(coordinates, f"vec_id {vec_id}, deviation long, whitened array<double>").select(
        "vec_id",
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(float(v / fit.total)) for v in fit.variances]).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
