"""Power transforms (Box-Cox, Yeo-Johnson) with maximum-likelihood lambdas,
population z-scores, and the feature models built from them.

The lambda of a column maximizes the profile log-likelihood

    llf(l) = (l - 1) * S - (n / 2) * ln var_pop(y_l)

with ``S = sum ln x`` (Box-Cox) or ``sum sign(x) ln(1 + |x|)``
(Yeo-Johnson).  A whole grid of candidates is scored in a single
distributed pass: every value meets its column's candidates through an
in-pipeline generator, and a grouped ``var_pop`` per candidate returns
one number per candidate to the driver.  ``search`` mode scans a coarse grid and
refines around the best point down to a step of 1e-5; ``grid`` mode scores
the fixed grid -3.00, -2.99, ..., 3.00 and takes the best, ties to the
smaller lambda, for reproducible results.

A fitted :class:`FeatureModel` is a list of per-feature steps with their
parameters.  It transforms any customer table with column expressions and
can be saved to and loaded from shared storage as JSON.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.transforms import TRANSFORMS, boxcox_expr, yeojohnson_expr, zscore_expr
from basketry.session import materialize

BOX_COX = "box-cox"
YEO_JOHNSON = "yeo-johnson"

# The fixed lambda grid of reproducible fits: -3.00 to 3.00 in steps of 0.01.
FIXED_GRID = [i / 100.0 for i in range(-300, 301)]


def power_expr(method: str, x: Column, lam: float) -> Column:
    if method == BOX_COX:
        return boxcox_expr(x, lam)
    if method == YEO_JOHNSON:
        return yeojohnson_expr(x, lam)
    raise ValueError(f"unknown power transform {method!r}")


def _log_term(method: str, x: Column) -> Column:
    x = x.cast("double")
    if method == BOX_COX:
        return F.log(x)
    return F.signum(x) * F.log1p(F.abs(x))


def _column_stats(df: DataFrame, cols: list[str], method: str) -> dict[str, dict]:
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
        if method == BOX_COX:
            aggs.append(F.sum(F.when(x > 0, F.log(x))).alias(f"s{i}"))
        else:
            aggs.append(F.sum(_log_term(method, x)).alias(f"s{i}"))
    row = df.agg(*aggs).first()
    return {
        c: {"n": row[f"n{i}"], "min": row[f"min{i}"], "max": row[f"max{i}"], "s": row[f"s{i}"]}
        for i, c in enumerate(cols)
    }


def _log_shift(method: str, stats: dict) -> float:
    """Mean logarithm of a column, by which values are divided before they are raised to a power.

    It keeps large powers from overflowing and small spreads precise.  With
    Yeo-Johnson, values on both sides of zero have different powers and stay as they are.
    """
    if method == YEO_JOHNSON and stats["min"] < 0 <= stats["max"]:
        return 0.0
    return abs(stats["s"]) / stats["n"] if method == YEO_JOHNSON else stats["s"] / stats["n"]


def _distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each column's distinct values (``__f``, ``__x``) and how often they occur (``__n``), spread over all cores."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "__f", "__x")
    counted = long.filter("__x is not null").groupBy("__f", "__x").agg(F.count(F.lit(1)).alias("__n"))
    return materialize(counted.repartition(df.sparkSession.sparkContext.defaultParallelism))


def _score(values: DataFrame, method: str, grids: dict[str, list[float]], stats: dict[str, dict]) -> dict[str, list]:
    """Log-likelihood of every candidate lambda of every column, in one pass over the distinct values.

    Each value is paired with its column's candidates by a generator inside
    the scan's pipeline (no join), and the weighted sums per (column, candidate)
    are partially aggregated, so each task sends only one small buffer per
    candidate to the final merge.  The logarithms are shifted to a mean of zero, so
    the sums of squares lose no precision.
    """
    cols = list(grids)
    grid_of = None
    for c in cols:
        arr = F.array(*[F.lit(float(v)) for v in grids[c]])
        grid_of = F.when(F.col("__f") == c, arr) if grid_of is None else grid_of.when(F.col("__f") == c, arr)
    pairs = values.filter(F.col("__f").isin(cols)).select("__f", "__x", "__n", F.posexplode(grid_of).alias("__i", "__l"))
    lam, x = F.col("__l"), F.col("__x")
    shifts = {c: _log_shift(method, stats[c]) for c in cols}
    shift = F.coalesce(*[F.when(F.col("__f") == c, F.lit(m)) for c, m in shifts.items()])

    def raised(log_x: Column, power: Column) -> Column:
        return F.when(power == 0, log_x).otherwise(F.expm1(power * log_x) / power)

    if method == BOX_COX:
        y = F.when(x > 0, raised(F.log(x) - shift, lam))
    else:
        y = F.when(x >= 0, raised(F.log1p(x) - shift, lam)).otherwise(-raised(F.log1p(-x) - shift, 2 - lam))
    weight = F.when(y.isNotNull(), F.col("__n"))
    rows = pairs.groupBy("__f", "__i").agg(
        F.sum(weight).alias("n"), F.sum(weight * y).alias("s"), F.sum(weight * y * y).alias("ss")
    ).collect()
    var_of = {(r["__f"], r["__i"]): r["ss"] / r["n"] - (r["s"] / r["n"]) ** 2 for r in rows if r["n"]}
    out: dict[str, list] = {c: [] for c in cols}
    for c in cols:
        n, s = stats[c]["n"], stats[c]["s"]
        for i, lam_v in enumerate(grids[c]):
            var = var_of.get((c, i))
            if var is None or not var > 0 or math.isinf(var):
                llf = -math.inf
            else:
                # A shift m of the logarithms divides the deviation by exp(power * m).
                power = 2.0 - lam_v if method == YEO_JOHNSON and stats[c]["max"] < 0 else lam_v
                llf = (lam_v - 1.0) * s - n * power * shifts[c] - 0.5 * n * math.log(var)
            out[c].append((lam_v, llf))
    return out


def _best(scored: list) -> float:
    best_lam, best_llf = None, -math.inf
    for lam, llf in sorted(scored):
        if llf > best_llf:
            best_lam, best_llf = lam, llf
    return best_lam


def fit_lambdas(df: DataFrame, cols: list[str], method: str, mode: str = "search") -> dict[str, float]:
    """Maximum-likelihood lambda per column.

    ``mode`` is ``search`` (maximizer over the reals, to within 1e-4) or
    ``grid`` (best of the fixed grid, ties to the smaller lambda).  Box-Cox
    raises ``ValueError`` naming a column that holds a value <= 0.  A
    constant column gets lambda 1.
    """
    stats = _column_stats(df, cols, method)
    lambdas: dict[str, float] = {}
    active = []
    for c in cols:
        st = stats[c]
        if method == BOX_COX and st["min"] is not None and st["min"] <= 0:
            raise ValueError(f"Box-Cox needs strictly positive values, but {c} has minimum {st['min']}")
        if st["n"] == 0 or st["min"] == st["max"]:
            lambdas[c] = 1.0
        else:
            active.append(c)
    if not active:
        return lambdas
    values = _distinct_values(df, active)
    if mode == "grid":
        scored = _score(values, method, {c: FIXED_GRID for c in active}, stats)
        for c in active:
            lambdas[c] = _best(scored[c])
        return lambdas
    if mode != "search":
        raise ValueError(f"unknown mode {mode!r}")
    # The likelihood falls towards both infinities, so a window that moves on, with
    # twice the step, while its best point lies on an edge ends around the maximum.
    centre, step, half = dict.fromkeys(active, 0.0), dict.fromkeys(active, 0.1), 30
    open_ended = active
    while open_ended:
        grids = {c: [round(centre[c] + k * step[c], 10) for k in range(-half, half + 1)] for c in open_ended}
        scored = _score(values, method, grids, stats)
        for c in open_ended:
            if not any(math.isfinite(llf) for _, llf in scored[c]):
                raise ValueError(f"no power fits {c}: its values are too far apart or too close together")
            centre[c] = _best(scored[c])
        open_ended = [c for c in open_ended if centre[c] in (grids[c][0], grids[c][-1])]
        step |= {c: 2 * step[c] for c in open_ended}
    # Each pass scores 21 points around the best at a tenth of the step.
    while coarse := [c for c in active if step[c] > 1e-5 * (1 + 1e-9)]:
        step |= {c: max(step[c] / 10, 1e-5) for c in coarse}
        scored = _score(values, method, {c: [centre[c] + k * step[c] for k in range(-10, 11)] for c in coarse}, stats)
        centre |= {c: _best(scored[c]) for c in coarse}
    return lambdas | centre


def moments(df: DataFrame, exprs: dict[str, Column]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each expression, one pass."""
    aggs = []
    for i, e in enumerate(exprs.values()):
        aggs += [F.avg(e).alias(f"m{i}"), F.stddev_pop(e).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {name: (row[f"m{i}"], row[f"s{i}"]) for i, name in enumerate(exprs)}


@dataclass
class FeatureModel:
    """Per-feature chains of transform steps with their fitted parameters.

    ``features`` maps an output column to ``{"input": column, "steps":
    [[kind, params], ...]}``; kinds are ``box-cox``, ``yeo-johnson``,
    ``log``, ``sqrt``, ``cbrt`` and ``zscore``.
    """

    features: dict[str, dict] = field(default_factory=dict)
    key: str = "CustomerID"

    def column(self, out: str) -> Column:
        spec = self.features[out]
        c = F.col(spec["input"]).cast("double")
        for kind, params in spec["steps"]:
            if kind in (BOX_COX, YEO_JOHNSON):
                c = power_expr(kind, c, params["lambda"])
            elif kind == "zscore":
                c = zscore_expr(c, params["mean"], params["std"])
            else:
                c = TRANSFORMS[kind](c)
        return c.alias(out)

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """``keep`` columns (default: the key) followed by the features."""
        keep = [self.key] if keep is None else keep
        return df.select(*keep, *[self.column(o) for o in self.features])

    def to_json(self) -> str:
        return json.dumps({"key": self.key, "features": self.features}, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureModel":
        obj = json.loads(text)
        return cls(features=obj["features"], key=obj["key"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON text file under ``path``."""
        spark.createDataFrame([(self.to_json(),)], "model STRING").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        return cls.from_json(spark.read.text(path).first()[0])

    def lambdas(self) -> dict[str, float]:
        out = {}
        for name, spec in self.features.items():
            for kind, params in spec["steps"]:
                if kind in (BOX_COX, YEO_JOHNSON):
                    out[name] = params["lambda"]
        return out


def _append_zscore(df: DataFrame, model: FeatureModel, names: list[str]) -> None:
    stats = moments(df, {n: model.column(n) for n in names})
    for n in names:
        mean, std = stats[n]
        model.features[n]["steps"].append(["zscore", {"mean": mean, "std": std}])


def fit_feature_model(
    df: DataFrame,
    spec: dict[str, tuple[str, list[str]]],
    lambda_mode: str = "search",
    key: str = "CustomerID",
) -> FeatureModel:
    """Fit a model from ``{output: (input, [step kinds])}``.

    Steps are fitted in order for all features at once: each power step
    runs one lambda search over all features that need it, each
    ``zscore`` step one moments pass.  Stateless steps need no pass.
    """
    model = FeatureModel({o: {"input": i, "steps": []} for o, (i, _) in spec.items()}, key)
    depth = max(len(steps) for _, steps in spec.values())
    for level in range(depth):
        by_kind: dict[str, list[str]] = {}
        for out, (_, steps) in spec.items():
            if level < len(steps):
                by_kind.setdefault(steps[level], []).append(out)
        for kind, outs in by_kind.items():
            if kind in (BOX_COX, YEO_JOHNSON):
                current = df.select(*[model.column(o) for o in outs])
                lams = fit_lambdas(current, outs, kind, lambda_mode)
                for o in outs:
                    model.features[o]["steps"].append([kind, {"lambda": lams[o]}])
            elif kind == "zscore":
                _append_zscore(df, model, outs)
            else:
                for o in outs:
                    model.features[o]["steps"].append([kind, {}])
    return model


def standardize(df: DataFrame, cols: list[str], key: str = "CustomerID") -> DataFrame:
    """Z-score each column with its mean and population deviation."""
    model = fit_feature_model(df, {c: (c, ["zscore"]) for c in cols}, key=key)
    return model.transform(df)


def select_features(customers: DataFrame, cols: list[str], key: str = "CustomerID") -> DataFrame:
    """The key and the clustering features, as doubles."""
    return customers.select(key, *[F.col(c).cast("double").alias(c) for c in cols])


def transform_columns(
    df: DataFrame,
    spec: dict[str, list[str]],
    remainder: str = "passthrough",
    key: str = "CustomerID",
    lambda_mode: str = "search",
) -> tuple[FeatureModel, DataFrame]:
    """Fit and apply a different chain of steps to each column.

    ``spec`` maps a column to its step kinds (for example
    ``{"Frequency": ["box-cox", "zscore"], "Recency": ["cbrt"]}``); the
    result keeps the column names.  Other columns pass through
    (``remainder="passthrough"``) or are dropped (``"drop"``).
    """
    model = fit_feature_model(df, {c: (c, steps) for c, steps in spec.items()}, lambda_mode, key)
    others = [c for c in df.columns if c not in spec and c != key] if remainder == "passthrough" else []
    return model, model.transform(df, keep=[key, *others])


def _apply_each(df: DataFrame, cols: list[str], fn) -> DataFrame:
    return df.withColumns({c: fn(F.col(c)) for c in cols})


def log_transform(df: DataFrame, cols: list[str], inverse: bool = False) -> DataFrame:
    """Natural log of ``cols`` (NULL for values <= 0); ``inverse`` applies exp."""
    return _apply_each(df, cols, lambda c: TRANSFORMS["log"](c, inverse))


def sqrt_transform(df: DataFrame, cols: list[str], inverse: bool = False) -> DataFrame:
    """Square root of ``cols`` (NULL for negatives); ``inverse`` squares."""
    return _apply_each(df, cols, lambda c: TRANSFORMS["sqrt"](c, inverse))


def cbrt_transform(df: DataFrame, cols: list[str], inverse: bool = False) -> DataFrame:
    """Real cube root of ``cols``; ``inverse`` cubes."""
    return _apply_each(df, cols, lambda c: TRANSFORMS["cbrt"](c, inverse))


def box_cox(df: DataFrame, cols: list[str], standardize: bool = True, key: str = "CustomerID") -> tuple[FeatureModel, DataFrame]:
    """Box-Cox with a fitted lambda per column, z-scored unless ``standardize`` is off.

    Raises ``ValueError`` for a column holding a value <= 0.
    """
    steps = [BOX_COX, "zscore"] if standardize else [BOX_COX]
    model = fit_feature_model(df, {c: (c, steps) for c in cols}, key=key)
    return model, model.transform(df, keep=[c for c in df.columns if c not in cols])


def yeo_johnson(df: DataFrame, cols: list[str], standardize: bool = True, key: str = "CustomerID") -> tuple[FeatureModel, DataFrame]:
    """Yeo-Johnson with a fitted lambda per column, z-scored unless ``standardize`` is off."""
    steps = [YEO_JOHNSON, "zscore"] if standardize else [YEO_JOHNSON]
    model = fit_feature_model(df, {c: (c, steps) for c in cols}, key=key)
    return model, model.transform(df, keep=[c for c in df.columns if c not in cols])
