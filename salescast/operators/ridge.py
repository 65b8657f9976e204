"""Standardized ridge regression fitted from sufficient statistics, per key.

The revenue model standardizes each feature by its training mean and sample
deviation and solves ``(C + (reg / s_y) diag(C)) b = c``, where ``C`` is the
population covariance of the scaled features, ``c`` their covariance with the
label and ``s_y`` the label's population deviation; the intercept is the
training label mean. That is the solution MLlib's normal-equation solver
gives for a ``StandardScaler`` + ``LinearRegression(regParam=reg)`` pipeline.

Because the solution only needs means, deviations and covariances, one
window-and-aggregate pass computes them for any number of series (sums of
products of centred values, merged across tasks like any sum), and each
key's small system is solved by NumPy in a ``mapInPandas`` task. Nothing
but a few dozen numbers per key ever leaves the aggregation, so thousands of
shop or product models cost one job.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVENUE_FEATURES: tuple[str, ...] = (
    "day_index",
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_7",
    "rolling_avg_3",
    "rolling_avg_7",
    "month",
    "day_of_week",
)

PARAMETER_FIELDS = [
    T.StructField("feature", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("coefficient", T.DoubleType()),
]


def ridge_statistics(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Per-key training statistics: one row of means and centred cross-products.

    Each row is first centred on its key's means, read with an unordered
    window over the key; the aggregate then sums plain products of centred
    values. Sums of centred products are as stable as a one-pass covariance,
    and much cheaper to evaluate than dozens of covariance aggregates. The
    aggregate groups by the window's own partitioning, so it adds no shuffle.
    """
    columns = [*features, label]
    by_key = Window.partitionBy(*keys)
    centred = train.select(
        *keys,
        F.count(F.lit(1)).over(by_key).alias("__n"),
        *[F.avg(c).over(by_key).alias(f"__mean_{i}") for i, c in enumerate(columns)],
        *[(F.col(c) - F.avg(c).over(by_key)).alias(f"__d{i}") for i, c in enumerate(columns)],
    )
    k = len(features)
    aggs: list[Column] = [
        F.first("__n").alias("__n"),
        F.first(f"__mean_{k}").alias("__y_mean"),
        F.sum(F.col(f"__d{k}") * F.col(f"__d{k}")).alias("__syy"),
    ]
    for i in range(k):
        aggs += [
            F.first(f"__mean_{i}").alias(f"__m{i}"),
            F.sum(F.col(f"__d{i}") * F.col(f"__d{k}")).alias(f"__sy{i}"),
        ]
        for j in range(i, k):
            aggs.append(F.sum(F.col(f"__d{i}") * F.col(f"__d{j}")).alias(f"__s{i}_{j}"))
    return centred.groupBy(*keys).agg(*aggs)


def _solve_row(row: pd.Series, k: int, reg_param: float) -> tuple[float, list, list, list[float]]:
    n = float(row["__n"])
    means = [row[f"__m{i}"] for i in range(k)]
    sds = [math.sqrt(max(row[f"__s{i}_{i}"], 0.0) / (n - 1)) if n > 1 else None for i in range(k)]
    coef = [0.0] * k
    y_sd = math.sqrt(max(row["__syy"], 0.0) / n) if n > 0 else None
    active = [i for i in range(k) if sds[i] is not None and sds[i] > 0]
    if active and y_sd is not None and y_sd > 0:
        m = len(active)
        cov = np.empty((m, m))
        rhs = np.empty(m)
        for a, i in enumerate(active):
            rhs[a] = row[f"__sy{i}"] / n / sds[i]
            for b, j in enumerate(active):
                lo, hi = min(i, j), max(i, j)
                cov[a, b] = row[f"__s{lo}_{hi}"] / n / (sds[i] * sds[j])
        system = cov + np.diag(np.diag(cov)) * (reg_param / y_sd)
        try:
            solution = np.linalg.solve(system, rhs)
        except np.linalg.LinAlgError:
            solution = np.linalg.lstsq(system, rhs, rcond=None)[0]
        for a, i in enumerate(active):
            coef[i] = float(solution[a])
    return float(row["__y_mean"]), means, sds, coef


def _none_if_nan(v):
    return None if v is None or (isinstance(v, float) and np.isnan(v)) else float(v)


def fit_ridge(
    train: DataFrame,
    features: Sequence[str] = REVENUE_FEATURES,
    label: str = "daily_revenue",
    keys: Sequence[str] = (),
    reg_param: float = 0.01,
) -> DataFrame:
    """Fitted parameters per key, one row per feature plus the intercept.

    Columns: the keys, ``feature``, ``position`` (0 for the intercept, then
    1..k in feature order), ``mean`` and ``std`` (training mean and sample
    deviation; NULL for the intercept) and ``coefficient`` (on the scaled
    feature; the intercept row holds the label mean). A feature that is
    constant over a key's training rows gets coefficient 0.
    """
    return solve_ridge(ridge_statistics(train, features, label, keys), features, keys, reg_param)


def solve_ridge(stats: DataFrame, features: Sequence[str], keys: Sequence[str], reg_param: float | str) -> DataFrame:
    """Parameters as in ``fit_ridge`` for every row of ``ridge_statistics``.

    ``reg_param`` may name a column with the penalty of each row, so one set of
    statistics serves any number of penalties.
    """
    features = list(features)
    k = len(features)
    key_fields = [stats.schema[c] for c in keys]
    out_schema = T.StructType([T.StructField(f.name, f.dataType) for f in key_fields] + PARAMETER_FIELDS)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for _, row in pdf.iterrows():
                row = row.astype(object).where(pd.notna(row), None)
                penalty = row[reg_param] if isinstance(reg_param, str) else reg_param
                intercept, means, sds, coef = _solve_row(row, k, penalty)
                key_vals = [row[c] for c in keys]
                rows.append([*key_vals, "intercept", 0, None, None, intercept])
                for i, f in enumerate(features):
                    rows.append([*key_vals, f, i + 1, _none_if_nan(means[i]), _none_if_nan(sds[i]), coef[i]])
            yield pd.DataFrame(rows, columns=[f.name for f in out_schema.fields])

    return stats.mapInPandas(solve, out_schema)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on key columns with NULL keys equal, keeping ``left``'s key columns."""
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    r = right.select(*[F.col(k).alias(f"__key_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__key_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__key_{k}" for k in keys])


def wide_parameters(params: DataFrame, features: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """One row per key with the intercept and each feature's mean, std and coefficient."""
    aggs = [F.first(F.when(F.col("position") == 0, F.col("coefficient")), ignorenulls=True).alias("__b0")]
    for i, _ in enumerate(features, start=1):
        pick = F.col("position") == i
        aggs += [
            F.first(F.when(pick, F.col("mean")), ignorenulls=True).alias(f"__m{i}"),
            F.first(F.when(pick, F.col("std")), ignorenulls=True).alias(f"__s{i}"),
            F.first(F.when(pick, F.col("coefficient")), ignorenulls=True).alias(f"__b{i}"),
        ]
    return params.groupBy(*keys).agg(*aggs)


def _linear_score(features: Sequence[str], intercept, means, sds, coefs) -> Column:
    total = intercept
    for f, m, s, b in zip(features, means, sds, coefs):
        term = F.when((s.isNotNull()) & (s != 0), b * (F.col(f) - m) / s).otherwise(F.lit(0.0))
        total = total + term
    return total


def predict_ridge(
    df: DataFrame,
    params: DataFrame,
    features: Sequence[str] = REVENUE_FEATURES,
    keys: Sequence[str] = (),
    output: str = "prediction",
) -> DataFrame:
    """Adds ``output`` = intercept + sum of coefficient * (x - mean) / std.

    A single global model is a handful of numbers, so they are read once and
    inlined as literals: scoring is then a plain projection. Keyed models are
    joined to the rows by key (NULL keys match), and the join is left to the
    optimizer, which broadcasts the parameters when they are small.
    """
    features = list(features)
    if not keys:
        rows = {r["position"]: r for r in params.collect()}
        if not rows:
            raise ValueError("no fitted parameters to score with")
        intercept = F.lit(rows[0]["coefficient"])
        means = [F.lit(rows[i]["mean"]).cast("double") for i in range(1, len(features) + 1)]
        sds = [F.lit(rows[i]["std"]).cast("double") for i in range(1, len(features) + 1)]
        coefs = [F.lit(rows[i]["coefficient"]).cast("double") for i in range(1, len(features) + 1)]
        return df.withColumn(output, _linear_score(features, intercept, means, sds, coefs))
    wide = wide_parameters(params, features, keys)
    joined = join_on_keys(df, wide, keys, "inner")
    n = len(features)
    score = _linear_score(
        features,
        F.col("__b0"),
        [F.col(f"__m{i}") for i in range(1, n + 1)],
        [F.col(f"__s{i}") for i in range(1, n + 1)],
        [F.col(f"__b{i}") for i in range(1, n + 1)],
    )
    drop = ["__b0"] + [f"__{p}{i}" for i in range(1, n + 1) for p in ("m", "s", "b")]
    return joined.withColumn(output, score).drop(*drop)
