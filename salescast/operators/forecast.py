"""Forecast feature builders that go beyond zero history.

* ``last_history_features`` holds each history feature at its value on the
  series' last day.
* ``recursive_forecast`` predicts one day at a time and feeds each prediction
  back as the next day's history. The recursion is sequential by nature, but
  it only needs the last ``max(lags, windows)`` days of each series and the
  series' model, so it runs as a grouped pandas function per series: many
  series run in parallel and no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.functions.parsing import iso_weekday
from salescast.operators.daily import LAGS, ROLLING
from salescast.operators.ridge import REVENUE_FEATURES, join_on_keys, wide_parameters

HISTORY_FEATURES = ("lag_1", "lag_2", "lag_3", "lag_7", "rolling_avg_3", "rolling_avg_7")


def last_history_features(features: DataFrame, horizon: int = 30, keys: Sequence[str] = ()) -> DataFrame:
    """Forecast-day feature rows whose history features copy the last day's.

    ``day_index``, ``month`` and ``day_of_week`` follow the calendar from
    each series' first day.
    """
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")
    last = (
        features.withColumns(
            {
                "__first": F.min("date").over(Window.partitionBy(*keys)),
                "__rank": F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("date").desc())),
            }
        )
        .filter(F.col("__rank") == 1)
        .drop("__rank")
    )
    future = last.select(
        *keys,
        "__first",
        *HISTORY_FEATURES,
        F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", horizon))).alias("date"),
    )
    return future.select(
        *keys,
        "date",
        F.datediff("date", "__first").cast("double").alias("day_index"),
        F.month("date").cast("int").alias("month"),
        iso_weekday("date").alias("day_of_week"),
        *HISTORY_FEATURES,
    )


def _recurse(
    history: pd.DataFrame,
    horizon: int,
    features: Sequence[str],
    lags: Sequence[int],
    windows: Sequence[int],
) -> tuple[list, list[float]]:
    history = history.sort_values("date")
    last_date = pd.Timestamp(history["date"].iloc[-1])
    first_date = pd.Timestamp(history["__first"].iloc[0])
    values = [float(v) for v in history["daily_revenue"]]
    p = history.iloc[0]
    intercept = float(p["__b0"])
    means = [p[f"__m{i}"] for i in range(1, len(features) + 1)]
    sds = [p[f"__s{i}"] for i in range(1, len(features) + 1)]
    coefs = [float(p[f"__b{i}"]) for i in range(1, len(features) + 1)]
    dates, preds = [], []
    for step in range(1, horizon + 1):
        day = last_date + pd.Timedelta(days=step)
        row = {
            "day_index": float((day - first_date).days),
            "month": float(day.month),
            "day_of_week": float(day.isoweekday()),
        }
        for k in lags:
            row[f"lag_{k}"] = values[-k] if len(values) >= k else 0.0
        for n in windows:
            window = values[-n:]
            row[f"rolling_avg_{n}"] = float(np.mean(window)) if window else 0.0
        pred = intercept
        for f, m, s, b in zip(features, means, sds, coefs):
            if s is not None and not pd.isna(s) and s != 0:
                pred += b * (row[f] - m) / s
        dates.append(day.date())
        preds.append(pred)
        values.append(pred)
    return dates, preds


def recursive_forecast(
    features: DataFrame,
    params: DataFrame,
    horizon: int = 30,
    keys: Sequence[str] = (),
    model_features: Sequence[str] = REVENUE_FEATURES,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = ROLLING,
) -> DataFrame:
    """Forecast ``horizon`` days one at a time, feeding predictions back.

    For each future day, ``lag_k`` is the history value k days before and
    ``rolling_avg_n`` the mean of the n history values before it; history is
    the actual revenue followed by the predictions made so far. ``params`` is
    a ridge parameter table (see ``fit_ridge``) with the same ``keys``.
    """
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")
    depth = max([*lags, *windows])
    series_key = list(keys) if keys else ["__series"]
    tail = (
        features.withColumns(
            {
                "__first": F.min("date").over(Window.partitionBy(*keys)),
                "__back": F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("date").desc())),
            }
        )
        .filter(F.col("__back") <= depth)
        .select(*keys, "date", "daily_revenue", "__first")
    )
    wide = wide_parameters(params, model_features, keys)
    if keys:
        rows = join_on_keys(tail, wide, keys, "inner")
    else:
        rows = tail.withColumn("__series", F.lit(0)).join(wide.withColumn("__series", F.lit(0)), "__series")
    key_fields = [rows.schema[k] for k in series_key]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [T.StructField("date", T.DateType()), T.StructField("prediction", T.DoubleType())]
    )
    model_features = list(model_features)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        dates, preds = _recurse(pdf, horizon, model_features, lags, windows)
        out = {k: [pdf[k].iloc[0]] * len(dates) for k in series_key}
        out["date"] = dates
        out["prediction"] = preds
        return pd.DataFrame(out, columns=[f.name for f in out_schema.fields])

    result = rows.groupBy(*series_key).applyInPandas(run, out_schema)
    return result if keys else result.drop("__series")
