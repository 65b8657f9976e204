"""Model fits, scoring, metrics and forecasts, checked by brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.functions.parsing import parse_sale_time
from salescast.operators import forecast as forecast_ops
from salescast.operators import models
from salescast.operators.ridge import REVENUE_FEATURES, fit_ridge, predict_ridge
from salescast.plans import modeling
from salescast.sources.tables import read_table


@pytest.fixture(scope="module")
def split(spark, small_dir):
    return modeling.split_days(spark, small_dir)


def _ridge_numpy(rows, features, label, reg=0.01):
    x = np.array([[r[f] for f in features] for r in rows], dtype=float)
    y = np.array([r[label] for r in rows], dtype=float)
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    active = std > 0
    z = (x[:, active] - mean[active]) / std[active]
    c_mat = np.cov(z, rowvar=False, ddof=0)
    c_vec = np.array([np.mean((z[:, j] - z[:, j].mean()) * (y - y.mean())) for j in range(z.shape[1])])
    b = np.linalg.solve(c_mat + np.diag(np.diag(c_mat)) * reg / y.std(), c_vec)
    coef = np.zeros(len(features))
    coef[active] = b
    return y.mean(), mean, std, coef


def test_grouped_ridge_matches_numpy_and_mllib(spark, split):
    train = modeling.train_days(split)
    ours = {r["feature"]: r for r in fit_ridge(train).collect()}
    intercept, mean, std, coef = _ridge_numpy(train.collect(), REVENUE_FEATURES, "daily_revenue")
    assert ours["intercept"]["coefficient"] == pytest.approx(intercept, rel=1e-9)
    for i, f in enumerate(REVENUE_FEATURES):
        assert ours[f]["mean"] == pytest.approx(mean[i], rel=1e-9)
        assert ours[f]["std"] == pytest.approx(std[i], rel=1e-9)
        assert ours[f]["coefficient"] == pytest.approx(coef[i], rel=1e-6, abs=1e-6)
    mllib = {r["feature"]: r for r in models.pipeline_parameters(spark, modeling.fit_revenue(split), REVENUE_FEATURES).collect()}
    for f in ("intercept", *REVENUE_FEATURES):
        assert mllib[f]["coefficient"] == pytest.approx(ours[f]["coefficient"], rel=1e-5, abs=1e-6)


def test_constant_feature_gets_zero(spark):
    rows = [(float(i), 1.0, 3.0 * i + (i % 3)) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, c double, y double")
    params = {r["feature"]: r["coefficient"] for r in fit_ridge(df, ["a", "c"], "y").collect()}
    assert params["c"] == 0.0 and params["a"] != 0.0
    scored = predict_ridge(df, fit_ridge(df, ["a", "c"], "y"), ["a", "c"]).collect()
    assert all(math.isfinite(r["prediction"]) for r in scored)


def test_keyed_ridge_equals_separate_fits(spark, split):
    train = modeling.train_days(split)
    both = train.withColumn("k", F.lit(1)).unionByName(
        train.filter(F.col("row_number") % 2 == 0).withColumn("k", F.lit(2))
    )
    keyed = fit_ridge(both, keys=("k",))
    for k, part in ((1, train), (2, train.filter(F.col("row_number") % 2 == 0))):
        alone = {r["feature"]: r["coefficient"] for r in fit_ridge(part).collect()}
        got = {r["feature"]: r["coefficient"] for r in keyed.filter(F.col("k") == k).collect()}
        assert got == pytest.approx(alone, rel=1e-9, abs=1e-9)


def test_regression_metrics_brute_force(spark, split):
    scored = modeling.score_revenue(modeling.fit_revenue(split), modeling.test_days(split))
    rows = scored.collect()
    y = np.array([r["daily_revenue"] for r in rows])
    p = np.array([r["prediction"] for r in rows])
    got = models.regression_metrics(scored).first()
    assert got["rmse"] == pytest.approx(math.sqrt(np.mean((y - p) ** 2)), rel=1e-9)
    assert got["r2"] == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-9)


def test_leak_free_model_matches_a_separate_fit(spark, small_dir, split):
    days = [r.asDict() for r in split.orderBy("date").collect()]
    revenue = [d["daily_revenue"] for d in days]
    for i, day in enumerate(days):
        for n in (3, 7):
            day[f"rolling_avg_{n}"] = float(np.mean(revenue[max(0, i - n) : i])) if i else 0.0
    origin = len(days) * 8 // 10
    intercept, mean, std, coef = _ridge_numpy(days[:origin], REVENUE_FEATURES, "daily_revenue")
    x = np.array([[d[f] for f in REVENUE_FEATURES] for d in days[origin:]], dtype=float)
    y, p = np.array(revenue[origin:]), intercept + (x - mean) / std @ coef
    got = modeling.leak_free_revenue_model(spark, small_dir).first()
    assert got["rmse"] == pytest.approx(math.sqrt(np.mean((y - p) ** 2)), rel=1e-5)
    assert got["r2"] == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-5, abs=1e-6)


def test_r2_is_null_for_constant_label(spark):
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "daily_revenue double, prediction double")
    assert models.regression_metrics(df).first()["r2"] is None


def _auc_pairs(rows):
    pos = [r["prob_growth"] for r in rows if r["growth"] == 1.0]
    neg = [r["prob_growth"] for r in rows if r["growth"] != 1.0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_and_accuracy_brute_force(spark, split):
    scored = modeling.score_growth(modeling.fit_growth(split), modeling.test_days(split))
    rows = scored.collect()
    got = models.classification_metrics(scored).first()
    assert got["auc"] == pytest.approx(_auc_pairs(rows), rel=1e-12)
    assert got["accuracy"] == pytest.approx(np.mean([r["prediction"] == r["growth"] for r in rows]))
    assert all((r["prediction"] == 1.0) == (r["prob_growth"] > 0.5) for r in rows)


def test_auc_ties_and_single_class(spark):
    tied = spark.createDataFrame(
        [(0.5, 1.0, 1.0), (0.5, 0.0, 1.0), (0.7, 1.0, 1.0), (0.2, 0.0, 0.0)],
        "prob_growth double, growth double, prediction double",
    )
    assert models.classification_metrics(tied).first()["auc"] == pytest.approx(_auc_pairs(tied.collect()))
    one = spark.createDataFrame([(0.5, 1.0, 1.0), (0.6, 1.0, 1.0)], "prob_growth double, growth double, prediction double")
    assert models.classification_metrics(one).first()["auc"] is None


def test_auc_counts_pairs_across_score_ranges(spark):
    rows = [(i % 3, (i * 7919 % 1000) // 3 / 333.0, float(i * 31 % 7 < 1 + i * 7919 % 1000 // 200)) for i in range(3000)]
    scored = spark.createDataFrame(rows, "shop int, prob_growth double, growth double").withColumn("prediction", (F.col("prob_growth") > 0.5).cast("double"))
    assert models.classification_metrics(scored).first()["auc"] == pytest.approx(_auc_pairs(scored.collect()), rel=1e-12)
    for row in models.classification_metrics(scored, keys=("shop",)).collect():
        assert row["auc"] == pytest.approx(_auc_pairs(scored.where(F.col("shop") == row["shop"]).collect()), rel=1e-12)
    assert models.classification_metrics(scored.limit(0)).first()["auc"] is None


def test_logistic_solution_is_stationary(spark, split):
    train = modeling.train_days(split).collect()
    params = {r["feature"]: r for r in models.pipeline_parameters(spark, modeling.fit_growth(split), models.GROWTH_FEATURES).collect()}
    feats = models.GROWTH_FEATURES
    z = np.array([[(r[f] - params[f]["mean"]) / params[f]["std"] if params[f]["std"] else 0.0 for f in feats] for r in train])
    y = np.array([r["growth"] for r in train])
    w = np.array([params[f]["coefficient"] for f in feats])
    b = params["intercept"]["coefficient"]
    p = 1 / (1 + np.exp(-(b + z @ w)))
    grad_w = z.T @ (p - y) / len(y) + 0.01 * w
    grad_b = np.mean(p - y)
    assert np.max(np.abs(grad_w)) < 1e-3 and abs(grad_b) < 1e-3


def test_recursive_forecast_brute_force(spark, split):
    params = fit_ridge(modeling.train_days(split))
    got = forecast_ops.recursive_forecast(split, params, horizon=10).orderBy("date").collect()
    p = {r["position"]: r for r in params.collect()}
    history = [r["daily_revenue"] for r in split.orderBy("date").collect()]
    first = split.agg(F.min("date")).first()[0]
    last = split.agg(F.max("date")).first()[0]
    for step, row in enumerate(got, start=1):
        day = last + dt.timedelta(days=step)
        feats = {
            "day_index": float((day - first).days),
            "month": float(day.month),
            "day_of_week": float(day.isoweekday()),
            "lag_1": history[-1], "lag_2": history[-2], "lag_3": history[-3], "lag_7": history[-7],
            "rolling_avg_3": float(np.mean(history[-3:])), "rolling_avg_7": float(np.mean(history[-7:])),
        }
        pred = p[0]["coefficient"] + sum(
            p[i]["coefficient"] * (feats[f] - p[i]["mean"]) / p[i]["std"] for i, f in enumerate(REVENUE_FEATURES, start=1)
        )
        assert row["date"] == day
        assert row["prediction"] == pytest.approx(pred, rel=1e-9)
        history.append(pred)


def test_last_history_copies_last_day(spark, split):
    future = forecast_ops.last_history_features(split, 5).collect()
    last = split.orderBy(F.col("date").desc()).first()
    assert len(future) == 5
    for r in future:
        for f in forecast_ops.HISTORY_FEATURES:
            assert r[f] == last[f]


def test_forecast_uses_zero_history(spark, small_dir):
    fc = modeling.forecast(spark, small_dir).orderBy("date").collect()
    assert len(fc) == 30
    assert (fc[-1]["date"] - fc[0]["date"]).days == 29


def test_rolling_backtest_folds(spark, small_dir):
    folds = {r["fold"]: r for r in modeling.rolling_backtest(spark, small_dir).collect()}
    n = modeling.split_days(spark, small_dir).count()
    for k, r in folds.items():
        origin = n * (4 + k) // 10
        assert r["train_days"] == origin
        assert r["test_days"] == min(n, origin + 30) - origin


def test_store_forecast_matches_per_shop_mllib_fit(spark, small_dir):
    split = modeling.store_split(spark, small_dir)
    sizes = {r["StoreId"]: r["n"] for r in split.groupBy("StoreId").agg(F.count(F.lit(1)).alias("n")).collect()}
    shop = max(sizes, key=sizes.get)
    mine = split.filter(F.col("StoreId") == shop)
    model = modeling.fit_revenue(mine)
    bounds = mine.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))
    expected = {r["date"]: r["prediction"] for r in modeling.forecast_with(model, bounds).collect()}
    got = {
        r["date"]: r["prediction"]
        for r in modeling.store_forecast(spark, small_dir).filter(F.col("StoreId") == shop).collect()
    }
    assert got.keys() == expected.keys() and len(got) == 30
    for day, value in expected.items():
        assert got[day] == pytest.approx(value, rel=1e-6, abs=1e-6)


def test_rolling_backtest_matches_per_fold_mllib_fits(spark, small_dir):
    got = {r["fold"]: r for r in modeling.rolling_backtest(spark, small_dir).collect()}
    numbered = modeling.split_days(spark, small_dir)
    n = numbered.count()
    for k in (1, 3, 5):
        origin = n * (4 + k) // 10
        train = numbered.filter(F.col("row_number") <= origin).withColumn("split", F.lit("train"))
        test = numbered.filter((F.col("row_number") > origin) & (F.col("row_number") <= min(n, origin + 30)))
        model = modeling.fit_revenue(train)
        want = models.regression_metrics(modeling.score_revenue(model, test)).first()
        assert got[k]["rmse"] == pytest.approx(want["rmse"], rel=1e-6)
        assert got[k]["r2"] == pytest.approx(want["r2"], rel=1e-6, abs=1e-9)


def test_pooled_model_matches_one_mllib_fit(spark, small_dir):
    split = modeling.store_split(spark, small_dir)
    model = modeling.fit_revenue(split)
    scored = modeling.test_days(split).select("StoreId", "date", "daily_revenue")
    want = {
        r["StoreId"]: r
        for r in models.regression_metrics(model.transform(modeling.test_days(split)), keys=("StoreId",)).collect()
    }
    got = {r["StoreId"]: r for r in modeling.pooled_revenue_model(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    counts = {r["StoreId"]: r["count"] for r in scored.groupBy("StoreId").count().collect()}
    for shop, row in got.items():
        assert row["test_days"] == counts[shop]
        assert row["rmse"] == pytest.approx(want[shop]["rmse"], rel=1e-6)
        if want[shop]["r2"] is None:
            assert row["r2"] is None
        else:
            assert row["r2"] == pytest.approx(want[shop]["r2"], rel=1e-6, abs=1e-9)


def test_keyed_recursive_forecast_equals_separate_runs(spark, split):
    a = split.withColumn("shop", F.lit("a"))
    b = split.filter(F.col("row_number") > 100).withColumn("shop", F.lit(None).cast("string"))
    both = a.unionByName(b)
    params = fit_ridge(modeling.train_days(both), keys=("shop",))
    keyed = forecast_ops.recursive_forecast(both, params, horizon=5, keys=("shop",))
    for key_filter, part in ((F.col("shop") == "a", a), (F.col("shop").isNull(), b)):
        alone = forecast_ops.recursive_forecast(part.drop("shop"), fit_ridge(modeling.train_days(part.drop("shop"))), horizon=5)
        got = sorted((r["date"], r["prediction"]) for r in keyed.filter(key_filter).collect())
        want = sorted((r["date"], r["prediction"]) for r in alone.collect())
        assert [d for d, _ in got] == [d for d, _ in want]
        assert [p for _, p in got] == pytest.approx([p for _, p in want], rel=1e-9)


def _walk_forward(rows):
    """Validation and test error per penalty, fitted fold by fold with NumPy."""
    m = len(rows) * 8 // 10
    folds = [(m * (4 + k) // 10, min(m, m * (4 + k) // 10 + 30)) for k in range(1, 6)]
    errors = {}
    for penalty in modeling.PENALTIES:
        found = []
        for origin, end in [*folds, (m, len(rows))]:
            intercept, mean, std, coef = _ridge_numpy(rows[:origin], REVENUE_FEATURES, "daily_revenue", penalty)
            x = np.array([[r[f] for f in REVENUE_FEATURES] for r in rows[origin:end]], dtype=float)
            y = np.array([r["daily_revenue"] for r in rows[origin:end]])
            found.append(np.sqrt(np.mean((intercept + (x - mean) / np.where(std > 0, std, 1) @ coef - y) ** 2)))
        errors[penalty] = (np.mean(found[:5]), found[5])
    return errors


def test_penalty_choice_matches_fits_fold_by_fold(spark, small_dir):
    rows = modeling.split_days(spark, small_dir, include_current=False).orderBy("date").collect()
    expected = _walk_forward(rows)
    got = {r["penalty"]: r for r in modeling.tune_revenue_model(spark, small_dir).collect()}
    assert got.keys() == expected.keys()
    for penalty, (validation, test) in expected.items():
        assert got[penalty]["validation_rmse"] == pytest.approx(validation, rel=1e-6)
        assert got[penalty]["test_rmse"] == pytest.approx(test, rel=1e-6)
    assert [p for p, r in got.items() if r["chosen"]] == [min(expected, key=expected.get)]


def test_penalty_choice_ignores_days_after_the_training_days(spark, small_dir, scratch_dir):
    lines = read_table(spark, small_dir, "invoice_lines")
    split = modeling.split_days(spark, small_dir)
    last = modeling.train_days(split).agg(F.max("date")).first()[0]
    later = F.to_date(parse_sale_time("InvoiceDate")) > F.lit(last)
    changed = lines.withColumn("UnitPrice", F.when(later, F.lit("77.5")).otherwise(F.col("UnitPrice")))
    changed.write.parquet(f"{scratch_dir}/invoice_lines.parquet")
    before = {r["penalty"]: r for r in modeling.tune_revenue_model(spark, small_dir).collect()}
    after = {r["penalty"]: r for r in modeling.tune_revenue_model(spark, scratch_dir).collect()}
    for penalty, row in before.items():
        assert after[penalty]["validation_rmse"] == pytest.approx(row["validation_rmse"], rel=1e-9)
        assert after[penalty]["chosen"] == row["chosen"]
        assert after[penalty]["test_rmse"] != pytest.approx(row["test_rmse"], rel=1e-3)
