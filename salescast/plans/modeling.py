"""Model jobs: fit, score, evaluate and forecast.

The global revenue and growth models are MLlib pipelines fitted on the
training days of the time split. Jobs that fit many models at once (one per
shop, one per backtest fold) use the grouped ridge solver, which computes the
same solution from one distributed aggregation for all keys.

The daily feature table is checkpointed to the shared checkpoint folder
before fitting: a fit makes several passes over the training days, and each
pass then reads a few thousand stored rows instead of re-aggregating the
raw lines.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.operators import daily as daily_ops
from salescast.operators import forecast as forecast_ops
from salescast.operators import models
from salescast.operators.daily import train_size
from salescast.operators.ridge import REVENUE_FEATURES, fit_ridge, predict_ridge, ridge_statistics, solve_ridge
from salescast.plans.common import daily_table, materialize
from salescast.plans.series import store_daily

HORIZON = 30
PENALTIES = (0.01, 1.0, 100.0, 10_000.0, 1_000_000.0)


def split_days(spark: SparkSession, tables_dir: str, include_current: bool = True) -> DataFrame:
    """Daily features with the growth label and the train/test split, checkpointed."""
    featured = daily_table(spark, tables_dir, include_current=include_current)
    return materialize(daily_ops.time_split(daily_ops.growth_label(featured)))


def train_days(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "train")


def test_days(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "test")


def fit_revenue(split: DataFrame) -> PipelineModel:
    """The revenue pipeline fitted on the training days."""
    return models.revenue_pipeline().fit(train_days(split))


def fit_growth(split: DataFrame) -> PipelineModel:
    """The growth pipeline fitted on the training days."""
    return models.growth_pipeline().fit(train_days(split))


def revenue_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted revenue model: per feature mean, deviation and coefficient."""
    return models.pipeline_parameters(spark, fit_revenue(split_days(spark, tables_dir)), REVENUE_FEATURES)


def score_revenue(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("date", "daily_revenue", "prediction")


def revenue_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue model predictions on the test days (not clipped or rounded)."""
    split = split_days(spark, tables_dir)
    return score_revenue(fit_revenue(split), test_days(split))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE and R-squared of the revenue model."""
    split = split_days(spark, tables_dir)
    return models.regression_metrics(score_revenue(fit_revenue(split), test_days(split)))


def leak_free_revenue_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE and R-squared when rolling means end the day before."""
    split = split_days(spark, tables_dir, include_current=False)
    return models.regression_metrics(score_revenue(fit_revenue(split), test_days(split)))


def growth_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted growth model: per feature mean, deviation and coefficient."""
    return models.pipeline_parameters(spark, fit_growth(split_days(spark, tables_dir)), models.GROWTH_FEATURES)


def score_growth(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(
        "date",
        "daily_revenue",
        "prev_revenue",
        "prediction",
        models.class_probability().alias("prob_growth"),
        "growth",
        "probability",
    )


def growth_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth probability and class of the test days."""
    split = split_days(spark, tables_dir)
    return score_growth(fit_growth(split), test_days(split)).select(
        "date", "daily_revenue", "prev_revenue", "prediction", "prob_growth"
    )


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact test AUC and accuracy of the growth model."""
    split = split_days(spark, tables_dir)
    return models.classification_metrics(score_growth(fit_growth(split), test_days(split)))


def forecast_with(model: PipelineModel, bounds: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Zero-history forecast of the ``horizon`` days after the series."""
    return model.transform(daily_ops.future_features(bounds, horizon)).select("date", "prediction")


def forecast(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Revenue forecast of the days after the series, history features at 0."""
    split = split_days(spark, tables_dir)
    return forecast_with(fit_revenue(split), daily_ops.series_bounds(split), horizon)


def forecast_last_history(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Revenue forecast holding history features at their last observed values."""
    split = split_days(spark, tables_dir)
    future = forecast_ops.last_history_features(split, horizon)
    return fit_revenue(split).transform(future).select("date", "prediction")


def recursive_forecast(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Revenue forecast one day at a time, predictions fed back as history.

    The model is fitted on the training days of the table whose rolling
    means end the day before, so its features can be rebuilt from history.
    """
    split = split_days(spark, tables_dir, include_current=False)
    params = models.pipeline_parameters(spark, fit_revenue(split), REVENUE_FEATURES)
    return forecast_ops.recursive_forecast(split, params, horizon)


def rolling_backtest(
    spark: SparkSession, tables_dir: str, folds: int = 5, horizon: int = HORIZON
) -> DataFrame:
    """Refit at ``folds`` successive cut-offs and score the days after each.

    Fold k trains on days 1..floor(n (0.4 + 0.1 k)) and tests on the next
    ``horizon`` days. Every day row is tagged with the folds it belongs to,
    and all folds are fitted by one grouped aggregation and scored by one
    join, rather than one fit per fold.
    """
    numbered = materialize(daily_ops.time_split(daily_table(spark, tables_dir)))
    fold = F.col("fold")
    origin = F.floor(F.col("n_days") * (F.lit(4) + fold) / F.lit(10))
    end = F.least(F.col("n_days"), origin + F.lit(horizon))
    role = F.when(F.col("row_number") <= origin, F.lit("train")).when(F.col("row_number") <= end, F.lit("test"))
    tagged = (
        numbered.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds))))
        .withColumn("role", role)
        .filter(F.col("role").isNotNull())
    )
    train = tagged.filter(F.col("role") == "train")
    test = tagged.filter(F.col("role") == "test")
    params = fit_ridge(train, REVENUE_FEATURES, "daily_revenue", keys=("fold",))
    scored = predict_ridge(test, params, REVENUE_FEATURES, keys=("fold",))
    metrics = models.regression_metrics(scored, keys=("fold",))
    sizes = tagged.groupBy("fold").agg(
        F.sum((F.col("role") == "train").cast("bigint")).alias("train_days"),
        F.sum((F.col("role") == "test").cast("bigint")).alias("test_days"),
    )
    return (
        sizes.filter(F.col("test_days") > 0)
        .join(metrics, "fold")
        .select(F.col("fold").cast("int").alias("fold"), "train_days", "test_days", "rmse", "r2")
    )


def tune_revenue_model(
    spark: SparkSession, tables_dir: str, penalties: tuple[float, ...] = PENALTIES, horizon: int = HORIZON
) -> DataFrame:
    """Walk-forward error of the revenue model under each penalty, and the one to use.

    Of the m training days, fold k (1 to 5) trains on days 1..floor(m (4 + k) / 10)
    and is measured on the next ``horizon`` of them. The penalty with the smallest
    mean error is chosen. Fold 0 trains on all m days and is measured on the days
    after them, which have no part in the choice. Rolling means end the day before.

    The statistics of a fold are summed once and solved for every penalty.
    """
    numbered = materialize(daily_ops.time_split(daily_table(spark, tables_dir, include_current=False)))
    fold, day, size = F.col("fold"), F.col("row_number"), train_size(F.col("n_days"))
    origin = F.when(fold == 0, size).otherwise(F.floor(size * (fold + 4) / 10))
    end = F.when(fold == 0, F.col("n_days")).otherwise(F.least(size, origin + horizon))
    tagged = numbered.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(5))))
    penalty = F.explode(F.array(*map(F.lit, penalties)))
    keys = ("fold", "penalty")

    statistics = ridge_statistics(tagged.where(day <= origin), REVENUE_FEATURES, "daily_revenue", ("fold",))
    params = solve_ridge(statistics.withColumn("penalty", penalty), REVENUE_FEATURES, keys, "penalty")
    measured = tagged.where((day > origin) & (day <= end)).withColumn("penalty", penalty)
    errors = models.regression_metrics(predict_ridge(measured, params, REVENUE_FEATURES, keys), keys=keys)
    table = errors.groupBy("penalty").agg(
        F.avg(F.when(fold > 0, F.col("rmse"))).alias("validation_rmse"), F.max(F.when(fold == 0, F.col("rmse"))).alias("test_rmse")
    )
    best = Window.orderBy(F.col("validation_rmse").asc_nulls_last(), "penalty")
    return table.withColumn("chosen", F.row_number().over(best) == 1)


STORE_KEY = ("StoreId",)


def store_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-shop daily features split by time within each shop, checkpointed."""
    featured = daily_ops.daily_features(store_daily(spark, tables_dir), keys=STORE_KEY)
    return materialize(daily_ops.time_split(featured, keys=STORE_KEY))


def pooled_revenue_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One revenue model over all shops' training days; test error per shop."""
    split = store_split(spark, tables_dir)
    scored = fit_revenue(split).transform(test_days(split))
    return models.regression_metrics(scored, keys=STORE_KEY).join(
        scored.groupBy(*STORE_KEY).agg(F.count(F.lit(1)).alias("test_days")), list(STORE_KEY)
    ).select("StoreId", "test_days", "rmse", "r2")


def store_forecast(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """A revenue model per shop and its zero-history forecast of the days
    after the shop's last sale day; shops with fewer than two training days
    are left out."""
    split = store_split(spark, tables_dir)
    eligible = split.filter(train_size(F.col("n_days")) >= 2)
    params = fit_ridge(train_days(eligible), REVENUE_FEATURES, "daily_revenue", keys=STORE_KEY)
    bounds = daily_ops.series_bounds(eligible, STORE_KEY)
    future = daily_ops.future_features(bounds, horizon, STORE_KEY)
    return predict_ridge(future, params, REVENUE_FEATURES, keys=STORE_KEY).select("StoreId", "date", "prediction")
