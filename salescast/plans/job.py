"""The batch job and the jobs that read its published results.

``run_forecast_job`` reads a sales source, builds the daily feature table,
fits and tests both models, forecasts, and writes:

* ``daily_sales/``, ``lr_test_predictions/``, ``logr_test_predictions/`` and
  ``future_lr_predictions/``: one date-ordered CSV file each, with a header;
* ``models/metadata.json/``: the series bounds as ``yyyy-MM-dd`` JSON;
* ``models/lr_model/`` and ``models/logr_model/``: the fitted pipelines.

Every output is overwritten, so a rerun replaces the previous results.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.functions.columns import SalesRoles
from salescast.functions.parsing import SALE_TIME_FORMATS
from salescast.operators import daily as daily_ops
from salescast.operators import models
from salescast.operators.clean import clean_sales
from salescast.plans import modeling
from salescast.plans.common import INVOICE_LINES, STORE_ORDERS, daily_table, materialize
from salescast.sources.files import (
    metadata_bounds,
    read_series_metadata,
    scan_auto,
    scan_csv,
    sink_csv,
    write_series_metadata,
)
from salescast.sources.tables import path_exists, table_path, work_dir

DAILY_SALES = "daily_sales"
LR_TEST_PREDICTIONS = "lr_test_predictions"
LOGR_TEST_PREDICTIONS = "logr_test_predictions"
FUTURE_LR_PREDICTIONS = "future_lr_predictions"
RESULT_TABLES = (DAILY_SALES, LR_TEST_PREDICTIONS, LOGR_TEST_PREDICTIONS, FUTURE_LR_PREDICTIONS)

RESULT_SCHEMAS = {
    DAILY_SALES: (
        "date date, daily_revenue double, daily_quantity bigint, num_transactions bigint, "
        "day_index double, month int, day_of_week int, lag_1 double, lag_2 double, lag_3 double, "
        "lag_7 double, rolling_avg_3 double, rolling_avg_7 double"
    ),
    LR_TEST_PREDICTIONS: "date date, daily_revenue double, prediction double",
    LOGR_TEST_PREDICTIONS: "date date, daily_revenue double, prev_revenue double, prediction double, probability string",
    FUTURE_LR_PREDICTIONS: "date date, prediction double",
}


def _path(output_dir: str, *parts: str) -> str:
    return "/".join([output_dir.rstrip("/"), *parts])


def metadata_path(output_dir: str) -> str:
    return _path(output_dir, "models", "metadata.json")


def model_path(output_dir: str, name: str) -> str:
    return _path(output_dir, "models", name)


def run_forecast_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    horizon: int = 30,
    schema: T.StructType | str | None = None,
    roles: SalesRoles | None = None,
    formats: Sequence[str] = SALE_TIME_FORMATS,
    invoice: str = "InvoiceNo",
    unset_dates: Sequence[str] = (),
) -> DataFrame:
    """Run the whole batch job and return one row of test metrics:
    ``rmse``, ``r2``, ``auc`` and ``accuracy``.

    A ``schema`` spares CSV input the pass that infers types. ``roles`` names the
    date, quantity and price columns where their names aren't common ones, and
    ``invoice`` the column whose distinct values are the day's transactions. Lines
    sold on one of ``unset_dates`` (``yyyy-MM-dd``) have no sale time and are dropped.
    """
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")
    lines = clean_sales(scan_auto(spark, input_path, schema), roles, formats)
    if unset_dates:
        lines = lines.where(~F.to_date("InvoiceDateParsed").isin(*(date.fromisoformat(day) for day in unset_dates)))
    featured = daily_ops.daily_features(daily_ops.daily_totals(lines, invoice=invoice))
    split = materialize(daily_ops.time_split(daily_ops.growth_label(featured)))

    sink_csv(split.select(*daily_ops.FEATURE_COLUMNS), _path(output_dir, DAILY_SALES))
    bounds = daily_ops.series_bounds(split)
    write_series_metadata(bounds, metadata_path(output_dir))

    test = modeling.test_days(split)
    lr_model = modeling.fit_revenue(split)
    lr_scored = modeling.score_revenue(lr_model, test)
    sink_csv(lr_scored, _path(output_dir, LR_TEST_PREDICTIONS))
    lr_model.write().overwrite().save(model_path(output_dir, "lr_model"))

    logr_model = modeling.fit_growth(split)
    logr_scored = modeling.score_growth(logr_model, test)
    sink_csv(
        logr_scored.select(
            "date", "daily_revenue", "prev_revenue", "prediction", models.probability_text().alias("probability")
        ),
        _path(output_dir, LOGR_TEST_PREDICTIONS),
    )
    logr_model.write().overwrite().save(model_path(output_dir, "logr_model"))

    future = modeling.forecast_with(lr_model, bounds, horizon)
    sink_csv(future, _path(output_dir, FUTURE_LR_PREDICTIONS))

    classification = models.classification_metrics(logr_scored)
    return models.regression_metrics(lr_scored).select(
        "rmse",
        "r2",
        classification.select("auc").scalar().alias("auc"),
        classification.select("accuracy").scalar().alias("accuracy"),
    )


def forecast_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The batch job over the invoice feed of a tables folder."""
    target = output_dir or work_dir(spark, "forecast_job")
    return run_forecast_job(spark, table_path(tables_dir, INVOICE_LINES), target)


def receipts_forecast_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The batch job over the till receipts, all shops as one series.

    A till whose clock was reset writes 1970-01-01, which would stretch the series
    over decades.
    """
    target = output_dir or work_dir(spark, "receipts_forecast_job")
    roles = SalesRoles(date="OrderDate", quantity="Qty", price="Price")
    source = table_path(tables_dir, STORE_ORDERS)
    return run_forecast_job(spark, source, target, roles=roles, invoice="ReceiptId", unset_dates=("1970-01-01",))


def read_result(spark: SparkSession, output_dir: str, name: str, source: str | None = None) -> DataFrame:
    """One result table of a finished run, read over all its files with typed columns.

    A CSV file or folder given as ``source`` is read instead of the run's own
    table. The result has no rows where neither exists.
    """
    path = source or _path(output_dir, name)
    if source is None and not path_exists(spark, path):
        return spark.createDataFrame([], RESULT_SCHEMAS[name])
    return scan_csv(spark, path, RESULT_SCHEMAS[name])


def result_inventory(spark: SparkSession, output_dir: str) -> DataFrame:
    """Presence, row count and date range of each result table of a run.

    A missing folder gives ``present = false`` and NULL counts.
    """
    parts = []
    for name in RESULT_TABLES:
        if path_exists(spark, _path(output_dir, name)):
            parts.append(
                read_result(spark, output_dir, name).agg(
                    F.lit(name).alias("name"),
                    F.lit(True).alias("present"),
                    F.count(F.lit(1)).alias("rows"),
                    F.min("date").alias("first_date"),
                    F.max("date").alias("last_date"),
                )
            )
        else:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("name"),
                    F.lit(False).alias("present"),
                    F.lit(None).cast("bigint").alias("rows"),
                    F.lit(None).cast("date").alias("first_date"),
                    F.lit(None).cast("date").alias("last_date"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """The three prediction tables of a run in one, each named in ``result``.

    Columns that a table doesn't have are NULL in its rows.
    """
    names = (LR_TEST_PREDICTIONS, LOGR_TEST_PREDICTIONS, FUTURE_LR_PREDICTIONS)
    tables = [read_result(spark, output_dir, name).withColumn("result", F.lit(name)) for name in names]
    together = reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), tables)
    return together.select("result", "date", "daily_revenue", "prev_revenue", "prediction", "probability")


def published_results(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the batch job and read back every prediction that it published."""
    target = output_dir or work_dir(spark, "forecast_job")
    forecast_job(spark, tables_dir, target)
    return read_predictions(spark, target)


def actual_vs_predicted(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Actual and predicted revenue of the test days, from a run's published
    daily table and regression predictions, in date order."""
    target = output_dir or work_dir(spark, "forecast_job")
    forecast_job(spark, tables_dir, target)
    return compare_actual(spark, target)


def compare_actual(spark: SparkSession, output_dir: str) -> DataFrame:
    """Inner join of a run's daily table and test predictions on date."""
    daily = read_result(spark, output_dir, DAILY_SALES).select("date", "daily_revenue")
    predicted = read_result(spark, output_dir, LR_TEST_PREDICTIONS).select("date", "prediction")
    return daily.join(predicted, "date", "inner").orderBy("date")


def forecast_preview(spark: SparkSession, tables_dir: str, output_dir: str | None = None, rows: int = 30) -> DataFrame:
    """The earliest days of a run's published forecast, in date order."""
    target = output_dir or work_dir(spark, "forecast_job")
    forecast_job(spark, tables_dir, target)
    return read_result(spark, target, FUTURE_LR_PREDICTIONS).orderBy("date").limit(rows)


def score_saved(spark: SparkSession, output_dir: str, horizon: int = 30) -> DataFrame:
    """Forecast from a finished run's stored metadata and regression model alone."""
    bounds = metadata_bounds(read_series_metadata(spark, metadata_path(output_dir)))
    model = PipelineModel.load(model_path(output_dir, "lr_model"))
    return model.transform(daily_ops.future_features(bounds, horizon)).select("date", "prediction")


def score_saved_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the batch job, then forecast from its saved model and metadata only."""
    target = output_dir or work_dir(spark, "forecast_job")
    forecast_job(spark, tables_dir, target)
    return score_saved(spark, target)


def model_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the fitted revenue model, reload it and score the test days with it."""
    target = output_dir or work_dir(spark, "model_roundtrip")
    split = modeling.split_days(spark, tables_dir)
    path = _path(target, "lr_model")
    modeling.fit_revenue(split).write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    return reloaded.transform(modeling.test_days(split)).select("date", "prediction")


def series_metadata(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the daily series' bounds as JSON and read them back."""
    target = output_dir or work_dir(spark, "series_metadata")
    bounds = daily_ops.series_bounds(materialize(daily_table(spark, tables_dir)))
    write_series_metadata(bounds, target)
    return read_series_metadata(spark, target)
