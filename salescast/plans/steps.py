"""Single steps of the batch job, each exposed as a job over a tables folder.

The composite jobs chain these steps inside one plan; here each step's own
output can be inspected and tested on its own. Every function reads the
invoice feed of the folder and runs the same operators the composites use.
"""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.parsing import iso_weekday, price_value, quantity_value, sale_time
from salescast.functions.columns import resolve_roles
from salescast.operators import daily as daily_ops
from salescast.operators import models
from salescast.operators.ridge import REVENUE_FEATURES
from salescast.plans import modeling
from salescast.plans.common import clean_lines, daily_table, materialize, raw_lines


def line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean line's coerced quantity and price and their unrounded product."""
    return clean_lines(spark, tables_dir).select("InvoiceNo", "Quantity", "UnitPrice", "TotalPrice")


def _typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_lines(spark, tables_dir)
    roles = resolve_roles(raw.schema)
    types = {f.name: f.dataType for f in raw.schema.fields}
    return raw.select(
        "InvoiceNo",
        F.col(roles.date).alias("InvoiceDate"),
        F.explode(F.array(sale_time(roles.date, types[roles.date]))).alias("InvoiceDateParsed"),
        quantity_value(roles.quantity, types[roles.quantity]).alias("Quantity"),
        price_value(roles.price, types[roles.price]).alias("UnitPrice"),
    )


def drop_undated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines whose sale time parses, with coerced measures; nothing else dropped."""
    return _typed_lines(spark, tables_dir).filter(F.col("InvoiceDateParsed").isNotNull())


def filter_valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated lines with a non-zero quantity and a non-negative price."""
    dated = drop_undated(spark, tables_dir)
    return dated.filter((F.col("Quantity") != 0) & (F.col("UnitPrice") >= 0))


def fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spine days with their totals, NULL (no sales) replaced by 0."""
    daily = materialize(daily_ops.daily_totals(clean_lines(spark, tables_dir)))
    spine = daily_ops.date_spine(daily_ops.series_bounds(daily))
    joined = spine.join(daily, "date", "left")
    return joined.fillna(0, subset=list(daily_ops.DAILY_MEASURES)).select("date", *daily_ops.DAILY_MEASURES)


def publish_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored test days narrowed to the published regression columns."""
    return modeling.revenue_predictions(spark, tables_dir).select("date", "daily_revenue", "prediction")


def series_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of days in the daily series and the size of its training part."""
    table = daily_table(spark, tables_dir)
    return table.agg(F.count(F.lit(1)).alias("n_days")).select(
        "n_days", daily_ops.train_size(F.col("n_days")).cast("bigint").alias("train_days")
    )


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's revenue with its revenue 1, 2, 3 and 7 days earlier (0 before the start)."""
    return daily_table(spark, tables_dir).select("date", "daily_revenue", "lag_1", "lag_2", "lag_3", "lag_7")


def rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's revenue with its 3- and 7-day means including the day."""
    return daily_table(spark, tables_dir).select("date", "daily_revenue", "rolling_avg_3", "rolling_avg_7")


def sort_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily feature table in ascending date order."""
    return daily_table(spark, tables_dir).orderBy("date")


def day_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since the series' first day, as a double."""
    return daily_table(spark, tables_dir).select("date", "day_index")


def calendar_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month number 1-12 of each series day."""
    return daily_table(spark, tables_dir).select("date", "month")


def weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of the week of each series day, Monday 1 to Sunday 7."""
    return daily_table(spark, tables_dir).select("date", iso_weekday("date").alias("day_of_week"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's nine regression features packed into one vector (shown as an array)."""
    assembler = VectorAssembler(inputCols=list(REVENUE_FEATURES), outputCol="features_raw")
    packed = assembler.transform(daily_table(spark, tables_dir))
    return packed.select("date", vector_to_array("features_raw").alias("features"))


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features standardized by the training days' mean and sample deviation.

    The scaler is fitted on the training days only and applied to every day;
    a constant feature scales to 0.
    """
    split = materialize(daily_ops.time_split(daily_table(spark, tables_dir)))
    assembler = VectorAssembler(inputCols=list(REVENUE_FEATURES), outputCol="features_raw")
    scaler = StandardScaler(inputCol="features_raw", outputCol="features", withMean=True, withStd=True)
    packed = assembler.transform(split)
    fitted = scaler.fit(packed.filter(F.col("split") == "train"))
    return fitted.transform(packed).select("date", "split", vector_to_array("features").alias("scaled"))


def _regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.regression_metrics(modeling.revenue_predictions(spark, tables_dir))


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error of the revenue model on the test days."""
    return _regression(spark, tables_dir).select("rmse")


def r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R-squared of the revenue model on the test days (NULL for a constant label)."""
    return _regression(spark, tables_dir).select("r2")


def _classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = modeling.split_days(spark, tables_dir)
    return models.classification_metrics(modeling.score_growth(modeling.fit_growth(split), modeling.test_days(split)))


def auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the growth model on the test days."""
    return _classification(spark, tables_dir).select("auc")


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of test days whose predicted growth class is right."""
    return _classification(spark, tables_dir).select("accuracy")
