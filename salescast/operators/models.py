"""MLlib pipelines for the global series, and test metrics.

The global revenue and growth models are MLlib ``Pipeline`` s of
``VectorAssembler`` -> ``StandardScaler(withMean, withStd)`` -> estimator,
fitted on the training days of the time split. They are saved and reloaded
as ``PipelineModel`` s. Metrics are plain aggregations over scored rows, so
they run distributed and exactly (no binning of scores).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators.ridge import PARAMETER_FIELDS, REVENUE_FEATURES

GROWTH_FEATURES: tuple[str, ...] = (
    "day_index",
    "prev_revenue",
    "lag_1",
    "lag_7",
    "rolling_avg_3",
    "month",
    "day_of_week",
)


def revenue_pipeline(
    features: Sequence[str] = REVENUE_FEATURES,
    label: str = "daily_revenue",
    reg_param: float = 0.01,
    max_iter: int = 100,
) -> Pipeline:
    """Assembler, training-set scaler and ridge regression of daily revenue."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features_raw"),
            StandardScaler(inputCol="features_raw", outputCol="features", withMean=True, withStd=True),
            LinearRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg_param),
        ]
    )


def growth_pipeline(
    features: Sequence[str] = GROWTH_FEATURES,
    label: str = "growth",
    reg_param: float = 0.01,
    max_iter: int = 50,
) -> Pipeline:
    """Assembler, training-set scaler and L2 logistic regression of growth."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features_raw"),
            StandardScaler(inputCol="features_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg_param),
        ]
    )


def pipeline_parameters(spark: SparkSession, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """The fitted scaler and estimator as a parameter table.

    One row per feature with its training mean, sample deviation and
    coefficient on the scaled feature, plus an ``intercept`` row at position 0.
    """
    scaler = model.stages[1]
    estimator = model.stages[2]
    means = scaler.mean.toArray().tolist()
    stds = scaler.std.toArray().tolist()
    coefs = estimator.coefficients.toArray().tolist()
    rows = [("intercept", 0, None, None, float(estimator.intercept))]
    rows += [(f, i + 1, float(means[i]), float(stds[i]), float(coefs[i])) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, T.StructType(PARAMETER_FIELDS))


def class_probability(col: str = "probability") -> Column:
    """P(class 1) from MLlib's probability vector."""
    return vector_to_array(F.col(col)).getItem(1)


def probability_text(col: str = "probability") -> Column:
    """The probability vector as ``[p0,p1]`` text, the form result files use."""
    return F.col(col).cast("string")


def regression_metrics(
    scored: DataFrame,
    label: str = "daily_revenue",
    prediction: str = "prediction",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Root mean squared error and R-squared per key.

    R-squared is ``1 - SSE / SST`` around the scored rows' own mean; it can be
    negative and is NULL when the label is constant (SST = 0).
    """
    err2 = (F.col(label) - F.col(prediction)) ** 2
    return scored.groupBy(*keys).agg(
        F.sqrt(F.avg(err2)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(err2), F.var_pop(label))).alias("r2"),
    )


SCORE_RANGES = 100


def classification_metrics(
    scored: DataFrame,
    label: str = "growth",
    score: str = "prob_growth",
    prediction: str = "prediction",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Exact area under the ROC curve and accuracy per key.

    Rows are grouped by distinct score; a running count of negatives below
    each score gives the number of (positive, negative) pairs ranked
    correctly, with ties counting one half. The predicted class is a function
    of the score, so accuracy comes from the same groups. AUC is NULL when
    only one class is present.

    Scores are cut into ``SCORE_RANGES`` ranges of about equal size. Pairs are
    counted within each range on its own, and those between ranges from their
    totals, so no task sorts all scores.
    """
    is_pos = (F.col(label) == 1.0).cast("bigint")
    is_neg = (F.col(label) != 1.0).cast("bigint")
    hit = (F.col(label) == F.col(prediction)).cast("bigint")
    groups = scored.groupBy(*keys, score).agg(
        F.sum(is_pos).alias("__pos"),
        F.sum(is_neg).alias("__neg"),
        F.sum(hit).alias("__hit"),
        F.count(F.lit(1)).alias("__rows"),
    )
    shares = [i / SCORE_RANGES for i in range(1, SCORE_RANGES)]
    cuts = F.array(*map(F.lit, sorted(set(scored.agg(F.percentile_approx(score, shares)).first()[0] or []))))
    groups = groups.withColumn("__range", F.size(F.filter(cuts, lambda cut: cut < F.col(score))))

    def negatives_below(keys: Sequence[str], order: str) -> Column:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("__neg").over(before), F.lit(0))

    within = groups.withColumn("__below", negatives_below([*keys, "__range"], score)).groupBy(*keys, "__range").agg(
        F.sum(F.col("__pos") * (F.col("__below") + F.col("__neg") * 0.5)).alias("__pairs"),
        *[F.sum(c).alias(c) for c in ("__pos", "__neg", "__hit", "__rows")],
    )
    ranges = within.withColumn("__below", negatives_below(keys, "__range"))
    pairs = F.sum(F.col("__pairs") + F.col("__pos") * F.col("__below"))
    total = F.sum("__pos").cast("double") * F.sum("__neg")
    return ranges.groupBy(*keys).agg(
        F.when(total > 0, pairs / total).alias("auc"),
        (F.sum("__hit") / F.sum("__rows")).cast("double").alias("accuracy"),
    )
