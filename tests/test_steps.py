"""Single steps of the batch job against reference SQL or the composites."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.plans import modeling, series, steps
from salescast.plans import sales_sql as sql
from tests.oracle import assert_matches_sql

CASES = [
    (steps.line_total, sql.LINE_TOTAL_SQL),
    (steps.drop_undated, sql.DROP_UNDATED_SQL),
    (steps.filter_valid_lines, sql.FILTER_VALID_LINES_SQL),
    (steps.fill_nulls, sql.GAP_FILL_SQL),
    (steps.series_length, sql.SERIES_LENGTH_SQL),
    (steps.lag_features, sql.LAG_FEATURES_SQL),
    (steps.rolling_means, sql.ROLLING_MEANS_SQL),
    (steps.day_index, sql.DAY_INDEX_SQL),
    (steps.calendar_month, sql.CALENDAR_MONTH_SQL),
    (steps.weekday, sql.ISO_WEEKDAY_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql(spark, small_dir, job, query):
    assert_matches_sql(job(spark, small_dir), small_dir, query)


def test_sort_by_date_is_ordered(spark, small_dir):
    assert_matches_sql(steps.sort_by_date(spark, small_dir), small_dir, sql.SORT_BY_DATE_SQL, ordered=True)


def test_scaled_training_features_have_zero_mean_unit_deviation(spark, small_dir):
    rows = steps.scale_features(spark, small_dir).filter(F.col("split") == "train").collect()
    x = np.array([r["scaled"] for r in rows])
    assert np.allclose(x.mean(axis=0), 0.0, atol=1e-9)
    assert np.allclose(x.std(axis=0, ddof=1), 1.0, atol=1e-9)
    raw = steps.assemble_features(spark, small_dir)
    assert raw.count() == series.daily_sales(spark, small_dir).count()


def test_metric_steps_equal_combined_metrics(spark, small_dir):
    reg = modeling.regression_metrics(spark, small_dir).first()
    assert steps.rmse(spark, small_dir).first()[0] == pytest.approx(reg["rmse"])
    assert steps.r2(spark, small_dir).first()[0] == pytest.approx(reg["r2"])
    cls = modeling.classification_metrics(spark, small_dir).first()
    assert steps.auc(spark, small_dir).first()[0] == pytest.approx(cls["auc"])
    assert steps.accuracy(spark, small_dir).first()[0] == pytest.approx(cls["accuracy"])
