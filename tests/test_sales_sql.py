"""Line and daily-series jobs against their reference SQL on generated tables."""

from __future__ import annotations

import pytest

from salescast.plans import cleaning, series
from salescast.plans import sales_sql as sql
from tests.oracle import assert_matches_sql

CASES = [
    (cleaning.clean_sales, sql.CLEAN_SALES_SQL),
    (cleaning.quarantine_lines, sql.QUARANTINE_LINES_SQL),
    (cleaning.clean_summary, sql.CLEAN_SUMMARY_SQL),
    (cleaning.duplicate_lines, sql.DUPLICATE_LINES_SQL),
    (cleaning.parse_timestamps, sql.PARSE_TIMESTAMPS_SQL),
    (cleaning.coerce_measures, sql.COERCE_MEASURES_SQL),
    (cleaning.unified_lines, sql.UNIFIED_LINES_SQL),
    (series.daily_revenue, sql.DAILY_REVENUE_SQL),
    (series.daily_quantity, sql.DAILY_QUANTITY_SQL),
    (series.daily_transactions, sql.DAILY_TRANSACTIONS_SQL),
    (series.series_bounds, sql.SERIES_BOUNDS_SQL),
    (series.date_spine, sql.DATE_SPINE_SQL),
    (series.gap_fill, sql.GAP_FILL_SQL),
    (series.missing_days, sql.MISSING_DAYS_SQL),
    (series.future_spine, sql.FUTURE_SPINE_SQL),
    (series.future_features, sql.FUTURE_FEATURES_SQL),
    (series.daily_sales, sql.DAILY_SALES_SQL),
    (series.daily_sales_prior_frames, sql.DAILY_SALES_PRIOR_FRAMES_SQL),
    (series.growth_label, sql.GROWTH_LABEL_SQL),
    (series.time_split, sql.TIME_SPLIT_SQL),
    (series.weekday_profile, sql.WEEKDAY_PROFILE_SQL),
    (series.hourly_profile, sql.HOURLY_PROFILE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, job, query):
    assert_matches_sql(job(spark, small_dir), small_dir, query)


def test_daily_preview_is_earliest_days_in_order(spark, small_dir):
    assert_matches_sql(series.daily_preview(spark, small_dir), small_dir, sql.DAILY_PREVIEW_SQL, ordered=True)
