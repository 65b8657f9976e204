"""Daily totals, gap filling, features, labels and splits on hand-built lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescast.operators import daily as ops
from salescast.operators.clean import clean_sales
from tests.test_cleaning import RAW, RAW_SCHEMA

D = dt.date
# date, revenue, quantity, transactions, day_index, weekday, lag1, lag2, lag3, lag7, avg3, avg7, growth
EXPECTED = [
    (D(2024, 1, 1), 30, 6, 2, 0, 1, 0, 0, 0, 0, 30, 30, 0),
    (D(2024, 1, 2), 45, 5, 1, 1, 2, 30, 0, 0, 0, 37.5, 37.5, 1),
    (D(2024, 1, 3), 0, 0, 0, 2, 3, 45, 30, 0, 0, 25, 25, 0),
    (D(2024, 1, 4), -10, -1, 1, 3, 4, 0, 45, 30, 0, 35 / 3, 16.25, 0),
    (D(2024, 1, 5), 12, 7, 2, 4, 5, -10, 0, 45, 0, 2 / 3, 15.4, 1),
    (D(2024, 1, 6), 0, 0, 0, 5, 6, 12, -10, 0, 0, 2 / 3, 77 / 6, 0),
    (D(2024, 1, 7), 21, 3, 1, 6, 7, 0, 12, -10, 0, 11, 14, 1),
    (D(2024, 1, 8), 21, 7, 1, 7, 1, 21, 0, 12, 30, 14, 89 / 7, 0),
    (D(2024, 1, 9), 0, 0, 0, 8, 2, 21, 21, 0, 45, 14, 44 / 7, 0),
    (D(2024, 1, 10), 60, 6, 1, 9, 3, 0, 21, 21, 0, 27, 104 / 7, 1),
]


@pytest.fixture()
def daily(spark):
    return ops.daily_totals(clean_sales(spark.createDataFrame(RAW, RAW_SCHEMA)))


def test_daily_feature_table(daily):
    got = ops.growth_label(ops.daily_features(daily)).orderBy("date").collect()
    assert len(got) == len(EXPECTED)
    for row, want in zip(got, EXPECTED):
        values = (
            row["date"], row["daily_revenue"], row["daily_quantity"], row["num_transactions"], row["day_index"],
            row["day_of_week"], row["lag_1"], row["lag_2"], row["lag_3"], row["lag_7"],
            row["rolling_avg_3"], row["rolling_avg_7"], row["growth"],
        )
        assert values[0] == want[0]
        assert values[1:] == pytest.approx(want[1:]), row["date"]
        assert row["month"] == 1
        assert row["prev_revenue"] == row["lag_1"]


def test_gap_fill_keeps_totals(daily):
    filled = ops.gap_fill(daily)
    a = daily.agg(F.sum("daily_revenue"), F.sum("daily_quantity"), F.sum("num_transactions")).first()
    b = filled.agg(F.sum("daily_revenue"), F.sum("daily_quantity"), F.sum("num_transactions")).first()
    assert tuple(a) == pytest.approx(tuple(b))
    bounds = ops.series_bounds(daily).first()
    assert filled.count() == (bounds["max_date"] - bounds["min_date"]).days + 1


def test_missing_days(daily):
    assert sorted(r["date"] for r in ops.missing_days(daily).collect()) == [D(2024, 1, 3), D(2024, 1, 6), D(2024, 1, 9)]


def test_prior_frames_exclude_the_day(daily):
    feats = ops.daily_features(daily, include_current=False).orderBy("date").collect()
    assert feats[0]["rolling_avg_3"] == 0.0
    assert feats[1]["rolling_avg_3"] == 30.0
    assert feats[3]["rolling_avg_3"] == pytest.approx(25.0)


def test_prior_frames_do_not_see_the_day(spark, daily):
    changed = daily.withColumn(
        "daily_revenue", F.when(F.col("date") == D(2024, 1, 5), F.lit(999.0)).otherwise(F.col("daily_revenue"))
    )
    cols = ["lag_1", "lag_2", "lag_3", "lag_7", "rolling_avg_3", "rolling_avg_7"]
    a = ops.daily_features(daily, include_current=False).filter(F.col("date") == D(2024, 1, 5)).select(cols).first()
    b = ops.daily_features(changed, include_current=False).filter(F.col("date") == D(2024, 1, 5)).select(cols).first()
    assert tuple(a) == tuple(b)


def test_time_split(daily):
    split = ops.time_split(ops.daily_features(daily)).orderBy("date").collect()
    assert [r["split"] for r in split] == ["train"] * 8 + ["test"] * 2
    assert [r["row_number"] for r in split] == list(range(1, 11))


def test_time_split_needs_a_training_day(spark):
    one = spark.createDataFrame([(D(2024, 1, 1), 1.0)], "date date, daily_revenue double")
    with pytest.raises(Exception, match="training day"):
        ops.time_split(one).collect()


def test_future_features(daily):
    bounds = ops.series_bounds(daily)
    rows = ops.future_features(bounds, 3).orderBy("date").collect()
    assert [r["date"] for r in rows] == [D(2024, 1, 11), D(2024, 1, 12), D(2024, 1, 13)]
    assert [r["day_index"] for r in rows] == [10.0, 11.0, 12.0]
    assert [r["day_of_week"] for r in rows] == [4, 5, 6]
    assert all(r["lag_1"] == 0.0 and r["rolling_avg_7"] == 0.0 for r in rows)
    with pytest.raises(ValueError):
        ops.future_features(bounds, 0)


def test_keyed_series_equal_separate_series(spark, daily):
    a = daily.withColumn("shop", F.lit("a"))
    b = daily.filter(F.col("date") >= D(2024, 1, 4)).withColumn("shop", F.lit(None).cast("string"))
    keyed = ops.daily_features(a.unionByName(b), keys=("shop",))
    for key_filter, part in ((F.col("shop") == "a", a), (F.col("shop").isNull(), b)):
        got = sorted(tuple(r) for r in keyed.filter(key_filter).drop("shop").collect())
        want = sorted(tuple(r) for r in ops.daily_features(part.drop("shop")).collect())
        assert got == want


def test_empty_input_gives_empty_series(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    daily = ops.daily_totals(clean_sales(empty))
    assert ops.series_bounds(daily).count() == 0
    assert ops.daily_features(daily).count() == 0
