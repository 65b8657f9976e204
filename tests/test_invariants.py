"""Invariants: partitioning does not change results, splits respect time,
degenerate series behave, and the time parser agrees with a plain Python
reading of the same formats."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescast.functions.parsing import parse_sale_time
from salescast.operators import daily as ops
from salescast.operators.clean import clean_sales
from salescast.operators.ridge import fit_ridge
from salescast.plans.common import raw_lines


def test_repartitioning_changes_nothing(spark, small_dir):
    raw = raw_lines(spark, small_dir)
    a = sorted(tuple(r) for r in ops.daily_features(ops.daily_totals(clean_sales(raw))).collect())
    shuffled = raw.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    b = sorted(tuple(r) for r in ops.daily_features(ops.daily_totals(clean_sales(shuffled))).collect())
    assert a == b


def test_training_days_precede_test_days(spark, small_dir):
    split = ops.time_split(ops.daily_features(ops.daily_totals(clean_sales(raw_lines(spark, small_dir)))))
    last_train = split.filter("split = 'train'").agg(F.max("date")).first()[0]
    first_test = split.filter("split = 'test'").agg(F.min("date")).first()[0]
    assert last_train < first_test


def test_constant_revenue_gives_zero_coefficients(spark):
    rows = [(float(i), float(i % 7), 50.0) for i in range(30)]
    df = spark.createDataFrame(rows, "day_index double, day_of_week double, daily_revenue double")
    params = {r["feature"]: r["coefficient"] for r in fit_ridge(df, ["day_index", "day_of_week"]).collect()}
    assert params == {"intercept": 50.0, "day_index": 0.0, "day_of_week": 0.0}


FORMATS = {
    "MM/dd/yyyy HH:mm:ss": (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}", "%m/%d/%Y %H:%M:%S"),
    "MM/dd/yyyy HH:mm": (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}", "%m/%d/%Y %H:%M"),
    "yyyy-MM-dd HH:mm:ss": (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
    "yyyy-MM-dd'T'HH:mm:ss": (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "%Y-%m-%dT%H:%M:%S"),
}


def python_reading(text: str | None) -> dt.datetime | None:
    """The first format whose shape and values fit the whole text."""
    if text is None:
        return None
    for shape, fmt in FORMATS.values():
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                continue
    return None


def _two(n: int) -> str:
    return f"{n:02d}"


texts = st.one_of(
    st.builds(
        lambda m, d, y, h, mi, s, sep, secs: (
            f"{_two(m)}/{_two(d)}/{y:04d} {_two(h)}:{_two(mi)}" + (f":{_two(s)}" if secs else "")
            if sep == "/"
            else f"{y:04d}-{_two(m)}-{_two(d)}{sep}{_two(h)}:{_two(mi)}:{_two(s)}"
        ),
        st.integers(0, 13), st.integers(0, 32), st.integers(1, 9999), st.integers(0, 25),
        st.integers(0, 61), st.integers(0, 61), st.sampled_from(["/", " ", "T"]), st.booleans(),
    ),
    st.text(alphabet="0123456789/-: T.", max_size=22),
    st.none(),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.large_base_example])
@given(st.lists(texts, min_size=300, max_size=300))
def test_parser_agrees_with_python(spark, samples):
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(parse_sale_time("s")).collect()]
    assert got == [python_reading(s) for s in samples]
