"""The batch job's published outputs and the jobs that read them back."""

from __future__ import annotations

import glob
import os
import re
import shutil

import pytest

from salescast.operators.clean import clean_sales
from salescast.operators.daily import daily_features, daily_totals
from salescast.plans import job, modeling
from salescast.sources.tables import read_table, table_path
from tests.oracle import assert_rows_match


@pytest.fixture(scope="module")
def run(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("run"))
    metrics = job.forecast_job(spark, small_dir, out).collect()
    return out, metrics


def test_job_writes_every_output(run):
    out, metrics = run
    for name in job.RESULT_TABLES:
        parts = glob.glob(os.path.join(out, name, "part-*.csv"))
        assert len(parts) == 1, name
        lines = open(parts[0]).read().splitlines()
        dates = [line.split(",")[0] for line in lines[1:]]
        assert dates == sorted(dates), name
    assert os.path.isdir(os.path.join(out, "models", "lr_model"))
    assert os.path.isdir(os.path.join(out, "models", "logr_model"))
    assert len(metrics) == 1 and set(metrics[0].asDict()) == {"rmse", "r2", "auc", "accuracy"}


def test_probability_is_bracketed_text(spark, run):
    out, _ = run
    rows = job.read_result(spark, out, job.LOGR_TEST_PREDICTIONS).collect()
    assert rows and all(re.fullmatch(r"\[[^,\]]+,[^,\]]+\]", r["probability"]) for r in rows)


def test_rerun_replaces_outputs(spark, small_dir, run):
    out, _ = run
    before = job.read_result(spark, out, job.DAILY_SALES).count()
    job.forecast_job(spark, small_dir, out).collect()
    assert job.read_result(spark, out, job.DAILY_SALES).count() == before


def test_saved_model_reproduces_forecast(spark, small_dir, run):
    out, _ = run
    assert_rows_match(job.score_saved(spark, out).collect(), modeling.forecast(spark, small_dir).collect(), rel=1e-9)


def test_reloaded_model_reproduces_predictions(spark, small_dir):
    reloaded = job.model_roundtrip(spark, small_dir).collect()
    direct = modeling.revenue_predictions(spark, small_dir).select("date", "prediction").collect()
    assert_rows_match(reloaded, direct, rel=1e-12)


def test_inventory_tolerates_missing_table(spark, run, tmp_path):
    out, _ = run
    copy = str(tmp_path / "copy")
    shutil.copytree(out, copy)
    shutil.rmtree(os.path.join(copy, job.FUTURE_LR_PREDICTIONS))
    rows = {r["name"]: r for r in job.result_inventory(spark, copy).collect()}
    assert rows[job.FUTURE_LR_PREDICTIONS]["present"] is False
    n = rows[job.DAILY_SALES]["rows"]
    assert rows[job.LR_TEST_PREDICTIONS]["rows"] == n - (4 * n) // 5
    assert rows[job.LR_TEST_PREDICTIONS]["last_date"] == rows[job.DAILY_SALES]["last_date"]


def test_actual_revenue_stands_beside_its_prediction(spark, run):
    out, _ = run
    actual = {r["date"]: r["daily_revenue"] for r in job.read_result(spark, out, job.DAILY_SALES).collect()}
    predicted = {r["date"]: r["prediction"] for r in job.read_result(spark, out, job.LR_TEST_PREDICTIONS).collect()}
    rows = [tuple(r) for r in job.compare_actual(spark, out).collect()]
    assert rows == [(day, actual[day], predicted[day]) for day in sorted(predicted)]


def test_result_from_another_source(spark, run, tmp_path):
    out, _ = run
    nowhere = str(tmp_path / "nowhere")
    table = job.read_result(spark, nowhere, job.DAILY_SALES)
    assert table.count() == 0 and "daily_revenue" in table.columns
    given = job.read_result(spark, nowhere, job.DAILY_SALES, source=os.path.join(out, job.DAILY_SALES))
    assert given.count() == job.read_result(spark, out, job.DAILY_SALES).count()


def test_job_over_till_receipts(spark, small_dir, tmp_path):
    out = str(tmp_path / "receipts")
    job.run_forecast_job(spark, table_path(small_dir, "store_orders"), out, invoice="ReceiptId").collect()
    lines = clean_sales(read_table(spark, small_dir, "store_orders"))
    want = daily_features(daily_totals(lines, invoice="ReceiptId")).collect()
    assert_rows_match(job.read_result(spark, out, job.DAILY_SALES).collect(), want)


def test_predictions_come_back_with_their_own_columns(spark, run):
    out, _ = run
    rows = job.read_predictions(spark, out).collect()
    filled = {name: {c for r in rows if r["result"] == name for c, v in r.asDict().items() if v is not None} for name in job.RESULT_TABLES[1:]}
    own = {"result", "date", "prediction"}
    assert filled[job.LR_TEST_PREDICTIONS] == own | {"daily_revenue"}
    assert filled[job.LOGR_TEST_PREDICTIONS] == own | {"daily_revenue", "prev_revenue", "probability"}
    assert filled[job.FUTURE_LR_PREDICTIONS] == own
    assert len({(r["result"], r["date"]) for r in rows}) == len(rows)


def test_receipts_series_has_every_shop_and_no_reset_clock(spark, small_dir, tmp_path):
    metrics = job.receipts_forecast_job(spark, small_dir, str(tmp_path / "run")).collect()
    assert len(metrics) == 1 and 0 <= metrics[0]["accuracy"] <= 1
    daily = job.read_result(spark, str(tmp_path / "run"), job.DAILY_SALES).collect()
    lines = clean_sales(read_table(spark, small_dir, "store_orders")).where("to_date(OrderDate) != '1970-01-01'")
    expected = {r["date"]: tuple(r) for r in daily_totals(lines, invoice="ReceiptId").collect()}
    got = {r["date"]: (r["date"], r["daily_revenue"], r["daily_quantity"], r["num_transactions"]) for r in daily}
    assert min(got) == min(expected) and max(got) == max(expected)
    assert all(got[day] == row for day, row in expected.items())
