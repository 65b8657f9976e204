"""Physical plan shape: pruned scans, one scan per daily table, no Python
in the cleaning path; and series by brand, country and shop."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from salescast.operators import daily
from salescast.plans import common, series
from tests.oracle import assert_rows_match


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_daily_sales_scans_the_feed_once_with_four_columns(spark, small_dir):
    plan = _plan(series.daily_sales(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert len(scans) == 1
    columns = {c.split("#")[0].strip() for c in scans[0].split(",")}
    assert columns == {"InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice"}


def test_brand_of_untidy_stock_codes(spark):
    products = spark.createDataFrame(
        [(2, "A1", "Other"), (1, "A1", "Acme"), (3, "B2", None), (5, "B2", "Other"), (4, "C3", "Acme")], "ProductId long, StockCode string, Brand string"
    )
    lines = [("a1",), ("A1 ",), (" c3",), ("b2",), ("Z9",), (None,)]
    rows = series.lines_with_catalog(spark.createDataFrame(lines, "StockCode string"), products, "Brand").collect()
    assert {(r["StockCode"], r["Brand"]) for r in rows} == {
        ("a1", "Acme"), ("A1 ", "Acme"), (" c3", "Acme"), ("b2", None), ("Z9", None), (None, None),
    }
    assert len(rows) == len(lines)


def test_keyed_series_equal_separate_series(spark, small_dir):
    country = common.clean_lines(spark, small_dir).where("Country is not null").first()["Country"]
    alone = common.clean_lines(spark, small_dir).where(F.col("Country") == country)
    together = series.daily_sales_by_country(spark, small_dir).where(F.col("Country") == country).drop("Country")
    assert_rows_match(together.collect(), daily.daily_features(daily.daily_totals(alone)).collect())

    store = series.store_lines(spark, small_dir).where("store_id is not null").first()["store_id"]
    alone = series.store_lines(spark, small_dir).where(F.col("store_id") == store)
    totals = daily.daily_totals(alone, ts="ts", quantity="quantity", price="unit_price", invoice="invoice")
    together = series.daily_sales_by_store(spark, small_dir).where(F.col("StoreId") == store).drop("StoreId")
    assert_rows_match(together.collect(), daily.daily_features(totals).collect())


def test_categories_share_out_the_daily_series(spark, small_dir):
    by_day = series.category_daily_sales(spark, small_dir).groupBy("date").agg(F.sum("daily_quantity").alias("units"))
    whole = series.daily_sales(spark, small_dir).select("date", F.col("daily_quantity").alias("units"))
    assert by_day.where("units != 0").exceptAll(whole).isEmpty()
    assert whole.where("units != 0").exceptAll(by_day).isEmpty()
