"""Streaming jobs on small landing folders written by the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from salescast.streaming import daily, hourly, receipts
from salescast.streaming.sources import INVOICE_LINES_SCHEMA, STORE_ORDERS_SCHEMA, run_to_end
from tests.oracle import assert_rows_match

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def _land(spark, rows, schema, folder: str, name: str, order: int) -> None:
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for root, _, files in os.walk(path):
        for f in files:
            os.utime(os.path.join(root, f), (1_600_000_000 + order, 1_600_000_000 + order))


def _receipt(receipt, line, price, received):
    # Made-up till receipt lines.
    return (receipt, line, T0, 1, "SKU1", "Brand", 2, price, received)


def test_receipts_keep_first_copy_across_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    first = [_receipt(1, 1, 2.5, T0), _receipt(1, 2, float("nan"), T0), _receipt(2, 1, None, T0)]
    _land(spark, first, STORE_ORDERS_SCHEMA, landing, "a", 1)
    run_to_end(receipts.start_store_orders(spark, landing, out, ckpt))
    resent = [_receipt(1, 1, 2.5, T0), _receipt(3, 1, 4.0, T0 + dt.timedelta(hours=1))]
    _land(spark, resent, STORE_ORDERS_SCHEMA, landing, "b", 2)
    run_to_end(receipts.start_store_orders(spark, landing, out, ckpt))
    got = spark.read.parquet(out)
    assert got.count() == 4
    nan_row = got.filter((F.col("ReceiptId") == 1) & (F.col("LineNo") == 2)).first()
    assert nan_row["Price"] != nan_row["Price"]
    assert sorted((r["ReceiptId"], r["LineNo"]) for r in got.collect()) == [(1, 1), (1, 2), (2, 1), (3, 1)]


def _line(invoice, sale, loaded, qty="1", price="10.00"):
    # Made-up invoice feed lines.
    return (invoice, "X", None, qty, sale.strftime("%Y-%m-%d %H:%M:%S"), price, None, "UK", "f", loaded)


def test_hourly_stream_equals_batch_rule(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    h = dt.timedelta(hours=1)
    batches = [
        [_line("1", T0, T0 + h), _line("2", T0 + 0.5 * h, T0 + 2 * h, price="2.50")],
        [_line("3", T0, T0 + 48 * h), _line("4", T0, T0 + 49 * h), _line("5", T0 + 3 * h, T0 + 50 * h)],
        [_line("6", T0 + 3 * h, T0 + 100 * h), _line("7", T0 + 200 * h, T0 + 201 * h)],
        [_line("8", T0 + 300 * h, T0 + 400 * h)],
    ]
    for i, rows in enumerate(batches):
        _land(spark, rows, INVOICE_LINES_SCHEMA, landing, f"f{i}", i)
    run_to_end(hourly.start_hourly_revenue(spark, landing, out, ckpt, os.path.join(scratch_dir, "store"), files_per_batch=1))
    streamed = hourly.read_hourly_revenue(spark, out).collect()
    every = spark.createDataFrame([r for rows in batches for r in rows], INVOICE_LINES_SCHEMA)
    batch = hourly.hourly_revenue_batch(every).collect()
    assert_rows_match(streamed, batch)
    by_hour = {r["window_start"]: (r["revenue"], r["lines"]) for r in streamed}
    assert by_hour[T0] == (22.5, 3)
    assert T0 + 200 * h in by_hour


def test_files_older_than_the_newest_are_read(spark, scratch_dir):
    landing, store = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "store")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    month = 30 * 86400
    _land(spark, [_line("1", T0, T0, price="10.00")], INVOICE_LINES_SCHEMA, landing, "new", month)
    run_to_end(daily.start_daily_totals(spark, landing, store, out, ckpt))
    _land(spark, [_line("1", T0, T0, price="7.00")], INVOICE_LINES_SCHEMA, landing, "old", 0)
    run_to_end(daily.start_daily_totals(spark, landing, store, out, ckpt))
    [day] = daily.read_daily_totals(spark, out).collect()
    assert (day["daily_revenue"], day["daily_quantity"], day["num_transactions"]) == (17.0, 2, 1)
