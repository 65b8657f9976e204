"""Hourly revenue by sale time with a 48-hour arrival limit.

A line counts for its clock hour [h, h + 1 h) only if it was loaded before the
hour's end plus the lateness limit; that test is per line, so the result does not
depend on how lines are batched.

Each micro-batch is summed per hour by Spark and stored under its batch number,
with the latest arrival it saw. An hour is final once arrivals, those of the
current batch included, have passed its closing time by the arrival slack. The
batch that makes hours final writes them, once, from all stored sums. A replayed
batch writes the same files again, so a stop at any point loses and repeats
nothing, and no closing batch without data is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.parsing import line_value, money
from salescast.operators.clean import clean_sales
from salescast.streaming.sources import INVOICE_LINES_SCHEMA, read_parquet_stream

SUMS_SCHEMA = "window_start timestamp_ntz, value decimal(38,4), lines bigint, batch bigint"
ARRIVALS_SCHEMA = "latest timestamp_ntz, batch bigint"
HOURLY_SCHEMA = "window_start timestamp_ntz, revenue double, lines bigint"


def hour_sums(lines: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Exact value and count of the lines of each hour that arrived in time.

    Hours are cut from the wall-clock time itself, whatever the session's zone.
    """
    sold = F.col("InvoiceDateParsed")
    start = F.make_timestamp_ntz(F.year(sold), F.month(sold), F.day(sold), F.hour(sold), F.lit(0), F.lit(0))
    rows = clean_sales(lines).select(start.alias("window_start"), line_value("Quantity", "UnitPrice").alias("v"), "loaded_at")
    in_time = F.col("loaded_at") < F.col("window_start") + F.expr(f"INTERVAL {lateness_hours + 1} HOURS")
    return rows.where(in_time).groupBy("window_start").agg(F.sum("v").cast("decimal(38,4)").alias("value"), F.count("*").alias("lines"))


def hourly_revenue_batch(lines: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """The hourly figures of a bounded table of raw lines."""
    return hour_sums(lines, lateness_hours).select("window_start", money(F.col("value")).alias("revenue"), "lines")


def add_batch(batch: DataFrame, number: int, output_dir: str, store_dir: str, lateness_hours: int, slack_hours: int) -> None:
    """Store one micro-batch's sums and write the hours that it makes final."""
    spark = batch.sparkSession
    sums, arrivals = f"{store_dir}/sums", f"{store_dir}/arrivals"
    hour_sums(batch, lateness_hours).coalesce(1).write.mode("overwrite").parquet(f"{sums}/batch={number}")
    batch.agg(F.max("loaded_at").alias("latest")).write.mode("overwrite").parquet(f"{arrivals}/batch={number}")
    seen = spark.read.schema(ARRIVALS_SCHEMA).parquet(arrivals).where(F.col("batch") <= number)
    before, now = seen.agg(F.max(F.when(F.col("batch") < number, F.col("latest"))), F.max("latest")).first()
    if now is None:
        return
    open_for = dt.timedelta(hours=lateness_hours + 1 + slack_hours)
    final = F.col("window_start") <= F.lit(now - open_for)
    if before is not None:
        final = final & (F.col("window_start") > F.lit(before - open_for))
    stored = spark.read.schema(SUMS_SCHEMA).parquet(sums).where((F.col("batch") <= number) & final)
    hours = stored.groupBy("window_start").agg(money(F.sum("value")).alias("revenue"), F.sum("lines").alias("lines"))
    hours.coalesce(1).write.mode("overwrite").parquet(f"{output_dir}/batch={number}")


def read_hourly_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    """The final hours written so far."""
    return spark.read.schema(HOURLY_SCHEMA).parquet(output_dir).select("window_start", "revenue", "lines")


def start_hourly_revenue(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    store_dir: str,
    files_per_batch: int = 100,
    lateness_hours: int = 48,
    slack_hours: int = 2,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the hourly revenue query, which writes each final hour once.

    ``slack_hours`` is how far arrivals may run out of order between batches.
    """
    lines = read_parquet_stream(spark, landing_dir, INVOICE_LINES_SCHEMA, files_per_batch)
    writer = lines.writeStream.foreachBatch(
        lambda df, number: add_batch(df, number, output_dir, store_dir, lateness_hours, slack_hours)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()
