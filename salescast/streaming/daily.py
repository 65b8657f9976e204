"""Daily totals maintained while lines stream in, late lines of any age included.

Each micro-batch is cleaned and reduced to exact partials per (sale date,
invoice), which are stored under the micro-batch's number (see ``salescast.plans.upsert``). The days the batch touched are then
recomputed from their partials and written over their partitions of the
output table. Nothing is dropped for lateness: a line loaded a year after its
sale rewrites that one day.

Replaying a micro-batch after a failure replaces its own rows with equal rows and recomputes the same days, so the output never double-counts;
the query's checkpoint records which files have been committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.plans.upsert import line_partials, merge_partials, read_day_totals, refresh_day_totals
from salescast.streaming.sources import INVOICE_LINES_SCHEMA, read_parquet_stream


def upsert_changed_days(batch: DataFrame, number: int, store_dir: str, output_dir: str) -> None:
    """Merge one batch of raw lines and rewrite the output rows of its days."""
    spark = batch.sparkSession
    changed = merge_partials(spark, store_dir, line_partials(batch), f"stream-{number}")
    refresh_day_totals(spark, store_dir, changed, output_dir)


def start_daily_totals(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 100,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the daily-totals query; returns its handle."""
    lines = read_parquet_stream(spark, landing_dir, INVOICE_LINES_SCHEMA, files_per_batch)
    writer = (
        lines.writeStream.foreachBatch(lambda df, number: upsert_changed_days(df, number, store_dir, output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def read_daily_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The output table: one row per sale date."""
    return read_day_totals(spark, output_dir)
