"""Continuous cleaning of the invoice feed.

Clean lines and quarantined lines are written by two streaming queries over
the same landing folder, each appending to a Parquet file sink with its own
checkpoint. The file sink commits a batch's files and its source offsets
together, so after a stop at any point a restart neither loses nor repeats
rows, and readers of the output folder only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators.clean import clean_sales, quarantine_lines
from salescast.streaming.sources import INVOICE_LINES_SCHEMA, read_parquet_stream


def start_clean_lines(
    spark: SparkSession,
    landing_dir: str,
    clean_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 100,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the cleaning and quarantine queries; returns both handles."""
    lines = read_parquet_stream(spark, landing_dir, INVOICE_LINES_SCHEMA, files_per_batch)
    started = []
    for frame, target, name in (
        (clean_sales(lines), clean_dir, "clean"),
        (quarantine_lines(lines), quarantine_dir, "quarantine"),
    ):
        writer = (
            frame.writeStream.format("parquet")
            .outputMode("append")
            .option("path", target)
            .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
        started.append(writer.start())
    return tuple(started)


def read_clean_lines(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The committed output of the cleaning query."""
    return spark.read.parquet(clean_dir)
