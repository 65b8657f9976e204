"""A stored daily table kept current by merging batches of lines.

A daily revenue figure or a distinct invoice count cannot be updated from
the rounded daily row alone: a late line's value has to be added to the exact
day total, and its invoice may already be counted. The store therefore keeps
*partials*: one row per (sale date, batch, invoice) with the exact decimal value
and units of its lines, partitioned by sale date and batch.

* A merge only adds the partitions of its own batch; history is never rewritten.
* Merging the same batch again replaces its own rows with equal rows.
* Only the changed days' totals are recomputed, from those days' partitions alone,
  and written over their partitions of a day-totals table.
* The daily feature table is rebuilt from the day totals, a few thousand rows
  however large the feed grows.
* Compaction copies all partials into few large files and lists the copy when it is
  complete; from then on batches are added beside it. A batch that is merged again
  takes the place of its rows in the copy. Earlier files are no longer read, but
  left for the store's owner to remove. One writer at a time may change a store.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.parsing import line_value, money
from salescast.operators.clean import clean_sales
from salescast.operators.daily import daily_features, distinct_with_null
from salescast.plans.common import materialize
from salescast.sources.tables import path_exists

PARTIALS_SCHEMA = "invoice string, value decimal(38,4), quantity bigint, date date, batch string"
COMPACTIONS_SCHEMA = "number int, folder string"


def partials_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/partials"


def daily_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/daily_sales"


def totals_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/day_totals"


DAY_TOTALS_SCHEMA = "daily_revenue double, daily_quantity bigint, num_transactions bigint, date date"


def line_partials(raw_lines: DataFrame) -> DataFrame:
    """Exact value and units per (sale date, invoice) of raw lines."""
    clean = clean_sales(raw_lines).select(
        F.to_date("InvoiceDateParsed").alias("date"),
        F.col("InvoiceNo").alias("invoice"),
        line_value("Quantity", "UnitPrice").alias("v"),
        F.col("Quantity").alias("q"),
    )
    return clean.groupBy("date", "invoice").agg(
        F.sum("v").cast("decimal(38,4)").alias("value"), F.sum("q").cast("bigint").alias("quantity")
    )


def compactions_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/compactions"


def newest_compaction(spark: SparkSession, store_dir: str) -> tuple[int, str | None]:
    """Number and folder of the last finished compaction, or 0 and None."""
    if not path_exists(spark, compactions_path(store_dir)):
        return 0, None
    newest = spark.read.schema(COMPACTIONS_SCHEMA).parquet(compactions_path(store_dir)).agg(F.max(F.struct("number", "folder"))).first()[0]
    return (newest["number"], f"{store_dir.rstrip('/')}/{newest['folder']}") if newest else (0, None)


def read_partials(spark: SparkSession, store_dir: str) -> DataFrame:
    """The partials that count: those of the last compaction and of batches merged since."""
    read = spark.read.schema(PARTIALS_SCHEMA)
    _, compacted = newest_compaction(spark, store_dir)
    if compacted is None:
        return read.parquet(partials_path(store_dir))
    merged = read.parquet(f"{compacted}/merged")
    if not path_exists(spark, partials_path(compacted)):
        return merged
    added = read.parquet(partials_path(compacted))
    return merged.join(added.select("date", "batch").distinct(), ["date", "batch"], "left_anti").unionByName(added)


def compact_partials(spark: SparkSession, store_dir: str) -> None:
    """Merge the store's many small files of partials into few, ordered by date.

    Every row keeps its batch. Until the copy is complete and listed, the store is read
    as before, so a compaction that stops half-way changes nothing.
    """
    number, _ = newest_compaction(spark, store_dir)
    folder = f"compacted-{uuid.uuid4().hex}"
    rows = read_partials(spark, store_dir).repartitionByRange("date", "invoice").sortWithinPartitions("date")
    rows.write.parquet(f"{store_dir.rstrip('/')}/{folder}/merged")
    listed = spark.createDataFrame([(number + 1, folder)], COMPACTIONS_SCHEMA)
    listed.coalesce(1).write.mode("append").parquet(compactions_path(store_dir))


def stored_days(spark: SparkSession, store_dir: str) -> DataFrame:
    """Totals of every stored day and the number of batches that brought lines for it."""
    return daily_from_partials(read_partials(spark, store_dir), F.count_distinct("batch").cast("int").alias("batches"))


def daily_from_partials(partials: DataFrame, *more: Column) -> DataFrame:
    """Day totals (revenue rounded once, exact distinct invoices) from partials."""
    return partials.groupBy("date").agg(
        money(F.sum("value")).alias("daily_revenue"),
        F.sum("quantity").cast("bigint").alias("daily_quantity"),
        distinct_with_null(F.col("invoice")).alias("num_transactions"),
        *more,
    )


def refresh_day_totals(spark: SparkSession, store_dir: str, changed: list[dt.date], target: str) -> None:
    """Recompute the changed days' totals from their partials and write them
    over those days' partitions of ``target``."""
    partials = read_partials(spark, store_dir).where(F.col("date").isin(changed))
    (
        daily_from_partials(partials)
        .select("daily_revenue", "daily_quantity", "num_transactions", "date")
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(target)
    )


def read_day_totals(spark: SparkSession, target: str) -> DataFrame:
    """A day-totals table: one row per date."""
    return spark.read.schema(DAY_TOTALS_SCHEMA).parquet(target).select(
        "date", "daily_revenue", "daily_quantity", "num_transactions"
    )


def _publish_daily(spark: SparkSession, store_dir: str) -> None:
    table = daily_features(read_day_totals(spark, totals_path(store_dir)))
    table.coalesce(1).write.mode("overwrite").parquet(daily_path(store_dir))


def create_daily_store(spark: SparkSession, store_dir: str, raw_lines: DataFrame) -> None:
    """Build a store from an initial set of raw lines and write its daily table."""
    merge_into_daily_store(spark, store_dir, raw_lines)


def merge_partials(spark: SparkSession, store_dir: str, partials: DataFrame, batch_id: str | None = None) -> list[dt.date]:
    """Add a batch's partials to the store and return its days, a calendar's worth
    at most.

    A batch is known by ``batch_id``, or else by a fingerprint of its rows, and
    replaces only what was stored under the same name before.
    """
    partials = materialize(partials)
    if batch_id is None:
        rows, total = partials.agg(F.count("*"), F.sum(F.xxhash64(*partials.columns).cast("decimal(38,0)"))).first()
        batch_id = f"{rows}-{total}"
    days = [row[0] for row in partials.select("date").distinct().collect()]
    _, compacted = newest_compaction(spark, store_dir)
    (
        partials.withColumn("batch", F.lit(batch_id))
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", "batch")
        .parquet(partials_path(compacted or store_dir))
    )
    return days


def merge_into_daily_store(spark: SparkSession, store_dir: str, raw_lines: DataFrame, batch_id: str | None = None) -> None:
    """Merge a batch of raw lines into the store, new or not, and republish its daily table."""
    changed = merge_partials(spark, store_dir, line_partials(raw_lines), batch_id)
    refresh_day_totals(spark, store_dir, changed, totals_path(store_dir))
    _publish_daily(spark, store_dir)


def read_daily_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The store's current daily feature table."""
    return spark.read.parquet(daily_path(store_dir))
