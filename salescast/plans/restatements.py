"""A stored daily table in which a delivered file can be replaced by a corrected one.

The store keeps exact partial sums per (sale date, file, revision, invoice), and a list of
the versions it has taken in with the days that each touches. Of every file only the
greatest revision counts, so a correction retracts the old lines without rewriting them.

* A version is taken in once: merging it again, or in another order, changes nothing.
* It counts from the moment it is listed. What a failed merge left behind is never read.
* Only days of the old and the new version are summed again, from those days' partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.parsing import line_value
from salescast.operators.clean import clean_sales
from salescast.operators.daily import daily_features
from salescast.plans.common import raw_lines
from salescast.plans.upsert import daily_from_partials, partials_path, read_day_totals, totals_path
from salescast.sources.tables import path_exists, read_table, work_dir

PARTIALS_SCHEMA = "file string, revision int, invoice string, value decimal(38,4), quantity bigint, date date, batch string"
VERSIONS_SCHEMA = "file string, revision int, days array<date>, batch string"


def versions_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/versions"


def read_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every version taken in: its file, revision, days with lines, and batch."""
    path = versions_path(store_dir)
    return spark.read.schema(VERSIONS_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], VERSIONS_SCHEMA)


def _write_partials(lines: DataFrame, store_dir: str, batch: str) -> None:
    clean = clean_sales(lines).select(
        "file",
        "revision",
        F.col("InvoiceNo").alias("invoice"),
        line_value("Quantity", "UnitPrice").alias("v"),
        F.col("Quantity").alias("q"),
        F.to_date("InvoiceDateParsed").alias("date"),
    )
    sums = [F.sum("v").cast("decimal(38,4)").alias("value"), F.sum("q").cast("bigint").alias("quantity")]
    partials = clean.groupBy("file", "revision", "invoice", "date").agg(*sums).withColumn("batch", F.lit(batch))
    partials.hint("rebalance", "date").write.mode("append").partitionBy("date", "batch").parquet(partials_path(store_dir))


def _read_partials(spark: SparkSession, store_dir: str) -> DataFrame:
    path = partials_path(store_dir)
    return spark.read.schema(PARTIALS_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], PARTIALS_SCHEMA)


def merge_versions(spark: SparkSession, store_dir: str, lines: DataFrame, file: str = "source_file", revision: str | None = None) -> None:
    """Take in whole versions of delivered files and bring the stored day totals up to date.

    ``file`` names the column with the delivered file's name and ``revision`` the one with
    the version number; first deliveries have none and count as revision 0. A version
    without any clean line still replaces the one before it.
    """
    named = lines.withColumns({"file": F.col(file), "revision": (F.col(revision) if revision else F.lit(0)).cast("int")})
    new = named.join(read_versions(spark, store_dir).select("file", "revision"), ["file", "revision"], "left_anti")
    batch = uuid.uuid4().hex
    _write_partials(new, store_dir, batch)
    days = _read_partials(spark, store_dir).where(F.col("batch") == batch).groupBy("file", "revision").agg(F.collect_set("date").alias("days"))
    versions = new.select("file", "revision").distinct().join(days, ["file", "revision"], "left")
    versions.select("file", "revision", "days", F.lit(batch).alias("batch")).write.mode("append").parquet(versions_path(store_dir))

    known = read_versions(spark, store_dir)
    touched = known.join(known.where(F.col("batch") == batch).select("file").distinct(), "file", "left_semi")
    changed = touched.select(F.explode("days").alias("date")).distinct()
    _refresh_days(spark, store_dir, [row[0] for row in changed.collect()])


def _refresh_days(spark: SparkSession, store_dir: str, changed: list) -> None:
    """Sum the changed days again; a day that lost its last line is stored without transactions."""
    current = read_versions(spark, store_dir).groupBy("file").agg(F.max(F.struct("revision", "batch")).alias("newest"))
    current = current.select("file", "newest.revision", "newest.batch")
    partials = _read_partials(spark, store_dir).where(F.col("date").isin(changed)).join(current, ["file", "revision", "batch"], "left_semi")
    totals = spark.createDataFrame([(day,) for day in changed], "date date").join(daily_from_partials(partials), "date", "left")
    totals.na.fill(0).select("daily_revenue", "daily_quantity", "num_transactions", "date").hint("rebalance", "date").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("date").parquet(totals_path(store_dir))


def read_daily(spark: SparkSession, store_dir: str) -> DataFrame:
    """The store's current daily feature table."""
    return daily_features(read_day_totals(spark, totals_path(store_dir)).where("num_transactions > 0"))


def restated_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales of the invoice feed after its corrected files replaced the delivered ones."""
    store = work_dir(spark, "restated_store")
    merge_versions(spark, store, raw_lines(spark, tables_dir))
    merge_versions(spark, store, read_table(spark, tables_dir, "restated_lines"), "ReplacesFile", "Revision")
    return read_daily(spark, store)
