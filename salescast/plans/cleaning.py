"""Jobs over raw lines: cleaning, quarantine, validation and publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.columns import resolve_date_column as date_role
from salescast.functions.parsing import SALE_TIME_FORMATS, parse_sale_time, price_value, quantity_value
from salescast.operators import clean as ops
from salescast.plans.common import INVOICE_LINES, STORE_ORDERS, clean_lines, raw_lines
from salescast.sources.files import publish_partitioned
from salescast.sources.tables import read_table, work_dir


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, dated and priced invoice lines; undated, zero-quantity and
    negative-price lines are dropped, returns and repeats stay."""
    return clean_lines(spark, tables_dir)


def quarantine_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the lines cleaning drops, with their reason, to a quarantine
    table (overwriting it) and return the table as written."""
    target = output_dir or work_dir(spark, "quarantine")
    ops.quarantine_lines(raw_lines(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def clean_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of kept and dropped lines by reason, with data-quality counts."""
    return ops.clean_summary(raw_lines(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines delivered more than once, with the number of copies."""
    return ops.duplicate_lines(raw_lines(spark, tables_dir))


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct sale-time text with the time it parses to, or NULL."""
    raw = raw_lines(spark, tables_dir).select(F.col("InvoiceDate").alias("raw")).distinct()
    return raw.select("raw", parse_sale_time("raw", SALE_TIME_FORMATS).alias("parsed"))


def coerce_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct quantity and price text with the number cleaning reads."""
    raw = raw_lines(spark, tables_dir)
    quantities = raw.select(F.col("Quantity").alias("raw")).distinct().select(
        F.lit("quantity").alias("role"), "raw", quantity_value("raw").cast("double").alias("value")
    )
    prices = raw.select(F.col("UnitPrice").alias("raw")).distinct().select(
        F.lit("price").alias("role"), "raw", price_value("raw").alias("value")
    )
    return quantities.unionByName(prices)


def resolve_date_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date column each sales table binds, by accepted name."""
    rows = []
    for name in (INVOICE_LINES, STORE_ORDERS):
        rows.append((name, date_role(read_table(spark, tables_dir, name).schema)))
    return spark.createDataFrame(rows, "source string, date_column string")


def unified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice feed and till receipts cleaned by one set of rules."""
    return ops.unified_lines(raw_lines(spark, tables_dir), read_table(spark, tables_dir, STORE_ORDERS))


PUBLISHED_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate string, "
    "UnitPrice double, CustomerID bigint, Country string, source_file string, loaded_at timestamp_ntz, "
    "InvoiceDateParsed timestamp_ntz, TotalPrice double, sale_date date"
)


def with_sale_date(clean: DataFrame) -> DataFrame:
    """Clean lines with their calendar sale date, the publication partition."""
    return clean.withColumn("sale_date", F.to_date("InvoiceDateParsed"))


def publish_clean_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish clean lines partitioned by sale date, replacing only the dates
    written, and return the table read back."""
    target = output_dir or work_dir(spark, "clean_lines")
    publish_partitioned(with_sale_date(clean_lines(spark, tables_dir)), target, "sale_date")
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(target)
