"""Jobs that build daily series and their features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.parsing import iso_weekday, line_value
from salescast.operators import daily as ops
from salescast.operators.clean import standard_lines
from salescast.operators.customers import product_code
from salescast.plans.common import PRODUCTS, STORE_ORDERS, clean_lines, daily_table, materialize
from salescast.sources.tables import read_table


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_totals(clean_lines(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar day with sales, rounded to cents."""
    return _daily(spark, tables_dir).select("date", "daily_revenue")


def daily_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed units per calendar day with sales."""
    return _daily(spark, tables_dir).select("date", "daily_quantity")


def daily_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct invoices per calendar day; lines without one count once."""
    return _daily(spark, tables_dir).select("date", "num_transactions")


def series_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day of the clean series."""
    return ops.series_bounds(_daily(spark, tables_dir))


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day from the first to the last day of the series."""
    return ops.date_spine(ops.series_bounds(_daily(spark, tables_dir)))


def gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals on every spine day, zeros where nothing was sold."""
    return ops.gap_fill(_daily(spark, tables_dir))


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days inside the series without any clean sale."""
    return ops.missing_days(_daily(spark, tables_dir))


def future_spine(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """The ``horizon`` days after the series ends."""
    return ops.future_spine(ops.series_bounds(_daily(spark, tables_dir)), horizon)


def future_features(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """Feature rows of the forecast days: calendar on the training origin,
    zero history."""
    return ops.future_features(ops.series_bounds(_daily(spark, tables_dir)), horizon)


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap-free daily feature table of the invoice feed."""
    return daily_table(spark, tables_dir)


def daily_sales_prior_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily feature table with rolling means over the days before each day."""
    return daily_table(spark, tables_dir, include_current=False)


def daily_preview(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """The earliest days of the daily feature table, in date order."""
    return daily_table(spark, tables_dir).orderBy("date").limit(rows)


def growth_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's growth label against the previous day."""
    return ops.growth_label(daily_table(spark, tables_dir)).select("date", "daily_revenue", "prev_revenue", "growth")


def time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test assignment of the days: the first 80% train."""
    return ops.time_split(daily_table(spark, tables_dir)).select(
        "date", F.col("row_number").cast("int").alias("row_number"), "split"
    )


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily revenue and transactions per weekday over the gap-free series."""
    filled = ops.gap_fill(_daily(spark, tables_dir))
    return (
        filled.withColumn("day_of_week", iso_weekday("date"))
        .groupBy("day_of_week")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("daily_revenue").alias("avg_revenue"),
            F.avg("num_transactions").cast("double").alias("avg_transactions"),
        )
    )


def store_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Till receipt lines cleaned like the invoice feed, with their shop."""
    return standard_lines(read_table(spark, tables_dir, STORE_ORDERS), "store_orders", "ReceiptId", "Sku", store_id="StoreId")


def store_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per shop from the till receipts."""
    lines = store_lines(spark, tables_dir).withColumnRenamed("store_id", "StoreId")
    return ops.daily_totals(
        lines, keys=("StoreId",), ts="ts", quantity="quantity", price="unit_price", invoice="invoice"
    )


def daily_sales_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily feature table of every shop, each on its own spine."""
    return ops.daily_features(store_daily(spark, tables_dir), keys=("StoreId",))


def daily_sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily feature table of every buyer country."""
    daily = ops.daily_totals(clean_lines(spark, tables_dir), keys=("Country",))
    return ops.daily_features(daily, keys=("Country",))


def lines_with_catalog(clean: DataFrame, products: DataFrame, column: str) -> DataFrame:
    """Clean lines with a catalog column of their stock code.

    The line's code is trimmed and upper-cased before matching. Of several products
    with one code, that with the smallest ``ProductId`` counts, so that no line counts
    twice. Adaptive execution broadcasts the catalog when its size allows; unmatched
    lines keep a NULL.
    """
    catalog = products.groupBy(F.col("StockCode").alias("__code")).agg(F.min_by(column, "ProductId").alias(column))
    keyed = clean.drop(column).withColumn("__code", product_code("StockCode"))
    return keyed.join(catalog, "__code", "left").drop("__code")


def _daily_by_catalog(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    lines = lines_with_catalog(clean_lines(spark, tables_dir), read_table(spark, tables_dir, PRODUCTS), column)
    return ops.daily_features(ops.daily_totals(lines, keys=(column,)), keys=(column,))


def daily_sales_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily feature table of every brand; unmatched lines form the NULL brand."""
    return _daily_by_catalog(spark, tables_dir, "Brand")


def category_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily feature table of every product category; unmatched lines form the NULL category."""
    return _daily_by_catalog(spark, tables_dir, "Category")


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean revenue and lines per weekday and hour, days without sales included.

    Lines are summed per day and hour first, and only those sums are read twice.
    """
    sold = F.col("InvoiceDateParsed")
    hours = clean_lines(spark, tables_dir).groupBy(F.to_date(sold).alias("date"), F.hour(sold).alias("hour"))
    hours = materialize(hours.agg(F.sum(line_value("Quantity", "UnitPrice")).alias("revenue"), F.count("*").alias("lines")))
    days = ops.date_spine(ops.series_bounds(hours)).groupBy(iso_weekday("date").alias("day_of_week")).agg(F.count("*").alias("days"))
    sums = hours.groupBy(iso_weekday("date").alias("day_of_week"), "hour").agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
    mean = lambda total: (F.col(total).cast("double") / F.col("days")).alias(f"avg_{total}")
    return sums.join(days, "day_of_week").select("day_of_week", "hour", "days", mean("revenue"), mean("lines"))
