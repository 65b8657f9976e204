"""Report operators over clean lines: invoices, months, countries, products.

Money is always summed as exact decimals and rounded once, at the level that
is reported. Wherever a report needs several groupings of the same lines
(rollups, distinct counts at two grains), the lines are first reduced with
ordinary partial aggregation to the finest grain the report needs, and the
coarser groupings are computed from those partial rows. Totals stay exact,
because sums of exact decimal partial sums equal the sums over the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.parsing import line_value, money
from salescast.operators.daily import distinct_with_null


def invoice_totals(clean: DataFrame) -> DataFrame:
    """One row per invoice text: first day, line count, units, value, and
    whether it is a cancellation ('C' prefix). Lines without an invoice are
    left out."""
    return (
        clean.filter(F.col("InvoiceNo").isNotNull())
        .groupBy("InvoiceNo")
        .agg(
            F.min(F.to_date("InvoiceDateParsed")).alias("invoice_date"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("Quantity").cast("bigint").alias("quantity"),
            money(F.sum(line_value("Quantity", "UnitPrice"))).alias("total"),
        )
        .withColumn("cancellation", F.col("InvoiceNo").startswith("C"))
    )


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue, units, distinct invoices and trading days per calendar month.

    Lines are first reduced to one row per (day, invoice); the two distinct
    counts of the month then run over those rows instead of the lines.
    """
    per_day_invoice = (
        clean.select(
            F.to_date("InvoiceDateParsed").alias("date"),
            F.col("InvoiceNo").alias("invoice"),
            F.col("Quantity").alias("q"),
            line_value("Quantity", "UnitPrice").alias("v"),
        )
        .groupBy("date", "invoice")
        .agg(F.sum("v").alias("v"), F.sum("q").alias("q"))
    )
    return (
        per_day_invoice.withColumn("month", F.trunc("date", "month"))
        .groupBy("month")
        .agg(
            money(F.sum("v")).alias("revenue"),
            F.sum("q").cast("bigint").alias("quantity"),
            distinct_with_null(F.col("invoice")).alias("transactions"),
            F.count_distinct("date").cast("bigint").alias("active_days"),
        )
    )


ROLLUP_LEVELS = {0: "country_month", 1: "country", 2: "month", 3: "all"}


def revenue_rollup(clean: DataFrame) -> DataFrame:
    """Revenue and units by country and month with all subtotals.

    The lines are reduced to (country, month) partial sums first, so the
    four groupings of the cube expand partial rows, not lines.
    """
    partial = (
        clean.select(
            "Country",
            F.trunc(F.to_date("InvoiceDateParsed"), "month").alias("month"),
            F.col("Quantity").alias("q"),
            line_value("Quantity", "UnitPrice").alias("v"),
        )
        .groupBy("Country", "month")
        .agg(F.sum("v").alias("v"), F.sum("q").alias("q"))
    )
    level = F.grouping_id("Country", "month")
    level_name = F.lit(None).cast("string")
    for gid, name in ROLLUP_LEVELS.items():
        level_name = F.when(level == gid, F.lit(name)).otherwise(level_name)
    return (
        partial.cube("Country", "month")
        .agg(level_name.alias("level"), money(F.sum("v")).alias("revenue"), F.sum("q").cast("bigint").alias("quantity"))
        .select("level", "Country", "month", "revenue", "quantity")
    )


def stock_code_key(col: str = "StockCode"):
    """A stock code compared without regard to case or surrounding spaces."""
    return F.upper(F.trim(F.col(col)))


def product_totals(clean: DataFrame) -> DataFrame:
    """Revenue, units and line count per normalized stock code.

    A hot code holding a large share of the lines is folded by partial
    aggregation inside each input task, so the shuffle carries one row per
    code and task.
    """
    return (
        clean.select(
            stock_code_key().alias("stock_code"),
            F.col("Quantity").alias("q"),
            line_value("Quantity", "UnitPrice").alias("v"),
        )
        .groupBy("stock_code")
        .agg(
            money(F.sum("v")).alias("revenue"),
            F.sum("q").cast("bigint").alias("quantity"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def top_products(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` codes with the highest revenue, ties broken by code.

    ``orderBy().limit()`` plans as a per-task top-n followed by one merge of
    ``n`` rows per task; only those few rows are ranked.
    """
    top = product_totals(clean).orderBy(F.col("revenue").desc(), F.col("stock_code").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("stock_code").asc()))
    return top.select(rank.cast("int").alias("rank"), "stock_code", "revenue", "quantity", "lines")


def returns_daily(clean: DataFrame) -> DataFrame:
    """Returned lines, units and value per sale day (0 on days without returns)."""
    is_return = F.col("Quantity") < 0
    return (
        clean.select(
            F.to_date("InvoiceDateParsed").alias("date"),
            is_return.alias("r"),
            F.col("Quantity").alias("q"),
            line_value("Quantity", "UnitPrice").alias("v"),
        )
        .groupBy("date")
        .agg(
            F.sum(F.col("r").cast("bigint")).alias("return_lines"),
            F.coalesce(-F.sum(F.when(F.col("r"), F.col("q"))), F.lit(0)).cast("bigint").alias("returned_units"),
            F.coalesce(-money(F.sum(F.when(F.col("r"), F.col("v")))), F.lit(0.0)).alias("return_value"),
        )
    )


def late_lines_by_day(clean: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per sale day: clean lines, lines loaded on or after the start of
    day + ``late_after_days``, and the largest delay in calendar days."""
    sale_date = F.to_date("InvoiceDateParsed")
    deadline = F.date_add(sale_date, late_after_days).cast("timestamp_ntz")
    return (
        clean.select(
            sale_date.alias("date"),
            (F.col("loaded_at") >= deadline).alias("late"),
            F.datediff(F.to_date("loaded_at"), sale_date).alias("delay"),
        )
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("late").cast("bigint")).alias("late_lines"),
            F.max("delay").cast("int").alias("max_delay_days"),
        )
    )


def category_monthly_revenue(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and lines per catalog category and month.

    Lines match the catalog by stock code, trimmed and upper-cased; lines
    without a match fall in the NULL category. Lines are reduced to
    (code, month) partial sums before the join, so the join sees one row per
    code and month rather than one per line, and the optimizer may broadcast
    the catalog, whose size it measures.
    """
    partial = (
        clean.select(
            stock_code_key().alias("__code"),
            F.trunc(F.to_date("InvoiceDateParsed"), "month").alias("month"),
            F.col("Quantity").alias("q"),
            line_value("Quantity", "UnitPrice").alias("v"),
        )
        .groupBy("__code", "month")
        .agg(F.sum("v").alias("v"), F.sum("q").alias("q"), F.count(F.lit(1)).alias("n"))
    )
    catalog = products.groupBy(F.col("StockCode").alias("__code")).agg(F.min_by("Category", "ProductId").alias("Category"))
    return (
        partial.join(catalog, "__code", "left")
        .groupBy("Category", "month")
        .agg(
            money(F.sum("v")).alias("revenue"),
            F.sum("q").cast("bigint").alias("quantity"),
            F.sum("n").cast("bigint").alias("lines"),
        )
    )
