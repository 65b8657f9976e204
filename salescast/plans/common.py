"""Inputs shared by the named jobs: raw and clean lines, the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators.clean import clean_sales
from salescast.operators.daily import daily_features, daily_totals
from salescast.sources.tables import checkpoint_root, read_table

INVOICE_LINES = "invoice_lines"
STORE_ORDERS = "store_orders"
PRODUCTS = "products"
STORES = "stores"
WORKBOOK_FILES = "workbook_files"
SCORED_DAYS = "scored_days"


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice feed as delivered."""
    return read_table(spark, tables_dir, INVOICE_LINES)


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice feed after cleaning."""
    return clean_sales(raw_lines(spark, tables_dir))


def daily_table(spark: SparkSession, tables_dir: str, include_current: bool = True) -> DataFrame:
    """The gap-free daily feature table of the invoice feed."""
    return daily_features(daily_totals(clean_lines(spark, tables_dir)), include_current=include_current)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for small tables (day rows) that several actions read, such as the
    training and test days of a model: later passes read the checkpoint
    instead of rescanning and re-aggregating the raw lines, and a lost
    executor does not force that recomputation either.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
