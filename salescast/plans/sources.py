"""Jobs that read a sales table as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.plans.common import INVOICE_LINES
from salescast.sources.files import scan_parquet as read_parquet
from salescast.sources.tables import table_path


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice feed read from Parquet with its stored schema."""
    return read_parquet(spark, table_path(tables_dir, INVOICE_LINES))
