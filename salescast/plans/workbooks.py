"""Jobs over spreadsheet exports stored as binary file rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators.clean import clean_sales
from salescast.operators.daily import daily_features, daily_totals
from salescast.plans.common import WORKBOOK_FILES
from salescast.sources.files import scan_csv, write_csv
from salescast.sources.tables import read_table, work_dir
from salescast.sources.workbooks import SALES_SHEET_SCHEMA, decode_bound_workbooks, decode_workbooks, workbook_data


def scan_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-sheet rows of every stored workbook, with file path and sheet row."""
    return decode_workbooks(read_table(spark, tables_dir, WORKBOOK_FILES))


def workbooks_to_parquet(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stage all first-sheet rows as one typed Parquet table (overwriting) and
    return the table read back; no index column is added."""
    target = output_dir or work_dir(spark, "workbooks_parquet")
    workbook_data(scan_workbooks(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def workbooks_to_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export all first-sheet rows as CSV with one header row (overwriting) and
    return the files read back with the sheet schema."""
    target = output_dir or work_dir(spark, "workbooks_csv")
    write_csv(workbook_data(scan_workbooks(spark, tables_dir)), target)
    return scan_csv(spark, target, SALES_SHEET_SCHEMA)


def workbook_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily feature table of partners' workbooks, whatever names and order their columns have."""
    lines = decode_bound_workbooks(read_table(spark, tables_dir, "partner_workbooks"))
    return daily_features(daily_totals(clean_sales(lines)))
