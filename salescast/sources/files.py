"""File scans and sinks for sales lines and result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text form of timestamps in CSV: microseconds kept, no zone.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Rows of a written CSV file, some tens of megabytes of sales lines.
CSV_FILE_ROWS = 250_000

# Suffixes, compared case-insensitively, that select a reader.
WORKBOOK_SUFFIXES = (".xlsx", ".xls")
CSV_SUFFIXES = (".csv",)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with its stored schema."""
    return spark.read.parquet(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, multi_line: bool = True) -> DataFrame:
    """Read a CSV file or folder with a header row.

    With a schema the header only names the columns and no inference pass is
    made; without one the types are inferred, as the batch job's CSV branch
    does. Quoted text may span lines, so a file is read by one task; files without
    such text are split between tasks with ``multi_line=False``. An empty field reads as NULL, while an
    empty quoted field (``""``) reads as empty text: the NULL marker is set
    to a character that never appears in text, so only a truly missing value
    becomes NULL.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def source_format(path: str) -> str:
    """'workbook', 'csv' or 'parquet', chosen by the path's suffix."""
    lower = path.rstrip("/").lower()
    if lower.endswith(WORKBOOK_SUFFIXES):
        return "workbook"
    if lower.endswith(CSV_SUFFIXES):
        return "csv"
    return "parquet"


def scan_auto(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Load a sales source by suffix: workbook, CSV, or Parquet for anything else."""
    fmt = source_format(path)
    if fmt == "workbook":
        from salescast.sources.workbooks import scan_workbooks

        return scan_workbooks(spark, path, schema=schema).drop("path", "sheet_row")
    if fmt == "csv":
        return scan_csv(spark, path, schema)
    return scan_parquet(spark, path)


def write_csv(df: DataFrame, path: str, file_rows: int = CSV_FILE_ROWS) -> None:
    """Write a table as CSV with a header row, replacing the folder's content.

    A file holds ``file_rows`` rows at most, since quoted line breaks let only one task read it.
    Quotes are escaped by doubling, empty text is written as ``""`` so it
    reads back as empty text while NULL is written as nothing, surrounding
    spaces are kept and timestamps keep their microseconds.
    """
    _csv_writer(df.write.mode("overwrite")).option("maxRecordsPerFile", file_rows).csv(path)


def _csv_writer(writer):
    return (
        writer.option("header", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
    )


def sink_csv(df: DataFrame, path: str, order_by: str = "date") -> None:
    """Write a result table as one CSV file with a header, ordered by ``order_by``.

    The folder's earlier content is replaced. Result tables hold one row per
    day (and key), so a single writer task is cheap; dates are written as
    ``yyyy-MM-dd``.
    """
    ordered = df.repartition(1).sortWithinPartitions(order_by)
    _csv_writer(ordered.write.mode("overwrite")).csv(path)


def publish_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the
    partitions present in ``df``; other partitions of the target stay.

    Rows are clustered by the partition column with a rebalance, which
    adaptive execution splits where one value holds many rows and merges
    where values hold few, so each task writes few folders and a busy day
    does not land in one task.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


METADATA_SCHEMA = "min_date string, max_date string"


def write_series_metadata(bounds: DataFrame, path: str) -> None:
    """Store series bounds as one JSON record of ``yyyy-MM-dd`` texts."""
    (
        bounds.select(
            F.date_format("min_date", "yyyy-MM-dd").alias("min_date"),
            F.date_format("max_date", "yyyy-MM-dd").alias("max_date"),
        )
        .coalesce(1)
        .write.mode("overwrite")
        .json(path)
    )


def read_series_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read stored series bounds back as text."""
    return spark.read.schema(METADATA_SCHEMA).json(path)


def metadata_bounds(metadata: DataFrame) -> DataFrame:
    """Stored bounds as dates, the form the series operators take."""
    return metadata.select(
        F.to_date("min_date", "yyyy-MM-dd").alias("min_date"),
        F.to_date("max_date", "yyyy-MM-dd").alias("max_date"),
    )
