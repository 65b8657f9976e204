"""Declared schemas and stream readers for landing folders.

Streams never infer schemas: a landing folder may be empty when a query
starts, and a bad file must not change the table's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.StringType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.StringType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

STORE_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("ReceiptId", T.LongType()),
        T.StructField("LineNo", T.IntegerType()),
        T.StructField("OrderDate", T.TimestampNTZType()),
        T.StructField("StoreId", T.LongType()),
        T.StructField("Sku", T.StringType()),
        T.StructField("Brand", T.StringType()),
        T.StructField("Qty", T.IntegerType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("ReceivedAt", T.TimestampNTZType()),
    ]
)


# The file source forgets, and then skips, files older than this against the newest.
KEEP_FILES = "36500d"


def read_parquet_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int = 100
) -> DataFrame:
    """New Parquet files of a landing folder (and its subfolders), oldest first.

    Files are taken in modification-time order, ``files_per_batch`` at a
    time, so a file is always processed whole within one micro-batch. Files of
    any age are read. The query's checkpoint lists every file taken, so a feed
    should land few, large files.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", KEEP_FILES)
        .parquet(landing_dir)
    )


def run_to_end(*queries) -> None:
    """Wait for queries started with an available-now trigger, raising their error."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
