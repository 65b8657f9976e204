"""Spreadsheet exports picked up as they land.

The binary-file stream source lists the landing folder and hands each new
file to one micro-batch; its checkpoint records every file taken, so a file
is decoded once even across restarts. Rows are decoded by the workbook
reader and appended to Parquet through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.sources.workbooks import WORKBOOK_FILES, decode_workbooks
from salescast.streaming.sources import KEEP_FILES

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def workbook_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 10) -> DataFrame:
    """New ``.xlsx`` and ``.xls`` files under the landing folder, oldest first."""
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", WORKBOOK_FILES)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", KEEP_FILES)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_dir)
    )


def start_workbooks(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    relative_to: str | None = None,
    files_per_batch: int = 10,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the workbook ingestion query.

    With ``relative_to``, file paths are stored relative to that folder.
    """
    files = workbook_file_stream(spark, landing_dir, files_per_batch)
    if relative_to is not None:
        root = relative_to.rstrip("/") + "/"
        files = files.withColumn("path", F.substring_index(F.col("path"), root, -1))
    writer = (
        decode_workbooks(files)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()
