"""Ingestion of till receipt lines with re-sent copies dropped.

A re-send repeats a (receipt, line) pair that was already delivered, so the
stream keeps the first row of each pair. The set of seen pairs lives in the
checkpointed state store, partitioned by key across the cluster, which makes
the deduplication hold across restarts. It grows with the feed, so it is held in
RocksDB, on the executors' disks instead of their memory. Kept rows are appended unchanged to
a Parquet landing table through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.streaming.sources import STORE_ORDERS_SCHEMA, read_parquet_stream

RECEIPT_KEY = ("ReceiptId", "LineNo")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_copies(receipts: DataFrame) -> DataFrame:
    """Each (receipt, line) pair's first delivery."""
    return receipts.dropDuplicates(list(RECEIPT_KEY))


def start_store_orders(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 100,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the receipt ingestion query; returns its handle.

    A query takes its state store from the session when it starts, so the session's
    own setting is put back afterwards.
    """
    receipts = read_parquet_stream(spark, landing_dir, STORE_ORDERS_SCHEMA, files_per_batch)
    writer = (
        first_copies(receipts)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    usual = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, usual)
