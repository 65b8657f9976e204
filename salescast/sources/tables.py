"""Table folders and the shared work folder.

A *tables folder* holds one Parquet file or folder per table, named
``<table>.parquet``. Jobs that write results or intermediate tables do so in
a *work folder* under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), never on a machine-local path: every executor
must see what another one wrote, and a lost executor must not lose it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its stored schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def _context(spark: SparkSession):
    """The session's ``SparkContext``, or None where the session has none
    (a remote Spark Connect session)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory.

    It is read from the running context, then from ``spark.checkpoint.dir``.
    Only a local-mode session without one gets a fresh private folder, since
    there the driver and the executors share one disk; on a cluster a missing
    setting is an error.
    """
    sc = _context(spark)
    if sc is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salescast-checkpoints-"))
    return sc.getCheckpointDir()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read."""
    sc = _context(spark)
    if sc is not None:
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
    try:
        spark.read.format("binaryFile").load(path).limit(1).collect()
        return True
    except Exception:
        return False


def work_dir(spark: SparkSession, name: str) -> str:
    """Path of a new folder for one run of job ``name`` under the checkpoint root.

    Writers create it; nothing else is ever written there.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
