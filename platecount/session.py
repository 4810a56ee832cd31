"""Spark session configuration and the directory shared by all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One market can hold a third of all rows, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Facts compress to a few bytes per row, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Each release row holds an entire file, so the default batch of 4,096 could exhaust the heap.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # A packed series is only a few KB, so a task can buffer many before falling back to sorting.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Streams and long-lived sessions reuse more generated classes than the 100 cached by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, listing month partitions sequentially is faster than launching a task for each.
_LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "512"}

_shared_dir_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Resource sizing is left to the cluster."""
    defaults = SETTINGS | (
        _LOCAL_SETTINGS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("platecount").config(
        map=defaults | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Set ``PYTHONPATH`` so local Python workers can import the library without installing it.

    On a cluster, install it on the executors or pass it with ``--py-files``.
    """
    if spark.sparkContext.master.startswith("local"):
        project_root = str(Path(__file__).resolve().parents[1])
        spark.sparkContext.environment.setdefault("PYTHONPATH", project_root)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, making it the checkpoint directory if unset.

    On a cluster, set ``spark.checkpoint.dir``. Local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="platecount-"))
        return shared_dir or sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/platecount-{prefix}-{uuid4().hex}"
