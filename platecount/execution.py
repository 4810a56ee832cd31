"""Helpers for materialization, broadcasting, partitioning and concurrent execution."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecount.session import new_shared_path, get_shared_dir
from platecount.sinks.files import Folder

# Broadcast limit for narrow rows (a few numbers or codes each): about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 2_000_000

# Number of narrow rows that one task can group and sort without spilling.
ROWS_PER_TASK_SETTING = "spark.platecount.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_for_size_stats(rows: DataFrame) -> DataFrame:
    """Write a derived join side to the shared directory to give Spark accurate size statistics.

    Otherwise Spark only learns the size after it has started shuffling the other side. With the
    size known, a side under the broadcast threshold avoids shuffling the fact table; a larger one
    uses a shuffle join as usual. The copy is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_shared_path(spark, "join-side")
    rows.write.parquet(path)
    Folder(spark, path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(path)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` has few enough rows to broadcast.

    This triggers a count, and assumes that ``df`` is narrow and already materialized.
    """
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if :func:`is_broadcastable`; otherwise return ``df`` unchanged."""
    return F.broadcast(df) if is_broadcastable(df) else df


def force_column_evaluation(rows: DataFrame, *columns: str) -> DataFrame:
    """Force ``columns`` to be evaluated before a subsequent ``explode``.

    Spark's codegen evaluates a column where it is first used, which can be inside the loop over
    the exploded elements. Passing the column through a single-row generator prevents that.
    """
    other_columns = (name for name in rows.columns if name not in columns)
    return rows.select(*other_columns, F.inline(F.array(F.struct(*columns))))


def ensure_scan_parallelism(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with few but expensive rows, such as whole files, across all cores.

    A scan that already has at least one partition per core is returned without a shuffle.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(cores, key)
        if scan_df.rdd.getNumPartitions() < cores
        else scan_df
    )


def distribute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that will fan out, or are expensive to process, over all shuffle partitions.

    Without an explicit count, AQE would coalesce them into a few tasks based on their current size.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses all cores and keeps the rows per task bounded."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    return max(-(-n_rows // rows_per_task), spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
