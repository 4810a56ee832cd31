"""Helpers for session configuration, checkpointing and deterministic sampling of large tables."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platecount.execution import materialize
from platecount.session import configure_worker_pythonpath

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = Lock()


def configure_session(spark: SparkSession) -> None:
    """Set the worker Python path and, unless already set, reduce the Arrow batch size for long texts.

    A task holds several off-heap copies of a batch, so the default 64 MB adds up to hundreds of MB.
    """
    configure_worker_pythonpath(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, "8m")


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared directory and have Spark clean up its shuffle files.

    An operator's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    with _settings_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            df = df.select("*")  # A DataFrame captures this setting when it is created
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return materialize(df)


def is_in_hash_sample(fraction: float, *keys: Column | str) -> Column:
    """Return a predicate that selects a deterministic, pseudo-random ``fraction`` of the key values."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 48)) < fraction * (1 << 48)


def deterministic_sample(df: DataFrame, size: int, *keys: Column | str) -> DataFrame:
    """Return a reproducible sample of at most ``size`` rows, deduplicated on ``keys``."""
    sampled_df = df.filter(is_in_hash_sample(size / max(df.count(), 1), *keys))
    hashed_df = sampled_df.select(
        F.struct("*").alias("row"), F.xxhash64(*keys).alias("draw")
    )
    return (
        hashed_df.dropDuplicates(["draw"]).orderBy("draw").limit(size).select("row.*")
    )
