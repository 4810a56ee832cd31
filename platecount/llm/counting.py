"""Count integer keys across a corpus and collect the most frequent ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.llm.arrays import iter_chunk_slices, coalesce_arrays
from platecount.llm.execution import checkpoint_and_release_shuffles

KeyCounts = tuple[np.ndarray, np.ndarray]

_KEYS_PER_BATCH = 1 << 20


def count_by_key(keys: np.ndarray, counts: np.ndarray | None = None) -> KeyCounts:
    """Return the distinct keys with their frequencies, or with their summed ``counts`` if given."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    codes, unique_keys = pd.factorize(keys)
    return unique_keys, np.bincount(codes, counts).astype(np.int64)


def count_keys(df: DataFrame, count_fn: Callable[[pa.Array], KeyCounts]) -> DataFrame:
    """Apply ``count_fn`` to one string or binary column and return checkpointed ``(key, count)`` totals."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_counts = (
            count_fn(batch[0][chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch[0])
        )
        for keys, counts in coalesce_arrays(chunk_counts, _KEYS_PER_BATCH):
            yield pa.record_batch(list(count_by_key(keys, counts)), ["key", "count"])

    partial_counts_df = df.mapInArrow(count_partition, "key long, count long")
    return checkpoint_and_release_shuffles(
        partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))
    )


def collect_most_frequent(
    counts_df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Collect the rows with ``count >= min_count`` as ``(keys, counts, min_count)``, sorted by key.

    ``min_count`` is the smallest power of two that selects at most ``limit`` rows.
    """
    bit_length = F.length(F.bin("count")).alias("bits")
    histogram = sorted(counts_df.groupBy(bit_length).count().collect(), reverse=True)
    cumulative_rows = accumulate(size for _, size in histogram)
    min_count = next(
        (
            1 << bits
            for (bits, _), n_rows in zip(histogram, cumulative_rows)
            if n_rows > limit
        ),
        1,
    )
    frequent_table = (
        counts_df.where(F.col("count") >= min_count).toArrow().sort_by("key")
    )
    return (
        frequent_table["key"].to_numpy(),
        frequent_table["count"].to_numpy(),
        min_count,
    )
