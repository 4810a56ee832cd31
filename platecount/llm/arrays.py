"""Utilities for ragged NumPy arrays and their conversion to and from Arrow.

A ragged array is a flat array of values plus ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RaggedArray = tuple[np.ndarray, np.ndarray]

# Bytes processed per chunk. Bounds a task's memory and keeps its arrays in the CPU cache.
CHUNK_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[starts[i], starts[i] + lengths[i])`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row as a double, 0 for an empty row."""
    return np.bincount(
        offsets_to_row_indices(offsets), values, len(offsets) - 1
    ).astype(np.float64)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    if len(values) == 0:
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value, 0 for null."""
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as one binary value, which Spark transfers much faster than an array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary(column: pa.Array, dtype: np.dtype) -> RaggedArray:
    """Decode a column produced by :func:`to_binary` into values and offsets."""
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return values, lengths_to_offsets(byte_lengths(column) // values.itemsize)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_chunk_slices(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a string or binary column into chunks of about ``chunk_bytes``, keeping values whole."""
    byte_offsets = lengths_to_offsets(byte_lengths(column))
    n_chunks = max(round(byte_offsets[-1] / chunk_bytes), 1)
    chunk_offsets = run_offsets(
        byte_offsets[:-1] * n_chunks // (byte_offsets[-1] + 1)
    ).tolist()
    return map(slice, chunk_offsets, chunk_offsets[1:])


def coalesce_arrays(
    batches: Iterable[Sequence[np.ndarray]], min_rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate small batches of equal-length arrays until they reach ``min_rows`` rows."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += len(batch[0])
        if n_rows >= min_rows:
            yield [np.concatenate(column) for column in zip(*pending)]
            pending, n_rows = [], 0
    if pending:
        yield [np.concatenate(column) for column in zip(*pending)]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by the integer ``key``, so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
