"""Best-fit packing of documents into training sequences, planned from a length histogram.

Best-fit decreasing (Ding et al., Fewer Truncations Improve Language Modeling, 2024) needs only
the number of pieces of each length (Krell et al., Efficient Sequence Packing without
Cross-contamination, 2021). The size of the plan therefore depends only on the sequence length.
Pieces are assigned to slots by their rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platecount.errors import JobRejectedError
from platecount.execution import get_shuffle_partitions
from platecount.llm.arrays import (
    lengths_to_offsets,
    iter_chunk_slices,
    offsets_to_row_indices,
    concat_ranges,
    to_binary,
)
from platecount.llm.execution import checkpoint_and_release_shuffles
from platecount.llm.tokens import SubwordTokenizer

SEQUENCE_CAPACITY = 4096
EOS_TOKEN_ID = 1

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class SlotRange(NamedTuple):
    """Slots for pieces of one length with ranks from ``first_rank`` to ``end_rank`` (exclusive).

    Consecutive sequences each hold ``per_sequence`` pieces, stored contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """A range of consecutive sequences with the same layout so far."""

    room: int
    first: int
    size: int


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: SubwordTokenizer,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` into ``(doc_id, piece, start, length, ids)``.

    Each document ends with ``eos_id``; null or empty text yields only that id. Only documents longer
    than ``capacity`` are split. ``ids`` holds little-endian unsigned 32-bit integers. Duplicate
    rows and null ids are processed like any other row, and other columns are dropped.
    """
    if capacity < 1:
        raise JobRejectedError("a sequence must have room for at least one token")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            ids, offsets = tokenizer.encode(chunk["text"], eos_id)
            doc_lengths = np.diff(offsets)
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = offsets_to_row_indices(lengths_to_offsets(n_pieces))
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": to_binary(ids, lengths_to_offsets(piece_lengths)),
                }
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )


def plan_slots(
    histogram: Mapping[int, int], capacity: int = SEQUENCE_CAPACITY
) -> list[SlotRange]:
    """Run best-fit decreasing on ``histogram[length]`` pieces per length, placing them in bulk."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise JobRejectedError(f"every piece must have a length from 1 to {capacity}")
    plan = []
    runs = [_SequenceRun(capacity, 0, sum(histogram.values()))]
    for length in sorted(histogram, reverse=True):
        rank = 0
        while n_remaining := histogram[length] - rank:
            free_space, first_sequence, n_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, n_remaining)
            n_used = min(n_sequences, n_remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            insort(
                runs,
                _SequenceRun(
                    free_space - per_sequence * length, first_sequence, n_used
                ),
            )
            if n_used < n_sequences:
                insort(
                    runs,
                    _SequenceRun(
                        free_space, first_sequence + n_used, n_sequences - n_used
                    ),
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence based on its ``length``.

    Sequences are numbered from 0 and filled without gaps. Duplicate rows each get their own slot.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and all other columns are preserved.
    Raises ``JobRejectedError`` if a length is null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    row_id = F.monotonically_increasing_id().alias("serial")
    df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length", row_id
    )
    salt = F.pmod(F.xxhash64("serial"), F.lit(get_shuffle_partitions(spark)))
    df = checkpoint_and_release_shuffles(df).withColumn("salt", salt)

    # Rank within salted groups to avoid skew on common lengths, then offset by the preceding groups.
    group_counts = checkpoint_and_release_shuffles(df.groupBy("length", "salt").count())
    histogram = dict(group_counts.groupBy("length").agg(F.sum("count")).collect())
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("serial")) - 1
    )
    ranked_df = (
        df.withColumn("place", local_rank)
        .join(
            group_counts.select("length", "salt", rank_offset.alias("ahead")),
            ["length", "salt"],
        )
        .withColumn("rank", F.col("ahead") + F.col("place"))
    )

    # Each length splits at most two runs, so capacity bounds the plan size regardless of piece count.
    schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    plan = spark.createDataFrame(plan_slots(histogram, capacity), schema)
    slot = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot, F.col("per_sequence")
    )
    offset = F.col("first_offset") + slot % F.col("per_sequence") * F.col("length")
    return (
        ranked_df.join(F.broadcast(plan), "length")
        .filter((slot >= 0) & (F.col("rank") < F.col("end_rank")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and each piece's doc id and offset."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )
