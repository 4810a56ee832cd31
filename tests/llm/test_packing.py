"""Tests that sequence packing matches best-fit decreasing and places every token exactly once."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platecount.errors import JobRejectedError
from platecount.llm import jobs
from platecount.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_slots,
    tokenize_into_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    random_text,
    read_rows,
    with_colliding_columns,
)
from tests.support.compare import sort_rows, collect_rows


def best_fit_fills(lengths: list[int], capacity: int) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        if candidates := [fill for fill in fills if fill + length <= capacity]:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def contiguous_fills(placements: list[tuple[int, int, int]]) -> list[int]:
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


def reference_chunks(rows, encode, capacity):
    for doc_id, text in rows:
        ids = np.array([*encode(text), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_matches_best_fit_decreasing(lengths):
    placements, ranks = [], defaultdict(list)
    for slots in plan_slots(Counter(lengths), 20):
        for rank in range(slots.first_rank, slots.end_rank):
            sequence_index, slot_index = divmod(
                rank - slots.first_rank, slots.per_sequence
            )
            offset = slots.first_offset + slot_index * slots.length
            placements.append(
                (slots.first_sequence + sequence_index, offset, slots.length)
            )
            ranks[slots.length].append(rank)
    assert ranks == {length: list(range(n)) for length, n in Counter(lengths).items()}
    assert contiguous_fills(placements) == best_fit_fills(lengths, 20)


def test_plan_stays_small_for_trillions_of_pieces():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 4097)}))
        < 20_000
    )


def test_edge_case_documents_are_chunked_packed_and_reassembled(
    spark, subwords, plain_ids, small_batches
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (9, "a " * 63),
        (10, "a " * 64),
    ]
    rows += [(11, random_text(1, 5000)), *[(12, "a repeated row")] * 40]
    pieces = tokenize_into_pieces(
        with_colliding_columns(make_documents_df(spark, rows), "piece"),
        subwords,
        capacity=64,
    )
    packed = pack_pieces(with_colliding_columns(pieces, "offset"), 64)
    result = packed.toArrow()

    expected = sort_rows(reference_chunks(rows, plain_ids, 64))
    assert collect_rows(result, *pieces.columns) == expected
    placements = collect_rows(result, "sequence_id", "offset", "length")
    assert contiguous_fills(placements) == best_fit_fills(
        [row[3] for row in expected], 64
    )
    assert_colliding_columns_preserved(result)
    sequences = dict(collect_rows(assemble_sequences(packed), "sequence_id", "ids"))
    for sequence_id, offset, ids in collect_rows(
        result, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_empty_input_returns_no_pieces(spark, subwords):
    assert pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, []), subwords)
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(JobRejectedError, match="1 to 8"):
        pack_pieces(spark.range(2).withColumn("length", F.lit(length).cast("long")), 8)


def test_job_packs_all_sample_documents(spark, sample_dir, plain_ids):
    result = jobs.best_fit_packing(spark, sample_dir).toArrow()
    pieces = reference_chunks(
        read_rows(sample_dir, "documents", "doc_id", "text"), plain_ids, 4096
    )
    expected = sorted((*piece, zlib.crc32(ids)) for *piece, ids in pieces)
    assert (
        collect_rows(result, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    placements = collect_rows(result, "sequence_id", "offset", "length")
    assert contiguous_fills(placements) == best_fit_fills(
        [row[3] for row in expected], 4096
    )
