"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

Documents with identical shingle sets are reduced to one representative. Two documents that share
a band form a candidate pair, in their first shared band only. Odd sketches filter out most false
positives before any shingles are shuffled, and the rest are verified on the full shingle sets.

In a bucket too large for one tile, members are first compared with a pivot, the most typical member.
Matches are connected through the pivot and skip pairwise comparison, so a tight group is linear work.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.execution import broadcast_if_small
from platecount.llm import minhash
from platecount.llm.arrays import (
    lengths_to_offsets,
    iter_chunk_slices,
    from_binary,
    concat_ranges,
    to_binary,
    to_list_array,
    rebatch_by_key,
)
from platecount.llm.execution import checkpoint_and_release_shuffles
from platecount.llm.minhash import SimilarityConfig
from platecount.llm.tiles import (
    TileComponents,
    partition_by_tile,
    assign_tiles,
    iter_tiles,
    comparison_ranges,
)
from platecount.operators.components import connected_components
from platecount.operators.joins import aggregate_for_skew_join

# Weight is shingle count plus a fixed row overhead, which caps a block at 8 MB or 1,024 documents.
MAX_BLOCK_WEIGHT = 1 << 20
_ROW_WEIGHT = 1024

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_key binary, buckets array<long>, bands binary, sketch binary"


def find_near_duplicate_groups(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Texts that are null or have no words match nothing. Rows with a null id also match nothing and
    are kept with a null component. Rows with a duplicate id are all returned, and matches on any of
    their texts count for that id. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    signatures = checkpoint_and_release_shuffles(
        texts.mapInArrow(
            partial(_compute_signature_batches, likeness=likeness), _SIGNATURE_SCHEMA
        )
    )
    eligible_df = signatures.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    min_ids = checkpoint_and_release_shuffles(
        aggregate_for_skew_join(eligible_df, "set_key", F.min("doc_id").alias("doc_id"))
    )
    representatives = eligible_df.join(min_ids, min_ids.columns).dropDuplicates(
        ["set_key"]
    )

    exact_matches = eligible_df.join(min_ids.toDF("set_key", "b"), "set_key")
    exact_matches = exact_matches.select(F.col("doc_id").alias("a"), "b")
    edges = exact_matches.unionByName(
        _links(texts, checkpoint_and_release_shuffles(representatives), likeness)
    )
    roots = connected_components(edges).toDF("doc_id", "root")
    return signatures.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicate_groups`, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    groups = find_near_duplicate_groups(documents, likeness).dropna(subset="doc_id")
    id_counts = groups.groupBy("doc_id", "kept").count()
    dropped_or_repeated = checkpoint_and_release_shuffles(
        id_counts.where(~F.col("kept") | (F.col("count") > 1))
    )
    deduplicated_df = documents.join(
        broadcast_if_small(dropped_or_repeated.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = dropped_or_repeated.where("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_df = documents.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            repeated_df.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated_df.to(documents.schema)


def _compute_signature_batches(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    ):
        shingles, offsets = minhash.compute_shingle_sets(
            chunk["text"], likeness.shingle_words
        )
        signatures = minhash.compute_signatures(shingles, offsets)
        band_keys = minhash.compute_band_keys(signatures, likeness.band_samples)
        sketches = minhash.compute_odd_sketches(signatures)
        rows = np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(offsets),
                "set_key": list(
                    map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
                ),
                "buckets": to_list_array(band_keys.ravel(), rows * band_keys.shape[1]),
                "bands": to_binary(
                    band_keys.astype(np.int32).ravel(), rows * band_keys.shape[1]
                ),
                "sketch": to_binary(sketches.ravel(), rows * sketches.shape[1]),
            }
        )


def _links(
    texts: DataFrame, representatives: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct sets, with the same components as all similar pairs."""
    banded_df = representatives.select(
        "doc_id",
        (F.col("n_shingles") + _ROW_WEIGHT).alias("weight"),
        F.posexplode("buckets").alias("band", "group"),
    )
    is_oversized = (F.sum("weight") > 2 * MAX_BLOCK_WEIGHT).alias("crowded")
    buckets = aggregate_for_skew_join(
        banded_df, "group", F.count("*").alias("size"), is_oversized
    )
    members = checkpoint_and_release_shuffles(
        banded_df.join(buckets.where(F.col("size") > 1).drop("size"), "group")
    )
    shingle_sets = _recompute_shingle_sets(
        texts, members.select("doc_id").distinct(), likeness
    )

    pivot_matches = _match_pivots(members.where("crowded"), shingle_sets, likeness)
    flagged_df = members.join(pivot_matches, ["group", "doc_id"], "left")
    flagged_df = flagged_df.withColumn("passive", F.col("pivot").isNotNull())
    tiles = assign_tiles(flagged_df, "doc_id", MAX_BLOCK_WEIGHT).select(
        "tile", "side", "band", "doc_id"
    )
    tiles_with_sketches = partition_by_tile(
        tiles.join(representatives.select("doc_id", "bands", "sketch"), "doc_id")
    )
    candidates = tiles_with_sketches.mapInArrow(
        partial(_filter_candidate_rows, likeness=likeness), tiles_with_sketches.schema
    )
    verified_edges = partition_by_tile(
        checkpoint_and_release_shuffles(candidates).join(shingle_sets, "doc_id")
    ).mapInArrow(partial(_verify_candidates, likeness=likeness), "a long, b long")
    return checkpoint_and_release_shuffles(verified_edges).union(
        pivot_matches.select("doc_id", "pivot")
    )


def _recompute_shingle_sets(
    texts: DataFrame, doc_ids: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``(doc_id, shingles)``, recomputed rather than cached since few documents need them."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        chunks = (
            minhash.compute_shingle_sets(texts[rows], likeness.shingle_words)
            for rows in iter_chunk_slices(texts)
        )
        return pa.concat_arrays([to_binary(*chunk) for chunk in chunks])

    selected_df = texts.join(
        broadcast_if_small(checkpoint_and_release_shuffles(doc_ids)),
        "doc_id",
        "left_semi",
    ).distinct()
    shingles = F.arrow_udf(compute_shingles, "binary")("text").alias("shingles")
    return checkpoint_and_release_shuffles(selected_df.select("doc_id", shingles))


def _match_pivots(
    members: DataFrame, shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``(group, doc_id, pivot)`` for members similar to the pivot of their oversized bucket.

    The pivot is the member that appears in the largest number of oversized buckets.
    """
    if members.isEmpty():
        return members.select("group", "doc_id", F.col("doc_id").alias("pivot")).limit(
            0
        )

    def is_similar(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        results = []
        for left, right in zip(left_sets, right_sets):
            merged = np.sort(np.frombuffer(left.as_py() + right.as_py(), np.uint64))
            results.append(
                likeness.holds(np.count_nonzero(merged[1:] == merged[:-1]), len(merged))
            )
        return pa.array(results, pa.bool_())

    members_with_counts = members.join(members.groupBy("doc_id").count(), "doc_id")
    pivots = aggregate_for_skew_join(
        members_with_counts,
        "group",
        F.max(F.struct("count", "doc_id")).doc_id.alias("pivot"),
    )
    candidate_pairs = checkpoint_and_release_shuffles(
        members.join(pivots, "group").select("group", "doc_id", "pivot")
    )
    verified_pairs = (
        candidate_pairs.select("doc_id", "pivot")
        .distinct()
        .join(shingle_sets, "doc_id")
        .join(shingle_sets.toDF("pivot", "pivot_shingles"), "pivot")
        .where(F.arrow_udf(is_similar, "boolean")("shingles", "pivot_shingles"))
    )
    return checkpoint_and_release_shuffles(
        candidate_pairs.join(
            verified_pairs, ["doc_id", "pivot"], "left_semi"
        ).distinct()
    )


def _iter_candidates(
    tiles: pa.RecordBatch, likeness: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row with the candidates that share no earlier band and pass the sketch filter."""
    bands = from_binary(tiles["bands"], np.int32)[0].reshape(len(tiles), -1)
    sketches = from_binary(tiles["sketch"], np.uint64)[0].reshape(len(tiles), -1)
    band_indices = tiles["band"].to_numpy()
    min_estimate = likeness.least_estimate
    starts, ends = comparison_ranges(tiles)
    for row in np.flatnonzero(starts < ends).tolist():
        earlier_bands = bands[:, : band_indices[row]]
        is_new_pair = (
            earlier_bands[starts[row] : ends[row]] != earlier_bands[row]
        ).all(axis=1)
        if len(candidates := starts[row] + is_new_pair.nonzero()[0]):
            passes_filter = (
                minhash.estimate_similarity(sketches[row], sketches[candidates])
                >= min_estimate
            )
            if passes_filter.any():
                yield row, candidates[passes_filter]


def _filter_candidate_rows(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Keep the rows that have a candidate in their tile, since only those need their shingles."""
    for tiles in rebatch_by_key(batches, "tile"):
        has_candidate = np.zeros(len(tiles), bool)
        for row, candidates in _iter_candidates(tiles, likeness):
            has_candidate[row] = has_candidate[candidates] = True
        yield tiles.filter(has_candidate)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidates on their full sets and link each row to the smallest id in its component."""
    for tile in iter_tiles(batches):
        shingles, offsets = from_binary(tile["shingles"], np.uint64)
        codes, unique_shingles = pd.factorize(shingles)
        sizes = np.diff(offsets)
        in_row_set = np.zeros(len(unique_shingles), np.int32)
        components = TileComponents(len(tile))
        for row, candidates in _iter_candidates(tile, likeness):
            if len(candidates := components.apart(row, candidates)):
                row_codes = codes[offsets[row] : offsets[row + 1]]
                candidate_codes = codes[
                    concat_ranges(offsets[candidates], sizes[candidates])
                ]
                in_row_set[row_codes] = 1
                intersection_sizes = np.add.reduceat(
                    in_row_set[candidate_codes],
                    lengths_to_offsets(sizes[candidates])[:-1],
                )
                in_row_set[row_codes] = 0
                components.link(
                    row,
                    candidates[
                        likeness.holds(
                            intersection_sizes, sizes[row] + sizes[candidates]
                        )
                    ],
                )
        ids = tile["doc_id"].to_numpy()
        yield pa.record_batch({"a": ids, "b": components.lowest(ids)})
