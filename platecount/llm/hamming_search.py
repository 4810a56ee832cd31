"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

See Norouzi et al., Fast Exact Search in Hamming Space with Multi-Index Hashing, 2014. Codes are split
into ``m`` segments. Two codes at a Hamming distance below ``m * (r + 1)`` differ by at most ``r`` bits
in some segment, so probing all segments up to radius ``r`` finds every such code. Each iteration
increases the radius by one for the queries whose kth distance is not yet below that bound.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecount.errors import JobRejectedError
from platecount.llm.execution import checkpoint_and_release_shuffles

_WORD_BITS = 64

# Minimum and maximum for the target segment width, which is about log2(n_codes) bits.
# Narrower segments need more iterations; wider ones need more probes.
_SEGMENT_BITS = 8, 22


class _Segment(NamedTuple):
    word: int
    shift: int
    width: int

    def of(self, code_col: str) -> Column:
        shifted = F.shiftrightunsigned(F.get(code_col, self.word), self.shift)
        return F.coalesce(shifted.bitwiseAND((1 << self.width) - 1), F.lit(0))


def binary_quantize(vector: Column, bits: int) -> Column:
    """Pack a vector into an array of longs in which bit ``i`` is set if component ``i`` is positive.

    Null, NaN and missing components map to 0. A null vector returns null.
    """

    def append_bit(acc: Column, component: Column) -> Column:
        bit = F.when((component > 0) & ~F.isnan(component), 1).otherwise(0)
        return F.shiftleft(acc, 1).bitwiseOR(bit)

    words = [
        F.aggregate(
            F.reverse(F.slice(vector, start + 1, _WORD_BITS)),
            F.lit(0).cast("long"),
            append_bit,
        )
        for start in range(0, bits, _WORD_BITS)
    ]
    return F.when(vector.isNotNull(), F.array(*words))


def find_nearest_neighbors(
    queries_df: DataFrame, items_df: DataFrame, bits: int, k: int = 10
) -> DataFrame:
    """Return the ``k`` nearest items for each query as ``(query_id, rank, item_id, distance)``.

    Both inputs have columns ``(id, code)``, where ``code`` packs ``bits`` bits into an array of longs.
    Ranks start at 1, and ties are broken by ascending id. If there are fewer than ``k`` items, all are
    returned. Rows with a null id or code are dropped, inputs are deduplicated, and other columns are
    ignored.
    """
    if k < 1 or bits < 1:
        raise JobRejectedError("k and bits must be at least 1")
    queries_df = _distinct_valid_codes(queries_df).toDF("query_id", "query")
    index_df = checkpoint_and_release_shuffles(
        _first(_distinct_valid_codes(items_df), k, "code", "id").drop("rank")
    )
    index_size = index_df.count()
    segments = _plan_segments(bits, index_size)

    pending_df = queries_df.select("query", F.lit(bits).alias("bound")).distinct()
    partial_result_dfs, result_dfs = [], []
    for radius in count():
        candidate_dfs = [
            *partial_result_dfs,
            _probe_index(pending_df, index_df, segments, radius),
        ]
        top_k_df = _first(
            reduce(DataFrame.unionByName, candidate_dfs), k, "query", "distance", "id"
        )
        kth_distance = F.max(
            F.when(F.col("rank") == min(k, index_size), F.col("distance"))
        )
        bound = F.coalesce(kth_distance.over(Window.partitionBy("query")), F.lit(bits))
        top_k_df = checkpoint_and_release_shuffles(top_k_df.withColumn("bound", bound))

        is_complete = F.col("bound") < len(segments) * (radius + 1)
        result_dfs.append(top_k_df.filter(is_complete))
        partial_result_dfs = [top_k_df.filter(~is_complete).drop("rank", "bound")]
        bounds_by_query = pending_df.unionByName(
            top_k_df.select("query", "bound")
        ).groupBy("query")
        pending_df = checkpoint_and_release_shuffles(
            bounds_by_query.agg(F.min("bound").alias("bound")).filter(~is_complete)
        )
        if index_size == 0 or pending_df.isEmpty():
            break
    return queries_df.join(reduce(DataFrame.unionByName, result_dfs), "query").select(
        "query_id", "rank", F.col("id").alias("item_id"), "distance"
    )


def _distinct_valid_codes(df: DataFrame) -> DataFrame:
    return df.select("id", "code").dropna().distinct()


def _first(df: DataFrame, k: int, partition_col: str, *order_cols: str) -> DataFrame:
    """Return the top ``k`` rows per group. Spark applies the limit within each task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(partition_col).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _plan_segments(bits: int, n_codes: int) -> list[_Segment]:
    min_width, max_width = _SEGMENT_BITS
    width = min(max(math.log2(n_codes + 1), min_width), max_width)
    segments = []
    for word, start in enumerate(range(0, bits, _WORD_BITS)):
        used_bits = min(bits - start, _WORD_BITS)
        n_segments = math.ceil(used_bits / width)
        offsets = [used_bits * i // n_segments for i in range(n_segments + 1)]
        segments += [
            _Segment(word, low, high - low) for low, high in zip(offsets, offsets[1:])
        ]
    return segments


def _probe_index(
    pending_df: DataFrame, index_df: DataFrame, segments: list[_Segment], radius: int
) -> DataFrame:
    """Return items within each query's ``bound`` whose minimum segment distance equals ``radius``."""
    bit = F.col("bit")
    probes_df = _explode_segments(pending_df, "query", segments).withColumn(
        "bit", F.col("width")
    )
    for remaining_flips in reversed(range(radius)):
        lower_bits = F.when(
            bit > remaining_flips, F.sequence(F.lit(remaining_flips), bit - 1)
        )
        probes_df = probes_df.withColumn("bit", F.explode(lower_bits))
        probes_df = probes_df.withColumn(
            "key", F.col("key").bitwiseXOR(F.expr("shiftleft(1L, bit)"))
        )

    segment_distances = [
        F.bit_count(segment.of("query").bitwiseXOR(segment.of("code")))
        for segment in segments
    ]
    distance = reduce(add, segment_distances)
    # To avoid duplicates, emit an item only from the first segment with the minimum distance.
    probe_orders = [
        dist * len(segments) + i for i, dist in enumerate(segment_distances)
    ]
    current_order = radius * len(segments) + F.col("segment")
    return (
        probes_df.join(
            _explode_segments(index_df, "code", segments), ["segment", "key"]
        )
        .filter(
            (distance <= F.col("bound"))
            & (F.least(current_order, *probe_orders) == current_order)
        )
        .select("query", "id", distance.alias("distance"))
    )


def _explode_segments(
    df: DataFrame, code_col: str, segments: list[_Segment]
) -> DataFrame:
    keys = (
        F.struct(F.lit(i), segment.of(code_col), F.lit(segment.width))
        for i, segment in enumerate(segments)
    )
    keys_array = F.array(*keys).cast(
        "array<struct<segment: int, key: long, width: int>>"
    )
    return df.select("*", F.inline(keys_array))
