"""Exact edit-distance matching using equi-joins instead of all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_by_edit_distance(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_distance: int
) -> DataFrame:
    """Join rows whose strings are at most ``max_distance`` edits apart, and add ``distance``.

    Each right string is split into ``max_distance + 1`` segments. The edits must leave one segment
    intact and can shift it by at most ``max_distance`` positions, so comparing only strings that
    share a segment misses no match (Li et al., Pass-Join, 2011). A pair that shares several
    segments produces duplicate rows.
    """
    segment_ids = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))

    def segment_start(segment_id: Column) -> Column:
        return F.floor(F.col("cut_length") * segment_id / (max_distance + 1)).cast(
            "int"
        )

    def extract_segment(text_col: str, offset: Column) -> Column:
        segment_id = F.col("piece")
        return F.substring(
            text_col,
            offset + 1,
            segment_start(segment_id + 1) - segment_start(segment_id),
        )

    def explode_range(midpoint: Column) -> Column:
        return F.explode(
            F.sequence(
                F.greatest(midpoint - max_distance, F.lit(0)), midpoint + max_distance
            )
        )

    index_df = (
        right.withColumn("cut_length", F.length(right_col))
        .withColumn("piece", segment_ids)
        .withColumn(
            "piece_text", extract_segment(right_col, segment_start(F.col("piece")))
        )
    )
    probe_df = (
        left.withColumn("cut_length", explode_range(F.length(left_col)))
        .withColumn("piece", segment_ids)
        .withColumn("piece_offset", explode_range(segment_start(F.col("piece"))))
        .withColumn("piece_text", extract_segment(left_col, F.col("piece_offset")))
    )
    return (
        probe_df.join(index_df, ["cut_length", "piece", "piece_text"])
        .select(*left.columns, *right.columns)
        .withColumn("distance", F.levenshtein(left_col, right_col))
        .filter(F.col("distance") <= max_distance)
    )


def find_one_edit_edges(
    df: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Return edges ``(a, b)`` connecting strings in a group that differ by exactly one edit.

    Patterns are generated by substituting or inserting a wildcard at each position. Two strings
    share a pattern if and only if they are one edit apart. The strings matching a pattern (at most
    the alphabet size plus one) are linked to the smallest of them. Patterns are generated once per
    distinct string, and only shared ones are joined back to the groups. Strings must not contain
    ``?``.
    """
    position = F.col("at")

    def with_wildcard(n_replaced: int) -> Column:
        return F.concat(
            F.left(text_col, position),
            F.lit("?"),
            F.substr(text_col, position + 1 + n_replaced),
        )

    def find_shared_patterns(patterns_df: DataFrame, *keys: str) -> DataFrame:
        grouped_df = patterns_df.groupBy(*keys).agg(
            F.collect_set(text_col).alias("texts")
        )
        return grouped_df.filter(F.size("texts") > 1)

    shared_patterns_df = (
        df.select(text_col)
        .distinct()
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length(text_col))))
        .withColumn("pattern", F.explode(F.array(with_wildcard(0), with_wildcard(1))))
        .transform(find_shared_patterns, "pattern")
        .select("pattern", F.explode("texts").alias(text_col))
    )
    return find_shared_patterns(
        df.join(shared_patterns_df, text_col), *group_cols, "pattern"
    ).select(F.explode("texts").alias("a"), F.array_min("texts").alias("b"))
