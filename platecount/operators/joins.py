"""Join and union helpers.

A DataFrame is broadcast only after a size check. Otherwise Spark uses a shuffle join and splits
skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platecount.execution import (
    MAX_BROADCAST_ROWS,
    distribute,
    is_broadcastable,
    materialize,
    get_shuffle_partitions,
)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``df`` on all columns of ``keys_df``. Rows are never duplicated."""
    return df.join(keys_df, keys_df.columns, "left_semi").select(*df.columns)


def aggregate_for_skew_join(
    df: DataFrame, key_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key_col`` for a later join in which that key may be skewed.

    Spark splits a hot key only if both sides come directly from a shuffle, and it would skip this
    side's shuffle if it recognised the existing partitioning. Wrapping the key in an equivalent
    expression forces that shuffle.
    """
    opaque_key = F.when(F.isnotnull(key_col), F.col(key_col))
    return df.groupBy(key_col).agg(*aggregates).withColumn(key_col, opaque_key)


def semi_join_if_broadcastable(facts: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply :func:`semi_join` if ``keys_df`` is broadcastable; otherwise return ``facts`` as is.

    Intended as a pre-filter for callers that drop unmatched rows after aggregation anyway.
    """
    return (
        semi_join(facts, F.broadcast(keys_df)) if is_broadcastable(keys_df) else facts
    )


def semi_join_with_time_pushdown(
    large_df: DataFrame, selected_df: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Semi join ``large_df`` on ``key_col`` to ``selected_df``, whose rows tend to be recent.

    The earliest selected ``time_col`` value is pushed down to the scan, so older rows are not read.
    """
    keys_df = materialize(selected_df.select(key_col, time_col))
    n_keys, min_time = keys_df.agg(F.count("*"), F.min(time_col).cast("string")).first()
    if n_keys == 0:
        return large_df.limit(0)
    keys_df = keys_df.select(key_col)
    recent_df = large_df.filter(
        F.col(time_col) >= F.lit(min_time).cast(large_df.schema[time_col].dataType)
    )
    return semi_join(
        recent_df, F.broadcast(keys_df) if n_keys <= MAX_BROADCAST_ROWS else keys_df
    )


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left anti join ``df`` on all columns of ``keys_df``, using null-safe equality."""
    key_cols = keys_df.columns
    conditions = [F.col(name).eqNullSafe(F.col(f"member_{name}")) for name in key_cols]
    return df.join(
        keys_df.toDF(*(f"member_{name}" for name in key_cols)), conditions, "left_anti"
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def map_fuel_labels(df: DataFrame, label_col: str, fuel_labels: DataFrame) -> DataFrame:
    """Replace the publisher's fuel label with its ``fuel_type``, which is null if unmapped."""
    renamed_df = df.withColumnRenamed(label_col, "source_label")
    return renamed_df.join(fuel_labels, "source_label", "left").drop("source_label")


def explode_by_maker(facts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Emit each fact row once per ``maker`` that lists its make, plus once with a null maker.

    The null maker represents the whole market, so a single aggregation produces both the
    per-maker sums and the market total.
    """
    makers_by_make = aliases.groupBy(F.col("spelling").alias("make")).agg(
        F.collect_set("maker").alias("makers")
    )
    makers_with_total = F.array_append(
        F.coalesce("makers", F.array()), F.lit(None).cast("string")
    )
    return facts.join(makers_by_make, "make", "left").select(
        *facts.columns, F.explode(makers_with_total).alias("maker")
    )


def salted_join(
    requests: DataFrame, results: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join requests to their results, salting the join key to spread hot keys across tasks.

    Requests are small but their results are large, so Spark's skew handling, which is based on
    input sizes, would not detect the skew. Results are replicated only to salts that request them.
    """
    salt = F.pmod(
        F.xxhash64("request_id"), F.lit(get_shuffle_partitions(requests.sparkSession))
    )
    salted_requests = requests.withColumn("salt", salt)
    join_keys = [*on, "salt"]
    replicated_results = results.join(
        salted_requests.select(*join_keys).distinct(), list(on)
    )
    return replicated_results.join(
        distribute(salted_requests, *join_keys).hint("merge"), join_keys
    ).drop("salt")
