"""Deterministic k-means that is independent of row order and partitioning.

MLlib samples its initial centroids per partition. Here they are selected by hash, and sums use
fixed-point decimals, so summation order does not matter. Multiple initializations run together:
each iteration is a single aggregation, and only the centroids are collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_NUM_INITS = 12

# Stop once an iteration reduces the cost by less than this fraction, which guarantees termination.
_MIN_IMPROVEMENT = 0.005

_FIXED_POINT = "decimal(38, 9)"

Centroids = list[list[float]]


@dataclass(frozen=True)
class _KMeansRun:
    """The ``centres`` of non-empty clusters, their ``means``, and the total squared distance."""

    centres: Centroids
    means: Centroids
    cost: float


def assign_kmeans_clusters(
    df: DataFrame, key_col: str, feature_cols: Sequence[str], k: int
) -> DataFrame:
    """Add a ``cluster`` label from 1 to at most ``k``, ordered by the mean of the last feature.

    ``df`` is read once per iteration and should be materialized.
    """
    centroid_sets = _init_centroids(df, key_col, feature_cols, k)
    if not centroid_sets:
        return df.withColumn("cluster", F.lit(1))
    nearest = _nearest_centroid(feature_cols, k)
    prev_cost = float("inf")
    while True:
        runs = _assign_to_centroids(df, feature_cols, nearest, centroid_sets)
        best_run = min(runs, key=lambda run: run.cost)
        if best_run.cost >= prev_cost * (1 - _MIN_IMPROVEMENT):
            break
        prev_cost = best_run.cost
        centroid_sets = [run.means for run in runs]

    sorted_means = sorted(best_run.means, key=lambda mean: mean[::-1])
    labels = F.lit([sorted_means.index(mean) + 1 for mean in best_run.means])
    return _with_centroids(df, [best_run.centres]).select(
        *df.columns, labels[nearest["slot"]].alias("cluster")
    )


def _init_centroids(
    df: DataFrame, key_col: str, feature_cols: Sequence[str], k: int
) -> list[Centroids]:
    """For each initialization, hash the rows into ``k`` buckets and pick one row per bucket."""
    replicated_df = df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.lit(_NUM_INITS - 1)))
    )
    row_hash = F.xxhash64(key_col, "start")
    centroids_df = replicated_df.groupBy(
        "start", F.pmod(row_hash, F.lit(k)).alias("slot")
    ).agg(F.min_by(F.array(*feature_cols), row_hash).alias("centre"))
    return [
        [row.centre for row in init_rows]
        for init_rows in _collect_by_init(centroids_df)
    ]


def _assign_to_centroids(
    df: DataFrame,
    feature_cols: Sequence[str],
    nearest: Column,
    centroid_sets: list[Centroids],
) -> list[_KMeansRun]:
    """Assign each row to its nearest centroid, for all initializations in one pass."""

    def fixed_point_sum(col_name: str) -> Column:
        return F.sum(F.col(col_name).cast(_FIXED_POINT)).cast("double")

    clusters_df = (
        _with_centroids(df, centroid_sets)
        .withColumn("nearest", nearest)
        .groupBy("start", "nearest.slot")
        .agg(
            F.array(
                *(fixed_point_sum(name) / F.count("*") for name in feature_cols)
            ).alias("mean"),
            fixed_point_sum("nearest.distance").alias("cost"),
        )
    )
    return [
        _KMeansRun(
            [centroid_sets[row.start][row.slot] for row in init_rows],
            [row.mean for row in init_rows],
            sum(row.cost for row in init_rows),
        )
        for init_rows in _collect_by_init(clusters_df)
    ]


def _with_centroids(df: DataFrame, centroid_sets: list[Centroids]) -> DataFrame:
    """Replicate each row per initialization, adding its ``start`` index and ``centres``.

    The centroids are passed as a single literal, so updating them does not require new codegen.
    """
    centroids_lit = F.from_json(
        F.lit(json.dumps(centroid_sets)), "array<array<array<double>>>"
    )
    return df.select("*", F.posexplode(centroids_lit).alias("start", "centres"))


def _nearest_centroid(feature_cols: Sequence[str], k: int) -> Column:
    """Return the squared ``distance`` and index (``slot``) of the nearest of up to ``k`` centroids."""

    def squared_distance(centroid: Column) -> Column:
        return sum(
            (F.col(name) - centroid[axis]) ** 2
            for axis, name in enumerate(feature_cols)
        )

    distances = F.array(*(squared_distance(F.get("centres", i)) for i in range(k)))
    min_distance = F.array_min(distances)
    nearest_index = (F.array_position(distances, min_distance) - 1).cast("int")
    return F.struct(min_distance.alias("distance"), nearest_index.alias("slot"))


def _collect_by_init(clusters_df: DataFrame) -> list[list[Row]]:
    """Collect the rows of each initialization (at most ``k``), sorted by ``slot``."""
    sorted_rows = sorted(clusters_df.collect(), key=lambda row: (row.start, row.slot))
    return [
        list(init_rows)
        for _, init_rows in groupby(sorted_rows, key=lambda row: row.start)
    ]
