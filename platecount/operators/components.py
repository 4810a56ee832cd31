"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., Connected Components in MapReduce and Beyond, 2014. Long chains shrink
geometrically, and each step is a min aggregation and a join, so no task has to hold a node's
full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.execution import materialize
from platecount.operators.joins import aggregate_for_skew_join


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for edges ``(a, b)``, where root is the component's smallest node.

    Roots and isolated nodes have no row of their own.
    """
    edges = materialize(
        raw_edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _with_min_neighbor(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the minimum of the given endpoint and its neighbours."""
    min_neighbors = aggregate_for_skew_join(edges, "high", F.min("low")).toDF(
        endpoint_col, "lowest"
    )
    return edges.join(min_neighbors, endpoint_col, "left").withColumn(
        "lowest", F.coalesce("lowest", endpoint_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbor(edges, "low").select("high", F.col("lowest").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    star_edges = _with_min_neighbor(edges, "high").select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )
    return star_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a root or has exactly one edge, which points to a root."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
