"""Group near-duplicate embeddings by comparing them within spherical k-means cells.

See Abbas et al., SemDeDup, 2023. A vector's primary cell is that of its nearest centroid. To avoid
missing links across cell boundaries, it is also replicated to every cell whose boundary is nearby.
Within a cell, blocked matrix products compare primary vectors with each other and with replicas.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.errors import JobRejectedError
from platecount.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_list_array,
)
from platecount.llm.execution import (
    checkpoint_and_release_shuffles,
    deterministic_sample,
)
from platecount.llm.spherical import fit_centroids, unit_rows
from platecount.llm.tiles import (
    TileComponents,
    partition_by_tile,
    assign_tiles,
    iter_tiles,
    comparison_ranges,
)
from platecount.operators.components import connected_components

BLOCK_ROWS = 4096
_MATMUL_BLOCK_ROWS = 256


@dataclass(frozen=True)
class CellConfig:
    """Settings for partitioning vectors into cells. Sampling is used only to fit the centroids.

    There is one cell per ``size`` vectors, up to ``max_cells``; larger cells are split into more
    tiles. The sample is capped at ``sample_values`` scalar values and at 64 vectors per cell.

    ``reach`` is the distance from a cell boundary within which a vector is replicated, as a
    fraction of the maximum distance between linked vectors. At 0.5 no link can be missed. The
    default, 1.5 / sqrt(dimensions), assumes that differences are spread across dimensions, and
    misses about one in a thousand links at the threshold.
    """

    size: int = 1024
    max_cells: int = 8192
    sample_values: int = 8_000_000
    reach: float | None = None


def find_semantic_duplicate_groups(
    embeddings: DataFrame, threshold: float = 0.95, cells: CellConfig = CellConfig()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``.
    ``n_links`` counts direct links, ``component_id`` is the smallest id in the connected component,
    and ``kept`` is true for the vector with that id.

    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null id are
    never linked. Vectors of different lengths are not linked to each other. Duplicate rows are
    linked like any identical vectors, and rows with the same id share a component. Other columns
    are ignored.
    """
    if not 0 < threshold <= 1:
        raise JobRejectedError("the threshold must be above 0 and at most 1")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < math.inf)
        & F.exists("embedding", lambda value: value != 0)
    )
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.col("embedding")).alias("vector"),
    )
    distinct = vectors_df.dropna().groupBy("vector")
    distinct = distinct.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    points = checkpoint_and_release_shuffles(
        distinct.withColumn("point", F.monotonically_increasing_id())
    )

    tiles = partition_by_tile(
        assign_tiles(_assign_cells(points, threshold, cells), "point", BLOCK_ROWS)
    )
    schema = "point long, n_links long, a long, b long"
    tile_links = checkpoint_and_release_shuffles(
        tiles.mapInArrow(partial(_link_similar_vectors, threshold=threshold), schema)
    )
    degrees = tile_links.groupBy("point").agg(F.sum("n_links").alias("n_links"))

    id_to_point = checkpoint_and_release_shuffles(
        vectors_df.join(points, "vector", "left").drop("vector")
    )
    edges = tile_links.select("a", "b").union(
        id_to_point.select("vec_id", "first_id").dropna()
    )
    roots = connected_components(edges).toDF("vec_id", "root")
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    return (
        id_to_point.join(degrees, "point", "left")
        .join(roots, "vec_id", "left")
        .select(
            "vec_id",
            n_links.alias("n_links"),
            F.coalesce("root", "vec_id").alias("component_id"),
            F.col("root").isNull().alias("kept"),
        )
    )


def _assign_cells(points: DataFrame, threshold: float, cells: CellConfig) -> DataFrame:
    """Return one row per point and assigned ``cell``.

    The ``cells`` column lists all of the point's cells, with the primary cell first.
    """
    n_points, dimensions = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    dimensions = dimensions or 1
    n_cells = min(n_points // cells.size + 1, cells.max_cells)
    sample_size = max(min(64 * n_cells, cells.sample_values // dimensions), 1)
    sample = deterministic_sample(
        points.select("vector"), sample_size, "vector"
    ).toArrow()["vector"]
    unit_vectors = _to_unit_vectors(sample.combine_chunks(), dimensions).astype(
        np.float32
    )
    fitted_centroids = (
        fit_centroids(unit_vectors, n_cells) if len(sample) else np.eye(1, dimensions)
    )
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(fitted_centroids)
    margin_fraction = (
        min(1.5 / math.sqrt(dimensions), 0.5) if cells.reach is None else cells.reach
    )
    margin = margin_fraction * math.sqrt(2 - 2 * threshold)

    def find_cells(vectors: pa.Array) -> pa.Array:
        centroids = broadcast_centroids.value.astype(np.float64)
        cell_lists = []
        for start in range(0, len(vectors), _MATMUL_BLOCK_ROWS):
            cosines = (
                _to_unit_vectors(
                    vectors[start : start + _MATMUL_BLOCK_ROWS], dimensions
                )
                @ centroids.T
            )
            primary = cosines.argmax(axis=1)
            centroid_distances = np.sqrt(
                np.maximum(2 - 2 * centroids[primary] @ centroids.T, 1e-6)
            )
            within_margin = (
                cosines.max(axis=1, keepdims=True) - cosines
                <= margin * centroid_distances
            )
            row, cell = within_margin.nonzero()
            primary_first = cell[np.lexsort((cell != primary[row], row))]
            cell_lists.append(
                to_list_array(
                    primary_first.astype(np.int32),
                    lengths_to_offsets(within_margin.sum(axis=1)),
                )
            )
        return pa.concat_arrays(cell_lists)

    assigned_df = checkpoint_and_release_shuffles(
        points.withColumn("cells", F.arrow_udf(find_cells, "array<int>")("vector"))
    )
    return assigned_df.withColumn("cell", F.explode("cells")).withColumns(
        {
            "group": F.xxhash64("cell", F.size("vector")),
            "passive": F.col("cell") != F.col("cells")[0],
            "weight": F.lit(1),
        }
    )


def _to_unit_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix of L2-normalized rows, zero-padded to ``dimensions``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.zeros(len(vectors) * dimensions)
    values[concat_ranges(np.arange(len(vectors)) * dimensions, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return unit_rows(values.reshape(-1, dimensions))


def _link_similar_vectors(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked row's link count and its component's minimum id, computed per tile."""
    for tile in iter_tiles(batches):
        vectors = _to_unit_vectors(tile["vector"], len(tile["vector"][0]))
        copies, (range_start, range_end) = tile["copies"].to_numpy(), comparison_ranges(
            tile
        )
        primary_codes, in_earlier_cell = _find_earlier_shared_cells(tile)
        n_links = np.zeros(len(tile), np.int64)
        components = TileComponents(len(tile))
        query_rows = np.flatnonzero(range_start < range_end)
        for block in np.split(
            query_rows, range(_MATMUL_BLOCK_ROWS, len(query_rows), _MATMUL_BLOCK_ROWS)
        ):
            start = range_start[block].min(initial=len(tile))
            is_similar = vectors[block] @ vectors[start:].T >= threshold
            is_similar &= np.arange(start, len(tile)) >= range_start[block, None]
            has_match = is_similar.any(axis=1)
            for row, match_mask in zip(block[has_match], is_similar[has_match]):
                neighbours = start + np.flatnonzero(match_mask)
                neighbours = neighbours[
                    ~in_earlier_cell[row, primary_codes[neighbours]]
                ]
                n_links[row] += copies[neighbours].sum()
                n_links[neighbours] += copies[row]
                components.link(row, neighbours)
        ids = tile["first_id"].to_numpy()
        columns = {
            "point": tile["point"],
            "n_links": n_links,
            "a": ids,
            "b": components.lowest(ids),
        }
        yield pa.record_batch(columns).filter(n_links > 0)


def _find_earlier_shared_cells(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a code for each row's primary cell and a row-by-code membership mask.

    The mask marks the primary cells numbered below the current cell that each row is assigned to.
    Two vectors replicated to each other's primary cell are compared twice, so their link is counted
    only in the lower-numbered cell.
    """
    cells = tile["cells"].flatten().to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(tile["cells"]).to_numpy())
    primary_cells, primary_codes = np.unique(cells[offsets[:-1]], return_inverse=True)
    is_earlier = (cells < tile["cell"][0].as_py()) & np.isin(cells, primary_cells)
    in_earlier_cell = np.zeros((len(tile), len(primary_cells)), bool)
    in_earlier_cell[
        offsets_to_row_indices(offsets)[is_earlier],
        np.searchsorted(primary_cells, cells[is_earlier]),
    ] = True
    return primary_codes, in_earlier_cell
