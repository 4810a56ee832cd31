"""Tests for near-duplicate embedding detection against all-pairs cosine similarity."""

import math

import numpy as np
import pyarrow as pa

from platecount.llm import semantic_duplicates
from platecount.llm.semantic_duplicates import (
    CellConfig,
    find_semantic_duplicate_groups,
)
from platecount.llm.spherical import fit_centroids, nearest_centroids, unit_rows
from tests.llm.corpus import reference_components, table, with_colliding_columns
from tests.support.compare import collect_rows


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return table(spark, schema, rows)


def reference_groups(vectors: np.ndarray) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.95
    component_ids = reference_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(normalized))
    ]


def test_links_across_cells_and_blocks_are_counted_once(
    spark, monkeypatch, small_batches
):
    monkeypatch.setattr(semantic_duplicates, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(1)
    background = rng.normal(size=(300, 5))
    dense_cluster = background[0] + rng.normal(0, 0.2, (150, 5))
    vectors = rng.permutation(
        np.vstack([background, dense_cluster, dense_cluster[:20], dense_cluster[:5]])
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    assert collect_rows(
        find_semantic_duplicate_groups(df, cells=CellConfig(size=30))
    ) == reference_groups(vectors)


def test_recall_near_threshold_in_high_dimensions(spark):
    rng = np.random.default_rng(2)
    base = unit_rows(rng.normal(size=(1500, 64)))
    noise = rng.normal(size=(1500, 64))
    orthogonal = unit_rows(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    vectors = np.vstack([base, 0.951 * base + math.sqrt(1 - 0.951**2) * orthogonal])
    df = embeddings(spark, enumerate(vectors.tolist()))
    n_links = (
        find_semantic_duplicate_groups(df, cells=CellConfig(size=50))
        .toArrow()["n_links"]
        .to_numpy()
    )
    assert n_links.max() == 1
    assert n_links.mean() >= 0.995


def test_handles_edge_case_vectors(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    singletons += [[1.0, 1.0, 0.0], [-1.0, -1.0]]
    duplicates = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
    ]
    df = embeddings(spark, [*enumerate(singletons), *duplicates, (None, [1.0, 1.0])])
    assert collect_rows(
        find_semantic_duplicate_groups(with_colliding_columns(df, "n_links"))
    ) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(len(singletons))),
        *((n, 3, 20, n == 20) for n, _ in duplicates),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_semantic_duplicate_groups(embeddings(spark, [])).isEmpty()


def test_centroids_equal_normalized_cell_means():
    points = unit_rows(np.random.default_rng(3).normal(size=(200, 3)))
    centroids = fit_centroids(points, 5, passes=100)
    cells = nearest_centroids(points, centroids)
    means = unit_rows(
        np.array([points[cells == cell].mean(axis=0) for cell in range(5)])
    )
    np.testing.assert_allclose(centroids, means)
