"""Spherical k-means on a sample that fits in memory (Dhillon and Modha, 2001)."""

from __future__ import annotations

import numpy as np

_BLOCK_ROWS = 1024


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. All-zero rows are left unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the centroid with the highest cosine similarity to each point."""
    blocks = np.split(points, range(_BLOCK_ROWS, len(points), _BLOCK_ROWS))
    return np.concatenate([(block @ centroids.T).argmax(axis=1) for block in blocks])


def fit_centroids(points: np.ndarray, k: int, passes: int = 10) -> np.ndarray:
    """Fit up to ``k`` unit-length centroids to normalized ``points``, dropping empty clusters.

    Callers only need similar points grouped together, not an optimal clustering, so a few
    iterations are enough.
    """
    centroids = points[np.random.default_rng(0).permutation(len(points))[:k]]
    for _ in range(passes):
        assignments = nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        centroids = unit_rows(sums[np.unique(assignments)])
    return centroids
