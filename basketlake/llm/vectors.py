"""Vector normalisation and clustering for size-bounded blocks within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from basketlake.llm.arrays import flatten_lists

KMEANS_ITERATIONS = 10


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def to_normalised_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length, non-zero vectors to float64 unit rows, prescaling to avoid overflow and underflow."""
    vectors = flatten_lists(column).reshape(len(column), -1).astype(np.float64)
    return normalise_rows(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def spherical_kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` unit centroids to unit vectors. The first rows are the seeds, so row order should be random."""
    centroids = vectors[:k]
    for _ in range(KMEANS_ITERATIONS):
        labels = (vectors @ centroids.T).argmax(axis=1)
        membership = labels == np.unique(labels)[:, None]
        centroids = normalise_rows(membership.astype(vectors.dtype) @ vectors)
    return centroids
