"""Assign vectors to overlapping, size-bounded clusters so that nearby vectors share at least one cluster."""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.staging import store, checkpoint_for_join, checkpoint_with_metrics
from basketlake.llm.vectors import spherical_kmeans, to_normalised_matrix
from basketlake.operators.frames import top_per_group, union_all

# Maximum number of vectors sampled per cell to fit centroids. All vectors are then assigned.
SAMPLE_PER_CELL = 8192
MIN_CENTROIDS, MAX_CENTROIDS = 3, 256
# Target a quarter of the maximum cell size, because cluster sizes are uneven.
CELL_SPLIT_FACTOR = 4
ASSIGNMENT_BATCH_SIZE = 8192


def assign_overlapping_cells(
    points: DataFrame,
    min_cosine: float,
    overlap: int,
    max_size: int,
    dense_radius_factor: float,
) -> DataFrame:
    """Return one ``key, copies, vector`` row per point and assigned ``cell``, with the cell's ``size``.

    Each input cell is clustered, and each point is assigned to its nearest centroid and up to ``overlap`` - 1
    others whose boundary is nearby. Cells larger than ``max_size`` are reclustered as long as each pass halves
    them. A cell that remains oversized is a single dense group and must not be split. A cluster is dense if the
    nearest 25% of its points are within ``dense_radius_factor`` times the distance threshold of its centroid.

    A point is ``central`` if it is within half the angular threshold of its centroid. It is then assigned to no
    sibling cell, and meets ``min_cosine`` with every other central point in its cell.
    """
    radius = math.sqrt(2 - 2 * min_cosine)
    vector_type = dict(points.dtypes)["vector"]

    def fit_cell(sample: pa.Table) -> pa.Table:
        return _fit_centroids(
            sample, radius, dense_radius_factor, CELL_SPLIT_FACTOR * overlap / max_size
        )

    size = F.count("*").alias("size")
    finished = []
    pending = with_cell_aggregates(points, size)
    for level in count():
        with_sample_key = pending.withColumn("draw", F.xxhash64(F.lit(level), "key"))
        sample = top_per_group(with_sample_key, ["cell"], ["draw"], SAMPLE_PER_CELL)
        centroids = store(
            sample.groupBy("cell").applyInArrow(
                fit_cell, "cell string, size long, centroids binary"
            )
        )
        num_slices = F.ceil(F.col("size") / ASSIGNMENT_BATCH_SIZE)
        salted = pending.select(
            "cell",
            F.pmod(F.xxhash64("key"), num_slices).alias("slice"),
            "key",
            "copies",
            "vector",
        )
        replicated_centroids = centroids.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
        )
        assigned = store(
            salted.groupBy("cell", "slice")
            .cogroup(replicated_centroids.groupBy("cell", "slice"))
            .applyInArrow(
                lambda rows, centre: _assign_to_cells(rows, centre, radius, overlap),
                f"key long, copies long, vector {vector_type}, cell string, central boolean, parent_size long",
            )
        )
        with_size = with_cell_aggregates(assigned, size)
        should_split = (F.col("size") > max_size) & (
            2 * F.col("size") <= F.col("parent_size")
        )
        finished.append(with_size.filter(~should_split).drop("parent_size"))
        pending, metrics = checkpoint_with_metrics(
            with_size.filter(should_split).drop("parent_size")
        )
        if not metrics["rows"]:
            return union_all(finished)


def with_cell_aggregates(points: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the given aggregates per cell and join them to each point."""
    return points.join(
        checkpoint_for_join(
            points.groupBy("cell").agg(*aggregates), "80 + octet_length(cell)"
        ),
        "cell",
    )


def _fit_centroids(
    sample: pa.Table,
    radius: float,
    dense_radius_factor: float,
    centroids_per_point: float,
) -> pa.Table:
    """Fit centroids, deduplicating dense clusters within a few radii so that no boundary splits a dense group.

    Sparse clusters are always retained. Their centroids are also close when all vectors share a direction, as
    most models' embeddings do, and merging them would put the entire table in one cell.
    """
    size = sample["size"][0].as_py()
    num_centroids = min(
        max(math.ceil(size * centroids_per_point), MIN_CENTROIDS), MAX_CENTROIDS
    )
    vectors = to_normalised_matrix(sample.sort_by("draw")["vector"])
    centroids = spherical_kmeans(vectors, num_centroids)
    is_dense = (
        _compute_cluster_radii(vectors, centroids)
        <= dense_radius_factor * radius + 1e-6
    )
    too_close = np.tril(
        2 - 2 * centroids @ centroids.T <= min(2 * radius, 0.5) ** 2 + 1e-9, -1
    )
    deduplicated = centroids[~(is_dense & too_close[:, is_dense].any(axis=1))]
    return pa.table(
        {
            "cell": sample["cell"][:1],
            "size": [size],
            "centroids": [deduplicated.tobytes()],
        }
    )


def _compute_cluster_radii(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the 25th percentile distance from each centroid to its vectors, or 0 for an empty cluster."""
    similarities = vectors @ centroids.T
    labels = similarities.argmax(axis=1)
    distances = np.sqrt((2 - 2 * similarities.max(axis=1)).clip(0))
    radii = np.zeros(len(centroids))
    for label in np.unique(labels):
        radii[label] = np.quantile(distances[labels == label], 0.25)
    return radii


def _assign_to_cells(
    rows: pa.Table, centre: pa.Table, radius: float, overlap: int
) -> pa.Table:
    """Assign each point to its nearest cell and, unless it is central, to up to ``overlap`` - 1 neighbouring cells.

    A margin of half the radius is enough: if two close points straddle a boundary, one is within that distance of it.
    """
    row_indices = np.empty(0, np.int64)
    child_ids = np.empty(0, np.int64)
    is_central = np.empty(0, bool)
    if rows.num_rows:
        vectors = to_normalised_matrix(rows["vector"])
        centroids = np.frombuffer(centre["centroids"][0].as_py()).reshape(
            -1, vectors.shape[1]
        )
        similarities = vectors @ centroids.T
        nearest = np.argsort(-similarities, axis=1)[:, :overlap]
        similarity_gaps = similarities.max(axis=1, keepdims=True) - np.take_along_axis(
            similarities, nearest, axis=1
        )
        centroid_distances = np.sqrt((2 - 2 * centroids @ centroids.T).clip(0))[
            nearest[:, :1], nearest
        ]
        is_central = similarities.max(axis=1) >= math.sqrt(1 - radius**2 / 4) + 1e-9
        similarity_gaps[is_central, 1:] = np.inf
        row_indices, ranks = np.nonzero(
            similarity_gaps <= centroid_distances * radius / 2
        )
        child_ids = nearest[row_indices, ranks]
    cells = pc.binary_join_element_wise(
        centre["cell"][0], pa.array(child_ids).cast(pa.string()), "/"
    )
    assigned = (
        rows.select(["key", "copies", "vector"])
        .take(row_indices)
        .append_column("cell", cells)
    )
    assigned = assigned.append_column("central", pa.array(is_central[row_indices]))
    return assigned.append_column(
        "parent_size", pa.repeat(centre["size"][0], len(row_indices))
    )
