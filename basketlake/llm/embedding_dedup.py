"""Near-duplicate embedding detection using range search on a robust-pruned graph built over overlapping shards.

1. Deduplicate identical vectors into points, and cluster the points into overlapping cells.
2. Build one graph per shard, then merge each point's adjacency lists across its shards.
3. Query the merged graph for every point, shard by shard, and verify the candidates in double precision.
4. Audit recall against brute force, both micro-averaged over links and macro-averaged over points. Unless both
   clearly meet the target, retry with larger index parameters.

Tasks return link counts and a spanning forest, never the pairs. In a dense group too large for a shard, the
points near its centre all link by the triangle inequality, so they are counted without a search. The group is
split into parts, and each part of the non-core points forms a shard with every part. This is quadratic only for
a group that is both very large and about as wide as the threshold, where each pair must be checked individually.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from basketlake.llm.arrays import flatten_lists
from basketlake.llm.proximity_graph import (
    build_edges,
    paired_cosines,
    build_undirected_graph,
    greedy_search,
)
from basketlake.llm.staging import KeyedRows, repartition_for_compute, store
from basketlake.llm.vector_cells import assign_overlapping_cells, with_cell_aggregates
from basketlake.llm.vectors import to_normalised_matrix
from basketlake.operators.graph import connected_components

ATTEMPTS = 3
DOUBLED_ON_RETRY = ("degree", "beam", "overlap", "dense_radii")
AUDIT_BLOCK_SIZE = 2048
# The search runs in single precision, so widen its range slightly to allow for rounding error.
SEARCH_TOLERANCE = 1e-4

_SHARD_KEY = ("cell", "low_part", "high_part")
_SHARD_SCHEMA = "cell string, low_part long, high_part long"


class RecallError(RuntimeError):
    """Raised when recall is still below the required minimum after all retries."""


@dataclass(frozen=True)
class GraphIndex:
    """Graph build and search parameters. The recall audit samples rows whose id is divisible by ``audit_every``.

    Clustering never splits a group that lies within ``dense_radii`` times the link distance of its centre.
    """

    degree: int = 16
    beam: int = 16
    alpha: float = 1.2
    overlap: int = 2
    shard_size: int = 4096
    audit_every: int = 50
    min_recall: float = 0.9
    dense_radii: float = 1.0


def find_near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.98,
    index: GraphIndex = GraphIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` and ``kept``, plus the run's overall ``audit_recall``.

    Two rows link if their cosine similarity is at least ``min_cosine`` and, when ``within`` names a column, they
    have the same non-null value in it. ``component_id`` is the smallest id in the connected component, and that
    row is kept. Vectors that are null, empty or zero, or contain a null or non-finite element, have no links, and
    vectors of different lengths never link. Rows with a null or duplicate id are treated as separate vectors, and
    null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    keyed = KeyedRows(df, id_column, vector_column)
    points, members = _deduplicate_vectors(
        keyed, vector_column, within, index.audit_every
    )
    ground_truth = store(_count_links_brute_force(points, min_cosine))
    for _ in range(ATTEMPTS):
        clustered = assign_overlapping_cells(
            points, min_cosine, index.overlap, index.shard_size, index.dense_radii
        )
        cells = _mark_core_points(clustered, index.shard_size)
        partial_links = store(
            _search(
                _assign_shards(cells, index.shard_size), min_cosine, index
            ).unionByName(_count_core_links(cells))
        )
        links = partial_links.groupBy("key").agg(F.sum("links").alias("links"))
        recall, standard_error = _audit(links, ground_truth)
        macro_recall, macro_standard_error = _estimate_recall(links, ground_truth)
        if (
            min(recall - 2 * standard_error, macro_recall - 2 * macro_standard_error)
            >= index.min_recall
        ):
            break
        index = replace(
            index, **{name: 2 * getattr(index, name) for name in DOUBLED_ON_RETRY}
        )
    if min(recall, macro_recall) < index.min_recall:
        raise RecallError(
            f"recall is {recall:.3f} by link and {macro_recall:.3f} by point after {ATTEMPTS} attempts,"
            f" and both must reach {index.min_recall}"
        )

    components = connected_components(
        partial_links.selectExpr("key AS src", "root AS dst")
    ).toDF("key", "component")
    point_results = store(
        links.join(components, "key").withColumnRenamed("key", "point")
    )
    row_results = (
        keyed.rows.select("key", keyed[id_column].alias("id"))
        .join(members.join(point_results, "point", "left"), "key", "left")
        .withColumn("component", F.coalesce("component", "point", "key"))
    )
    return keyed.with_id(row_results, "component", "component_id").select(
        F.col("id").alias(id_column),
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links"),
        "component_id",
        F.expr("key = component AS kept"),
        F.lit(recall).alias("audit_recall"),
    )


def _audit(links: DataFrame, ground_truth: DataFrame) -> tuple[float, float]:
    """Return micro-averaged recall on the audited points and its standard error. With no true links, recall is 1."""
    audited = ground_truth.filter("true_links > 0").join(links, "key", "left")
    found_links, true_links, num_points = audited.selectExpr(
        "coalesce(sum(links), 0)", "sum(true_links)", "count(*)"
    ).first()
    if not num_points:
        return 1.0, 0.0
    recall = min(found_links / true_links, 1.0)
    return recall, math.sqrt(recall * (1 - recall) / num_points)


def _estimate_recall(links: DataFrame, ground_truth: DataFrame) -> tuple[float, float]:
    """Return macro-averaged recall and its standard error. Audited points count equally, even in dense groups."""
    audited = ground_truth.filter("true_links > 0").join(links, "key", "left")
    recall, num_points = audited.selectExpr(
        "avg(least(coalesce(links, 0) / true_links, 1))", "count(*)"
    ).first()
    if not num_points:
        return 1.0, 0.0
    return recall, math.sqrt(recall * (1 - recall) / num_points)


def _deduplicate_vectors(
    keyed: KeyedRows, vector_column: str, within: str | None, audit_every: int
) -> tuple[DataFrame, DataFrame]:
    """Return each group's distinct valid vectors with their smallest ``key``, and each valid row's ``point``."""
    vector = keyed[vector_column]
    if keyed.rows.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    group_key = F.hex(keyed[within].cast("string")) if within else F.lit("")
    valid_rows = keyed.rows.filter(
        is_finite & F.exists(vector, lambda x: x != 0) & group_key.isNotNull()
    ).select(
        "key",
        F.concat_ws(":", F.size(vector), group_key).alias("cell"),
        vector.alias("vector"),
    )
    points = store(
        valid_rows.groupBy("cell", "vector").agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            F.bool_or(F.col("key") % audit_every == 0).alias("audited"),
        )
    )
    duplicates = valid_rows.join(
        points.filter("copies > 1").withColumnRenamed("key", "point"),
        ["cell", "vector"],
    )
    singletons = points.filter("copies = 1").withColumn("point", F.col("key"))
    return points, duplicates.select("key", "point", "copies").unionByName(
        singletons.select("key", "point", "copies")
    )


def _mark_core_points(cells: DataFrame, shard_size: int) -> DataFrame:
    """Flag the central points of oversized cells as ``in_core`` and add each cell's ``core`` statistics."""
    marked = cells.withColumn(
        "in_core", F.col("central") & (F.col("size") > shard_size)
    )
    if marked.filter("in_core").count():
        # Exclude points assigned to multiple cells at earlier levels, as their pairs could be double-counted.
        single_cell_flags = marked.groupBy("key").agg((F.count("*") == 1).alias("once"))
        marked = store(
            marked.join(single_cell_flags, "key").withColumn(
                "in_core", F.expr("in_core AND once")
            )
        )
    core_stats_sql = "count_if(in_core) AS size, sum(if(in_core, copies, 0)) AS copies, min(if(in_core, key, NULL)) AS root"
    return with_cell_aggregates(marked, F.expr(f"struct({core_stats_sql}) AS core"))


def _count_core_links(cells: DataFrame) -> DataFrame:
    return cells.filter("in_core AND core.size > 1").selectExpr(
        "key", "core.copies - copies AS links", "core.root"
    )


def _assign_shards(cells: DataFrame, shard_size: int) -> DataFrame:
    """Assign one shard per cell. Hash oversized cells into parts (core parts last), one shard per pair of parts."""
    num_core_parts = F.expr(f"ceil(2 * core.size / {shard_size})")
    num_outer_parts = F.expr(
        f"if(size <= {shard_size}, 1, ceil(2 * (size - core.size) / {shard_size}))"
    )
    key_hash = F.xxhash64("key")
    in_core = F.col("in_core")
    part = F.when(
        in_core, num_outer_parts + F.pmod(key_hash, num_core_parts)
    ).otherwise(F.pmod(key_hash, num_outer_parts))
    num_partners = num_outer_parts + F.when(in_core, 0).otherwise(num_core_parts)
    return (
        cells.filter(num_partners > 0)
        .withColumn("part", part)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumns(
            {
                "low_part": F.least("part", "partner"),
                "high_part": F.greatest("part", "partner"),
            }
        )
        .select(*_SHARD_KEY, "part", "key", "copies", "vector")
    )


def _search(shards: DataFrame, min_cosine: float, index: GraphIndex) -> DataFrame:
    """Return the ``key``, ``links`` count and component ``root`` of each linked point within each shard."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        vectors = to_normalised_matrix(shard["vector"]).astype(np.float32)
        sources, targets = build_edges(vectors, index.degree, index.beam, index.alpha)
        offsets = pa.array(
            np.searchsorted(sources, np.arange(shard.num_rows + 1)), pa.int32()
        )
        neighbours = pa.ListArray.from_arrays(offsets, shard["key"].to_numpy()[targets])
        return shard.select(["key", *_SHARD_KEY]).append_column(
            "neighbours", neighbours
        )

    def search_shard(shard: pa.Table, adjacency: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        adjacency = adjacency.sort_by("key")
        for name in ("neighbours", "cells"):
            shard = shard.append_column(name, adjacency[name])
        return _find_shard_links(shard, min_cosine, index.beam)

    def group_by_shard(df: DataFrame) -> GroupedData:
        return repartition_for_compute(df, *_SHARD_KEY).groupBy(*_SHARD_KEY)

    shard_graphs = group_by_shard(shards).applyInArrow(
        build_shard_graph, f"key long, {_SHARD_SCHEMA}, neighbours array<long>"
    )
    merged_graph = shard_graphs.groupBy("key").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"),
        F.collect_set("cell").alias("cells"),
        F.collect_list(F.struct(*_SHARD_KEY)).alias("shards"),
    )
    # Send the merged adjacency lists back to the shards, reusing the existing shuffle of the vectors.
    adjacency = merged_graph.select("key", "neighbours", "cells", F.inline("shards"))
    return (
        group_by_shard(shards)
        .cogroup(group_by_shard(adjacency))
        .applyInArrow(search_shard, "key long, links long, root long")
    )


def _find_shard_links(shard: pa.Table, min_cosine: float, beam: int) -> pa.Table:
    keys = shard["key"].to_numpy()
    copies = shard["copies"].to_numpy()
    vectors = to_normalised_matrix(shard["vector"])
    sources = pc.list_parent_indices(shard["neighbours"]).to_numpy()
    neighbours = flatten_lists(shard["neighbours"])
    targets = np.searchsorted(keys, neighbours).clip(max=len(keys) - 1)
    graph = build_undirected_graph(
        len(keys),
        sources[keys[targets] == neighbours],
        targets[keys[targets] == neighbours],
    )

    adjacency = np.zeros((len(keys), len(keys)), bool)
    for _, queries, candidates in greedy_search(
        vectors.astype(np.float32), graph, beam, min_cosine - SEARCH_TOLERANCE
    ):
        is_match = (paired_cosines(vectors, queries, candidates) >= min_cosine) & (
            queries != candidates
        )
        adjacency[queries[is_match], candidates[is_match]] = adjacency[
            candidates[is_match], queries[is_match]
        ] = True
    for excluded_group in _find_excluded_groups(shard):
        adjacency[np.ix_(excluded_group, excluded_group)] = False

    nodes = np.flatnonzero(adjacency.any(axis=1))
    links = np.array([copies[adjacency[node]].sum() for node in nodes], np.int64)
    return pa.table(
        {
            "key": keys[nodes],
            "links": links,
            "root": keys[_find_component_roots(adjacency, nodes)],
        }
    )


def _find_excluded_groups(shard: pa.Table) -> list[np.ndarray]:
    """Return point groups whose pairs another shard counts: that of their first common cell, or of their own part."""
    point_indices = pc.list_parent_indices(shard["cells"]).to_numpy()
    cells = flatten_lists(shard["cells"])
    current_cell, low_part, high_part = (shard[name][0].as_py() for name in _SHARD_KEY)
    part_groups = [
        np.flatnonzero(shard["part"].to_numpy() == part)
        for part in (low_part, high_part)
        if low_part != high_part
    ]
    return part_groups + [
        point_indices[cells == cell] for cell in set(cells) if cell < current_cell
    ]


def _find_component_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the first node of each node's connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for node in nodes:
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots[nodes]


def _count_links_brute_force(points: DataFrame, min_cosine: float) -> DataFrame:
    """Count each audited point's ``true_links`` with a blockwise comparison against every point in its group."""
    with_block_counts = with_cell_aggregates(
        points,
        F.ceil(F.count_if("audited") / AUDIT_BLOCK_SIZE).alias("query_blocks"),
        F.ceil(F.count("*") / AUDIT_BLOCK_SIZE).alias("row_blocks"),
    ).filter("query_blocks > 0")

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.selectExpr(
            *("cell", "key", "copies", "vector", f"{side == 'query'} AS is_query"),
            f"pmod(xxhash64(key), {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
        )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        vectors = to_normalised_matrix(tile["vector"])
        keys = tile["key"].to_numpy()
        is_query = tile["is_query"].to_numpy()
        is_match = (vectors[is_query] @ vectors[~is_query].T >= min_cosine) & (
            keys[is_query, None] != keys[~is_query]
        )
        return pa.table(
            {
                "key": keys[is_query],
                "true_links": is_match @ tile["copies"].to_numpy()[~is_query],
            }
        )

    tiles = assign_tiles(
        with_block_counts.filter("audited"), "query", "row"
    ).unionByName(assign_tiles(with_block_counts, "row", "query"))
    tile_counts = tiles.groupBy("cell", "query_block", "row_block").applyInArrow(
        count_tile_links, "key long, true_links long"
    )
    return tile_counts.groupBy("key").agg(F.sum("true_links").alias("true_links"))
