"""Connected components and PageRank over edge DataFrames. Intermediate results are materialized to truncate lineage."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.storage.scratch import (
    LookupTable,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

EDGES_PER_TASK = 1_000_000
STEPS_PER_TABLE = 8


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Return each ``node`` in ``src`` and ``dst`` with its ``component``, identified by its smallest node.

    Uses star contraction: each task merges its edges into stars, every node is assigned to the star with the
    lowest-hashed centre among those containing it, and the edges between stars form a smaller graph for the next
    level. The hash is salted with the level, so any graph, including a long chain, is expected to shrink by a
    constant factor per level. Once at most ``edges_per_task`` edges remain, a single task computes the components.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def contract_partition(batches):
        def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays([*table["src"].chunks, *table["dst"].chunks])
            ranks = pa.concat_arrays(
                [*table["src_rank"].chunks, *table["dst_rank"].chunks]
            )
            nodes = pc.unique(endpoints.take(pc.sort_indices(ranks)))
            src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            parent = np.arange(len(nodes))
            while (unmerged := parent[src] != parent[dst]).any():
                src_root = parent[src[unmerged]]
                dst_root = parent[dst[unmerged]]
                np.minimum.at(
                    parent,
                    np.maximum(src_root, dst_root),
                    np.minimum(src_root, dst_root),
                )
                while ((grandparent := parent[parent]) != parent).any():
                    parent = grandparent
            return pa.record_batch({"node": nodes, "centre": nodes.take(parent)})

        chunk, row_count = [], 0
        for batch in batches:
            chunk.append(batch)
            if (row_count := row_count + batch.num_rows) >= edges_per_task:
                yield contract_chunk(chunk)
                chunk, row_count = [], 0
        if row_count:
            yield contract_chunk(chunk)

    def build_stars(partitioned_edges: DataFrame, rank_template: str) -> DataFrame:
        ranked = partitioned_edges.selectExpr(
            "*",
            *(f"{rank_template.format(col)} AS {col}_rank" for col in ("src", "dst")),
        )
        return materialize(
            ranked.mapInArrow(
                contract_partition,
                "node {0}, centre {0}".format(dict(edges.dtypes)["src"]),
            )
        )

    edges, edge_count = materialize_with_count(edges.select("src", "dst"))
    if edge_count <= edges_per_task:
        return build_stars(edges.repartition(1), "{}").withColumnRenamed(
            "centre", "component"
        )
    star_members = build_stars(
        edges.hint("rebalance", "src"), f"xxhash64({level}, {{}})"
    )
    min_hash_centre = F.expr(
        f"min(struct(xxhash64({level}, centre), centre)).centre AS star"
    )
    labels = materialize(star_members.groupBy("node").agg(min_hash_centre))
    contracted_edges = (
        star_members.join(labels.withColumnRenamed("star", "src"), "node")
        .join(labels.selectExpr("node AS centre", "star AS dst"), "centre")
        .filter("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )
    star_components = connected_components(
        contracted_edges, edges_per_task, level + 1
    ).toDF("star", "merged")
    relabelled = labels.join(star_components, "star", "left").selectExpr(
        "node", "coalesce(merged, star) AS label"
    )
    component_ids = materialize(
        relabelled.groupBy("label").agg(F.min("node").alias("component"))
    )
    return materialize(relabelled.join(component_ids, "label").drop("label"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return each ``node`` with its PageRank in ``rank``, within a relative error of ``tolerance``.

    ``edges`` must have ``src``, ``dst`` and a positive ``weight``. Teleportation is uniform, including from
    dangling nodes, so the ranks are proportional to the solution of mass = 1 + incoming mass. The largest change
    in any mass over one iteration bounds the relative error of all of them.

    The slowest-decaying error term shrinks by exactly ``damping**2`` every two iterations, so it is subtracted
    directly for as long as that speeds up convergence (power extrapolation, Haveliwala et al. 2003).
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    # A self-loop with a null share carries each node and its last two masses into the next iteration.
    transitions = LookupTable(
        edges.join(out_weights, "src")
        .selectExpr(
            "src AS node", "dst", f"double({damping}) * weight / outgoing AS share"
        )
        .unionByName(nodes.selectExpr("node", "node AS dst", "double(NULL) AS share"))
    )
    initial_mass = f"double({1 / (1 - damping)})"
    masses = transitions.rows.filter("share IS NULL").selectExpr(
        "node", f"{initial_mass} AS mass", f"{initial_mass} AS before"
    )
    transitions_df = transitions.for_join(transitions.rows)
    dst_node = F.col("dst").alias("node")
    update_exprs = (
        F.expr("1 + zeroifnull(sum(share * mass)) AS mass"),
        F.expr("sum(if(share IS NULL, mass, 0)) AS before"),
        F.expr("sum(if(share IS NULL, before, 0)) AS two_before"),
    )
    previous_delta, extrapolating = math.inf, True
    while True:
        for _ in range(STEPS_PER_TABLE):
            masses = (
                masses.join(transitions_df, "node").groupBy(dst_node).agg(*update_exprs)
            )
        masses, metrics = materialize_with_metrics(
            masses, move="zeroifnull(max(abs(mass - before)))", total="sum(mass)"
        )
        if metrics["move"] <= tolerance / 2:
            return masses.select(
                "node", (F.col("mass") / metrics["total"]).alias("rank")
            )
        previous_delta, extrapolating = (
            metrics["move"],
            extrapolating and metrics["move"] < previous_delta / 2,
        )
        if extrapolating:
            masses = masses.withColumn(
                "mass",
                (F.col("mass") - damping**2 * F.col("two_before")) / (1 - damping**2),
            )
