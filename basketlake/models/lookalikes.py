"""Approximate nearest-neighbour search over customers' product sets, avoiding an all-pairs comparison.

Customers are sorted by MinHash signature, which places similar sets close together, and compared exactly
within blocks of consecutive customers. Multiple independent sort passes recover pairs that a single pass
misses, and neighbours of neighbours are compared too. Unlike hash buckets, blocks have a fixed size, so a
product that nearly everyone owns cannot cause skew.

The quality reached by a given number of passes depends on the data and its size, so it is measured. A bounded
audit sample is compared with all customers, and passes are added until the sample's results are close to
that ground truth.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.operators.frames import number_rows, repartition_for_fanout
from basketlake.storage.scratch import (
    LookupTable,
    materialize,
    materialize_with_metrics,
)

LOG = logging.getLogger(__name__)

SIGNATURE_LENGTH = 4
PRODUCTS_PER_MATRIX = 2048
AUDIT_SAMPLE_SIZE = 512
# Probability that two customers at the minimum similarity differ on their first hash in every initial sort pass.
MISS_PROBABILITY = 0.05
# The audit is unreliable if fewer sampled customers have a neighbour; passes are then added until the gain is negligible.
CONVINCING_AUDIT, NEGLIGIBLE_GAIN = 100, 0.01

_PAIR_KEY = ["customer_id", "neighbour_id"]
_NEIGHBOUR_SCHEMA = (
    "customer_id string, neighbour_id string, shared_products bigint, similarity double"
)


def find_similar_customers(
    holdings: DataFrame,
    top_k: int = 5,
    min_similarity: float = 0.15,
    min_products: int = 5,
    block_size: int = 256,
    min_audit_ratio: float = 0.95,
) -> DataFrame:
    """Return up to ``top_k`` neighbours per customer, each with its exact Jaccard similarity.

    The search is approximate and may miss a true neighbour. It stops only once the total similarity found for
    the audit sample reaches ``min_audit_ratio`` of the total for its true nearest neighbours.
    """
    if not (0 < min_similarity < 1 and 0 < min_audit_ratio < 1 and block_size > 1):
        raise ValueError(
            "min_similarity and audited_share must lie between 0 and 1, and a block needs two customers"
        )
    # Each product set is a single row, bounded by the catalogue size.
    product_sets = materialize(
        holdings.groupBy("customer_id")
        .agg(F.expr("collect_list(product_id) AS products"))
        .filter(f"size(products) >= {min_products}")
    )
    encoded_sets = _encode_product_ids(product_sets)
    block_knn = _make_block_knn(top_k, min_similarity)
    ground_truth = materialize(
        _sum_similarities(
            _top_neighbours(_brute_force_neighbours(encoded_sets, block_knn), top_k),
            "truth",
        )
    )
    sort_passes = range(
        math.ceil(math.log(MISS_PROBABILITY) / math.log(1 - min_similarity))
    )
    neighbours, previous_total = None, 0.0
    while True:
        blocks = repartition_for_fanout(
            _assign_blocks(product_sets, sort_passes, block_size).join(
                encoded_sets, "customer_id"
            ),
            "sort",
            "block",
        )
        candidates = blocks.groupBy("sort", "block").applyInArrow(
            block_knn, _NEIGHBOUR_SCHEMA
        )
        neighbours = materialize(
            _top_neighbours(
                (
                    candidates
                    if neighbours is None
                    else candidates.unionByName(neighbours, True)
                ),
                top_k,
            )
        )
        graph_candidates = _neighbours_of_neighbours(neighbours, encoded_sets).filter(
            F.col("similarity") >= min_similarity
        )
        neighbours, metrics = materialize_with_metrics(
            _top_neighbours(graph_candidates.unionByName(neighbours, True), top_k),
            total="coalesce(sum(similarity), 0)",
        )
        audit_ratio, audited_count = _audit(neighbours, ground_truth)
        LOG.info(
            "%d sorts reach %.3f of the true similarity of %d audited customers",
            sort_passes.stop,
            audit_ratio,
            audited_count,
        )
        is_conclusive = audited_count >= CONVINCING_AUDIT or metrics[
            "total"
        ] <= previous_total * (1 + NEGLIGIBLE_GAIN)
        if audit_ratio >= min_audit_ratio and is_conclusive:
            return neighbours.select(
                *_PAIR_KEY, "neighbour_rank", "shared_products", "similarity"
            )
        sort_passes = range(sort_passes.stop, 2 * sort_passes.stop)
        previous_total = metrics["total"]


def _encode_product_ids(product_sets: DataFrame) -> DataFrame:
    """Encode product IDs as small integers to reduce shuffle size, since a set is shuffled for every comparison."""
    holdings = product_sets.selectExpr("customer_id", "explode(products) AS product_id")
    catalogue = LookupTable(
        number_rows(
            holdings.select("product_id").distinct(), [], ["product_id"], "number"
        )
    )
    id_type = "smallint" if catalogue.rows.count() < 2**15 else "int"
    return materialize(
        holdings.join(catalogue.for_join(catalogue.rows), "product_id")
        .groupBy("customer_id")
        .agg(F.expr(f"sort_array(collect_list({id_type}(number))) AS products"))
    )


def _top_neighbours(candidates: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` distinct neighbours for each customer.

    Duplicate candidates get the same dense rank, so ranking and deduplication share a shuffle.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("customer_id").orderBy(F.desc("similarity"), "neighbour_id")
    )
    return (
        candidates.withColumn("neighbour_rank", rank)
        .filter(f"neighbour_rank <= {top_k}")
        .distinct()
    )


def _sum_similarities(neighbours: DataFrame, output_col: str) -> DataFrame:
    return neighbours.groupBy("customer_id").agg(F.sum("similarity").alias(output_col))


def _audit(neighbours: DataFrame, ground_truth: DataFrame) -> tuple[float, int]:
    """Return the ratio of found to ground-truth similarity, and the number of customers it is based on."""
    found = _sum_similarities(
        neighbours.join(ground_truth, "customer_id", "left_semi"), "listed"
    )
    comparison = ground_truth.join(found, "customer_id", "left")
    found_total, true_total, audited_count = comparison.selectExpr(
        "sum(listed)", "sum(truth)", "count(*)"
    ).first()
    return ((found_total or 0) / true_total if audited_count else 1.0), audited_count


def _brute_force_neighbours(
    product_sets: DataFrame, block_knn: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Compare the audit sample with all customers in chunks and return its nearest neighbours per chunk."""
    audit_sample = (
        product_sets.orderBy(F.xxhash64("customer_id"), "customer_id")
        .limit(AUDIT_SAMPLE_SIZE)
        .toArrow()
    )

    def compare_with_sample(batches):
        for batch in batches:
            for offset in range(0, batch.num_rows, AUDIT_SAMPLE_SIZE):
                chunk = pa.table(batch.slice(offset, AUDIT_SAMPLE_SIZE)).cast(
                    audit_sample.schema
                )
                unsampled = chunk.filter(
                    pc.invert(
                        pc.is_in(chunk["customer_id"], audit_sample["customer_id"])
                    )
                )
                candidates = block_knn(pa.concat_tables([audit_sample, unsampled]))
                yield from candidates.filter(
                    pc.is_in(candidates["customer_id"], audit_sample["customer_id"])
                ).to_batches()

    return product_sets.mapInArrow(compare_with_sample, _NEIGHBOUR_SCHEMA)


def _assign_blocks(
    product_sets: DataFrame, sort_passes: range, block_size: int
) -> DataFrame:
    """Assign each customer to a ``block`` in each ``sort`` pass, ordered by MinHash signature."""
    signature_cols = [f"min_hash_{position}" for position in range(SIGNATURE_LENGTH)]
    signatures = product_sets.selectExpr(
        "*", f"explode(sequence({sort_passes.start + 1}, {sort_passes.stop})) AS sort"
    ).selectExpr(
        "sort",
        "customer_id",
        *(
            f"array_min(transform(products, p -> xxhash64(sort, '{name}', p))) AS {name}"
            for name in signature_cols
        ),
        "xxhash64(sort, customer_id) AS draw",
    )
    numbered = number_rows(
        materialize(signatures),
        ["sort"],
        [*signature_cols, "draw", "customer_id"],
        "position",
    )
    return numbered.selectExpr(
        "sort", f"(position - 1) div {block_size} AS block", "customer_id"
    )


def _neighbours_of_neighbours(
    neighbours: DataFrame, product_sets: DataFrame
) -> DataFrame:
    """Compute each customer's similarity to their reverse and two-hop neighbours, skipping existing pairs."""
    second_hop = neighbours.selectExpr(
        "customer_id AS neighbour_id", "neighbour_id AS further"
    )
    pairs = (
        neighbours.join(second_hop, "neighbour_id")
        .select("customer_id", "further")
        .union(neighbours.select("neighbour_id", "customer_id"))
        .toDF(*_PAIR_KEY)
        .filter("customer_id <> neighbour_id")
        .subtract(neighbours.select(*_PAIR_KEY))
    )
    return (
        pairs.join(product_sets, "customer_id")
        .join(product_sets.toDF("neighbour_id", "others"), "neighbour_id")
        .selectExpr(
            *_PAIR_KEY,
            "bigint(size(array_intersect(products, others))) AS shared_products",
            "shared_products / (size(products) + size(others) - shared_products) AS similarity",
        )
    )


def _make_block_knn(
    top_k: int, min_similarity: float
) -> Callable[[pa.Table], pa.Table]:
    """Build the Arrow function that finds each customer's nearest neighbours within a block."""

    def count_shared_products(product_sets: pa.ListArray) -> np.ndarray:
        """Compute intersection sizes between different sets, using binary matrices of bounded width."""
        rows = pc.list_parent_indices(product_sets).to_numpy()
        product_indices = product_sets.flatten().dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(product_indices)[product_indices] > 1
        chunk_ids, cols = np.divmod(
            np.unique(product_indices[is_shared], return_inverse=True)[1],
            PRODUCTS_PER_MATRIX,
        )
        rows = rows[is_shared]
        shared_counts = np.zeros((len(product_sets), len(product_sets)))
        for chunk_id in np.unique(chunk_ids):
            in_chunk = chunk_ids == chunk_id
            incidence = np.zeros(
                (len(product_sets), cols[in_chunk].max() + 1), np.float32
            )
            incidence[rows[in_chunk], cols[in_chunk]] = 1
            shared_counts += incidence @ incidence.T
        return shared_counts

    def find_nearest_neighbours(block: pa.Table) -> pa.Table:
        block = block.sort_by("customer_id")
        product_sets = block["products"].combine_chunks()
        shared_counts = count_shared_products(product_sets)
        sizes = product_sets.value_lengths().to_numpy()
        similarity = shared_counts / (sizes[:, None] + sizes - shared_counts)
        np.fill_diagonal(similarity, -1)
        top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :top_k]
        rows, positions = np.nonzero(
            np.take_along_axis(similarity, top_indices, axis=1) >= min_similarity
        )
        cols = top_indices[rows, positions]
        return pa.table(
            {
                "customer_id": block["customer_id"].take(rows),
                "neighbour_id": block["customer_id"].take(cols),
                "shared_products": shared_counts[rows, cols].astype(np.int64),
                "similarity": similarity[rows, cols],
            }
        )

    return find_nearest_neighbours
