"""Customer segmentation by the mix of product categories purchased."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.operators.summaries import with_hierarchy_codes
from basketlake.storage.scratch import materialize, materialize_with_count

CUSTOMERS_PER_PARTITION = 500_000


def segment_customers(
    lines: DataFrame, hierarchy: DataFrame, segment_count: int = 8
) -> DataFrame:
    """Return each customer's k-means ``segment`` and the ``distance`` from their category mix to its centroid."""
    category_counts, customer_count = materialize_with_count(
        _count_lines_per_category(lines, hierarchy)
    )
    if customer_count == 0:
        return category_counts.selectExpr(
            "customer_id", "line_count", "0 AS segment", "0D AS distance"
        )
    # Each top-level category is one feature dimension.
    categories = sorted(
        row[0]
        for row in category_counts.select(F.explode(F.map_keys("lines")))
        .distinct()
        .collect()
    )
    category_mix = F.transform(
        F.lit(categories),
        lambda code: F.zeroifnull(F.col("lines")[code]) / F.col("line_count"),
    )
    features = category_counts.select(
        "customer_id", "line_count", category_mix.alias("mix")
    ).withColumn("features", array_to_vector("mix"))
    # Seeded initialization samples per partition, so partitioning must depend only on the data to be reproducible.
    partition_count = max(4, math.ceil(customer_count / CUSTOMERS_PER_PARTITION))
    training = features.repartition(
        partition_count, "customer_id"
    ).sortWithinPartitions("customer_id")
    model = KMeans(
        k=segment_count, seed=7, maxIter=60, initSteps=3, predictionCol="segment"
    ).fit(training)
    assignments = materialize(model.transform(features).drop("features"))
    centroid = F.array(
        *(F.avg(F.col("mix")[dimension]) for dimension in range(len(categories)))
    )
    squared_diffs_sql = "zip_with(mix, mean, (share, usual) -> pow(share - usual, 2))"
    return assignments.join(
        assignments.groupBy("segment").agg(centroid.alias("mean")), "segment"
    ).selectExpr(
        "customer_id",
        "line_count",
        "segment",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance",
    )


def _count_lines_per_category(lines: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return each customer's total ``line_count`` and a ``lines`` map of top-level category to line count."""
    return (
        with_hierarchy_codes(lines, hierarchy, category=1)
        .dropna(subset=["customer_id", "category"])
        .groupBy("customer_id", "category")
        .count()
        .groupBy("customer_id")
        .agg(
            F.expr("sum(count) AS line_count"),
            F.expr("map_from_entries(collect_list(struct(category, count))) AS lines"),
        )
    )
