"""Frequent itemset and association rule mining for product bundles larger than pairs."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.exact import product, ratio_at_least
from basketlake.operators.baskets import Baskets
from basketlake.operators.frames import union_all
from basketlake.operators.tiles import tiled_join
from basketlake.storage.scratch import materialize, materialize_with_count


def mine_frequent_itemsets(
    baskets: Baskets, min_invoices: int, min_support: float, max_size: int | None = None
) -> DataFrame:
    """Return all frequent itemsets of two or more ``products``, with ``invoice_count`` and ``total_invoices``.

    Itemsets are mined level by level. Each level's occurrences are materialized as one row per invoice and frequent
    itemset, then extended with a tiled self-join, so even a very large invoice is distributed across many tasks.
    """
    total_invoices = baskets.invoice_count
    min_count = max(
        min_invoices, math.ceil(Fraction(str(min_support)) * total_invoices)
    )
    pairs = baskets.together(needed=baskets.frequent_products(min_count)).filter(
        f"invoices_together >= {min_count}"
    )
    level, itemset_count = materialize_with_count(
        pairs.selectExpr(
            "array(product_a, product_b) AS products",
            "invoices_together AS invoice_count",
        )
    )
    paired_items = baskets.items().join(
        level.selectExpr("explode(products) AS product_id"), "product_id", "left_semi"
    )
    candidates = _extend_itemsets(
        paired_items.selectExpr("invoice_id", "array(product_id) AS products")
    )
    levels, itemset_size = [level], 2
    # A frequent (k + 1)-itemset requires at least k + 1 frequent k-itemsets.
    while itemset_count > itemset_size and itemset_size != max_size:
        candidates = _extend_itemsets(candidates.join(level, "products", "left_semi"))
        candidate_counts = candidates.groupBy("products").agg(
            F.expr("count(*) AS invoice_count")
        )
        level, itemset_count = materialize_with_count(
            candidate_counts.filter(f"invoice_count >= {min_count}")
        )
        levels.append(level)
        itemset_size += 1
    return union_all(levels).withColumn(
        "total_invoices", F.lit(total_invoices).cast("bigint")
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Generate candidates per invoice by merging each pair of itemsets that differ only in their last product."""
    prefix_expr = "slice(products, 1, size(products) - 1) AS stem"
    prefixed = materialize(
        occurrences.selectExpr(
            "invoice_id", prefix_expr, "element_at(products, -1) AS last"
        )
    )
    joined = tiled_join(
        prefixed, prefixed.withColumnRenamed("last", "next"), ["invoice_id", "stem"]
    )
    return joined.filter("last < next").selectExpr(
        "invoice_id", "concat(stem, array(last, next)) AS products"
    )


def mine_frequent_bundles(
    baskets: Baskets, min_invoices: int = 3, min_support: float = 0.001
) -> DataFrame:
    """Return frequent itemsets, flagging those with no frequent superset as ``is_maximal``."""
    itemsets = mine_frequent_itemsets(baskets, min_invoices, min_support)
    non_maximal = (
        itemsets.filter("size(products) > 2")
        .selectExpr("products AS larger", "explode(products) AS product_id")
        .selectExpr("array_remove(larger, product_id) AS products", "true AS contained")
        .distinct()
    )
    return itemsets.join(non_maximal, "products", "left").selectExpr(
        "products",
        "size(products) AS bundle_size",
        "invoice_count",
        "invoice_count / total_invoices AS support",
        "contained IS NULL AS is_maximal",
    )


def bundle_rules(
    baskets: Baskets,
    min_invoices: int = 3,
    min_support: float = 0.001,
    min_confidence: float = 0.01,
    min_lift: float = 1.0,
) -> DataFrame:
    """Return association rules with a two-product antecedent, plus the best confidence of either product alone."""
    itemsets = mine_frequent_itemsets(baskets, min_invoices, min_support, max_size=3)
    rules = (
        itemsets.filter("size(products) = 3")
        .selectExpr(
            "products",
            "invoice_count AS invoices_together",
            "total_invoices",
            "explode(products) AS third",
        )
        .selectExpr("*", "array_remove(products, third) AS given")
        .selectExpr(
            "given[0] AS a",
            "given[1] AS b",
            "third AS c",
            "invoices_together",
            "total_invoices",
        )
    )
    # Every subset of a frequent itemset is frequent, so these joins always find a match.
    singletons = baskets.product_counts().selectExpr(
        "array(product_id) AS products", "invoice_count"
    )
    counts = (
        itemsets.drop("total_invoices")
        .filter("size(products) = 2")
        .unionByName(singletons)
    )
    for subset in ("a", "b", "c", "ab", "ac", "bc"):
        condition = F.expr(f"sort_array(array({', '.join(subset)})) = products")
        rules = rules.join(
            counts.withColumnRenamed("invoice_count", f"with_{subset}"),
            condition,
            "left",
        ).drop("products")
    meets_lift = ratio_at_least(
        product("invoices_together", "total_invoices"),
        product("with_ab", "with_c"),
        min_lift,
    )
    return rules.filter(
        ratio_at_least("invoices_together", "with_ab", min_confidence) & meets_lift
    ).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "c AS recommended_product_id",
        "invoices_together",
        "invoices_together / total_invoices AS support",
        "invoices_together / with_ab AS confidence",
        "(invoices_together / with_ab) / (with_c / total_invoices) AS lift",
        "greatest(with_ac / with_a, with_bc / with_b) AS best_single_confidence",
    )
