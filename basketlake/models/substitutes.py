"""Substitute detection: products that co-occur with the same products but are not complements of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.exact import product
from basketlake.operators.affinity import LIFT_SQL, PAIR_KEY, is_eligible
from basketlake.operators.baskets import Baskets
from basketlake.operators.summaries import with_hierarchy_codes
from basketlake.operators.tiles import tiled_join
from basketlake.settings import DEFAULT_THRESHOLDS, Thresholds
from basketlake.storage.scratch import materialize


def find_product_substitutes(
    baskets: Baskets,
    hierarchy: DataFrame,
    depth: int = 2,
    min_similarity: float = 0.2,
    min_shared_contexts: int = 2,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each product's substitutes, ranked by the cosine ``similarity`` of their context vectors.

    A product's context vector holds the products it forms rule-eligible pairs with, weighted by log lift.
    Two products are substitutes if they are in the same hierarchy group at ``depth``, their context vectors
    are similar, and they co-occur on invoices no more often than expected by chance. Only products that
    share at least one context product are compared.
    """
    frequent_products = baskets.frequent_products(
        thresholds.min_pair_invoices, thresholds.min_support
    )
    lift_above_one = (
        product("invoices_together", "total_invoices")
        + " > "
        + product("invoices_a", "invoices_b")
    )
    complements = materialize(
        baskets.pair_counts(needed=frequent_products).filter(lift_above_one)
    )
    weights = complements.filter(is_eligible(thresholds)).selectExpr(
        "stack(2, product_a, product_b, product_b, product_a) AS (product_id, context)",
        f"ln({LIFT_SQL}) AS weight",
    )
    norms = weights.groupBy("product_id").agg(
        F.expr("sqrt(sum(weight * weight)) AS length")
    )
    contexts = materialize(
        with_hierarchy_codes(
            weights.join(norms, "product_id"), hierarchy, group_code=depth
        )
        .filter("group_code IS NOT NULL AND length > 0")
        .selectExpr("group_code", "context", "product_id", "weight / length AS weight")
    )
    contexts_a, contexts_b = (
        contexts.selectExpr(
            "group_code",
            "context",
            f"product_id AS product_{side}",
            f"weight AS weight_{side}",
        )
        for side in "ab"
    )
    substitute_pairs = (
        tiled_join(contexts_a, contexts_b, ["group_code", "context"])
        .filter("product_a < product_b")
        .groupBy("group_code", *PAIR_KEY)
        .agg(
            F.expr("round(sum(weight_a * weight_b), 9) AS similarity"),
            F.expr("count(*) AS shared_contexts"),
        )
        .filter(
            f"similarity >= {min_similarity} AND shared_contexts >= {min_shared_contexts}"
        )
        .join(complements, list(PAIR_KEY), "left_anti")
    )
    directed_pairs = substitute_pairs.selectExpr(
        "stack(2, product_a, product_b, product_b, product_a) AS (product_id, substitute_id)",
        "group_code",
        "similarity",
        "shared_contexts",
    )
    rank_window = Window.partitionBy("product_id").orderBy(
        F.desc("similarity"), "substitute_id"
    )
    return directed_pairs.withColumn(
        "substitute_rank", F.row_number().over(rank_window)
    )


def with_substitutes_as_owned(holdings: DataFrame, substitutes: DataFrame) -> DataFrame:
    """Add substitutes of owned products to the holdings so they are excluded from recommendations.

    The added rows have ``supports`` set to false, so they do not act as rule antecedents.
    """
    substitute_holdings = holdings.join(substitutes, "product_id").selectExpr(
        "customer_id", "substitute_id AS product_id"
    )
    return (
        holdings.withColumn("supports", F.lit(True))
        .unionByName(substitute_holdings.withColumn("supports", F.lit(False)))
        .groupBy("customer_id", "product_id")
        .agg(F.expr("max(supports) AS supports"))
    )
