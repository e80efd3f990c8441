"""Product co-occurrence metrics and association rules.

Pairs are represented by exact counts (``invoices_together``, ``invoices_a``, ``invoices_b``, ``total_invoices``).
Thresholds are evaluated on those counts; ratios are computed only for output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.exact import product, ratio_at_least
from basketlake.settings import DEFAULT_THRESHOLDS, Thresholds
from basketlake.storage.scratch import materialize

PAIR_KEY = ("product_a", "product_b")
SUPPORT_SQL = "invoices_together / total_invoices"
LIFT_SQL = (
    f"({SUPPORT_SQL}) / ((invoices_a / total_invoices) * (invoices_b / total_invoices))"
)


def with_product_counts(
    pair_counts: DataFrame, product_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join per-product and total invoice counts onto pairs that have only ``invoices_together``."""
    counts_a = product_counts.selectExpr(
        *by, "product_id product_a", "invoice_count invoices_a", "total_invoices"
    )
    counts_b = product_counts.selectExpr(
        *by, "product_id product_b", "invoice_count invoices_b"
    )
    # Left joins prevent Spark from broadcasting the pairs, whose row count it cannot estimate.
    return pair_counts.join(counts_a, [*by, "product_a"], "left").join(
        counts_b, [*by, "product_b"], "left"
    )


def pair_metrics(pair_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute support, confidence in both directions and lift for each pair."""
    return pair_counts.selectExpr(
        *by,
        *PAIR_KEY,
        "invoices_together",
        f"{SUPPORT_SQL} AS support",
        "invoices_together / invoices_a AS confidence_a_to_b",
        "invoices_together / invoices_b AS confidence_b_to_a",
        f"{LIFT_SQL} AS lift",
    )


def has_support(bound: float, invoices: str = "invoices_together") -> Column:
    return ratio_at_least(invoices, "total_invoices", bound)


def has_confidence(bound: float) -> Column:
    """Check whether the confidence of the rule a -> b is at least ``bound``."""
    return ratio_at_least("invoices_together", "invoices_a", bound)


def has_lift(bound: float) -> Column:
    return ratio_at_least(
        product("invoices_together", "total_invoices"),
        product("invoices_a", "invoices_b"),
        bound,
    )


def is_frequent(
    min_invoices: int, min_support: float, invoices: str = "invoices_together"
) -> Column:
    """Check whether an invoice count meets both an absolute minimum and a minimum share of ``total_invoices``."""
    return F.expr(f"{invoices} >= {min_invoices}") & has_support(min_support, invoices)


def is_eligible(thresholds: Thresholds) -> Column:
    """Check whether a pair meets the frequency and lift thresholds for generating rules."""
    return is_frequent(thresholds.min_pair_invoices, thresholds.min_support) & has_lift(
        thresholds.min_lift
    )


def association_rules(
    pair_counts: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Generate directed rules with their metrics and ``score = confidence * lift * ln(1 + invoices_together)``.

    The count columns are retained, oriented so that side a is the supporting product (the antecedent).
    """
    directed_pairs = pair_counts.filter(is_eligible(thresholds)).selectExpr(
        *by,
        "stack(2, product_a, product_b, invoices_a, invoices_b, product_b, product_a, invoices_b, invoices_a)"
        " AS (supporting_product_id, recommended_product_id, invoices_a, invoices_b)",
        "invoices_together",
        "total_invoices",
    )
    return (
        directed_pairs.filter(has_confidence(thresholds.min_confidence))
        .selectExpr(
            "*",
            f"{SUPPORT_SQL} AS support",
            "invoices_together / invoices_a AS confidence",
            f"{LIFT_SQL} AS lift",
        )
        .selectExpr("*", "confidence * lift * log1p(invoices_together) AS score")
    )


def product_support(lines: DataFrame) -> DataFrame:
    """Compute each product's invoice count, customer count and support, the base rate for confidence and lift."""
    materialized = materialize(lines.select("invoice_id", "product_id", "customer_id"))
    total_invoices = materialized.agg(F.expr("count(DISTINCT invoice_id)")).scalar()
    return (
        materialized.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            F.expr("count(DISTINCT invoice_id) AS invoices"),
            F.expr("count(DISTINCT customer_id) AS customers"),
        )
        .withColumn("total_invoices", total_invoices)
        .selectExpr(
            "product_id",
            "invoices AS invoice_count",
            "total_invoices",
            "invoices / total_invoices AS support",
            "customers AS customer_count",
        )
    )
