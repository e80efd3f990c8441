"""Graph analyses of products and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.exact import ratio_at_least
from basketlake.functions.sales import total
from basketlake.operators.affinity import is_eligible
from basketlake.operators.baskets import Baskets
from basketlake.operators.graph import connected_components, page_rank
from basketlake.settings import Thresholds
from basketlake.storage.scratch import materialize

FAMILY_THRESHOLDS = Thresholds(min_confidence=0.05)


def product_families(
    baskets: Baskets, thresholds: Thresholds = FAMILY_THRESHOLDS
) -> DataFrame:
    """Group products into families: connected components of the pairs that yield a rule in both directions."""
    is_mutual = ratio_at_least(
        "invoices_together",
        "greatest(invoices_a, invoices_b)",
        thresholds.min_confidence,
    )
    pairs = baskets.frequent_pairs(thresholds.min_pair_invoices, thresholds.min_support)
    edges = materialize(
        pairs.filter(is_eligible(thresholds) & is_mutual).selectExpr(
            "product_a src", "product_b dst"
        )
    )
    members = connected_components(edges).withColumnRenamed("component", "family_id")
    family_sizes = members.groupBy("family_id").agg(F.expr("count(*) AS family_size"))
    degrees = (
        edges.selectExpr("explode(array(src, dst)) node")
        .groupBy("node")
        .agg(F.expr("count(*) link_count"))
    )
    return (
        members.join(degrees, "node")
        .join(family_sizes, "family_id")
        .selectExpr("node AS product_id", "family_id", "family_size", "link_count")
    )


def compute_product_centrality(rules: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the rule graph, weighting each rule by its invoice count."""
    edges = materialize(
        rules.selectExpr(
            "supporting_product_id src",
            "recommended_product_id dst",
            "invoices_together weight",
        )
    )
    degrees = (
        edges.selectExpr("stack(2, dst, true, src, false) AS (node, inward)")
        .groupBy("node")
        .agg(
            F.expr("count_if(inward) AS rules_in"),
            F.expr("count_if(NOT inward) AS rules_out"),
        )
    )
    ranked = page_rank(edges).join(degrees, "node")
    return ranked.selectExpr(
        "node AS product_id", "rank AS centrality", "rules_in", "rules_out"
    )


def account_groups(lines: DataFrame, clients: DataFrame) -> DataFrame:
    """Group customers linked by shared tax IDs or delivery points, with each group's product count and revenue.

    Tax IDs and delivery points are modelled as nodes, so one shared by n customers creates n edges rather than n^2.
    """
    customers = clients.selectExpr("cd_numero_cliente AS customer_id", "cd_cnpj")
    sales = materialize(
        lines.select("customer_id", "recipient_id", "product_id", "revenue")
    )
    customer_recipients = (
        sales.select("customer_id", "recipient_id").dropna().distinct()
    )
    deliveries = customer_recipients.join(customers, "customer_id", "left_semi")
    edges = deliveries.selectExpr(
        "'c' || customer_id AS src", "'r' || recipient_id AS dst"
    ).unionByName(
        customers.filter("cd_cnpj <> ''").selectExpr(
            "'c' || customer_id AS src", "'t' || cd_cnpj AS dst"
        )
    )
    members = (
        customers.selectExpr("customer_id", "'c' || customer_id AS node")
        .join(connected_components(edges), "node", "left")
        .selectExpr("customer_id", "coalesce(component, node) AS component")
    )
    groups = members.groupBy("component").agg(
        F.expr("min(customer_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    purchases = (
        sales.groupBy("customer_id", "product_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(members, "customer_id")
        .groupBy("component")
        .agg(
            F.expr("count(DISTINCT product_id) AS group_products"),
            total("revenue").alias("group_revenue"),
        )
    )
    profiles = groups.join(purchases, "component", "left").fillna(
        0, ["group_products", "group_revenue"]
    )
    return members.join(profiles, "component").drop("component")
