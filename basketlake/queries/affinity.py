"""Product affinity and market basket analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlake.operators import affinity, affinity_studies, bundles, networks
from basketlake.operators.affinity import PAIR_KEY
from basketlake.operators.baskets import Baskets
from basketlake.sources.tables import Tables


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).sale_lines()


def product_support(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sales invoices and customers for each product."""
    return affinity.product_support(_lines(spark, folder))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all product pairs that co-occur on an invoice, with support, confidence in both directions and lift."""
    return affinity.pair_metrics(Baskets(_lines(spark, folder)).pair_counts())


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the directed association rules that meet the default thresholds."""
    return (
        Baskets(_lines(spark, folder))
        .rules()
        .drop("invoices_a", "invoices_b", "total_invoices")
    )


def top_affinity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 pairs by lift among those that occur at least twice."""
    return affinity_studies.top_pairs_by_lift(_lines(spark, folder))


def significant_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs that occur on at least five invoices and pass a chi-square significance test."""
    return affinity_studies.significant_pairs(
        Baskets(_lines(spark, folder)).frequent_pairs(min_invoices=5)
    )


def approx_frequent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs that occur on at least 0.4% of invoices.

    Products below the minimum support are pruned before pairing, so the count table stays small at any data
    volume and the remaining counts are exact.
    """
    pairs = Baskets(_lines(spark, folder)).frequent_pairs(
        min_invoices=1, min_support=0.004
    )
    return pairs.selectExpr(
        *PAIR_KEY, "invoices_together AS estimated_together", "total_invoices"
    )


def basket_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the basket size distribution and the share of pair occurrences contributed by large baskets."""
    return affinity_studies.basket_size_profile(_lines(spark, folder))


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute affinity between product categories at the top three hierarchy levels."""
    return affinity_studies.category_affinity(
        _lines(spark, folder), Tables(spark, folder)["jerarquia"]
    )


def channel_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return association rules per distribution channel, with each pair's overall lift for comparison."""
    return affinity_studies.channel_rules(_lines(spark, folder))


def affinity_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Identify product affinities that emerged, faded or persisted from 2024 to 2025."""
    return affinity_studies.affinity_drift(_lines(spark, folder), 2024, 2025)


def next_purchase_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return sequential rules linking a purchased product to products added on the customer's next invoice."""
    return affinity_studies.next_purchase_rules(_lines(spark, folder))


def frequent_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Mine frequent itemsets that occur on at least three invoices and have at least 0.1% support."""
    return bundles.mine_frequent_bundles(Baskets(_lines(spark, folder)))


def bundle_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules with a two-product antecedent and a single-product consequent."""
    return bundles.bundle_rules(Baskets(_lines(spark, folder)))


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group products into families connected by strong mutual affinity."""
    return networks.product_families(Baskets(_lines(spark, folder)))


def product_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute centrality in the association rule graph to identify anchor products."""
    return networks.compute_product_centrality(Baskets(_lines(spark, folder)).rules())


def account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find buying groups of customers linked by a shared tax ID or delivery point."""
    return networks.account_groups(
        _lines(spark, folder), Tables(spark, folder)["clientes"]
    )
