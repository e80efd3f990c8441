"""Product recommendation queries and related reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketlake.operators import recommend_reports as reports
from basketlake.operators import recommend_variants as variants
from basketlake.operators import summaries
from basketlake.operators.recommend import (
    RuleIndex,
    format_recommendations,
    holdings,
    recommend_for_customers,
    materialize_purchases,
)
from basketlake.plans.publish import Publication
from basketlake.queries.defaults import GENERATED_AT, new_store
from basketlake.session import run_concurrently
from basketlake.settings import DEFAULT_THRESHOLDS
from basketlake.sources.tables import Tables


def _build_lines_and_recommendations(
    tables: Tables, *extra: str, sales: str = "ventas"
) -> tuple[DataFrame, DataFrame]:
    lines = materialize_purchases(tables.sale_lines(sales), *extra)
    return lines, recommend_for_customers(lines)


def customer_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top ten unpurchased products per customer, each with its supporting purchase."""
    _, recommendations = _build_lines_and_recommendations(Tables(spark, folder))
    return format_recommendations(recommendations, GENERATED_AT)


def open_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Return all unpurchased products suggested by association rules per customer, before top-N filtering."""
    lines = materialize_purchases(Tables(spark, folder).sale_lines())
    opportunities = RuleIndex.mine(lines).opportunities(holdings(lines))
    return opportunities.select(
        "customer_id",
        "recommended_product_id",
        "supporting_product_id",
        "score",
        "rule_count",
    )


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """Build one profile per purchasing customer, including the number of open recommendations."""
    lines, recommendations = _build_lines_and_recommendations(
        Tables(spark, folder), "date", "quantity", "revenue"
    )
    return summaries.customer_360(
        summaries.build_customer_profiles(lines), recommendations
    )


def recommendation_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by number of recommendations."""
    _, recommendations = _build_lines_and_recommendations(Tables(spark, folder))
    return reports.compute_list_length_distribution(recommendations)


def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of purchasing customers with at least one recommendation, per region."""
    tables = Tables(spark, folder)
    lines, recommendations = _build_lines_and_recommendations(tables)
    return reports.compute_coverage_by_region(
        recommendations, lines, tables["clientes"]
    )


def recommendation_serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a serving table with one record per customer, enriched with names and descriptions."""
    tables = Tables(spark, folder)
    publication = Publication(new_store(spark))
    _, recommendations = _build_lines_and_recommendations(tables)
    records = reports.build_serving_records(
        recommendations, tables["clientes"], tables["productos"]
    )
    published_df = publication.stage("gold", "serving_table", records)
    publication.store.commit()
    return published_df


def recommendation_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return all supporting purchases for each recommendation, not just the strongest, as sales talking points."""
    lines = materialize_purchases(Tables(spark, folder).sale_lines())
    rule_index = RuleIndex.mine(lines)
    owned_products = holdings(lines)
    return reports.explain_recommendations(
        rule_index.recommend(owned_products, DEFAULT_THRESHOLDS.list_length),
        rule_index,
        owned_products,
    )


def opportunity_value(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate potential revenue from each customer's recommendations, alongside their spend to date."""
    lines, recommendations = _build_lines_and_recommendations(
        Tables(spark, folder), "revenue"
    )
    return reports.opportunity_value(recommendations, lines)


def recommendation_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare recommendations built from Bronze history with those built from the current source."""
    tables = Tables(spark, folder)
    (_, old_recommendations), (lines, new_recommendations) = run_concurrently(
        spark,
        lambda: _build_lines_and_recommendations(tables, sales="ventas_bronze"),
        lambda: _build_lines_and_recommendations(tables),
    )
    return reports.diff_recommendations(old_recommendations, new_recommendations, lines)


def owned_product_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find recommendations built from Bronze history that the source shows as already purchased."""
    tables = Tables(spark, folder)
    _, recommendations = _build_lines_and_recommendations(tables, sales="ventas_bronze")
    return reports.find_already_bought(recommendations, tables.sale_lines())


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report rule counts and coverage for 27 combinations of support, confidence and lift thresholds."""
    param_grid = {
        "supports": (0.0001, 0.001, 0.01),
        "confidences": (0.01, 0.1, 0.3),
        "lifts": (1, 2, 5),
    }
    sweep_df = reports.sweep_thresholds(
        Tables(spark, folder).sale_lines(), **param_grid
    )
    column_types = {
        "min_support": "decimal(5,4)",
        "min_confidence": "decimal(3,2)",
        "min_lift": "int",
    }
    return sweep_df.withColumns(
        {
            name: sweep_df[name].cast(data_type)
            for name, data_type in column_types.items()
        }
    )


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest recommendations from sales before July 2025 and report the hit rate at each list length."""
    return reports.backtest(Tables(spark, folder).sale_lines(), split=date(2025, 7, 1))


def campaign_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty customers to target for each product."""
    return variants.campaign_audiences(Tables(spark, folder).sale_lines())


def recency_weighted_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend products using purchase weights that decay with a 180-day half-life."""
    return variants.recommend_with_recency_decay(Tables(spark, folder).sale_lines())


def recent_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend products from the last 180 days of sales, excluding any the customer has ever purchased."""
    return variants.recommend_from_recent_sales(Tables(spark, folder).sale_lines())


def recipient_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend products for each recipient (ship-to location)."""
    return variants.recommend_for_recipients(Tables(spark, folder).sale_lines())


def fallback_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend products for every customer in the master table, filling remaining slots with best sellers."""
    tables = Tables(spark, folder)
    customers = tables["clientes"].selectExpr("cd_numero_cliente AS customer_id")
    return variants.recommend_with_best_seller_fallback(tables.sale_lines(), customers)
