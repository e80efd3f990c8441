"""Machine learning and approximate model queries. Backtested models also log and store an evaluation report."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketlake.models import latent, lookalikes, segments, substitutes, uptake
from basketlake.operators.baskets import Baskets
from basketlake.operators.recommend import (
    RuleIndex,
    format_recommendations,
    holdings,
    materialize_purchases,
)
from basketlake.queries.defaults import GENERATED_AT, new_store
from basketlake.settings import DEFAULT_THRESHOLDS
from basketlake.sources.tables import Tables

LOG = logging.getLogger(__name__)


def _log_report(name: str, report: DataFrame) -> None:
    store = new_store(report.sparkSession)
    store.replace(name, report)
    store.commit()
    LOG.info("%s: %s", name, [row.asDict() for row in store.read(name).collect()])


def similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find up to five similar customers for each customer who has purchased at least five products."""
    return lookalikes.find_similar_customers(
        holdings(Tables(spark, folder).sale_lines())
    )


def latent_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Train ALS on sales before July 2025, recommend ten new products per customer and flag those later purchased."""
    result = latent.backtest_als(
        Tables(spark, folder).sale_lines(), split=date(2025, 7, 1)
    )
    _log_report("latent_hits", result.report)
    return result.recommendations


def uptake_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the in-quarter purchase probability and actual outcome of each recommendation as of 1 October 2025."""
    result = uptake.forecast_uptake(
        Tables(spark, folder).sale_lines(), cutoff=date(2025, 10, 1)
    )
    _log_report("uptake_quality", result.report)
    return result.predictions


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into eight segments by category mix."""
    tables = Tables(spark, folder)
    return segments.segment_customers(tables.sale_lines(), tables["jerarquia"])


def product_substitutes(spark: SparkSession, folder: str) -> DataFrame:
    """Find products in the same group that share co-purchased products but are not purchased together."""
    tables = Tables(spark, folder)
    return substitutes.find_product_substitutes(
        Baskets(tables.sale_lines()), tables["jerarquia"]
    )


def recommendations_without_substitutes(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top ten products per customer, excluding substitutes for products they already purchased."""
    tables = Tables(spark, folder)
    lines = materialize_purchases(tables.sale_lines())
    baskets = Baskets(lines)
    substitute_pairs = substitutes.find_product_substitutes(
        baskets, tables["jerarquia"]
    )
    owned_products = substitutes.with_substitutes_as_owned(
        holdings(lines), substitute_pairs
    )
    return format_recommendations(
        RuleIndex(baskets.rules()).recommend(
            owned_products, DEFAULT_THRESHOLDS.list_length
        ),
        GENERATED_AT,
    )
