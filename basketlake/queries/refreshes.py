"""Incremental refreshes that update stored results without a full rebuild.

Each query first builds and stores its result from Bronze history, then applies source sales after the cursor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlake.contracts import contract
from basketlake.functions.sales import LINE_KEY
from basketlake.operators.affinity import LIFT_SQL, PAIR_KEY, SUPPORT_SQL
from basketlake.operators.lines import get_current_lines, filter_posted_after
from basketlake.operators.recommend import format_recommendations
from basketlake.operators.silver import build_product_dimension
from basketlake.plans.monthly import MonthlyFact, MonthlySummary
from basketlake.plans.running import IncrementalPairs, IncrementalRecommendations
from basketlake.queries.defaults import CURSOR, GENERATED_AT, new_store
from basketlake.sources.tables import Tables


def _get_landed_lines(tables: Tables) -> DataFrame:
    return get_current_lines(tables["ventas_bronze"]).select(
        *contract("source", "ventas").columns
    )


def _extract_increment(tables: Tables) -> DataFrame:
    return filter_posted_after(tables["ventas"], tables.cursor(CURSOR))


def fact_sales_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the increment into the monthly sales fact table and label each line as inserted, updated or kept."""
    tables = Tables(spark, folder)
    store = new_store(spark)
    fact = MonthlyFact(store)
    fact.build(tables["ventas_bronze"])
    store.commit()
    actions = fact.merge(_extract_increment(tables)).selectExpr(
        *LINE_KEY, "if(previous IS NULL, 'inserted', 'updated') action"
    )
    store.commit()
    return (
        fact.read()
        .join(actions, list(LINE_KEY), "left")
        .selectExpr(
            *LINE_KEY,
            "fc_movimiento",
            "ts_movimiento",
            "cd_solicitante",
            "cd_numero_material",
            "ct_facturada_signo",
            "vr_venta_soles_sin_flete",
            "movement_type",
            "coalesce(action, 'kept') AS action",
        )
    )


def sales_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the daily sales summary and return the inserted, updated and deleted rows."""
    tables = Tables(spark, folder)
    store = new_store(spark)
    summary = MonthlySummary(
        store, build_product_dimension(tables["productos"], tables["jerarquia"])
    )
    summary.build(tables["ventas_bronze"])
    store.commit()
    changes = summary.refresh(_extract_increment(tables))
    store.commit()
    return changes.selectExpr(
        "CAST(date AS timestamp_ntz) date",
        "customer_id",
        "product_id",
        "category",
        "change_type",
        "double(quantity) quantity",
        "double(revenue) revenue",
        "invoice_count",
    )


def product_pairs_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh product pair counts and return the changed pairs with their new support and lift."""
    tables = Tables(spark, folder)
    store = new_store(spark)
    pairs = IncrementalPairs(store)
    pairs.apply(_get_landed_lines(tables))
    store.commit()
    changed_pairs = pairs.apply(_extract_increment(tables))
    store.commit()
    return pairs.with_counts(changed_pairs).selectExpr(
        *PAIR_KEY,
        "coalesce(previous.invoices_together, 0) AS together_before",
        "invoices_together AS together_after",
        f"if(invoices_together > 0, {SUPPORT_SQL}, NULL) AS support",
        f"if(invoices_together > 0, {LIFT_SQL}, NULL) AS lift",
    )


def recommendations_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all recommendations from incrementally updated counts and owned products, without rescanning sales."""
    tables = Tables(spark, folder)
    store = new_store(spark)
    recommender = IncrementalRecommendations(store)
    for batch_df in (_get_landed_lines(tables), _extract_increment(tables)):
        recommender.apply(batch_df)
        store.commit()
    return format_recommendations(recommender.recommend(), GENERATED_AT)
