"""Reports on recommendation coverage, changes between runs and accuracy."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.sales import total
from basketlake.operators.affinity import has_confidence, has_lift, has_support
from basketlake.operators.baskets import Baskets
from basketlake.operators.frames import union_all
from basketlake.operators.recommend import (
    CUSTOMER_KEY,
    RuleIndex,
    holdings,
    recommend_for_customers,
    materialize_purchases,
)
from basketlake.session import create_small_dataframe
from basketlake.settings import DEFAULT_THRESHOLDS, Thresholds
from basketlake.storage.scratch import materialize

_RECOMMENDATION_KEY = ["customer_id", "recommended_product_id"]


def count_recommendations_per_customer(recommendations: DataFrame) -> DataFrame:
    return recommendations.groupBy("customer_id").agg(F.expr("count(*) AS list_length"))


def compute_list_length_distribution(recommendations: DataFrame) -> DataFrame:
    """Count customers by recommendation list length."""
    lengths = count_recommendations_per_customer(recommendations).selectExpr(
        "int(list_length) AS recommendation_count"
    )
    return lengths.groupBy("recommendation_count").agg(
        F.expr("count(*) AS customer_count")
    )


def compute_coverage_by_region(
    recommendations: DataFrame, lines: DataFrame, clients: DataFrame
) -> DataFrame:
    """Count customers, buyers and customers with recommendations in each region."""
    buyers = lines.selectExpr("customer_id", "true AS buys").distinct()
    return (
        clients.selectExpr("cd_numero_cliente AS customer_id", "cd_region AS region")
        .join(buyers, "customer_id", "left")
        .join(
            count_recommendations_per_customer(recommendations), "customer_id", "left"
        )
        .groupBy("region")
        .agg(
            F.expr("count(*) AS customer_count"),
            F.expr("count(buys) AS buyer_count"),
            F.expr("count(list_length) AS covered_count"),
            F.expr("coalesce(sum(list_length), 0) AS recommendation_count"),
        )
        .selectExpr("*", "try_divide(covered_count, buyer_count) AS coverage")
    )


def build_serving_records(
    recommendations: DataFrame, clients: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one record per customer with parallel arrays of recommended and supporting products."""
    enriched = recommendations
    for side in ("recommended", "supporting"):
        descriptions = products.selectExpr(
            f"cd_numero_material {side}_product_id",
            f"ds_texto_breve_material {side}_text",
        )
        enriched = enriched.join(descriptions, f"{side}_product_id", "left")
    entry_sql = (
        "struct(recommendation_rank, score, recommended_product_id, supporting_product_id,"
        " coalesce(recommended_text, '') AS recommended_text, coalesce(supporting_text, '') AS supporting_text)"
    )
    return (
        enriched.groupBy("customer_id")
        .agg(F.expr(f"array_sort(collect_list({entry_sql})) AS entries"))
        .join(
            clients.selectExpr(
                "cd_numero_cliente customer_id", "nm_nombre_1 customer_name"
            ),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id",
            "customer_name",
            "entries.recommended_product_id AS product_ids",
            "entries.recommended_text AS product_texts",
            "entries.supporting_product_id AS supporting_ids",
            "entries.supporting_text AS supporting_texts",
            "entries[0].score AS top_score",
        )
    )


def explain_recommendations(
    recommendations: DataFrame, rule_index: RuleIndex, holdings_df: DataFrame
) -> DataFrame:
    """Rank the owned products supporting each recommendation, strongest first, with their share of the total score.

    A recommendation has at most one row per catalogue product. Each holding is joined to its customer's short
    recommendation list first, so the many irrelevant matches are filtered map-side instead of shuffled to a join.
    """
    recommendation_lists = recommendations.groupBy(*CUSTOMER_KEY).agg(
        F.expr("collect_list(recommended_product_id) AS listed"),
        F.expr(
            "collect_list(struct(recommended_product_id AS entry, recommendation_rank)) AS entries"
        ),
    )
    supporting_rules = (
        rule_index.matches(
            holdings_df.join(recommendation_lists, list(CUSTOMER_KEY)),
            CUSTOMER_KEY,
            carrying=["confidence", "lift", "score"],
        )
        .filter("array_contains(listed, recommended_product_id)")
        .selectExpr(
            "*", "inline(filter(entries, one -> one.entry = recommended_product_id))"
        )
    )
    recommendation_window = Window.partitionBy(*_RECOMMENDATION_KEY)
    return supporting_rules.select(
        *_RECOMMENDATION_KEY,
        "recommendation_rank",
        F.col("product_id").alias("supporting_product_id"),
        F.row_number()
        .over(recommendation_window.orderBy("rule_rank"))
        .alias("evidence_rank"),
        "confidence",
        "lift",
        (F.col("score") / F.sum("score").over(recommendation_window)).alias(
            "score_share"
        ),
    )


def opportunity_value(recommendations: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate the value of each customer's recommendations, for prioritizing sales calls rather than forecasting.

    A recommendation's value is its rule's confidence times the product's average revenue per invoice.
    """
    revenue_per_invoice = lines.groupBy(
        F.col("product_id").alias("recommended_product_id")
    ).agg(
        (total("revenue") / F.count_distinct("invoice_id")).alias("revenue_per_invoice")
    )
    return (
        recommendations.join(revenue_per_invoice, "recommended_product_id", "left")
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS recommendation_count"),
            F.expr("sum(confidence * revenue_per_invoice) AS list_value"),
        )
        .join(
            lines.groupBy("customer_id").agg(total("revenue").alias("total_revenue")),
            "customer_id",
            "left",
        )
        .withColumn("value_to_revenue", F.try_divide("list_value", "total_revenue"))
    )


def diff_recommendations(old: DataFrame, new: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify changed recommendations as ``added``, ``moved``, ``bought`` (per ``lines``) or otherwise ``dropped``."""
    owned_products = holdings(lines).selectExpr(
        "customer_id", "product_id AS recommended_product_id", "true AS owned"
    )
    return (
        old.selectExpr(*_RECOMMENDATION_KEY, "recommendation_rank AS old_rank")
        .join(
            new.selectExpr(*_RECOMMENDATION_KEY, "recommendation_rank AS new_rank"),
            _RECOMMENDATION_KEY,
            "full",
        )
        .filter("old_rank IS DISTINCT FROM new_rank")
        .join(owned_products, _RECOMMENDATION_KEY, "left")
        .selectExpr(
            *_RECOMMENDATION_KEY,
            "CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NOT NULL THEN 'moved'"
            " WHEN owned THEN 'bought' ELSE 'dropped' END AS change_type",
            "old_rank",
            "new_rank",
        )
    )


def find_already_bought(recommendations: DataFrame, lines: DataFrame) -> DataFrame:
    """Find recommendations the customer purchased in ``lines``, with the first purchase date and invoice count."""
    purchases = lines.groupBy(
        "customer_id", F.col("product_id").alias("recommended_product_id")
    ).agg(
        F.expr("min(date) AS first_purchase_date"),
        F.expr("count(DISTINCT invoice_id) AS invoice_count"),
    )
    return recommendations.select(*_RECOMMENDATION_KEY, "recommendation_rank").join(
        purchases, _RECOMMENDATION_KEY
    )


def sweep_thresholds(
    lines: DataFrame,
    supports: Sequence[float],
    confidences: Sequence[float],
    lifts: Sequence[float],
) -> DataFrame:
    """Count rules, products, opportunities and customers over a grid of support, confidence and lift thresholds.

    Rules are mined and matched once, at the lowest thresholds. Each rule gets a bitmask of the grid settings it
    satisfies, and the masks are combined with a bitwise OR per product, opportunity and customer.
    """
    grid = list(itertools.product(supports, confidences, lifts))
    if not 0 < len(grid) <= 63:
        raise ValueError("a sweep takes 1 to 63 settings")

    def build_axis_mask(
        axis: int, meets_threshold: Callable[[float], Column]
    ) -> Column:
        """Build a bitmask of the settings whose threshold on the given grid axis a rule meets."""
        masks: dict[float, int] = defaultdict(int)
        for bit, setting in enumerate(grid):
            masks[setting[axis]] |= 1 << bit
        return sum(
            meets_threshold(threshold).cast("bigint") * mask
            for threshold, mask in masks.items()
        )

    rule_mask = reduce(
        Column.bitwiseAND,
        itertools.starmap(
            build_axis_mask, enumerate([has_support, has_confidence, has_lift])
        ),
    )
    min_thresholds = Thresholds(
        min_support=min(supports), min_confidence=min(confidences), min_lift=min(lifts)
    )
    purchases = materialize_purchases(lines)
    rule_index = RuleIndex(
        Baskets(purchases).rules(min_thresholds).withColumn("met", rule_mask)
    )
    combined_mask = F.expr("bit_or(met) AS met")
    unit_count = F.expr("1L AS count")
    opportunities = materialize(
        rule_index.matches(holdings(purchases), CUSTOMER_KEY, carrying=["met"])
        .groupBy(*_RECOMMENDATION_KEY)
        .agg(combined_mask, F.expr("min(rule_rank) AS rule_rank"))
        .filter("rule_rank > 0")
        .groupBy("customer_id", "met")
        .count()
    )
    measure_dfs = {
        "rule_count": rule_index.rules.select("met", unit_count),
        "product_count": rule_index.rules.groupBy("recommended_product_id").agg(
            combined_mask, unit_count
        ),
        "opportunity_count": opportunities,
        "customer_count": opportunities.groupBy("customer_id").agg(
            combined_mask, unit_count
        ),
    }
    counts = (
        union_all(
            df.selectExpr(f"'{name}' AS measure", "met", "count")
            for name, df in measure_dfs.items()
        )
        .groupBy("measure", "met")
        .agg(F.expr("sum(count) AS count"))
        .selectExpr("*", f"explode(sequence(0, {len(grid) - 1})) AS bit")
        .filter("getbit(met, bit) = 1")
        .groupBy("bit")
        .agg(
            *(
                F.expr(f"sum(if(measure = '{name}', count, 0)) AS {name}")
                for name in measure_dfs
            )
        )
    )
    grid_df = create_small_dataframe(
        lines.sparkSession,
        [
            (bit, *(Decimal(str(threshold)) for threshold in thresholds))
            for bit, thresholds in enumerate(grid)
        ],
        "bit int, min_support decimal(12,10), min_confidence decimal(12,10), min_lift decimal(20,10)",
    )
    return grid_df.join(counts, "bit", "left").fillna(0, list(measure_dfs)).drop("bit")


def backtest(
    lines: DataFrame, split: date, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute precision@k and recall@k, training on purchases before ``split`` and testing on the rest.

    Only customers who purchased before the split and bought a new product on or after it are evaluated.
    """
    purchases = materialize_purchases(
        lines.filter("date IS NOT NULL"), "date"
    ).withColumn("training", F.col("date") < split)
    customer_products = (
        purchases.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", F.col("product_id").alias("recommended_product_id"))
        .agg(F.expr("max(training) AS trained"))
        .selectExpr("*", "NOT trained AND recommended_product_id IS NOT NULL AS target")
    )
    eligible_customers = (
        customer_products.groupBy("customer_id")
        .agg(F.expr("max(trained) AS trained"), F.expr("count_if(target) AS targets"))
        .filter("trained AND targets > 0")
    )
    customer_hits = (
        recommend_for_customers(purchases.filter("training"), thresholds)
        .join(customer_products.filter("target"), _RECOMMENDATION_KEY, "left")
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS listed"),
            F.expr("collect_list(if(target, recommendation_rank, NULL)) AS hit_ranks"),
        )
    )
    measures = {
        "customer_count": "count(*)",
        "target_count": "sum(targets)",
        "recommended_count": "sum(least(coalesce(listed, 0), k))",
        "hit_count": "sum(array_size(filter(hit_ranks, rank -> rank <= k)))",
        "hit_customers": "count_if(array_min(hit_ranks) <= k)",
    }
    counts_by_k = (
        eligible_customers.join(customer_hits, "customer_id", "left")
        .selectExpr("*", f"explode(sequence(1, {thresholds.list_length})) AS k")
        .groupBy("k")
        .agg(*(F.expr(f"{measure} AS {name}") for name, measure in measures.items()))
    )
    k_values = lines.sparkSession.range(
        1, thresholds.list_length + 1, numPartitions=1
    ).selectExpr("int(id) AS k")
    return (
        k_values.join(counts_by_k, "k", "left")
        .fillna(0, list(measures))
        .selectExpr(
            "*",
            "try_divide(hit_count, recommended_count) AS precision_at_k",
            "try_divide(hit_count, target_count) AS recall_at_k",
        )
    )
