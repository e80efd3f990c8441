"""Alternative recommendation strategies. Each takes sale lines and excludes products that are already owned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.sales import score_sort_key, total
from basketlake.operators.baskets import Baskets
from basketlake.operators.frames import number_rows, top_per_group
from basketlake.operators.recommend import (
    CUSTOMER_KEY,
    RuleIndex,
    select_top_recommendations,
    holdings,
    materialize_purchases,
)
from basketlake.session import run_concurrently
from basketlake.settings import DEFAULT_THRESHOLDS, Thresholds
from basketlake.storage.scratch import materialize

_RECOMMENDATION_COLUMNS = (
    "recommended_product_id",
    "recommendation_rank",
    "score",
    "supporting_product_id",
)


def _with_age(lines: DataFrame) -> DataFrame:
    """Materialize the lines and add ``age_days``, measured from the latest sale date in the data."""
    purchases = materialize_purchases(lines, "date")
    latest_epoch_day = purchases.agg(F.expr("unix_date(max(date))")).first()[0]
    return purchases.withColumn(
        "age_days", F.lit(latest_epoch_day).cast("int") - F.unix_date("date")
    )


def _get_holding_recency(purchases: DataFrame) -> DataFrame:
    grouped = purchases.dropna(subset=["customer_id", "product_id"]).groupBy(
        "customer_id", "product_id"
    )
    return grouped.agg(F.min("age_days").alias("age_days"))


def recommend_with_recency_decay(
    lines: DataFrame,
    half_life_days: int = 180,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Recommend with rule scores that halve every ``half_life_days`` since the supporting product was last bought."""
    purchases = _with_age(lines)
    holdings_df = _get_holding_recency(purchases).selectExpr(
        "*",
        "age_days IS NOT NULL AS supports",
        f"pow(0.5, age_days / {half_life_days}) AS weight",
    )
    weighted_matches = RuleIndex.mine(purchases, thresholds).matches(
        holdings_df, CUSTOMER_KEY, carrying=["score"]
    )
    # Exclusion rules have a null score and nulls sort first, so min() selects them for owned products.
    candidate = F.struct(
        (-score_sort_key("score * weight")).alias("order"),
        F.col("product_id").alias("supporting_product_id"),
        F.expr("score * weight AS score"),
        "age_days",
    )
    opportunities = (
        weighted_matches.groupBy("customer_id", "recommended_product_id")
        .agg(F.min(candidate).alias("best"))
        .filter("best.score IS NOT NULL")
        .select("customer_id", "recommended_product_id", "best.*")
    )
    return select_top_recommendations(opportunities, thresholds.list_length).select(
        "customer_id", *_RECOMMENDATION_COLUMNS, "age_days"
    )


def recommend_from_recent_sales(
    lines: DataFrame,
    lookback_days: int = 180,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Recommend from rules and purchases in the last ``lookback_days``. Products bought earlier are still excluded."""
    purchases = _with_age(lines)
    holdings_df = _get_holding_recency(purchases).selectExpr(
        "customer_id", "product_id", f"age_days < {lookback_days} AS supports"
    )
    rule_index = RuleIndex.mine(
        purchases.filter(f"age_days < {lookback_days}"), thresholds
    )
    return rule_index.recommend(holdings_df, thresholds.list_length).select(
        "customer_id", *_RECOMMENDATION_COLUMNS
    )


def recommend_for_recipients(
    lines: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Recommend per delivery point, flagging products that one of its customers already buys for another point."""
    purchases = materialize_purchases(lines, "recipient_id")
    owner_key = ["recipient_id"]
    recommendations = RuleIndex.mine(purchases, thresholds).recommend(
        holdings(purchases, owner_key), thresholds.list_length, owner_key
    )
    # Keep null customers so the join can be inner, which lets Spark split skewed delivery points with many customers.
    recipient_customers = purchases.select("recipient_id", "customer_id").distinct()
    owned_products = holdings(purchases).selectExpr(
        "customer_id", "product_id AS recommended_product_id", "true AS owned"
    )
    return (
        recommendations.join(recipient_customers, "recipient_id")
        .join(owned_products, ["customer_id", "recommended_product_id"], "left")
        .groupBy("recipient_id", *_RECOMMENDATION_COLUMNS)
        .agg(F.expr("count(owned) > 0 AS bought_elsewhere"))
    )


def recommend_with_best_seller_fallback(
    lines: DataFrame, customers: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build a full list for every ``customer_id`` in ``customers``, padding rule-based results with best sellers.

    For a customer who owns m products, the top (m + list length) best sellers are enough to fill the list, so each
    customer is joined to only those ranks rather than the whole catalogue.
    """
    list_length = thresholds.list_length
    purchases = materialize_purchases(lines)
    baskets = Baskets(purchases)
    holdings_df = holdings(purchases)
    product_counts = baskets.product_counts().select("product_id", "invoice_count")
    rule_recommendations, best_sellers = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            RuleIndex(baskets.rules(thresholds))
            .recommend(
                holdings_df.join(customers, "customer_id", "left_semi"), list_length
            )
            .selectExpr(
                "customer_id",
                "recommended_product_id AS product_id",
                "recommendation_rank",
            )
        ),
        lambda: materialize(
            number_rows(
                product_counts,
                [],
                [F.desc("invoice_count"), "product_id"],
                "popularity",
            )
        ),
    )
    exclusions = holdings_df.withColumn("listed", F.lit(0)).unionByName(
        rule_recommendations.selectExpr("customer_id", "product_id", "1 AS listed")
    )
    exclusion_counts = exclusions.groupBy("customer_id").agg(
        F.expr("count(*) AS taken"), F.expr("int(sum(listed)) AS listed")
    )
    candidates = (
        customers.join(exclusion_counts, "customer_id", "left")
        .fillna(0, ["taken", "listed"])
        .filter(f"listed < {list_length}")
        .selectExpr(
            "customer_id",
            "listed",
            f"explode(sequence(1, taken + {list_length} - listed)) AS popularity",
        )
        .join(best_sellers, "popularity")
        .join(exclusions, ["customer_id", "product_id"], "left_anti")
    )
    fallback_recommendations = (
        top_per_group(
            candidates, CUSTOMER_KEY, ["popularity"], list_length, rank="place"
        )
        .selectExpr(
            "customer_id",
            "product_id",
            "listed + place AS recommendation_rank",
            "'best_seller' AS origin",
        )
        .filter(f"recommendation_rank <= {list_length}")
    )
    return rule_recommendations.withColumn("origin", F.lit("rule")).unionByName(
        fallback_recommendations
    )


def campaign_audiences(
    lines: DataFrame,
    max_customers: int = 20,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each product's top target customers, ranked by score and then revenue, with its total audience size."""
    purchases = materialize_purchases(lines, "revenue")
    customer_revenue = purchases.groupBy("customer_id").agg(
        F.expr("coalesce(sum(revenue), 0) AS exact_revenue"),
        total("revenue").alias("total_revenue"),
    )
    audience = materialize(
        RuleIndex.mine(purchases, thresholds)
        .opportunities(holdings(purchases))
        .selectExpr("recommended_product_id AS product_id", "customer_id", "score")
    )
    audience_sizes = audience.groupBy("product_id").agg(
        F.expr("count(*) AS audience_size")
    )
    order_by = [score_sort_key().desc(), F.desc("exact_revenue"), "customer_id"]
    return (
        top_per_group(
            audience.join(customer_revenue, "customer_id"),
            ["product_id"],
            order_by,
            max_customers,
            rank="audience_rank",
        )
        .join(audience_sizes, "product_id")
        .select(
            "product_id",
            "customer_id",
            "audience_rank",
            "score",
            "total_revenue",
            "audience_size",
        )
    )
