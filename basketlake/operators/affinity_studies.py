"""Product affinity analyses over sales lines, used to evaluate and tune the association rules."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.exact import (
    fraction_at_least,
    fraction_sort_key,
    product,
    ratio_at_least,
)
from basketlake.operators.affinity import LIFT_SQL, PAIR_KEY, is_eligible, pair_metrics
from basketlake.operators.baskets import Baskets
from basketlake.operators.frames import number_rows
from basketlake.operators.tiles import tiled_join
from basketlake.session import run_concurrently
from basketlake.settings import DEFAULT_THRESHOLDS, Thresholds
from basketlake.storage.scratch import materialize


def top_pairs_by_lift(
    lines: DataFrame, limit: int = 15, min_invoices: int = 2
) -> DataFrame:
    """Return the pairs with the highest lift, ranked and labelled for a chart."""
    # The invoice total is the same for all pairs, so sorting by this fraction orders them by descending lift.
    inverse_lift = fraction_sort_key(
        product("invoices_a", "invoices_b"), "invoices_together"
    )
    sort_keys = ["inverse_lift", F.desc("invoices_together"), *PAIR_KEY]
    sorted_pairs = (
        Baskets(lines)
        .frequent_pairs(min_invoices)
        .withColumn("inverse_lift", inverse_lift)
        .orderBy(*sort_keys)
    )
    return sorted_pairs.limit(limit).select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("pair_rank"),
        *PAIR_KEY,
        F.concat_ws(" → ", *PAIR_KEY).alias("pair_label"),
        "invoices_together",
        F.expr(LIFT_SQL).alias("lift"),
    )


def significant_pairs(
    pair_counts: DataFrame, min_chi_square: float = 10.83
) -> DataFrame:
    """Return pairs with a significant positive association by chi-square test; the default threshold is p = 0.001."""
    excess = f"({product('invoices_together', 'total_invoices')} - {product('invoices_a', 'invoices_b')})"
    scaled_variance_a = product("invoices_a", "total_invoices - invoices_a")
    scaled_variance_b = product("invoices_b", "total_invoices - invoices_b")
    chi_square = f"try_divide(total_invoices * pow(double({excess}), 2), double({scaled_variance_a}) * double({scaled_variance_b}))"
    threshold = Fraction(str(min_chi_square))
    exact_check = fraction_at_least(
        product(excess, excess),
        scaled_variance_a,
        product(scaled_variance_b, threshold.numerator),
        product("total_invoices", threshold.denominator),
    )
    return (
        pair_counts.filter(f"{excess} > 0")
        .withColumn("chi_square", F.expr(chi_square))
        .filter(_meets_threshold(F.col("chi_square"), min_chi_square, exact_check))
        .selectExpr(
            *PAIR_KEY,
            "invoices_together",
            "double(invoices_a) * invoices_b / total_invoices AS expected_together",
            f"{LIFT_SQL} AS lift",
            "chi_square",
        )
    )


def _meets_threshold(estimate: Column, threshold: float, exact_check: Column) -> Column:
    """Compare a floating-point estimate with the threshold, falling back to ``exact_check`` within rounding error."""
    return F.when(
        F.abs(estimate - threshold) <= threshold * 1e-9, exact_check
    ).otherwise(estimate >= threshold)


def category_affinity(
    lines: DataFrame, hierarchy: DataFrame, depths: tuple[int, ...] = (1, 2, 3)
) -> DataFrame:
    """Compute pair metrics between product groups at each hierarchy depth."""
    code_cols = [f"cd_jerarquia_nivel_{depth}" for depth in depths]
    stack_args = ", ".join(
        f"{depth}, {code_col}"
        for depth, code_col in zip(depths, code_cols, strict=True)
    )
    enriched = lines.join(
        hierarchy.selectExpr("cd_numero_material AS product_id", *code_cols),
        "product_id",
        "left",
    )
    unpivoted = enriched.selectExpr(
        "invoice_id",
        "line_number",
        f"stack({len(depths)}, {stack_args}) AS (depth, product_id)",
    )
    pairs = pair_metrics(Baskets(unpivoted, by=["depth"]).pair_counts(), by=["depth"])
    return pairs.withColumnsRenamed({"product_a": "code_a", "product_b": "code_b"})


def channel_rules(
    lines: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine rules within each distribution channel and add each pair's overall lift across all channels."""
    materialized = materialize(
        lines.select("channel", "invoice_id", "line_number", "product_id")
    )
    channel_baskets, overall_baskets = run_concurrently(
        lines.sparkSession,
        lambda: Baskets(materialized.filter("channel IS NOT NULL"), ["channel"]),
        lambda: Baskets(materialized),
    )
    run_concurrently(
        lines.sparkSession,
        channel_baskets.product_counts,
        overall_baskets.product_counts,
    )
    overall_pairs = overall_baskets.frequent_pairs(thresholds.min_pair_invoices)
    rule_key = ("supporting_product_id", "recommended_product_id")
    return (
        channel_baskets.rules(thresholds)
        .withColumns(
            {"product_a": F.least(*rule_key), "product_b": F.greatest(*rule_key)}
        )
        .join(
            overall_pairs.selectExpr(*PAIR_KEY, f"{LIFT_SQL} AS overall_lift"),
            list(PAIR_KEY),
            "left",
        )
        .select(
            "channel",
            *rule_key,
            "invoices_together",
            "support",
            "confidence",
            "lift",
            "overall_lift",
        )
    )


def affinity_drift(
    lines: DataFrame,
    earlier_year: int,
    later_year: int,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Classify pairs that are eligible for rules in either of two years as ``appeared``, ``faded`` or ``held``."""
    years = (earlier_year, later_year)
    baskets = Baskets(
        lines.withColumn("year", F.year("date")).filter(F.col("year").isin(*years)),
        by=["year"],
    )
    frequent_in_either_year = baskets.frequent_products(
        thresholds.min_pair_invoices, thresholds.min_support
    ).drop("year")
    yearly_metrics = {
        "eligible": "eligible",
        "together": "invoices_together",
        "lift": LIFT_SQL,
    }
    pivoted = (
        baskets.pair_counts(needed=frequent_in_either_year)
        .withColumn("eligible", is_eligible(thresholds))
        .groupBy(*PAIR_KEY)
        .agg(
            *(
                F.expr(f"max(if(year = {year}, {expression}, NULL)) AS {name}_{year}")
                for name, expression in yearly_metrics.items()
                for year in years
            )
        )
    )
    return pivoted.filter(
        f"eligible_{earlier_year} OR eligible_{later_year}"
    ).selectExpr(
        *PAIR_KEY,
        f"CASE WHEN eligible_{earlier_year} AND eligible_{later_year} THEN 'held'"
        f" WHEN eligible_{later_year} THEN 'appeared' ELSE 'faded' END AS status",
        *(f"coalesce(together_{year}, 0) AS together_{year}" for year in years),
        *(f"lift_{year}" for year in years),
    )


def basket_size_profile(lines: DataFrame) -> DataFrame:
    """Count invoices and pairs per basket size, with the share of all pairs from baskets of that size or larger."""
    size_counts = (
        lines.groupBy("invoice_id")
        .agg(F.expr("int(count(DISTINCT product_id)) AS basket_size"))
        .groupBy("basket_size")
        .agg(F.expr("count(*) AS invoice_count"))
    )
    # The unpartitioned window stays small: one row per distinct size, and n lines yield at most sqrt(2n) sizes.
    return size_counts.selectExpr(
        "*", "invoice_count * basket_size * (basket_size - 1) div 2 AS pair_count"
    ).selectExpr(
        "*",
        "try_divide(sum(pair_count) OVER (ORDER BY basket_size DESC), sum(pair_count) OVER ()) AS pair_share_from_here",
    )


def next_purchase_rules(
    lines: DataFrame, min_steps: int = 2, min_confidence: float = 0.01
) -> DataFrame:
    """Mine sequential rules for the products that customers add on their next invoice after buying a product.

    A step is a pair of consecutive purchases by one customer. Purchases are numbered in slices and steps are
    matched with a tiled join, which avoids task skew from customers with many invoices or very large invoices.
    """
    purchase_key = ["customer_id", "invoice_id"]
    step_key = ["customer_id", "step"]
    valid_lines = lines.select(*purchase_key, "product_id", "date").dropna()
    items = materialize(
        valid_lines.groupBy(*purchase_key, "product_id").agg(
            F.min("date").alias("date")
        )
    )
    purchases = items.groupBy(*purchase_key).agg(F.min("date").alias("date"))
    numbered = number_rows(
        purchases, ["customer_id"], ["date", "invoice_id"], "position"
    ).drop("date")
    last_positions = purchases.groupBy("customer_id").agg(
        F.expr("count(*) AS last_position")
    )
    # The purchase at position n is the earlier purchase of step n and the later purchase of step n - 1.
    step_items = materialize(
        items.join(numbered.join(last_positions, "customer_id"), purchase_key)
        .selectExpr("*", "explode(array(position - 1, position)) AS step")
        .filter("step >= 1 AND step < last_position")
        .groupBy(*step_key, "product_id")
        .agg(F.expr("max(step = position) AS held_before"))
    )
    antecedents = step_items.filter("held_before").select(*step_key, "product_id")
    consequents = step_items.filter("NOT held_before").selectExpr(
        *step_key, "product_id AS next_product_id"
    )
    antecedent_counts = antecedents.groupBy("product_id").agg(
        F.expr("count(*) AS occasions")
    )
    return (
        tiled_join(antecedents, consequents, step_key)
        .groupBy("product_id", "next_product_id")
        .agg(
            F.expr("count(*) AS step_count"),
            F.expr("count(DISTINCT customer_id) AS customer_count"),
        )
        .filter(f"step_count >= {min_steps}")
        .join(antecedent_counts, "product_id")
        .filter(ratio_at_least("step_count", "occasions", min_confidence))
        .selectExpr(
            "product_id",
            "next_product_id",
            "step_count",
            "step_count / occasions AS confidence",
            "customer_count",
        )
    )
