"""Sales aggregates by day, customer, product hierarchy and calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.sales import total
from basketlake.functions.times import month_start
from basketlake.operators.consolidation import repartition_and_aggregate
from basketlake.operators.lines import sale_lines
from basketlake.operators.recommend_reports import count_recommendations_per_customer

SUMMARY_GRAIN = ("date", "customer_id", "product_id")


def daily_sales(lines: DataFrame, *within: str) -> DataFrame:
    """Aggregate sale lines per day, customer and product at the input's precision. Null grouping keys are kept."""
    return lines.groupBy(*SUMMARY_GRAIN, *within).agg(
        F.expr("coalesce(sum(quantity), 0) AS quantity"),
        F.expr("coalesce(sum(revenue), 0) AS revenue"),
        F.expr("count(DISTINCT invoice_id) AS invoice_count"),
    )


def _aggregate_daily_sales_single_shuffle(lines: DataFrame) -> DataFrame:
    """Compute ``daily_sales`` in one shuffle by customer and day, instead of two that barely reduce the row count.

    Only skewed (customer, day) keys with too many lines for one task fall back to the two-shuffle plan.
    """
    projected = lines.select(*SUMMARY_GRAIN, "invoice_id", "quantity", "revenue")
    return repartition_and_aggregate(projected, ["date", "customer_id"], daily_sales)


def with_category(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category`` from the product's top hierarchy level, or its goods group if that column is missing."""
    category_column = (
        "ds_jerarquia_nivel_1"
        if "ds_jerarquia_nivel_1" in products.columns
        else "cd_grupo_mercancias"
    )
    categories = products.selectExpr(
        "cd_numero_material AS product_id", f"{category_column} AS category"
    )
    return rows.join(categories, "product_id", "left")


def with_hierarchy_codes(
    rows: DataFrame, hierarchy: DataFrame, **depths: int
) -> DataFrame:
    """Add the product's codes at the given hierarchy depths, e.g. ``category_code=1``. Unknown codes are null."""
    code_exprs = (
        f"cd_jerarquia_nivel_{depth} AS {name}" for name, depth in depths.items()
    )
    return rows.join(
        hierarchy.selectExpr("cd_numero_material AS product_id", *code_exprs),
        "product_id",
        "left",
    )


def sales_summary(
    lines: DataFrame, products: DataFrame, stored: bool = False
) -> DataFrame:
    """Compute daily quantity, revenue and invoice count per customer, product and category.

    Set ``stored`` if ``lines`` is materialized; it is then scanned more than once to reduce shuffling.
    """
    daily_totals = (
        _aggregate_daily_sales_single_shuffle(lines) if stored else daily_sales(lines)
    )
    return with_category(daily_totals, products).selectExpr(
        "CAST(date AS timestamp_ntz) date",
        "customer_id",
        "product_id",
        "category",
        "double(quantity) quantity",
        "double(revenue) revenue",
        "invoice_count",
    )


def build_customer_profiles(
    lines: DataFrame, customer_products: DataFrame | None = None
) -> DataFrame:
    """Build one purchase profile per customer, reusing the lines' materialized ``customer_products`` pairs if given."""
    by_customer = lines.filter("customer_id IS NOT NULL").groupBy("customer_id")
    # Compute distinct counts separately to avoid shuffling the decimal sums for every invoice and product.
    invoice_count = F.expr("count(DISTINCT invoice_id) AS invoice_count")
    if customer_products is None:
        counts = by_customer.agg(
            invoice_count, F.expr("count(DISTINCT product_id) AS products_purchased")
        )
    else:
        product_counts = customer_products.groupBy("customer_id").agg(
            F.expr("count(*) AS products_purchased")
        )
        counts = (
            by_customer.agg(invoice_count)
            .join(product_counts, "customer_id", "left")
            .fillna(0, ["products_purchased"])
        )
    totals = by_customer.agg(
        F.expr("min(date) AS first_purchase_date"),
        F.expr("max(date) AS last_purchase_date"),
        total("quantity").alias("total_quantity"),
        total("revenue").alias("total_revenue"),
    )
    return format_profiles(totals.join(counts, "customer_id"))


def format_profiles(customer_totals: DataFrame) -> DataFrame:
    """Cast per-customer aggregates to the published schema and add the average invoice value."""
    return customer_totals.selectExpr(
        "customer_id",
        "CAST(first_purchase_date AS timestamp_ntz) AS first_purchase_date",
        "CAST(last_purchase_date AS timestamp_ntz) AS last_purchase_date",
        "invoice_count",
        "products_purchased",
        "double(total_quantity) AS total_quantity",
        "double(total_revenue) AS total_revenue",
        "try_divide(double(total_revenue), invoice_count) AS average_invoice_value",
    )


def customer_360(profiles: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Add the number of open recommendations to each customer profile."""
    counts = count_recommendations_per_customer(recommendations).withColumnRenamed(
        "list_length", "recommended_products_count"
    )
    return profiles.join(counts, "customer_id", "left").fillna(
        0, ["recommended_products_count"]
    )


def compute_movement_totals(movements: DataFrame) -> DataFrame:
    """Compute signed control totals per month, channel and movement type."""
    return movements.groupBy(
        month_start("date").alias("month"), "channel", "movement_type"
    ).agg(
        F.expr("count(*) AS line_count"),
        F.expr("count(DISTINCT invoice_id) AS invoice_count"),
        *(
            total(measure).alias(measure)
            for measure in ("quantity", "net_amount", "revenue")
        ),
    )


def compute_hierarchy_rollup(movements: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Roll up sales, returns and distinct buyers over three hierarchy levels. ``depth`` gives the subtotal level."""
    levels = {"level_1": 1, "level_2": 2, "level_3": 3}
    # Pre-aggregate per customer so the rollup does not expand every line into four rows.
    buyer_totals = (
        with_hierarchy_codes(movements, hierarchy, **levels)
        .groupBy(
            *levels, F.expr("if(movement_type = 'sale', customer_id, NULL) AS buyer")
        )
        .agg(
            F.expr("sum(if(movement_type = 'sale', revenue, NULL)) AS sold"),
            F.expr("sum(if(movement_type = 'return', abs(revenue), NULL)) AS returned"),
        )
    )
    return (
        buyer_totals.rollup(*levels)
        .agg(
            F.expr(f"int({len(levels)} - bit_count(grouping_id())) AS depth"),
            total("sold").alias("sale_revenue"),
            total("returned").alias("returned_revenue"),
            F.expr("count(DISTINCT buyer) AS customer_count"),
        )
        .selectExpr(
            "depth",
            *levels,
            "sale_revenue",
            "returned_revenue",
            "try_divide(returned_revenue, sale_revenue) AS return_rate",
            "customer_count",
        )
    )


def compute_calendar_effect(
    lines: DataFrame, hierarchy: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute each category's average revenue per holiday, weekend day and workday, including days without sales."""
    days = calendar.selectExpr(
        "CAST(date AS date) date",
        "CASE WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend' ELSE 'workday' END AS day_type",
    )
    day_types = ("holiday", "weekend", "workday")
    category_totals = (
        with_hierarchy_codes(lines, hierarchy, category_code=1)
        .groupBy("category_code", "date")
        .agg(F.sum("revenue").alias("revenue"))
        .join(days, "date")
        .groupBy("category_code")
        .agg(
            *(
                total(f"if(day_type = '{day_type}', revenue, NULL)").alias(day_type)
                for day_type in day_types
            )
        )
    )
    workday_rate = "max(if(day_type = 'workday', revenue_per_day, NULL)) OVER (PARTITION BY category_code)"
    return (
        category_totals.unpivot("category_code", list(day_types), "day_type", "revenue")
        .join(days.groupBy("day_type").agg(F.expr("count(*) AS day_count")), "day_type")
        .selectExpr(
            "category_code",
            "day_type",
            "day_count",
            "revenue",
            "revenue / day_count AS revenue_per_day",
        )
        .selectExpr(
            "*", f"try_divide(revenue_per_day, {workday_rate}) AS workday_ratio"
        )
    )


def compute_late_arrival_profile(movements: DataFrame) -> DataFrame:
    """Compute monthly statistics on the days from each line's business date to the posting of its final version."""
    delay_histogram = (
        movements.dropna(subset=["date", "posted_at"])
        .groupBy(
            month_start("date").alias("month"),
            F.expr("datediff(CAST(posted_at AS date), date) AS delay"),
            (month_start("posted_at") > month_start("date")).alias("later_month"),
        )
        .count()
    )
    # Compute the exact percentile from the delay histogram to avoid sorting individual lines.
    return (
        delay_histogram.selectExpr(
            "*",
            "100 * sum(count) OVER (PARTITION BY month ORDER BY delay) >= 99 * sum(count) OVER (PARTITION BY month)"
            " AS covers_99",
        )
        .groupBy("month")
        .agg(
            F.expr("sum(count) AS line_count"),
            F.expr("sum(if(delay >= 1, count, 0)) AS late_lines"),
            F.expr("sum(if(later_month, count, 0)) AS later_month_lines"),
            F.expr("min(if(covers_99, delay, NULL)) AS p99_delay_days"),
            F.expr("max(delay) AS max_delay_days"),
        )
    )


def compute_revenue_restatement(
    previous_versions: DataFrame, current_versions: DataFrame
) -> DataFrame:
    """Compare monthly line counts and revenue between two states of the version history."""
    previous_sales, current_sales = (
        sale_lines(versions).select(
            month_start("date").alias("month"),
            "revenue",
            F.lit(is_current).alias("is_now"),
        )
        for versions, is_current in (
            (previous_versions, False),
            (current_versions, True),
        )
    )
    return (
        previous_sales.unionByName(current_sales)
        .groupBy("month")
        .agg(
            F.expr("count_if(NOT is_now) AS lines_then"),
            F.expr("count_if(is_now) AS lines_now"),
            total("if(is_now, NULL, revenue)").alias("revenue_then"),
            total("if(is_now, revenue, NULL)").alias("revenue_now"),
            total("if(is_now, revenue, -revenue)").alias("revenue_change"),
        )
    )
