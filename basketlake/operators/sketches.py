"""Approximate distinct counts and quantiles from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.operators.summaries import with_hierarchy_codes


def build_monthly_reach_sketches(
    lines: DataFrame, hierarchy: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Build line counts and HyperLogLog sketches of customers and invoices per category and month.

    At 14 bits a sketch takes at most 16 kB and has a relative error of about 0.8%. IDs are hashed first
    because the sketch would ignore an empty string.
    """

    def build_sketch(column: str) -> Column:
        return F.expr(
            f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {precision_bits})"
        )

    return (
        with_hierarchy_codes(
            lines.filter("date IS NOT NULL"), hierarchy, category_code=1
        )
        .groupBy("category_code", F.expr("date_format(date, 'yyyy-MM') AS period"))
        .agg(
            F.expr("count(*) AS line_count"),
            build_sketch("customer_id").alias("customers"),
            build_sketch("invoice_id").alias("invoices"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and invoices per category and month, merging the sketches for period ``all``."""
    merged_sketches = sketches.groupBy("category_code").agg(
        F.lit("all").alias("period"),
        F.expr("sum(line_count) AS line_count"),
        F.expr("hll_union_agg(customers) AS customers"),
        F.expr("hll_union_agg(invoices) AS invoices"),
    )
    return sketches.unionByName(merged_sketches).selectExpr(
        "category_code",
        "period",
        "line_count",
        "hll_sketch_estimate(customers) AS customer_estimate",
        "hll_sketch_estimate(invoices) AS invoice_estimate",
    )


def estimate_invoice_value_quantiles(
    lines: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 invoice value per channel and year, within a relative rank error of 1 / accuracy."""
    return (
        lines.groupBy("channel", F.expr("year(date) AS sales_year"), "invoice_id")
        .agg(F.expr("double(coalesce(sum(revenue), 0)) AS value"))
        .groupBy("channel", "sales_year")
        .agg(
            F.expr("count(*) AS invoice_count"),
            F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .selectExpr(
            "channel",
            "sales_year",
            "invoice_count",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )
