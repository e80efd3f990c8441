"""Generate recommendations by applying association rules to the products customers have purchased."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.sales import score_sort_key
from basketlake.functions.times import timestamp_literal
from basketlake.operators.baskets import Baskets
from basketlake.operators.consolidation import repartition_and_aggregate
from basketlake.operators.frames import repartition_for_fanout, top_per_group
from basketlake.settings import DEFAULT_THRESHOLDS, Thresholds
from basketlake.storage.scratch import LookupTable, materialize

CUSTOMER_KEY = ("customer_id",)
HOLDINGS_PER_TASK = 50_000


def holdings(lines: DataFrame, owner_key: Sequence[str] = CUSTOMER_KEY) -> DataFrame:
    """Return the distinct products in each owner's sale lines."""
    return lines.select(*owner_key, "product_id").dropna().distinct()


def stored_holdings(lines: DataFrame) -> DataFrame:
    """Compute and materialize customer ``holdings`` from materialized sale lines."""
    purchases = lines.select(*CUSTOMER_KEY, "product_id").dropna()
    holdings_df = repartition_and_aggregate(
        purchases,
        CUSTOMER_KEY,
        lambda df, *partition_cols: holdings(df, [*CUSTOMER_KEY, *partition_cols]),
    )
    return materialize(holdings_df.sortWithinPartitions(*CUSTOMER_KEY, "product_id"))


class RuleIndex:
    """Association rules materialized for joining to holdings.

    The join fans out by the number of rules per product, producing the largest intermediate result in the lake.
    Two optimizations keep it cheap:

    * Rules are pre-ranked per recommended product, so finding an owner's best rule is an integer ``min``.
      Owned products are removed by an *exclusion rule*, a rank-0 rule from the product to itself, which avoids
      an anti join over all matches.
    * If the rule table's measured size allows a broadcast, holdings are partitioned by owner and matches are never
      shuffled. An owner matches each rule at most once, so even the largest customer adds no more rows to a task
      than there are rules. A larger rule table uses a shuffle join, with map-side aggregation of the matches.
    """

    def __init__(self, rules: DataFrame):
        rank_window = Window.partitionBy("recommended_product_id").orderBy(
            score_sort_key().desc(), "supporting_product_id"
        )
        self._stored = LookupTable(
            rules.withColumn("rule_rank", F.row_number().over(rank_window))
        )
        self.rules = self._stored.rows

    @classmethod
    def mine(
        cls, lines: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
    ) -> RuleIndex:
        return cls(Baskets(lines).rules(thresholds))

    def matches(
        self,
        holdings_df: DataFrame,
        owner_key: Sequence[str],
        carrying: Sequence[str] = (),
        stored: bool = False,
    ) -> DataFrame:
        """Join each holding to the rules with its product as antecedent and to its exclusion rule (``rule_rank`` 0).

        If a ``supports`` column is present, holdings where it is not true match only their exclusion rule. Set
        ``stored`` for materialized holdings: they are counted to limit each task to roughly ``HOLDINGS_PER_TASK``,
        regardless of the session's shuffle partition count.
        """
        candidate_rules = self.rules.selectExpr(
            "supporting_product_id AS product_id",
            "recommended_product_id",
            "rule_rank",
            *carrying,
        )
        exclusion_rules = self.rules.filter("rule_rank = 1").selectExpr(
            "recommended_product_id AS product_id",
            "recommended_product_id",
            "0 AS rule_rank",
        )
        if self._stored.is_small:
            holdings_df = repartition_for_fanout(
                holdings_df,
                *owner_key,
                at_least=(
                    math.ceil(holdings_df.count() / HOLDINGS_PER_TASK) if stored else 1
                ),
            )
        matched = holdings_df.join(
            self._stored.for_join(
                candidate_rules.unionByName(exclusion_rules, allowMissingColumns=True)
            ),
            "product_id",
        )
        return (
            matched.filter("rule_rank = 0 OR supports")
            if "supports" in holdings_df.columns
            else matched
        )

    def opportunities(
        self,
        holdings_df: DataFrame,
        owner_key: Sequence[str] = CUSTOMER_KEY,
        stored: bool = False,
    ) -> DataFrame:
        """Return each owner's unowned candidate products, with ``rule_count`` and the best rule's columns."""
        return (
            self.matches(holdings_df, owner_key, stored=stored)
            .groupBy(*owner_key, "recommended_product_id")
            .agg(
                F.expr("min(rule_rank) AS rule_rank"), F.expr("count(*) AS rule_count")
            )
            .join(
                self._stored.for_join(self.rules),
                ["recommended_product_id", "rule_rank"],
            )
            .drop("rule_rank")
        )

    def recommend(
        self,
        holdings_df: DataFrame,
        length: int,
        owner_key: Sequence[str] = CUSTOMER_KEY,
        stored: bool = False,
    ) -> DataFrame:
        """Return each owner's top ``length`` opportunities, ranked in ``recommendation_rank``."""
        return select_top_recommendations(
            self.opportunities(holdings_df, owner_key, stored), length, owner_key
        )


def select_top_recommendations(
    opportunities: DataFrame, length: int, owner_key: Sequence[str] = CUSTOMER_KEY
) -> DataFrame:
    """Select each owner's top ``length`` opportunities by score, breaking ties by the smaller product ID."""
    order_by = [score_sort_key().desc(), "recommended_product_id"]
    return top_per_group(
        opportunities, owner_key, order_by, length, rank="recommendation_rank"
    )


def materialize_purchases(lines: DataFrame, *extra: str) -> DataFrame:
    """Materialize the columns used by both rule mining and matching, so versions are deduplicated only once."""
    return materialize(
        lines.select("invoice_id", "line_number", "customer_id", "product_id", *extra)
    )


def recommend_for_customers(
    lines: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine rules from materialized sale lines and apply them to the customers in those lines."""
    return RuleIndex.mine(lines, thresholds).recommend(
        holdings(lines), thresholds.list_length
    )


def format_recommendations(
    recommendations: DataFrame, generated_at: datetime
) -> DataFrame:
    """Select the output columns for customer recommendations, including the supporting rule's metrics."""
    return recommendations.select(
        "customer_id",
        "recommended_product_id",
        "recommendation_rank",
        "score",
        "supporting_product_id",
        "support",
        "confidence",
        "lift",
        timestamp_literal(generated_at).alias("generated_at"),
    )
