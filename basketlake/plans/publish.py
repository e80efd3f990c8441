"""Build and stage the Silver and Gold layers. Staged datasets become visible only when the store commits.

Downstream datasets read their inputs from the staged files to avoid recomputation.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.contracts import contract, enforce_layer_contracts
from basketlake.operators import silver
from basketlake.operators.affinity import PAIR_KEY, association_rules, pair_metrics
from basketlake.operators.baskets import Baskets
from basketlake.operators.consolidation import MonthlyLines
from basketlake.operators.frames import union_all
from basketlake.operators.quality import evaluate, require_passed, unique_key
from basketlake.operators.recommend import (
    RuleIndex,
    format_recommendations,
    stored_holdings,
)
from basketlake.operators.summaries import (
    customer_360,
    build_customer_profiles,
    sales_summary,
)
from basketlake.session import run_concurrently
from basketlake.settings import Thresholds
from basketlake.storage.scratch import materialize
from basketlake.storage.store import Store

LOG = logging.getLogger(__name__)

GOLD_DATASETS = ("sales_summary", "product_pairs", "recommendations", "customer_360")


class Publication:
    """A set of datasets published atomically. ``rows`` maps each staged dataset to its row count."""

    def __init__(self, store: Store):
        self.store = store
        self.rows: dict[str, int] = {}

    def stage(
        self, layer: str, dataset: str, df: DataFrame, by_month: bool = False
    ) -> DataFrame:
        """Validate a dataset against its contract, stage it and read it back.

        ``by_month`` partitions the output by an extra ``month`` column; the input should already be clustered by it.
        """
        name = f"{layer}/{dataset}"
        validated_df = contract(layer, dataset).enforce(
            df, ["month"] if by_month else []
        )
        if by_month:
            self.rows[name] = self.store.replace_partitions(
                name, validated_df, "month", self.store.parts(name)
            )
        else:
            self.rows[name] = self.store.replace(name, validated_df)
        LOG.info("staged %s rows=%d", name, self.rows[name])
        return self.store.read(name)

    def stage_silver(
        self,
        masters: Mapping[str, DataFrame],
        lines: MonthlyLines,
        years: DataFrame,
        holidays: DataFrame,
    ) -> dict[str, DataFrame]:
        """Stage the four dimensions, then the fact table, so its joins are planned from their on-disk sizes."""
        dimensions = enforce_layer_contracts(
            "silver",
            {
                "dim_client": masters["clientes"],
                "dim_recipient": masters["destinatarios"],
                "dim_product": silver.build_product_dimension(
                    masters["productos"], masters["jerarquia"]
                ),
                "dim_calendar": silver.build_calendar(years, holidays),
            },
        )
        writes = (
            partial(self.stage, "silver", name, df) for name, df in dimensions.items()
        )
        staged = dict(
            zip(dimensions, run_concurrently(self.store.spark, *writes), strict=True)
        )
        fact = self.stage(
            "silver",
            "fact_sales",
            silver.build_sales_fact(lines, staged),
            by_month=True,
        )
        return staged | {"fact_sales": fact}

    def stage_gold(
        self,
        lines: DataFrame,
        products: DataFrame,
        thresholds: Thresholds,
        generated_at: datetime,
    ) -> dict[str, DataFrame]:
        """Stage the four Gold datasets from materialized sale lines and the product dimension."""
        run_concurrently(
            self.store.spark,
            lambda: self._stage_pairs_and_customers(lines, thresholds, generated_at),
            lambda: self.stage(
                "gold", "sales_summary", sales_summary(lines, products, stored=True)
            ),
        )
        return read_gold(self.store)

    def _stage_pairs_and_customers(
        self, lines: DataFrame, thresholds: Thresholds, generated_at: datetime
    ) -> None:
        spark = self.store.spark
        rule_index, purchases = run_concurrently(
            spark,
            partial(self._stage_pairs, lines, thresholds),
            partial(stored_holdings, lines),
        )
        ranked_products = rule_index.recommend(
            purchases, thresholds.list_length, stored=True
        )
        recommendations, profiles = run_concurrently(
            spark,
            lambda: self.stage(
                "gold",
                "recommendations",
                format_recommendations(ranked_products, generated_at),
            ),
            lambda: materialize(build_customer_profiles(lines, purchases)),
        )
        self.stage("gold", "customer_360", customer_360(profiles, recommendations))

    def _stage_pairs(self, lines: DataFrame, thresholds: Thresholds) -> RuleIndex:
        """Stage the product pairs and return an index of the association rules derived from them."""
        baskets = Baskets(lines, stored=True)
        pairs = self.stage("gold", "product_pairs", pair_metrics(baskets.pair_counts()))
        return RuleIndex(
            association_rules(
                baskets.with_counts(pairs.select(*PAIR_KEY, "invoices_together")),
                thresholds,
            )
        )


def read_gold(store: Store) -> dict[str, DataFrame]:
    """Read all Gold datasets from the same commit, raising an error if any is missing."""
    return {dataset: store.read(f"gold/{dataset}") for dataset in GOLD_DATASETS}


def build_validated_product_dimension(
    products: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Validate join key uniqueness and build the product dimension, for use outside a load and its quality checks."""
    tables = {"productos": products, "jerarquia": hierarchy}
    rules = [
        unique_key(f"unique_{name}", df, ["cd_numero_material"])
        for name, df in tables.items()
    ]
    require_passed(evaluate(rules))
    return silver.build_product_dimension(products, hierarchy)


def summarize_gold(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct customer count and main measure total for each Gold dataset."""
    measures = dict(
        zip(
            GOLD_DATASETS,
            ("revenue", "invoices_together", "score", "total_revenue"),
            strict=True,
        )
    )
    return union_all(
        gold[dataset].select(
            F.lit(dataset).alias("dataset"),
            F.expr("count(*) AS row_count"),
            F.expr(
                "count(DISTINCT customer_id)"
                if "customer_id" in gold[dataset].columns
                else "bigint(NULL)"
            ).alias("customers"),
            F.expr(f"double(coalesce(sum({measure}), 0)) AS total"),
        )
        for dataset, measure in measures.items()
    )
