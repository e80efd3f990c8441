"""Streaming queries over delivered JSON records: Bronze ingestion, orphan key alerts and invoice offers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlake.operators.audits import extract_foreign_keys, filter_orphans
from basketlake.operators.lines import filter_sales
from basketlake.operators.recommend import RuleIndex, select_top_recommendations
from basketlake.plans.intake import land_deliveries
from basketlake.plans.lake import Lake
from basketlake.sources.deliveries import filter_valid_records, parse_records
from basketlake.storage.bronze import Landing
from basketlake.storage.keyed import KeyedTable
from basketlake.storage.ranges import build_key_range_filter
from basketlake.storage.store import Store
from basketlake.streaming.sink import start_store_stream, start_stream


def start_bronze_stream(
    records: DataFrame, lake: Lake, name: str = "files", every: str | None = None
) -> StreamingQuery:
    """Ingest each micro-batch as a Bronze run. The run id includes the batch id, so replays are idempotent."""

    def get_run_id(batch_id: int) -> str:
        return f"{name}-{batch_id:09d}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        land_deliveries(
            lake.bronze,
            batch_df,
            Landing(get_run_id(batch_id), lake.claim_landing_time()),
        )

    has_output = any(
        lake.bronze.has_run(table, get_run_id(0))
        for table in ("ventas_delivered", "ventas_rejected")
    )
    return start_stream(
        records, f"{lake.root}/control/streams/{name}", process_batch, has_output, every
    )


def get_orphan_alerts_table(store: Store) -> KeyedTable:
    """Return the table maintained by ``start_orphan_alerts_stream``."""
    return KeyedTable(store, "orphan_alerts", ["master", "orphan_key"])


def start_orphan_alerts_stream(
    records: DataFrame,
    masters: Mapping[str, DataFrame],
    root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of the customer, recipient and product keys missing from the master tables.

    A stateful aggregation counts every key, and only the keys updated in a batch are looked up. State size scales
    with the master tables rather than sales volume, and even a hot customer key is a single row in the lookup.
    """
    key_counts = (
        extract_foreign_keys(
            filter_valid_records(parse_records(records)), "received_at"
        )
        .groupBy("master", "orphan_key")
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("min(received_at) AS first_seen"),
            F.expr("max(received_at) AS last_seen"),
        )
    )

    def upsert_alerts(store: Store, updated_counts: DataFrame) -> None:
        get_orphan_alerts_table(store).upsert(filter_orphans(updated_counts, masters))

    return start_store_stream(
        key_counts, root, upsert_alerts, every, output_mode="update"
    )


class InvoiceOffers:
    """Top product recommendations per invoice and customer, recomputed whenever the basket gains items."""

    _BASKET = ["invoice_id", "customer_id"]

    def __init__(self, store: Store):
        self.baskets = KeyedTable(store, "baskets", [*self._BASKET, "product_id"])
        self.offers = KeyedTable(store, "offers", self._BASKET)

    def apply(
        self, records: DataFrame, rules: RuleIndex, purchases: DataFrame, top_n: int
    ) -> None:
        """Upsert the records into their baskets and recompute offers for the affected baskets only."""
        items = (
            filter_sales(filter_valid_records(parse_records(records)))
            .select(*self.baskets.key)
            .dropna()
            .distinct()
        )
        updated_baskets = self.baskets.upsert(items).select(*self._BASKET)
        purchases = purchases.filter(
            build_key_range_filter(updated_baskets, "customer_id")
        ).join(updated_baskets, "customer_id", "left_semi")
        candidates = rules.opportunities(
            self.baskets.read(wanted=updated_baskets), self._BASKET
        ).join(
            purchases.withColumnRenamed("product_id", "recommended_product_id"),
            ["customer_id", "recommended_product_id"],
            "left_anti",
        )
        offer = F.struct(
            F.col("recommended_product_id").alias("product_id"),
            F.col("recommendation_rank").alias("offer_rank"),
            "score",
            "supporting_product_id",
        )
        top_recommendations = select_top_recommendations(
            candidates, top_n, self._BASKET
        )
        basket_offers = top_recommendations.groupBy(*self._BASKET).agg(
            F.collect_list(offer).alias("offers")
        )
        self.offers.upsert(
            updated_baskets.distinct().join(basket_offers, self._BASKET, "left"),
            delete_if="offers IS NULL",
        )

    def read(self) -> DataFrame:
        return self.offers.read().selectExpr(
            "invoice_id AS nu_factura", "customer_id", "inline(offers)"
        )


def start_invoice_offers_stream(
    records: DataFrame,
    rules: RuleIndex,
    purchases: DataFrame,
    root: str,
    top_n: int = 3,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain offers from static rules, excluding the (``customer_id``, ``product_id``) pairs in ``purchases``.

    If ``purchases`` is stored sorted by customer, data skipping limits each batch to its customers' key ranges.
    """
    return start_store_stream(
        records,
        root,
        lambda store, batch_df: InvoiceOffers(store).apply(
            batch_df, rules, purchases, top_n
        ),
        every,
    )
