"""Queries that run a streaming job over all of a table's files and return its stored output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketlake.functions.sales import LINE_KEY, MASTER_JOIN_KEYS
from basketlake.operators.affinity import PAIR_KEY, pair_metrics
from basketlake.operators.recommend import RuleIndex, holdings, materialize_purchases
from basketlake.plans.intake import delivery_report
from basketlake.plans.running import CurrentLines, IncrementalPairs, IncrementalProfiles
from basketlake.queries.defaults import new_lake
from basketlake.sources.tables import Tables
from basketlake.storage.scratch import materialize, create_scratch_folder
from basketlake.storage.store import Store
from basketlake.streaming import deliveries, sales


def _run_to_completion(
    spark: SparkSession, start: Callable[[str], StreamingQuery]
) -> Store:
    """Run ``start(root)`` in a scratch folder, await termination and return the output store."""
    root = create_scratch_folder(spark, "stream")
    start(root).awaitTermination()
    return Store(spark, root)


def stream_bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest delivered records into Bronze exactly once and return ingested and rejected counts per file."""
    lake = new_lake(spark)
    deliveries.start_bronze_stream(
        Tables(spark, folder).stream("ventas_json"), lake
    ).awaitTermination()
    return delivery_report(lake.bronze)


def stream_current_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert Bronze batches, which may arrive out of order, and return the current invoice lines."""
    bronze_stream = Tables(spark, folder).stream("ventas_bronze")
    lines = CurrentLines(
        _run_to_completion(
            spark, lambda root: sales.keep_current_lines(bronze_stream, root)
        )
    ).read()
    return lines.select(
        *LINE_KEY,
        "fc_movimiento",
        "ts_movimiento",
        "cd_solicitante",
        "cd_numero_material",
        "vr_venta_soles_sin_flete",
        "_pipeline_run_id",
        "movement_type",
    )


def stream_daily_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running daily totals of deduplicated postings per office and movement type."""
    sales_stream = Tables(spark, folder).stream("ventas")
    return sales.DailyMovements(
        _run_to_completion(
            spark, lambda root: sales.start_daily_movements_stream(sales_stream, root)
        )
    ).read()


def stream_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Update product pair counts from streamed lines and corrections, and return pairs on at least two invoices."""
    sales_stream = Tables(spark, folder).stream("ventas")
    pair_counts = IncrementalPairs(
        _run_to_completion(
            spark, lambda root: sales.start_product_pairs_stream(sales_stream, root)
        )
    ).read()
    return pair_metrics(pair_counts.filter("invoices_together >= 2")).select(
        *PAIR_KEY, "invoices_together", "support", "lift"
    )


def stream_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update customer profiles from streamed lines and corrections."""
    sales_stream = Tables(spark, folder).stream("ventas")
    return IncrementalProfiles(
        _run_to_completion(
            spark, lambda root: sales.start_customer_profiles_stream(sales_stream, root)
        )
    ).read()


def stream_invoice_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend up to three cross-sell products per delivered invoice, using rules mined from historical sales."""
    tables = Tables(spark, folder)
    lines = materialize_purchases(tables.sale_lines())
    rule_index = RuleIndex.mine(lines)
    delivery_stream = tables.stream("ventas_json")
    owned_products = materialize(holdings(lines).orderBy("customer_id"))
    store = _run_to_completion(
        spark,
        lambda root: deliveries.start_invoice_offers_stream(
            delivery_stream, rule_index, owned_products, root
        ),
    )
    return deliveries.InvoiceOffers(store).read()


def stream_orphan_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect orphan customer, recipient and product keys in delivered records before they cause a load to fail."""
    tables = Tables(spark, folder)
    delivery_stream = tables.stream("ventas_json")
    master_dfs = {name: tables[name] for name in MASTER_JOIN_KEYS}
    store = _run_to_completion(
        spark,
        lambda root: deliveries.start_orphan_alerts_stream(
            delivery_stream, master_dfs, root
        ),
    )
    return deliveries.get_orphan_alerts_table(store).read()
