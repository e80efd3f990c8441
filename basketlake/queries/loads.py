"""Queries that run the load pipeline or its individual stages."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from basketlake.contracts import list_declared_datasets
from basketlake.errors import EmptyBronzeError
from basketlake.functions.sales import LINE_KEY, MEASURES
from basketlake.operators.audits import (
    cursor_backlog,
    check_declared_constraints,
    audit_gold,
)
from basketlake.operators.lines import filter_after_composite_cursor
from basketlake.operators.quality import FailedChecks
from basketlake.operators.recommend import materialize_purchases
from basketlake.operators.silver import build_product_dimension
from basketlake.plans import intake, maintenance
from basketlake.plans.lake import Lake
from basketlake.plans.load import Load, Mode, next_landing, run_load
from basketlake.plans.publish import Publication, summarize_gold, read_gold
from basketlake.queries.defaults import CURSOR, GENERATED_AT, new_lake
from basketlake.settings import DEFAULT_THRESHOLDS
from basketlake.sources.tables import DataFrameSource, Tables
from basketlake.storage.bronze import Landing
from basketlake.storage.scratch import materialize, create_scratch_folder, scratch_scope


def _load_new_lake(
    tables: Tables, mode: Mode, sales_history: DataFrame | None = None
) -> Lake:
    """Create a lake and run one load. If validation fails, the run log records why and nothing is published."""
    lake = new_lake(tables.spark, sales_history)
    if mode is not Mode.REBUILD:
        lake.cursors.initialise(tables["cursores"])
    with suppress(FailedChecks, EmptyBronzeError):
        run_load(lake, tables.source(), CURSOR, mode)
    return lake


def full_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh into an empty lake and return the row count of each dataset."""
    return _load_new_lake(Tables(spark, folder), Mode.FULL_REFRESH).inventory()


def incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled incremental load on top of Bronze history and return the published customer profiles."""
    tables = Tables(spark, folder)
    return _load_new_lake(
        tables, Mode.INCREMENTAL, tables["ventas_bronze"]
    ).read_or_empty("gold", "customer_360")


def rebuild_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild Silver and Gold from Bronze history only and return the published product pairs."""
    tables = Tables(spark, folder)
    return _load_new_lake(tables, Mode.REBUILD, tables["ventas_bronze"]).read_or_empty(
        "gold", "product_pairs"
    )


def delivered_sales_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish delivered sales with Bronze history and report each line as published, superseded or quarantined."""
    tables = Tables(spark, folder)
    lake = new_lake(spark, tables["ventas_bronze"])
    intake.land_deliveries(lake.bronze, tables["ventas_json"], next_landing(lake))
    with suppress(FailedChecks, EmptyBronzeError):
        run_load(lake, tables.source(), CURSOR, Mode.REBUILD, with_deliveries=True)
    return intake.published_deliveries(lake)


def _publish_silver(tables: Tables) -> Lake:
    lake = new_lake(tables.spark, tables["ventas_bronze"])
    load = Load(lake, tables.source(), mode=Mode.REBUILD)
    with suppress(FailedChecks, EmptyBronzeError), scratch_scope():
        load.stage_silver()
        load.publish()
    return lake


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Validate Bronze history, publish Silver and return the sales fact table (empty if a check fails)."""
    return _publish_silver(Tables(spark, folder)).read_or_empty("silver", "fact_sales")


def silver_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Publish Silver and validate the stored files against all declared keys, foreign keys and accepted values."""
    lake = _publish_silver(Tables(spark, folder))
    silver_dfs = {
        dataset: lake.read_or_empty("silver", dataset)
        for dataset in list_declared_datasets("silver")
    }
    return check_declared_constraints("silver", silver_dfs)


def _publish_gold(tables: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """Publish Gold directly from the source and return the stored datasets and their input sale lines."""
    lake = new_lake(tables.spark)
    lines = materialize_purchases(tables.sale_lines(), "date", "quantity", "revenue")
    publication = Publication(lake.snapshots())
    with scratch_scope():
        products = build_product_dimension(tables["productos"], tables["jerarquia"])
        publication.stage_gold(lines, products, DEFAULT_THRESHOLDS, GENERATED_AT)
    publication.store.commit()
    return read_gold(lake.snapshots()), lines


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four Gold datasets and report the row count, customer count and control total of each."""
    gold_dfs, _ = _publish_gold(Tables(spark, folder))
    return summarize_gold(gold_dfs)


def published_data_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Publish Gold and audit the stored files against their declared keys and invariants."""
    gold_dfs, lines = _publish_gold(Tables(spark, folder))
    return audit_gold(gold_dfs, lines, DEFAULT_THRESHOLDS.list_length)


def land_sales_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest sales after the cursor into Bronze and return the ingested rows with their lineage columns."""
    tables = Tables(spark, folder)
    landing = Landing("20260101T030000Z-0000abcd", datetime(2026, 1, 1, 3))
    source = DataFrameSource(
        tables.as_stored("ventas")["ventas"], {}, tables["feriados_json"]
    )
    return intake.land_increment(
        new_lake(spark), source, tables.cursor(CURSOR), landing
    )


def holiday_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest one row per holiday from valid response files and quarantine invalid files."""
    ingested_df = intake.ingest_holidays(
        new_lake(spark), Tables(spark, folder)["feriados_json"], Landing.new()
    )
    return ingested_df.select(
        *(column for column in ingested_df.columns if not column.startswith("_"))
    )


def typed_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest delivered JSON records and return them as typed rows, with ``error`` set for quarantined records."""
    bronze = new_lake(spark).bronze
    intake.land_deliveries(bronze, Tables(spark, folder)["ventas_json"], Landing.new())
    foreign_keys = ("cd_solicitante", "cd_destinatario_mercancia", "cd_numero_material")
    return intake.delivery_outcomes(bronze).select(
        "record_id",
        "error",
        *LINE_KEY,
        "fc_movimiento",
        "ts_movimiento",
        *foreign_keys,
        *MEASURES,
    )


def range_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill Bronze from July 2024 through June 2025 and return the repaired lines."""
    tables = Tables(spark, folder)
    lake = new_lake(spark, tables["ventas_bronze"])
    return maintenance.backfill(
        lake, tables["ventas"], date(2024, 7, 1), date(2025, 6, 30)
    )


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write a compacted copy of Bronze without rows superseded before July 2025 and compare the two sizes."""
    history = Tables(spark, folder)["ventas_bronze"]
    compacted_df = maintenance.compact(
        history,
        f"{create_scratch_folder(spark, 'compacted')}/ventas",
        datetime(2025, 7, 1),
    )
    return maintenance.build_compaction_report(history, compacted_df)


def cursor_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each cursor's backlog and advance all cursors in one commit on a copy of the control table."""
    tables = Tables(spark, folder)
    cursors = new_lake(spark).cursors
    cursors.initialise(tables["cursores"])
    backlog = materialize(cursor_backlog(cursors.read(), tables["ventas"]))
    cursors.advance_all(backlog.select("pipeline_name", "candidate"))
    updated_cursors = cursors.read().selectExpr(
        "pipeline_name", "last_processed_at AS new_cursor"
    )
    return backlog.join(updated_cursors, "pipeline_name").selectExpr(
        "pipeline_name AS cursor_name",
        "last_processed_at AS old_cursor",
        "pending_rows",
        "new_cursor",
        "candidate IS NOT NULL AS advanced",
        "(candidate - last_processed_at) div INTERVAL 1 SECOND AS lag_seconds",
    )


def composite_cursor_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract line versions after the last ingested (timestamp, invoice, line), including timestamp ties."""
    tables = Tables(spark, folder)
    line_versions = tables["ventas"].selectExpr(
        "ts_movimiento",
        *LINE_KEY,
        "cd_solicitante",
        "cd_numero_material",
        "vr_venta_soles_sin_flete AS revenue",
    )
    return filter_after_composite_cursor(line_versions, tables["ventas_bronze"])
