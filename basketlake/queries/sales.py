"""Queries for deduplicated sales lines, dimensions, dimension history and sales aggregates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.contracts import contract
from basketlake.functions.sales import LINE_KEY, MEASURES
from basketlake.functions.times import timestamp_literal
from basketlake.operators import returns, silver, sketches, snapshots, summaries
from basketlake.operators.lines import (
    with_movement_type,
    get_current_lines,
    to_movements,
)
from basketlake.plans.publish import build_validated_product_dimension
from basketlake.queries.defaults import HOLIDAY_COUNTRY, new_store
from basketlake.sources.holidays import get_country_holidays
from basketlake.sources.tables import Tables
from basketlake.storage.scratch import materialize


def _get_movements(tables: Tables) -> DataFrame:
    return to_movements(get_current_lines(with_movement_type(tables["ventas"])))


def _build_calendar(tables: Tables, lines: DataFrame) -> DataFrame:
    years = materialize(silver.get_sales_years(lines))
    return silver.build_calendar(
        years,
        silver.filter_holidays_by_year(
            get_country_holidays(tables["feriados_json"], HOLIDAY_COUNTRY), years
        ),
    )


def latest_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate Bronze history to the latest version of each invoice line and add its movement type."""
    return with_movement_type(
        get_current_lines(Tables(spark, folder)["ventas_bronze"])
    ).select(
        *LINE_KEY,
        "fc_movimiento",
        "ts_movimiento",
        "cd_solicitante",
        "cd_destinatario_mercancia",
        "cd_numero_material",
        *MEASURES,
        "_ingested_at",
        "_pipeline_run_id",
        "movement_type",
    )


def movement_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales, returns and zero-value lines by month and channel to reconcile Gold with the source."""
    return summaries.compute_movement_totals(_get_movements(Tables(spark, folder)))


def return_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each return to its original sale and flag fully returned sales, which Gold still counts."""
    return returns.match_returns(
        get_current_lines(with_movement_type(Tables(spark, folder)["ventas"]))
    )


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension with five hierarchy levels. Fail if either input has duplicate product keys."""
    tables = Tables(spark, folder)
    return build_validated_product_dimension(tables["productos"], tables["jerarquia"])


def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build the calendar dimension for the sales period, with weekend and public holiday flags."""
    tables = Tables(spark, folder)
    return _build_calendar(tables, get_current_lines(tables["ventas"]))


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily quantity, revenue and invoice count by customer, product and category."""
    tables = Tables(spark, folder)
    products = silver.build_product_dimension(
        *tables.as_stored("productos", "jerarquia").values()
    )
    return summaries.sales_summary(tables.sale_lines(), products)


def hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales, returns and customers over the top three hierarchy levels, with subtotals and a grand total."""
    tables = Tables(spark, folder)
    return summaries.compute_hierarchy_rollup(
        _get_movements(tables), tables["jerarquia"]
    )


def calendar_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each category's revenue per day across holidays, weekends and workdays."""
    tables = Tables(spark, folder)
    columns = (
        "fc_movimiento",
        "cd_numero_material",
        "vr_venta_soles_sin_flete",
        "movement_type",
    )
    lines = materialize(
        get_current_lines(with_movement_type(tables["ventas"])).select(*columns)
    )
    sales = to_movements(lines).filter("movement_type = 'sale'")
    return summaries.compute_calendar_effect(
        sales, tables["jerarquia"], _build_calendar(tables, lines)
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the arrival delay of final line versions to help size the refresh lookback window."""
    return summaries.compute_late_arrival_profile(_get_movements(Tables(spark, folder)))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly sales from rows ingested before 2 January 2025 with current Bronze totals."""
    history = Tables(spark, folder)["ventas_bronze"]
    history_at_cutoff = history.filter(
        F.col("_ingested_at") < timestamp_literal(datetime(2025, 1, 2))
    )
    return summaries.compute_revenue_restatement(history_at_cutoff, history)


def latest_client_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest Bronze snapshot of the customer master table."""
    columns = list(contract("source", "clientes").columns)
    return snapshots.get_latest_snapshot(
        Tables(spark, folder)["clientes_bronze"], columns
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of customer names and addresses, with validity intervals."""
    tracked_columns = ("nm_nombre_1", "ds_ciudad", "cd_region", "ds_direccion")
    history = snapshots.build_scd2_history(
        Tables(spark, folder)["clientes_bronze"], "cd_numero_cliente", tracked_columns
    )
    return history.withColumnRenamed("cd_numero_cliente", "customer_id")


def product_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Build a change feed of product inserts, updates and deletes per snapshot, listing the changed columns."""
    key, *attributes = contract("source", "productos").columns
    change_feed = snapshots.build_change_feed(
        Tables(spark, folder)["productos_bronze"], key, attributes
    )
    return change_feed.withColumnRenamed(key, "product_id")


def revenue_by_region_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by the customer's region as of posting time and by their current region."""
    tables = Tables(spark, folder)
    return snapshots.compute_revenue_by_region_as_of(
        tables.sale_lines(), tables["clientes_bronze"], tables["clientes"]
    )


def approx_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers and invoices per category, by month and overall, from stored monthly sketches."""
    tables = Tables(spark, folder)
    store = new_store(spark)
    store.replace(
        "reach_sketches",
        sketches.build_monthly_reach_sketches(tables.sale_lines(), tables["jerarquia"]),
    )
    store.commit()
    return sketches.estimate_reach(store.read("reach_sketches"))


def approx_invoice_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of invoice value per channel and year."""
    return sketches.estimate_invoice_value_quantiles(Tables(spark, folder).sale_lines())
