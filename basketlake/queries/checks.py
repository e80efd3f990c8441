"""Data quality reports for source tables, delivered files and Bronze history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.contracts import contract
from basketlake.functions.sales import MASTER_JOIN_KEYS, MASTER_TABLES
from basketlake.functions.times import timestamp_literal
from basketlake.operators import audits, quality
from basketlake.operators.frames import union_all
from basketlake.operators.lines import get_current_lines
from basketlake.queries.defaults import CURSOR, WATCHED_COUNTRIES
from basketlake.sources import holidays
from basketlake.sources.deliveries import find_contract_violations
from basketlake.sources.tables import Tables
from basketlake.storage.scratch import materialize


def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ten checks required for a load: key uniqueness, referential integrity and hierarchy consistency."""
    source_dfs = Tables(spark, folder).as_stored("ventas", *MASTER_TABLES)
    quality.require_source_columns(source_dfs)
    sales_stats = quality.SalesCensus(get_current_lines(source_dfs.pop("ventas")))
    return quality.source_checks(source_dfs, sales_stats)


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys, and those with conflicting rows, per Bronze run of sales, customers and products."""
    tables = Tables(spark, folder)
    datasets = ("ventas", "clientes", "productos")
    return union_all(
        audits.find_duplicate_keys(name, tables[f"{name}_bronze"]) for name in datasets
    )


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report customer, recipient and product keys missing from the master tables, per Bronze run."""
    tables = Tables(spark, folder)
    return audits.find_orphan_keys(
        tables["ventas_bronze"], {name: tables[name] for name in MASTER_JOIN_KEYS}
    )


def hierarchy_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find products in each snapshot that are missing from the hierarchy or have a mismatched hierarchy code."""
    tables = Tables(spark, folder)
    return audits.find_hierarchy_mismatches(
        tables["productos_bronze"], tables["jerarquia"]
    )


def schema_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each delivered file against the sales schema contract for missing, unexpected or mistyped fields."""
    return find_contract_violations(
        Tables(spark, folder)["ventas_json"], contract("source", "ventas")
    )


def holiday_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether holiday data is available, missing, rejected or empty for each country and sales year."""
    tables = Tables(spark, folder)
    dated_lines = get_current_lines(tables["ventas"]).filter(
        "fc_movimiento IS NOT NULL"
    )
    yearly_counts = materialize(
        dated_lines.groupBy(F.year("fc_movimiento").alias("year")).agg(
            F.expr("count(*) AS line_count")
        )
    )
    years = [row.year for row in yearly_counts.collect()]
    coverage = holidays.holiday_coverage(
        tables["feriados_json"], years, WATCHED_COUNTRIES
    )
    return coverage.join(yearly_counts, "year").select(
        "country_code", "year", "line_count", "holiday_days", "status"
    )


def bronze_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many rows each Bronze run ingested, how many were new and how many are still current."""
    return audits.run_lineage(Tables(spark, folder)["ventas_bronze"])


def landing_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the null rate of each sales column per Bronze run and flag unusually high rates."""
    columns = list(contract("source", "ventas").columns)
    return audits.completeness_by_run(Tables(spark, folder)["ventas_bronze"], columns)


def source_lake_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile source lines up to the cursor with Bronze to find mismatches that incremental loads would not fix."""
    tables = Tables(spark, folder)
    source = tables["ventas"]
    if cursor := tables.cursor(CURSOR):
        source = source.filter(
            F.isnull("ts_movimiento")
            | (F.col("ts_movimiento") <= timestamp_literal(cursor))
        )
    return audits.reconcile(source, tables["ventas_bronze"])
