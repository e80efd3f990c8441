"""Deduplication, classification and incremental filtering of versioned invoice lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.sales import LINE_KEY, movement_type
from basketlake.functions.times import timestamp_literal
from basketlake.operators.frames import top_per_group

# Maps source sales columns to the column names used in the analyses.
ANALYSIS_NAMES = {
    "nu_factura": "invoice_id",
    "nu_item_factura": "line_number",
    "fc_movimiento": "date",
    "ts_movimiento": "posted_at",
    "cd_solicitante": "customer_id",
    "cd_destinatario_mercancia": "recipient_id",
    "cd_numero_material": "product_id",
    "cd_canal_distribucion": "channel",
    "ct_facturada_signo": "quantity",
    "vr_neto_factura_posicion_signo": "net_amount",
    "vr_venta_soles_sin_flete": "revenue",
}


def get_version_columns(versions: DataFrame) -> list[str]:
    """Return the columns that order a line's versions: posting time, then ingestion time for landed data."""
    return [
        column
        for column in ("ts_movimiento", "_ingested_at")
        if column in versions.columns
    ]


def version_order_sql(versions: DataFrame, prefix: str = "") -> str:
    """Build a SQL sort key that orders versions from oldest to latest. A null timestamp counts as the latest."""
    fields = (
        f"{prefix}{column} IS NULL, {prefix}{column}"
        for column in get_version_columns(versions)
    )
    return f"struct({', '.join(fields)})"


def get_current_lines(
    versions: DataFrame,
    partition_cols: Sequence[str] = (),
    sorted_by: Sequence[str] = (),
) -> DataFrame:
    """Return the latest version of each invoice line with all its columns. A null posting time counts as the latest.

    ``partition_cols`` must be constant across a line's versions. Input already partitioned by them needs no shuffle.
    ``sorted_by`` lists additional constant columns that precede the line key in each partition's sort order.
    """
    newest_first = [
        F.desc_nulls_first(column) for column in get_version_columns(versions)
    ]
    return top_per_group(
        versions, [*sorted_by, *LINE_KEY, *partition_cols], newest_first or LINE_KEY
    )


def supersedes(incoming: DataFrame) -> Column:
    """Return whether an incoming line replaces the existing one in its ``previous`` struct. Incoming wins ties."""
    return F.expr(
        f"previous IS NULL OR {version_order_sql(incoming)} >= {version_order_sql(incoming, 'previous.')}"
    )


def get_previous_lines(merged: DataFrame) -> DataFrame:
    """Return the previous versions that the merged lines replaced."""
    return merged.filter("previous IS NOT NULL").select(*LINE_KEY, "previous.*")


def with_movement_type(lines: DataFrame) -> DataFrame:
    """Add the ``movement_type`` column if it is missing."""
    return (
        lines
        if "movement_type" in lines.columns
        else lines.withColumn("movement_type", movement_type())
    )


def to_movements(lines: DataFrame) -> DataFrame:
    """Project current lines or the sales fact table onto the analysis column names."""
    columns = [
        f"CAST({source} AS date) date" if alias == "date" else f"{source} AS {alias}"
        for source, alias in ANALYSIS_NAMES.items()
        if source in lines.columns
    ]
    return with_movement_type(lines).selectExpr(*columns, "movement_type")


def filter_sales(lines: DataFrame) -> DataFrame:
    """Filter current lines to sales. Returns and free goods are excluded because they do not reflect demand."""
    return to_movements(lines).filter("movement_type = 'sale'").drop("movement_type")


def sale_lines(versions: DataFrame) -> DataFrame:
    """Deduplicate versions and return the sale lines. Classifying first keeps unused measures out of the shuffle."""
    return filter_sales(get_current_lines(with_movement_type(versions)))


def filter_posted_after(versions: DataFrame, cursor: datetime | None) -> DataFrame:
    """Return the versions posted after ``cursor``, or all versions if it is None.

    The filter is pushed down to a database source. A Parquet export is scanned in full because Spark does no data
    skipping on timestamps without a time zone.
    """
    return (
        versions
        if cursor is None
        else versions.filter(F.col("ts_movimiento") > timestamp_literal(cursor))
    )


def filter_after_composite_cursor(versions: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the distinct versions after a composite cursor of posting time, invoice and line.

    The cursor is the maximum such tuple in ``landed``. A timestamp-only cursor misses rows that have the same
    timestamp but were committed after the extract ran; ``at_cursor_time`` flags those rows.
    """
    cursor_cols = ("ts_movimiento", *LINE_KEY)
    timestamped = versions.filter("ts_movimiento IS NOT NULL")
    cursor = (
        landed.filter("ts_movimiento IS NOT NULL")
        .select(*cursor_cols)
        .orderBy(*map(F.desc, cursor_cols))
        .first()
    )
    if cursor is None:
        return timestamped.distinct().withColumn("at_cursor_time", F.lit(False))
    posted_at = F.col("ts_movimiento")
    cursor_time = timestamp_literal(cursor.ts_movimiento)
    is_later_line = F.struct(*LINE_KEY) > F.struct(
        *(F.lit(cursor[column]).alias(column) for column in LINE_KEY)
    )
    new_versions = timestamped.filter(posted_at >= cursor_time).filter(
        (posted_at > cursor_time) | is_later_line
    )
    return new_versions.distinct().withColumn(
        "at_cursor_time", posted_at == cursor_time
    )
