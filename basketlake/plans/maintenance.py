"""Maintenance jobs for the Bronze sales history: backfill and compaction."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.errors import DataQualityError
from basketlake.functions.sales import LINE_KEY
from basketlake.functions.times import timestamp_literal, month_start
from basketlake.operators.audits import diff_lines
from basketlake.operators.consolidation import (
    PARTITION_COLUMN,
    get_partitioned_current_lines,
    choose_partition_count,
)
from basketlake.operators.lines import get_current_lines
from basketlake.plans.lake import Lake
from basketlake.plans.load import advance_cursor_to_landed, land_sales, next_landing
from basketlake.storage.files import write_parquet


def backfill(
    lake: Lake, sales: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Re-ingest an inclusive range of business dates and return the ``added`` and ``changed`` lines.

    Progress is tracked in a cursor named after the range; the main cursor is unchanged.
    """
    previous_history = lake.sales_history()
    landing = next_landing(lake)
    land_sales(
        lake,
        sales.filter(F.col("fc_movimiento").between(start_date, end_date)),
        landing,
        "backfill",
    )
    advance_cursor_to_landed(lake, f"backfill_{start_date}_{end_date}", landing)
    batch = lake.bronze.read_run("ventas", landing)
    # The batch was ingested last, so it supersedes existing versions unless they have a later posting timestamp.
    supersedes_existing = "old IS NULL OR new.ts_movimiento IS NULL OR new.ts_movimiento >= old.ts_movimiento"
    return (
        diff_lines(
            get_current_lines(previous_history), get_current_lines(batch), how="right"
        )
        .filter(supersedes_existing)
        .selectExpr(
            *LINE_KEY,
            "if(old IS NULL, 'added', 'changed') AS change_type",
            "new.ts_movimiento",
            "new.vr_venta_soles_sin_flete AS revenue",
            "old.vr_venta_soles_sin_flete AS old_revenue",
        )
    )


def compact(history: DataFrame, output_path: str, keep_all_from: datetime) -> DataFrame:
    """Write a copy of the sales history without the superseded rows ingested before ``keep_all_from``.

    The original is not modified. The copy is returned only after verifying that its current lines match
    the original's, and can then be used as a lake's ``earlier_sales``.
    """
    is_recent = F.col("_ingested_at") >= timestamp_literal(keep_all_from)
    num_partitions = choose_partition_count(history)
    lines = get_partitioned_current_lines(history, num_partitions)
    retained_rows = (
        lines.drop(PARTITION_COLUMN)
        .filter(~is_recent)
        .unionByName(history.filter(is_recent))
    )
    write_parquet(retained_rows.hint("rebalance", "nu_factura"), output_path)
    copy = history.sparkSession.read.schema(history.schema).parquet(output_path)
    if not diff_lines(
        lines,
        get_partitioned_current_lines(copy, num_partitions),
        history.columns,
        within=[PARTITION_COLUMN],
    ).isEmpty():
        raise DataQualityError(
            f"the compacted copy at {output_path} has other current lines than the original"
        )
    return copy


def build_compaction_report(history: DataFrame, copy: DataFrame) -> DataFrame:
    """Return row counts before and after compaction, by ingestion month."""
    month = month_start("_ingested_at").alias("month")
    before = history.groupBy(month).agg(F.expr("count(*) AS rows_before"))
    after = copy.groupBy(month).agg(
        F.expr("count(*) AS rows_after"),
        F.count_distinct(*LINE_KEY).alias("lines_after"),
    )
    return before.join(after, "month", "left").fillna(0)
