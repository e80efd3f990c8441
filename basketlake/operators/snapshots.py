"""Change history from full snapshots of a master table. A snapshot is all rows with the same ``_ingested_at``.

Rows are deduplicated before any window function, so a key's window holds at most one row per snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.sales import total
from basketlake.storage.scratch import LookupTable


def get_latest_snapshot(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct rows of the latest snapshot. Keys found only in older snapshots are excluded."""
    latest_ingested_at = snapshots.agg(F.max("_ingested_at")).scalar()
    return (
        snapshots.filter(F.col("_ingested_at") == latest_ingested_at)
        .select(*columns)
        .distinct()
    )


def _build_snapshot_timeline(
    snapshots: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return distinct (``key``, ``taken_at``, ``state``) rows with the table's previous and next snapshot times."""
    # This unpartitioned window holds only one row per snapshot.
    timeline = (
        snapshots.selectExpr("_ingested_at AS taken_at")
        .distinct()
        .selectExpr(
            "taken_at",
            "lag(taken_at) OVER (ORDER BY taken_at) AS previous_at",
            "lead(taken_at) OVER (ORDER BY taken_at) AS next_at",
        )
    )
    deduplicated = snapshots.select(key, "_ingested_at", *columns).distinct()
    states = deduplicated.selectExpr(
        key, "_ingested_at AS taken_at", f"struct({', '.join(columns)}) AS state"
    )
    return states.join(timeline, "taken_at", "left")


def build_scd2_history(
    snapshots: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, collapsing a key's consecutive snapshots with unchanged ``tracked_columns``.

    A key missing from a snapshot closes its version. ``valid_to`` is exclusive and null for the current version.
    """
    window = f"OVER (PARTITION BY {key} ORDER BY taken_at)"
    is_same_version = (
        f"lag(taken_at) {window} = previous_at AND lag(state) {window} <=> state"
    )
    return (
        _build_snapshot_timeline(snapshots, key, tracked_columns)
        .selectExpr("*", f"if({is_same_version}, NULL, taken_at) AS starts_at")
        .selectExpr("*", f"max(starts_at) {window} AS valid_from")
        .groupBy(key, "valid_from", "state")
        .agg(F.expr("max_by(next_at, taken_at) AS valid_to"))
        .selectExpr(
            key, "valid_from", "valid_to", "valid_to IS NULL AS is_current", "state.*"
        )
    )


def build_change_feed(
    snapshots: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    timeline = _build_snapshot_timeline(snapshots, key, tracked_columns)
    before = timeline.filter("next_at IS NOT NULL").selectExpr(
        "next_at AS snapshot_at", key, "state AS old"
    )
    after = timeline.filter("previous_at IS NOT NULL").selectExpr(
        "taken_at AS snapshot_at", key, "state AS new"
    )
    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in sorted(tracked_columns)
    )
    return (
        before.join(after, ["snapshot_at", key], "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "snapshot_at",
            key,
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
            f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
        )
    )


def _aggregate_between_snapshots(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate lines per customer and interval, splitting days at snapshot times. ``as_of`` is the interval start."""
    snapshot_times = LookupTable(
        snapshots.selectExpr("_ingested_at AS taken_at").distinct()
    )
    times_by_day = snapshot_times.rows.groupBy(F.expr("date(taken_at) AS day")).agg(
        F.expr("collect_list(taken_at) AS times")
    )
    as_of = "coalesce(array_max(filter(times, time -> time <= posted_at)), CAST(day AS timestamp_ntz)) AS as_of"
    return (
        lines.selectExpr(
            "customer_id", "revenue", "posted_at", "date(posted_at) AS day"
        )
        .join(snapshot_times.for_join(times_by_day), "day", "left")
        .selectExpr("customer_id", "revenue", as_of)
        .groupBy("customer_id", "as_of")
        .agg(F.expr("count(*) AS line_count"), F.expr("sum(revenue) AS revenue"))
    )


def compute_revenue_by_region_as_of(
    lines: DataFrame, client_snapshots: DataFrame, clients: DataFrame
) -> DataFrame:
    """Aggregate sales by the customer's last known region at posting time and by their current region.

    Lines are pre-aggregated before the as-of join, so even the largest customer contributes about one row per day.
    The other side has one validity interval per region change rather than per snapshot.
    """
    window = "OVER (PARTITION BY known_customer ORDER BY since)"
    region_history = (
        client_snapshots.selectExpr(
            "cd_numero_cliente known_customer",
            "_ingested_at since",
            "cd_region region_then",
        )
        .distinct()
        .selectExpr(
            "*", f"region_then IS DISTINCT FROM lag(region_then) {window} AS moved"
        )
        .filter("moved")
        .selectExpr(
            "known_customer", "since", "region_then", f"lead(since) {window} AS until"
        )
    )
    as_of_condition = F.expr(
        "customer_id = known_customer AND as_of >= since AND (until IS NULL OR as_of < until)"
    )
    return (
        _aggregate_between_snapshots(lines, client_snapshots)
        .join(region_history, as_of_condition, "left")
        .groupBy("customer_id", "region_then")
        .agg(F.expr("sum(line_count) AS line_count"), F.expr("sum(revenue) AS revenue"))
        .join(
            clients.selectExpr("cd_numero_cliente customer_id", "cd_region region_now"),
            "customer_id",
            "left",
        )
        .groupBy("region_then", "region_now")
        .agg(
            F.expr("sum(line_count) AS line_count"),
            F.expr("count(customer_id) AS customer_count"),
            total("revenue").alias("revenue"),
        )
    )
