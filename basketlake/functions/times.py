"""Date and time helpers. All timestamps in the lake are stored as timezone-naive UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_utc(dt: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive datetimes are assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    return as_utc(datetime.now(timezone.utc))


def timestamp_literal(dt: datetime | None) -> Column:
    """Build a UTC ``timestamp_ntz`` literal. ``F.lit`` would interpret a naive datetime in the system time zone."""
    return F.lit(dt and as_utc(dt).isoformat()).cast("timestamp_ntz")


def to_utc_ntz(column: str) -> Column:
    """Convert a ``timestamp`` column to UTC ``timestamp_ntz``. A plain cast would use the session time zone."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + ({column} - TIMESTAMP '1970-01-01 00:00:00Z')"
    )


def with_utc_timestamps(df: DataFrame) -> DataFrame:
    """Convert all ``timestamp`` columns to UTC ``timestamp_ntz``."""
    utc_cols = {
        name: to_utc_ntz(f"`{name}`")
        for name, dtype in df.dtypes
        if dtype == "timestamp"
    }
    return df.withColumns(utc_cols) if utc_cols else df


def month_partition_value(column: str) -> Column:
    """Return the month partition value, such as ``2026-05``, or ``undated`` for null dates."""
    return F.expr(
        f"coalesce(date_format(CAST({column} AS date), 'yyyy-MM'), 'undated') AS month"
    )


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return F.expr(f"trunc(CAST({column} AS date), 'month')")
