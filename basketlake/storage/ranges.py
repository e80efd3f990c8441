"""Key range predicates that enable Parquet data skipping when looking up a batch of keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MAX_RANGES = 64
MAX_PREFIX_LENGTH = 16
# Parquet skips whole pages, so tables used for key lookups are written with small pages.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2048"}


def build_key_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a range predicate that matches null and every value of ``column`` in a materialized DataFrame.

    Values are grouped by the longest prefix that yields at most roughly ``MAX_RANGES`` groups. A batch of new
    invoices plus one very old invoice therefore produces narrow ranges instead of one wide range. Spark supports
    data skipping on strings, numbers and dates, but not on ``timestamp_ntz``.
    """
    key = F.col(column)
    prefixes = [
        F.expr(f"left(string(`{column}`), {length})")
        for length in range(MAX_PREFIX_LENGTH + 1)
    ]
    keys_df = rows.select(key).filter(key.isNotNull()).distinct()
    prefix_counts_df = (
        keys_df.select(F.posexplode(F.array(*prefixes)).alias("length", "prefix"))
        .groupBy("length")
        .agg(F.approx_count_distinct("prefix", rsd=0.1))
    )
    prefix_length = max(
        (length for length, count in prefix_counts_df.collect() if count <= MAX_RANGES),
        default=0,
    )
    ranges = (
        keys_df.groupBy(prefixes[prefix_length])
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .collect()
    )
    return (
        key.isNull() | _in_any_range(key, sorted(ranges, key=lambda bounds: bounds.low))
        if ranges
        else key.isNull()
    )


def _in_any_range(key: Column, ranges: list[Row]) -> Column:
    """Nest the range checks as a binary search, so each row is compared with only a few bounds."""
    in_bounds = key.between(ranges[0].low, max(bounds.high for bounds in ranges))
    mid = len(ranges) // 2
    return (
        in_bounds
        & (_in_any_range(key, ranges[:mid]) | _in_any_range(key, ranges[mid:]))
        if mid
        else in_bounds
    )
