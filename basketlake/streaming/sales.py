"""Streaming queries over invoice line versions. Each query incrementally updates a store under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlake.functions.sales import LINE_KEY
from basketlake.operators.lines import with_movement_type
from basketlake.plans.running import CurrentLines, IncrementalPairs, IncrementalProfiles
from basketlake.storage.keyed import KeyedTable
from basketlake.storage.store import Store
from basketlake.streaming.sink import start_store_stream


def keep_current_lines(
    versions: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each invoice line. Read the results with ``CurrentLines``."""
    return start_store_stream(
        versions,
        root,
        lambda store, batch_df: CurrentLines(store).apply(batch_df),
        every,
    )


def start_product_pairs_stream(
    versions: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain pair and product counts, with retractions for corrections. Read the results with ``IncrementalPairs``."""
    return start_store_stream(
        versions,
        root,
        lambda store, batch_df: IncrementalPairs(store).apply(batch_df),
        every,
    )


def start_customer_profiles_stream(
    versions: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a profile for each customer with a sale line. Read the results with ``IncrementalProfiles``."""
    return start_store_stream(
        versions,
        root,
        lambda store, batch_df: IncrementalProfiles(store).apply(batch_df),
        every,
    )


def start_daily_movements_stream(
    versions: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily posting totals. Read the results with ``DailyMovements``."""
    return start_store_stream(
        versions,
        root,
        lambda store, batch_df: DailyMovements(store).apply(batch_df),
        every,
    )


class DailyMovements:
    """Posting counts and revenue per UTC day, sales office and movement type, counting each version once.

    Deduplication must not expire with a watermark, so seen versions are stored in a table instead of streaming
    state. Its key starts with the day, so Parquet data skipping limits each batch to the postings for its days.
    """

    def __init__(self, store: Store):
        self.seen = KeyedTable(store, "postings", ["day", "ts_movimiento", *LINE_KEY])
        self.totals = KeyedTable(
            store, "daily_movements", ["day", "office", "movement_type"]
        )

    def apply(self, versions: DataFrame) -> None:
        dated_versions = versions.withColumn(
            "day", F.col("ts_movimiento").cast("date")
        ).filter("day IS NOT NULL")
        postings = with_movement_type(dated_versions).selectExpr(
            *self.seen.key,
            "cd_oficina_ventas AS office",
            "movement_type",
            "vr_venta_soles_sin_flete AS revenue",
        )
        new_postings = self.seen.upsert(
            self.seen.with_previous(postings.distinct())
            .filter("previous IS NULL")
            .drop("previous")
        )
        deltas = new_postings.groupBy("day", "office", "movement_type").agg(
            F.expr("count(*) AS posting_count"),
            F.expr("coalesce(sum(revenue), 0) AS revenue"),
        )
        self.totals.add(deltas, count="posting_count", summed=["revenue"])

    def read(self) -> DataFrame:
        window_start_expr = "CAST(day AS timestamp_ntz) AS window_start"
        revenue_expr = "double(revenue) AS revenue"
        return self.totals.read().selectExpr(
            window_start_expr, "office", "movement_type", "posting_count", revenue_expr
        )
