"""Sales fact and daily summary tables, partitioned by month so a batch rewrites only the affected partitions.

Both stage their writes in a store and leave the commit to the caller. They are updated atomically, so a merge
that fails before the commit has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.contracts import contract
from basketlake.functions.sales import LINE_KEY
from basketlake.functions.times import month_partition_value
from basketlake.operators.frames import join_null_safe
from basketlake.operators.lines import (
    with_movement_type,
    get_current_lines,
    to_movements,
    filter_sales,
    get_previous_lines,
    supersedes,
)
from basketlake.operators.summaries import SUMMARY_GRAIN, daily_sales, with_category
from basketlake.storage.ranges import build_key_range_filter
from basketlake.storage.scratch import materialize
from basketlake.storage.store import Store


class _MonthlyTable:
    """A table in a store, partitioned by the month of ``date_column``."""

    def __init__(self, store: Store, name: str, key: tuple[str, ...], date_column: str):
        self.store = store
        self.name = name
        self.key = key
        self.date_column = date_column

    def read(self, months: list[str] | None = None) -> DataFrame:
        return self.store.read(self.name, months)

    def months_of(self, df: DataFrame) -> list[str]:
        return [
            row.month
            for row in df.select(month_partition_value(self.date_column))
            .distinct()
            .collect()
        ]

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Add ``month`` and rebalance on it, so large months are split across files and small ones get one file."""
        return df.select("*", month_partition_value(self.date_column)).hint(
            "rebalance", "month"
        )

    def _write_all(self, df: DataFrame) -> None:
        self.store.replace_partitions(
            self.name, self._gathered(df), "month", self.store.parts(self.name)
        )

    def _rewrite(self, months: list[str], removed: DataFrame, added: DataFrame) -> None:
        """Rewrite the given months. Existing rows are already partitioned by month, so only ``added`` is shuffled."""
        if months:
            retained_rows = join_null_safe(
                self.read(months), removed.select(*self.key), self.key, "left_anti"
            )
            new_rows = self._gathered(added.select(*retained_rows.columns))
            merged = retained_rows.select(
                "*", month_partition_value(self.date_column)
            ).unionByName(new_rows)
            self.store.replace_partitions(self.name, merged, "month", months)


class MonthlyFact(_MonthlyTable):
    """Fact table of current invoice lines with their movement type."""

    def __init__(self, store: Store):
        super().__init__(store, "fact_sales", LINE_KEY, "fc_movimiento")

    @staticmethod
    def _lines(versions: DataFrame) -> DataFrame:
        return with_movement_type(
            get_current_lines(versions).select(*contract("source", "ventas").columns)
        )

    def build(self, versions: DataFrame) -> None:
        self._write_all(self._lines(versions))

    def merge(self, versions: DataFrame) -> DataFrame:
        """Upsert a batch and return the applied lines, with their old values in the ``previous`` struct.

        A correction may move a line to another month, so its existing partition is first located by scanning
        the key and date columns. Only the matching partitions are read in full.
        """
        incoming = materialize(self._lines(versions))
        values = F.struct(
            *(column for column in incoming.columns if column not in LINE_KEY)
        )
        key_range_filter = build_key_range_filter(incoming, "nu_factura")

        def read_matches(months: list[str] | None) -> DataFrame:
            return (
                self.read(months)
                .filter(key_range_filter)
                .join(incoming, list(LINE_KEY), "left_semi")
            )

        existing = read_matches(self.months_of(read_matches(None))).select(
            *LINE_KEY, values.alias("previous")
        )
        merged = materialize(
            incoming.join(existing, list(LINE_KEY), "left").filter(supersedes(incoming))
        )
        changed = merged.filter(~values.eqNullSafe(F.col("previous")))
        self._rewrite(
            self.months_of(_union_with_previous_versions(changed)),
            removed=changed,
            added=changed,
        )
        return merged


def _union_with_previous_versions(merged: DataFrame) -> DataFrame:
    return merged.drop("previous").unionByName(get_previous_lines(merged))


class MonthlySummary(_MonthlyTable):
    """Daily sales per customer and product in exact decimals, maintained alongside the underlying fact table."""

    def __init__(self, store: Store, products: DataFrame):
        super().__init__(store, "sales_summary", SUMMARY_GRAIN, "date")
        self.fact = MonthlyFact(store)
        self.products = products

    def build(self, versions: DataFrame) -> None:
        self.fact.build(versions)
        self._write_all(
            with_category(daily_sales(filter_sales(self.fact.read())), self.products)
        )

    def refresh(self, versions: DataFrame) -> DataFrame:
        """Merge a batch and return the inserted, updated and deleted summary rows.

        Distinct invoice counts are not additive, so each group that gains or loses a line is re-aggregated.
        """
        affected_keys = materialize(
            to_movements(_union_with_previous_versions(self.fact.merge(versions)))
            .select(*SUMMARY_GRAIN)
            .distinct()
        )
        months = self.months_of(affected_keys)
        lines = join_null_safe(
            filter_sales(self.fact.read(months)),
            affected_keys,
            SUMMARY_GRAIN,
            "left_semi",
        )
        existing = join_null_safe(
            self.read(months), affected_keys, SUMMARY_GRAIN, "left_semi"
        )
        totals_expr = "struct(quantity, revenue, invoice_count)"
        joined = join_null_safe(
            daily_sales(lines).selectExpr(*SUMMARY_GRAIN, f"{totals_expr} AS new"),
            existing.selectExpr(*SUMMARY_GRAIN, f"{totals_expr} AS old"),
            SUMMARY_GRAIN,
            "full",
        )
        differences = joined.filter("new IS DISTINCT FROM old").selectExpr(
            *SUMMARY_GRAIN,
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
            "new.*",
        )
        changes = materialize(with_category(differences, self.products))
        self._rewrite(
            self.months_of(changes),
            removed=changes,
            added=changes.filter("change_type <> 'delete'"),
        )
        return changes
