"""Upserts and deletes by key, with cost proportional to the size of the change rather than the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.operators.frames import join_null_safe, top_per_group
from basketlake.storage.ranges import SMALL_PAGE_OPTIONS, build_key_range_filter
from basketlake.storage.scratch import materialize
from basketlake.storage.store import Store

MAX_PARTS = 8


class KeyedTable:
    """A merge-on-read table in a store, where each write appends only the changed rows.

    Reads return the latest row per key. When a write would exceed ``MAX_PARTS`` parts, the most recent parts
    are compacted. Compaction includes the next older part only while it is no larger than those already selected
    combined, so each row is rewritten a logarithmic number of times. Parts are sorted by key, so a lookup reads
    only the Parquet pages around its keys. Key comparisons are null-safe.
    """

    def __init__(self, store: Store, name: str, key: Sequence[str]):
        self.store = store
        self.name = name
        self.key = list(key)

    @property
    def exists(self) -> bool:
        return self.name in self.store

    def read(
        self, wanted: DataFrame | None = None, within: Column | None = None
    ) -> DataFrame:
        """Return the current, non-deleted rows, optionally restricted to the keys in ``wanted``.

        ``wanted`` should be materialized and must contain only key columns, including the first one. ``within``
        is an additional predicate on key columns.
        """
        within = F.lit(True) if within is None else within
        if wanted is not None:
            within &= build_key_range_filter(wanted, self.key[0])
            wanted = (
                wanted.distinct() if len(wanted.columns) < len(self.key) else wanted
            )

        def scan_parts(parts: list[str]) -> DataFrame:
            df = self.store.read(self.name, parts).filter(within)
            return (
                df
                if wanted is None
                else join_null_safe(df, wanted, wanted.columns, "left_semi")
            )

        parts = list(self.store.parts(self.name))
        df = scan_parts(parts[:1])
        if delta_parts := parts[1:]:
            changes_df = scan_parts(delta_parts)
            unchanged_df = join_null_safe(
                df, changes_df.select(*self.key), self.key, "left_anti"
            )
            df = unchanged_df.unionByName(self._newest(changes_df))
        return df.filter("NOT _deleted").drop("_write", "_deleted", "previous")

    def with_previous(self, incoming_df: DataFrame) -> DataFrame:
        """Add a ``previous`` struct with the stored values for each row's key, or null for a new key."""
        previous = F.struct(
            *(column for column in incoming_df.columns if column not in self.key)
        ).alias("previous")
        if not self.exists:
            return incoming_df.withColumn(
                "previous", F.lit(None).cast(incoming_df.select(previous).dtypes[0][1])
            )
        incoming_df = materialize(incoming_df)
        existing_df = self.read(incoming_df.select(*self.key)).select(
            *self.key, previous
        )
        return join_null_safe(incoming_df, existing_df, self.key, "left")

    def upsert(
        self, rows: DataFrame, delete_if: str = "false", tasks: int | None = None
    ) -> DataFrame:
        """Stage rows, which must be unique by key, and return them as written, including ``previous`` if present.

        ``tasks`` sets the sort parallelism; by default Spark chooses, up to the session's shuffle partition count.
        """
        part_sizes = dict(self.store.notes.get(self.name, {}))
        if len(part_sizes) >= MAX_PARTS:
            part_sizes = self._fold(part_sizes)
        write_id = max(map(int, part_sizes), default=0) + 1
        versioned_df = rows.selectExpr(
            "*", f"{write_id}L AS _write", f"{delete_if} AS _deleted"
        )
        part_sizes[str(write_id)] = self._add_part(
            str(write_id), versioned_df, tasks=tasks
        )
        self.store.notes[self.name] = part_sizes
        return self.store.read(self.name, [str(write_id)]).drop("_write", "_deleted")

    def add(
        self, deltas_df: DataFrame, count: str, summed: Sequence[str] = ()
    ) -> DataFrame:
        """Add the signed deltas in ``count`` and ``summed`` to the stored totals; other columns are overwritten.

        A row whose ``count`` reaches zero is deleted.
        """
        dtypes = dict(deltas_df.dtypes)
        totals = {
            name: F.expr(
                f"CAST({name} + coalesce(previous.{name}, 0) AS {dtypes[name]})"
            )
            for name in (count, *summed)
        }
        return self.upsert(
            self.with_previous(deltas_df).withColumns(totals), delete_if=f"{count} = 0"
        )

    def _add_part(
        self,
        part: str,
        rows: DataFrame,
        replacing: Sequence[str] = (),
        tasks: int | None = None,
    ) -> int:
        key = self.key
        sorted_df = (
            rows.repartitionByRange(tasks, *key).sortWithinPartitions(*key)
            if tasks
            else rows.orderBy(*key)
        )
        return self.store.add_part(
            self.name, part, sorted_df, replacing, **SMALL_PAGE_OPTIONS
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return top_per_group(rows, self.key, [F.desc("_write")])

    def _fold(self, part_sizes: dict[str, int]) -> dict[str, int]:
        parts = list(part_sizes)
        row_counts = list(part_sizes.values())
        start = len(parts) - 2
        while start > 0 and row_counts[start - 1] <= sum(row_counts[start:]):
            start -= 1
        compacted_df = self._newest(self.store.read(self.name, parts[start:]))
        if start == 0:
            compacted_df = compacted_df.filter("NOT _deleted")
        compacted_count = self._add_part(
            parts[-1], compacted_df, replacing=parts[start:]
        )
        return {part: part_sizes[part] for part in parts[:start]} | {
            parts[-1]: compacted_count
        }
