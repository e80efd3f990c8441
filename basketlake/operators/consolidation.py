"""Deduplicate a long history of wide rows to its current lines, using partitions of bounded size.

``get_current_lines`` fully sorts each input partition and then shuffles an invoice's lines to different partitions.
That is cheap for a few columns, but with all of them the sort spills and the shuffle compresses poorly. This module
shuffles an invoice's versions to the same partition without sorting and deduplicates them there. Only invoices for
which that is unsafe go through ``get_current_lines`` first, so the result is the same for any input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.sales import LINE_KEY, MEASURES
from basketlake.functions.times import month_partition_value, month_start
from basketlake.operators.blocks import repartition_in_blocks
from basketlake.operators.frames import MAX_GROUP_ROWS, split_skewed_groups
from basketlake.operators.lines import get_current_lines, get_version_columns
from basketlake.session import run_concurrently, create_small_dataframe

ROWS_PER_PART = 400_000
# Above this partition count, a task writes too few rows per partition to justify the block overhead.
MAX_BLOCK_PARTITIONS = 1_000
PARTITION_COLUMN = "_part"

# Co-locate the lines of an invoice, splitting very large invoices into bounded ranges of line numbers.
_LINE_KEY_HASH = f"xxhash64(nu_factura, nu_item_factura div {MAX_GROUP_ROWS})"
# Line-level columns. Grouping them keeps the repeated invoice-level columns contiguous, which compresses better.
_LINE_STRING_COLUMNS = ("cd_numero_material", "cd_unidad_venta", "cd_deposito")
_LINE_NUMERIC_COLUMNS = (
    "ts_movimiento",
    "nu_item_factura",
    "nu_item_doc_ventas",
    *MEASURES,
)


def choose_partition_count(versions: DataFrame, rows: int | None = None) -> int:
    """Target about ``ROWS_PER_PART`` rows per partition, with at least one partition per core unless the input is tiny."""
    rows = versions.count() if rows is None else rows
    min_partitions = min(
        versions.sparkSession.sparkContext.defaultParallelism, rows // MAX_GROUP_ROWS
    )
    return max(math.ceil(rows / ROWS_PER_PART), min_partitions, 1)


def get_partitioned_current_lines(versions: DataFrame, parts: int) -> DataFrame:
    """Return the current lines, partitioned by an added ``PARTITION_COLUMN`` derived from the line key and ``parts``."""
    assigned_df = _assign_partition_ids(
        _thinned(*split_skewed_groups(versions, ["nu_factura"])), parts
    )
    return get_current_lines(
        _repartition_as_rows(assigned_df, parts), [PARTITION_COLUMN]
    )


def repartition_by_group(
    stored: DataFrame, by: Sequence[str], rows: int | None = None
) -> DataFrame:
    """Repartition by an added ``PARTITION_COLUMN`` into partitions of bounded size, keeping each group in one partition."""
    rows = stored.count() if rows is None else rows
    num_partitions = choose_partition_count(stored, rows)
    return _repartition_by_id(
        stored.withColumn(
            PARTITION_COLUMN, F.pmod(F.xxhash64(*by), F.lit(num_partitions)).cast("int")
        ),
        num_partitions,
        rows,
    )


def repartition_and_aggregate(
    stored: DataFrame, by: Sequence[str], aggregate: Callable[..., DataFrame]
) -> DataFrame:
    """Aggregate after one shuffle on a subset of the grouping keys, for cases where partial aggregation barely helps.

    ``aggregate`` takes a DataFrame and any extra grouping columns. Skewed groups that are too large for one task are
    passed to it without repartitioning.
    """
    regular_df, skewed_df = split_skewed_groups(stored, by)
    aggregated = aggregate(
        repartition_by_group(regular_df, by, stored.count()), PARTITION_COLUMN
    ).drop(PARTITION_COLUMN)
    return (
        aggregated
        if skewed_df is None
        else aggregated.unionByName(aggregate(skewed_df))
    )


def _thinned(regular_df: DataFrame, isolated_df: DataFrame | None) -> DataFrame:
    return (
        regular_df
        if isolated_df is None
        else regular_df.unionByName(get_current_lines(isolated_df))
    )


def _assign_partition_ids(versions: DataFrame, parts: int) -> DataFrame:
    return versions.withColumn(
        PARTITION_COLUMN, F.expr(f"int(pmod({_LINE_KEY_HASH}, {parts}))")
    )


def _repartition_by_id(df: DataFrame, parts: int, rows: int) -> DataFrame:
    """Repartition by ``PARTITION_COLUMN``. Inputs that fit in one task skip block packing to avoid Python worker startup."""
    if rows > ROWS_PER_PART and parts <= MAX_BLOCK_PARTITIONS:
        return repartition_in_blocks(df, parts, PARTITION_COLUMN)
    return _repartition_as_rows(df, parts)


def _repartition_as_rows(df: DataFrame, parts: int) -> DataFrame:
    compression_order = sorted(
        df.columns,
        key=lambda column: (column in _LINE_NUMERIC_COLUMNS)
        - (column in _LINE_STRING_COLUMNS),
    )
    return (
        df.select(*compression_order)
        .repartitionById(parts, PARTITION_COLUMN)
        .select(*df.columns)
    )


class MonthlyLines:
    """Current lines that are deduplicated, enriched and written by month after a single shuffle.

    Each month's partition count scales with its row count. Versions of an invoice that spans months would end up in
    different partitions, so they are deduplicated first. The versions must use the Bronze column types.
    """

    def __init__(self, versions: DataFrame):
        spark = versions.sparkSession
        month = month_start("fc_movimiento")
        spans_months = (F.min(month) != F.max(month)) | (
            F.min(month.isNull()) != F.max(month.isNull())
        )
        daily_counts = versions.groupBy("fc_movimiento").count()
        monthly_counts, invoice_splits = run_concurrently(
            spark,
            lambda: dict(
                sorted(
                    daily_counts.groupBy(month_partition_value("fc_movimiento"))
                    .sum("count")
                    .collect()
                )
            ),
            lambda: split_skewed_groups(versions, ["nu_factura"], also=spans_months),
        )
        partition_counts = [
            math.ceil(row_count / ROWS_PER_PART)
            for row_count in monthly_counts.values()
        ]
        layout = zip(
            monthly_counts,
            accumulate(partition_counts, initial=0),
            partition_counts,
            strict=False,
        )
        self._layout = create_small_dataframe(
            spark, layout, "month string, _first int, _parts int"
        )
        self.versions = versions
        self._thinned = _thinned(*invoice_splits)
        # Use at least two partitions, because Spark would reshuffle a single partition for a join.
        self._rows = sum(monthly_counts.values())
        self._parts = max(sum(partition_counts), 2)

    def by_key(self, *columns: str) -> DataFrame:
        """Return lines partitioned as in ``get_partitioned_current_lines``, for checks that compare a key across months.

        If ``columns`` is given, only those columns and the key and version columns are shuffled.
        """
        projection = dict.fromkeys(
            [
                *(columns or self.versions.columns),
                *LINE_KEY,
                *get_version_columns(self.versions),
            ]
        )
        num_partitions = choose_partition_count(self.versions, self._rows)
        return get_current_lines(
            _repartition_by_id(
                _assign_partition_ids(
                    self._thinned.select(*projection), num_partitions
                ),
                num_partitions,
                self._rows,
            ),
            [PARTITION_COLUMN],
        )

    def by_month(self) -> DataFrame:
        """Return lines with ``month`` and ``PARTITION_COLUMN``. Each partition holds one partition ID and one month.

        The deduplication sort starts with ``month``, so a write partitioned by month needs no additional sort.
        """
        return get_current_lines(
            _repartition_by_id(self._placed(self._thinned), self._parts, self._rows),
            [PARTITION_COLUMN],
            sorted_by=["month"],
        )

    def look_up(
        self,
        lines: DataFrame,
        join_keys: Sequence[str],
        enrich: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Add the columns that ``enrich`` looks up for ``join_keys`` to the ``by_month`` lines, without reshuffling them.

        Each distinct key combination is enriched once and replicated to the partitions that use it, so ``enrich``
        can join tables of any size, and a hot customer key is just one lookup row like any other.
        """
        key_partitions = (
            self._placed(self.versions).select(*join_keys, PARTITION_COLUMN).distinct()
        )
        enriched_keys = enrich(
            key_partitions.groupBy(*join_keys).agg(
                F.collect_list(PARTITION_COLUMN).alias("_places")
            )
        )
        aliases = {
            column: f"_described_{column}" for column in (PARTITION_COLUMN, *join_keys)
        }
        replicated = enriched_keys.selectExpr(
            "*", f"explode(_places) AS {PARTITION_COLUMN}"
        ).drop("_places")
        conditions = [
            f"{column} {'<=>' if column in join_keys else '='} {alias}"
            for column, alias in aliases.items()
        ]
        # A partition has no more lookup rows than versions, so they fit in a hash table. A sort-merge join would re-sort the lines.
        lookup_df = (
            _repartition_by_id(replicated, self._parts, self._rows)
            .withColumnsRenamed(aliases)
            .hint("shuffle_hash")
        )
        return lines.join(lookup_df, F.expr(" AND ".join(conditions)), "left").drop(
            *aliases.values()
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        with_layout = rows.select("*", month_partition_value("fc_movimiento")).join(
            F.broadcast(self._layout), "month"
        )
        return with_layout.selectExpr(
            *rows.columns,
            "month",
            f"int(_first + pmod({_LINE_KEY_HASH}, _parts)) AS {PARTITION_COLUMN}",
        )
