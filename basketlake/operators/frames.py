"""General-purpose DataFrame utilities that preserve parallelism on skewed data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.storage.scratch import LookupTable, materialize

TASKS_PER_FILE = 4
MAX_GROUP_ROWS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a materialized table is read with fewer partitions than there are cores."""
    return (
        not df.isStreaming
        and df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an underpartitioned table before expensive per-row work. Other tables are returned unchanged."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_underpartitioned(df)
        else df
    )


def repartition_for_fanout(df: DataFrame, *by: str, at_least: int = 1) -> DataFrame:
    """Repartition by the given columns before a step that is expensive relative to its input size.

    AQE would coalesce partitions based on the small input. This uses several partitions per input file and at least
    one per core, capped at ``spark.sql.shuffle.partitions`` unless ``at_least`` is higher.
    """
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, TASKS_PER_FILE * len(df.inputFiles())
    )
    return df.repartition(
        max(
            min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))),
            at_least,
        ),
        *by,
    )


def split_skewed_groups(
    df: DataFrame, by: Sequence[str], also: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups that are safe for one task, and the rows of isolated groups (``None`` if there are none).

    A group is isolated if it has more than ``MAX_GROUP_ROWS`` rows or meets the aggregate condition ``also``. Groups
    with colliding hashes are evaluated together. The input is scanned several times, so it should be materialized.
    """
    hashed_df = df.withColumn("_group", F.xxhash64(*by))
    is_skewed = F.count("*") > MAX_GROUP_ROWS
    group_flags = hashed_df.groupBy("_group").agg(
        (is_skewed if also is None else is_skewed | also).alias("_apart")
    )
    isolated_groups = LookupTable(group_flags.filter("_apart"))
    if isolated_groups.is_empty:
        return df, None
    # An anti join would be pushed into each branch of a union and become a nested loop join where the key is constant.
    flagged_df = hashed_df.join(
        isolated_groups.for_join(isolated_groups.rows), "_group", "left"
    ).drop("_group")
    return flagged_df.filter("_apart IS NULL").drop("_apart"), flagged_df.filter(
        "_apart"
    ).drop("_apart")


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in the ``rank`` column if one is given.

    Spark applies the group limit within each input partition before the shuffle, so a skewed group
    sends at most ``limit`` rows per partition to the task that ranks it.
    """
    rank_column = rank or "_position"
    ranked_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    top_df = ranked_df.filter(f"{rank_column} <= {limit}")
    return top_df if rank else top_df.drop(rank_column)


def number_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Assign 1-based row numbers within each group without requiring a whole group to fit in one task.

    Rows are split into equally sized range partitions. Each partition numbers its rows locally and offsets them by
    the group's row count in preceding partitions. ``order`` must be a total ordering within each group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", F.spark_partition_id())
    )
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy(*by, "_slice")
        .count()
        .select(*by, "_slice", F.sum("count").over(offset_window).alias("_offset"))
        .filter("_offset > 0")
    )
    numbered_df = partitioned_df.withColumn(
        name, F.row_number().over(Window.partitionBy(*by, "_slice").orderBy(*order))
    )
    return (
        join_null_safe(numbered_df, offsets, [*by, "_slice"], "left")
        .withColumn(name, F.expr(f"{name} + coalesce(_offset, 0)"))
        .drop("_slice", "_offset")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on shared column names using null-safe equality. Each join key appears once, as in ``join(on=...)``."""
    aliases = {column: f"_right_{column}" for column in on}
    condition = F.expr(
        " AND ".join(f"`{column}` <=> `{alias}`" for column, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {column: F.coalesce(column, alias) for column, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())
