"""Spark utilities shared by the operators: checkpoints, size-checked broadcasts, surrogate keys and vector sums."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from basketlake.llm.arrays import to_list_array
from basketlake.storage.scratch import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.basketlake.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SUM_BLOCK_SIZE = 2**14
MIN_BUCKETS = 128


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint_with_metrics(
    df: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``df`` to the shared checkpoint directory, collecting ``rows`` and other SQL aggregates in the same pass.

    Shuffle files are never read again after the checkpoint, so Spark is configured to delete them immediately.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_with_metrics(df, rows="count(*)", **metric_exprs)


def store(df: DataFrame) -> DataFrame:
    return checkpoint_with_metrics(df)[0]


def checkpoint_for_join(df: DataFrame, row_bytes: str = "32") -> DataFrame:
    """Checkpoint the smaller side of a join with the corpus and broadcast it if its measured size is within the limit.

    ``row_bytes`` is a SQL expression for a row's in-memory size. Above the limit, the join shuffles both sides and
    Spark splits skewed partitions, which it could not do if this side were aggregated in the same stage as the join.
    """
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, bytes=f"coalesce(sum({row_bytes}), 0)"
    )
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (
        F.broadcast(checkpointed_df)
        if metrics["bytes"] <= broadcast_limit
        else checkpointed_df
    )


def ensure_deterministic_order(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` if its plan contains a shuffle, so that a retried task reads rows in the same order."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return store(df) if re.search(r"\bExchange\b", plan) else df


def repartition_for_compute(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition before CPU-heavy work on little data, which adaptive execution would coalesce into too few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *partition_columns,
    )


class KeyedRows:
    """Expose a DataFrame as ``rows``: a unique bigint ``key`` that preserves id order, and a ``row`` struct.

    Unique integer ids are used as keys directly. If ids are non-integer, duplicated or null, surrogate keys are
    assigned once, ordered by id (nulls last) and then by a hash of ``tiebreak_columns``. In both cases every row has
    its own key, and input columns cannot collide with an operator's columns.
    """

    def __init__(self, df: DataFrame, id_column: str, *tiebreak_columns: str):
        self._id_column = id_column
        self._id_type = df.select(column(id_column)).schema[0].dataType
        ids = df.select(column(id_column).alias("id"))
        self._ids_are_keys = (
            isinstance(self._id_type, IntegralType)
            and ids.groupBy("id").count().filter("id IS NULL OR count > 1").count() == 0
        )
        rows = df.select(F.struct("*").alias("row"))
        if self._ids_are_keys:
            self.rows = rows.withColumn("key", self[id_column].cast("long"))
        else:
            sort_keys = self[id_column].asc_nulls_last(), F.xxhash64(
                F.lit(0), *(self[name] for name in tiebreak_columns)
            )
            self.rows = store(
                rows.orderBy(*sort_keys).withColumn(
                    "key", F.monotonically_increasing_id()
                )
            )

    def __getitem__(self, name: str) -> Column:
        """Return an input column from the ``row`` struct."""
        return F.col("row")[name]

    def with_id(self, df: DataFrame, key_column: str, name: str) -> DataFrame:
        """Add a column ``name`` holding the original id of the row referenced by ``key_column``."""
        if self._ids_are_keys:
            return df.withColumn(name, F.col(key_column).cast(self._id_type))
        ids = self.rows.select(
            F.col("key").alias(key_column), self[self._id_column].alias(name)
        )
        return df.join(ids, key_column, "left")


def sum_partition_vectors(
    df: DataFrame,
    count_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Sum the vectors of ``length`` counts that ``count_fn`` returns per partition. Blocks are summed in parallel."""

    def emit_partial_blocks(batches):
        offsets = np.append(np.arange(0, length, SUM_BLOCK_SIZE), length)
        yield pa.record_batch(
            {"start": offsets[:-1], "counts": to_list_array(count_fn(batches), offsets)}
        )

    def sum_blocks(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, counts in zip(
                batch["start"].to_pylist(), batch["counts"], strict=True
            ):
                sums[start] = sums.get(start, 0) + counts.values.to_numpy()
        for start, counts in sums.items():
            yield pa.record_batch({"start": [start], "counts": [counts]})

    schema = "start long, counts array<long>"
    total = np.zeros(length, np.int64)
    blocks = (
        df.mapInArrow(emit_partial_blocks, schema)
        .repartition("start")
        .mapInArrow(sum_blocks, schema)
    )
    for start, counts in blocks.collect():
        total[start : start + len(counts)] = counts
    return total


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def bucket_count(total_size: float, size_per_bucket: int) -> int:
    """Return the number of hash buckets needed for each to fit in a task, at least ``MIN_BUCKETS`` to avoid skew."""
    return max(MIN_BUCKETS, math.ceil(total_size / size_per_bucket))
