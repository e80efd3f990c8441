"""Materialize intermediate results in the cluster's shared checkpoint folder.

A result reused by several downstream steps is written once as Parquet. Unlike caching, this survives executor
loss, truncates the lineage, allows column pruning on read and gives the planner accurate size statistics, which
Spark uses to choose between a broadcast and a shuffle join.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlake.errors import reporting_lossy_casts
from basketlake.storage.files import Folder, TemporaryFolder

MAX_BROADCAST_BYTES = 128 * 2**20

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="basketlake-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the enclosing scope exits, or otherwise on application exit."""
    folder = Folder(spark, get_shared_folder(spark)).new_temporary(label)
    if (temp_folders := _scoped_folders.get()) is not None:
        temp_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete intermediate data on exit. Use for jobs that persist their results, such as a load or a micro-batch."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in temp_folders:
            folder.discard()


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a scratch folder as Parquet and read it back."""
    path = f"{create_scratch_folder(frame.sparkSession, 'step')}/rows"
    with reporting_lossy_casts():
        frame.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, **agg_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and return it with named SQL aggregates observed during the write."""
    observation = Observation()
    df = materialize(
        frame.observe(
            observation, *(F.expr(sql).alias(name) for name, sql in agg_exprs.items())
        )
    )
    return df, observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its row count, without an extra job."""
    df, metrics = materialize_with_metrics(frame, rows="count(*)")
    return df, metrics["rows"]


class LookupTable:
    """A materialized table of primitive columns, broadcast only if its measured in-memory size is within the limit."""

    def __init__(self, frame: DataFrame):
        string_sizes = [
            f"coalesce(octet_length(`{name}`), 0)"
            for name, dtype in frame.dtypes
            if dtype == "string"
        ]
        row_bytes = " + ".join([f"{16 * (len(frame.columns) + 1)}L", *string_sizes])
        self.rows, metrics = materialize_with_metrics(
            frame, bytes=f"coalesce(sum({row_bytes}), 0)"
        )
        self.is_small = metrics["bytes"] <= MAX_BROADCAST_BYTES
        self.is_empty = metrics["bytes"] == 0

    def for_join(self, subset_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a subset of ``rows`` if the full table fits; otherwise leave it to a shuffle join."""
        return F.broadcast(subset_df) if self.is_small else subset_df
