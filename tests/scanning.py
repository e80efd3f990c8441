"""Count the rows Spark actually reads from files, which a plan's pushed filters do not reveal."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def count_scanned_rows(
    spark: SparkSession, folder: Path, job: Callable[[], object]
) -> int:
    """Return the total rows that the job's writes and collects scan from Parquet files under ``folder``."""
    row_counts, df_class = [], type(spark.range(0))

    def record_scans(df: DataFrame) -> None:
        leaves = df.select("*")._jdf.queryExecution().sparkPlan().collectLeaves()
        scans = (
            leaf
            for leaf in map(leaves.apply, range(leaves.size()))
            if leaf.nodeName().startswith("Scan parquet")
        )
        for scan in scans:
            if str(folder) in scan.relation().location().rootPaths().toString():
                (
                    scan.executeColumnar()
                    if scan.supportsColumnar()
                    else scan.execute()
                ).count()
                row_counts.append(scan.metrics().apply("numOutputRows").value())

    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda self, *args, **kwargs: record_scans(self._df)
            or original_write(self, *args, **kwargs),
        )
        patch.setattr(
            df_class,
            "collect",
            lambda self: record_scans(self) or original_collect(self),
        )
        job()
    return sum(row_counts)
