"""Bronze layer: raw source rows, stored in one immutable folder per dataset and run."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.contracts import contract
from basketlake.functions.times import as_utc, timestamp_literal, utc_now
from basketlake.session import create_small_dataframe
from basketlake.storage.files import Folder, write_parquet


@dataclass(frozen=True)
class Landing:
    """Metadata that identifies an ingestion run and is added to every row it writes."""

    run_id: str
    ingested_at: datetime

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w.-]+", self.run_id):
            raise ValueError(f"run id {self.run_id!r} cannot be used as a folder name")

    @classmethod
    def new(cls, ingested_at: datetime | None = None) -> Landing:
        """Create a landing with a unique, time-sortable run ID."""
        timestamp = as_utc(ingested_at or utc_now())
        return cls(f"{timestamp:%Y%m%dT%H%M%SZ}-{uuid4().hex[:8]}", timestamp)

    @property
    def folder(self) -> str:
        return f"ingestion_date={as_utc(self.ingested_at).date()}/run_id={self.run_id}"

    def stamp(
        self,
        df: DataFrame,
        source_table: str,
        extract_type: str = "full",
        cursor: datetime | None = None,
        source_system: str = "erp",
    ) -> DataFrame:
        """Add the six lineage columns. ``cursor`` is the high-water mark before this run."""
        return df.withColumns(
            {
                "_ingested_at": timestamp_literal(self.ingested_at),
                "_pipeline_run_id": F.lit(self.run_id),
                "_source_system": F.lit(source_system),
                "_source_table": F.lit(source_table),
                "_extract_type": F.lit(extract_type),
                "_watermark_value": F.lit(cursor and f"{as_utc(cursor)}+00:00").cast(
                    "string"
                ),
            }
        )


class Bronze:
    """Reader and writer for the bronze datasets under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)

    def land(self, dataset: str, batch_df: DataFrame, landing: Landing) -> int:
        """Validate a batch with lineage columns against its contract, write it as a new run and return the row count.

        The run is moved to its final path only after the write completes. Existing runs are never overwritten.
        """
        staging_path = f"{dataset}/_pending/{uuid4().hex}"
        row_count = write_parquet(
            contract("bronze", dataset).enforce(batch_df), self._folder / staging_path
        )
        if not self._folder.move_into_place(
            staging_path, f"{dataset}/{landing.folder}"
        ):
            raise FileExistsError(f"run {landing.run_id} has landed {dataset} already")
        return row_count

    def datasets(self) -> list[str]:
        return self._folder.names("[^_.]*")

    def has_run(self, dataset: str, run_id: str) -> bool:
        return (
            self._folder.last_name(f"{dataset}/ingestion_date=*/run_id={run_id}")
            is not None
        )

    def read_run(self, dataset: str, landing: Landing) -> DataFrame:
        """Read the rows written by a single run."""
        reader = self.spark.read.schema(contract("bronze", dataset).ddl)
        return reader.parquet(self._folder / f"{dataset}/{landing.folder}")

    def history(self, dataset: str) -> DataFrame:
        """Read all runs as one DataFrame, including the ``ingestion_date`` and ``run_id`` partition columns.

        Older runs may have no date partition. Spark's partition discovery rejects mixed layouts, so each
        layout is read separately. The declared schema matches columns by name, fills missing columns with
        null and keeps an all-digit run ID as a string. Incomplete files are ignored.
        """
        schema = (
            f"{contract('bronze', dataset).ddl}, ingestion_date date, run_id string"
        )
        reader = self.spark.read.schema(schema).options(
            basePath=self._folder / dataset, pathGlobFilter="*.parquet"
        )
        layouts = [f"{dataset}/run_id=*", f"{dataset}/ingestion_date=*/run_id=*"]
        dfs = [
            reader.parquet(self._folder / layout)
            for layout in layouts
            if self._folder.last_name(layout)
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_small_dataframe(self.spark, [], schema)
        )

    def import_history(self, dataset: str, history_df: DataFrame) -> None:
        """Bootstrap a dataset from rows ingested elsewhere, preserving their run IDs and partition layout.

        Rows with a null ``ingestion_date`` are written without a date partition. Every call appends its rows.
        """
        runs_df = history_df.withColumn("run_id", F.col("_pipeline_run_id"))
        layouts = {
            ("run_id",): runs_df.filter("ingestion_date IS NULL").drop(
                "ingestion_date"
            ),
            ("ingestion_date", "run_id"): runs_df.filter("ingestion_date IS NOT NULL"),
        }
        for partition_cols, df in layouts.items():
            writer = df.hint("rebalance", *partition_cols).write.partitionBy(
                *partition_cols
            )
            writer.parquet(self._folder / dataset, mode="append", compression="snappy")
