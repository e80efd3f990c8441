"""Read exported tables from a folder that holds one ``<name>.parquet`` file or folder per table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from basketlake.contracts import contract
from basketlake.functions.sales import MASTER_TABLES
from basketlake.operators.lines import filter_posted_after, sale_lines
from basketlake.session import run_concurrently
from basketlake.storage.cursors import get_cursor_position

_BRONZE_SUFFIX = "_bronze"


class Source(Protocol):
    """Interface for the source data that a load extracts."""

    masters: Mapping[str, DataFrame]
    holiday_files: DataFrame

    def sales_after(self, cursor: datetime | None) -> DataFrame: ...


@dataclass(frozen=True)
class DataFrameSource:
    """A source backed by arbitrary DataFrames."""

    sales: DataFrame
    masters: Mapping[str, DataFrame]
    holiday_files: DataFrame

    def sales_after(self, cursor: datetime | None) -> DataFrame:
        return filter_posted_after(self.sales, cursor)


class Tables:
    """Reader for source tables (``<name>``) and bronze history exports (``<name>_bronze``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @staticmethod
    def schema(name: str) -> str:
        if name.endswith(_BRONZE_SUFFIX):
            return f"{contract('bronze', name.removesuffix(_BRONZE_SUFFIX)).ddl}, ingestion_date date"
        return contract("source", name).ddl

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(self.schema(name)).parquet(self.path(name))

    def as_stored(self, *names: str) -> dict[str, DataFrame]:
        """Read tables with schemas inferred from their files, so that schema drift can be detected."""
        read_tasks = (
            partial(lambda path: self.spark.read.parquet(path), self.path(name))
            for name in names
        )
        return dict(zip(names, run_concurrently(self.spark, *read_tasks), strict=True))

    def sale_lines(self, name: str = "ventas") -> DataFrame:
        return sale_lines(self[name])

    def cursor(self, name: str) -> datetime | None:
        return get_cursor_position(self["cursores"], name)

    def source(self) -> DataFrameSource:
        """Build the source for a load, validating each table against its contract and applying its declared schema."""
        raw_dfs = self.as_stored("ventas", "feriados_json", *MASTER_TABLES)
        valid_dfs = {
            name: contract("source", name).enforce(df) for name, df in raw_dfs.items()
        }
        return DataFrameSource(
            valid_dfs["ventas"],
            {name: valid_dfs[name] for name in MASTER_TABLES},
            valid_dfs["feriados_json"],
        )

    def stream(self, name: str, max_bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Read a table as a file stream with a bounded micro-batch size."""
        reader = self.spark.readStream.schema(self.schema(name)).option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        # File streams require a folder or a glob; this glob matches the table whether it is a file or a folder.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
