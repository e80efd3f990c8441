"""Named cursors (high-water marks) that track incremental load progress. Cursors only move forward."""

from __future__ import annotations

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.contracts import contract
from basketlake.errors import DataQualityError, UnknownCursorError
from basketlake.functions.times import as_utc, timestamp_literal, utc_now
from basketlake.session import create_small_dataframe
from basketlake.storage.store import Store

_TABLE = "cursores"


class Cursors(Protocol):
    """Storage-agnostic interface to the control table used by a load."""

    def position(self, name: str) -> datetime | None: ...

    def advance(self, name: str, candidate: datetime, create: bool = False) -> None: ...


def get_cursor_position(control_df: DataFrame, name: str) -> datetime | None:
    """Return a cursor's high-water mark, or None before its first load or if it is not in the control table."""
    rows = (
        control_df.filter(F.col("pipeline_name") == name)
        .select("last_processed_at")
        .take(2)
    )
    if len(rows) > 1:
        raise DataQualityError(f"the control table has more than one cursor {name}")
    return rows[0][0] if rows else None


class CursorTable:
    """A control table stored in the data lake. Each update overwrites it in a single commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def read(self) -> DataFrame:
        return self._rows(Store(self.spark, self.root))

    def position(self, name: str) -> datetime | None:
        return get_cursor_position(self.read(), name)

    def initialise(self, control_df: DataFrame) -> None:
        """Create the table from the cursors of another control table."""
        store = Store(self.spark, self.root)
        if _TABLE in store:
            raise FileExistsError(f"{self.root} has a control table already")
        self._save(store, control_df)

    def advance(self, name: str, candidate: datetime, create: bool = False) -> None:
        """Advance a cursor if ``candidate`` is later than its position. Set ``create`` to add a missing cursor."""
        candidate_df = create_small_dataframe(
            self.spark,
            [(name, as_utc(candidate))],
            "pipeline_name string, candidate timestamp_ntz",
        )
        self.advance_all(candidate_df, create)

    def advance_all(self, candidates_df: DataFrame, create: bool = False) -> None:
        """Advance multiple cursors in one commit, given rows of ``pipeline_name`` and ``candidate``."""
        store = Store(self.spark, self.root)
        control_df = self._rows(store)
        if not create and (
            unknown_cursor := candidates_df.join(
                control_df, "pipeline_name", "left_anti"
            ).first()
        ):
            raise UnknownCursorError(
                f"there is no cursor {unknown_cursor.pipeline_name}"
            )
        latest_df = (
            control_df.unionByName(candidates_df, allowMissingColumns=True)
            .groupBy("pipeline_name")
            .agg(
                *(
                    F.max(column).alias(column)
                    for column in ("last_processed_at", "updated_at", "candidate")
                )
            )
        )
        should_advance = F.expr(
            "coalesce(candidate > last_processed_at, candidate IS NOT NULL)"
        )
        updated_df = latest_df.select(
            "pipeline_name",
            F.greatest("last_processed_at", "candidate").alias("last_processed_at"),
            F.when(should_advance, timestamp_literal(utc_now()))
            .otherwise(F.col("updated_at"))
            .alias("updated_at"),
        )
        self._save(store, updated_df)

    def _rows(self, store: Store) -> DataFrame:
        return (
            store.read(_TABLE)
            if _TABLE in store
            else create_small_dataframe(self.spark, [], contract("source", _TABLE).ddl)
        )

    @staticmethod
    def _save(store: Store, control_df: DataFrame) -> None:
        store.replace(_TABLE, contract("source", _TABLE).enforce(control_df))
        store.commit()
