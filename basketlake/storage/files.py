"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlake.errors import reporting_lossy_casts


class Folder:
    """A folder on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self / name))

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._hadoop_path(self / pattern)) or []

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths that match a glob, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def move_into_place(self, staging_path: str, name: str) -> bool:
        """Rename a staged file or folder to its final path, unless the target already exists."""
        target = self._hadoop_path(self / name)
        self._fs.mkdirs(target.getParent())
        return not self._fs.exists(target) and self._fs.rename(
            self._hadoop_path(self / staging_path), target
        )

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document: Any) -> bool:
        """Atomically create a small JSON file. Return False if it already exists."""
        staging_path = f"_pending/{uuid4().hex}.json"
        stream = self._fs.create(self._hadoop_path(self / staging_path), False)
        try:
            stream.write(bytearray(json.dumps(document, default=str).encode()))
        finally:
            stream.close()
        return self.move_into_place(staging_path, name)

    def new_temporary(self, label: str) -> TemporaryFolder:
        return TemporaryFolder(self, label)


class ManagedFolder:
    """A new, uniquely named subfolder. This is the only kind of path that the library deletes.

    It is marked ``abandoned`` when the job writing to it stops without committing it.
    """

    def __init__(self, parent: Folder, label: str):
        self.name = f"{label}-{uuid4().hex}"
        self.path = parent / self.name
        self.abandoned = False
        self._fs, self._location = parent._fs, parent._hadoop_path(self.path)

    def discard(self) -> None:
        if not self._fs.delete(self._location, True) and self._fs.exists(
            self._location
        ):
            raise OSError(f"{self.path} could not be removed")


class TemporaryFolder(ManagedFolder):
    """A managed folder that is created immediately and deleted on application exit, unless discarded earlier."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent, label)
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def discard(self) -> None:
        if self._fs.delete(self._location, True):
            self._fs.cancelDeleteOnExit(self._location)


def write_parquet(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = (), **options: str
) -> int:
    """Write Snappy-compressed Parquet to a path that must not exist and return the row count.

    The count is observed in the write stage, where Spark counts each partition once regardless of task retries.
    """
    observation = Observation()
    observed_df = df.observe(observation, F.expr("count(*) AS rows"))
    with reporting_lossy_casts():
        observed_df.write.options(**options).parquet(
            path, "errorifexists", list(partition_by), "snappy"
        )
    return observation.get["rows"]
