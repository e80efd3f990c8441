"""Versioned table storage with atomic multi-table commits.

Every write goes to a new folder. A commit creates a small numbered manifest listing the folders of each
table, and readers use the latest manifest. Uncommitted writes are invisible, readers are isolated from
concurrent writers, and older versions remain readable.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlake.errors import ConcurrentCommitError, NotPublishedError
from basketlake.storage.files import Folder, ManagedFolder, write_parquet


class Store:
    """A snapshot of the tables under one root at a given commit, plus the changes staged by this instance.

    Each folder it writes is tracked in ``managed_folders``, a list that stores with the same root may share.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int | None = None,
        managed_folders: list[ManagedFolder] | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._own_folders = [] if managed_folders is None else managed_folders
        self._uncommitted: list[ManagedFolder] = []
        if version is None:
            latest_manifest = self._folder.last_name("_commits/*.json")
            version = (
                int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
            )
        self.version = version
        manifest = (
            self._folder.read_json(self._manifest_name(version)) if version else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    @staticmethod
    def _manifest_name(version: int) -> str:
        return f"_commits/{version:012d}.json"

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def parts(self, name: str) -> dict[str, str]:
        """Map each part of a table to its folder, relative to the root, in insertion order."""
        return dict(self._tables[name]["parts"]) if name in self else {}

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given parts."""
        folders = self.parts(name)
        paths = [
            self._folder / folders[part]
            for part in (folders if parts is None else parts)
            if part in folders
        ]
        return self.spark.read.schema(self._schema(name)).parquet(*paths)

    def read_partitioned(self, name: str, partition_col: str) -> DataFrame:
        """Read a table written by ``replace_partitions``, including ``partition_col`` to enable partition pruning."""
        schema = self._schema(name).add(partition_col, "string")
        paths_by_base = defaultdict(list)
        for folder in self.parts(name).values():
            paths_by_base[self._folder / folder.rpartition("/")[0]].append(
                self._folder / folder
            )
        dfs = [
            self.spark.read.load(paths, "parquet", schema, basePath=base)
            for base, paths in paths_by_base.items()
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else self.spark.read.schema(schema).parquet()
        )

    def is_whole(self) -> bool:
        """Check whether all data folders of this commit still exist, as retention may have removed them."""
        return all(
            self._folder.exists(folder)
            for name in self._tables
            for folder in self.parts(name).values()
        )

    def replace(self, name: str, df: DataFrame) -> int:
        """Stage a full overwrite of a table and return the row count."""
        return self.add_part(name, "all", df, replacing=self.parts(name))

    def add_part(
        self,
        name: str,
        part: str,
        df: DataFrame,
        replacing: Iterable[str] = (),
        **options: str,
    ) -> int:
        """Stage a new part of a table, optionally replacing existing parts, and return its row count."""
        folder = self._new_folder(name)
        row_count = write_parquet(df, self._folder / folder, **options)
        self._stage(name, df.schema, {part: folder}, replacing)
        return row_count

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_col: str,
        replacing: Iterable[str] = (),
    ) -> int:
        """Stage one part per string value of ``partition_col`` and return the row count; other parts are unchanged."""
        folder = self._new_folder(name)
        row_count = write_parquet(
            df, self._folder / folder, partition_by=(partition_col,)
        )
        new_parts = {
            child.split("=", 1)[1]: f"{folder}/{child}"
            for child in self._folder.names(f"{folder}/{partition_col}=*")
        }
        self._stage(name, df.drop(partition_col).schema, new_parts, replacing)
        return row_count

    def commit(self, **metadata) -> None:
        """Atomically commit all staged changes, along with JSON metadata such as a batch number."""
        manifest = {"tables": self._tables, "notes": self.notes | metadata}
        if not self._folder.create_json(
            self._manifest_name(self.version + 1), manifest
        ):
            raise ConcurrentCommitError(
                f"version {self.version + 1} of {self._folder.path} exists already"
            )
        self.version, self.notes, self._uncommitted = (
            self.version + 1,
            manifest["notes"],
            [],
        )

    def abandon(self) -> None:
        """Mark uncommitted folders as abandoned so that they expire immediately."""
        for folder in self._uncommitted:
            folder.abandoned = True

    def expired(self, keep_commits: int = 1) -> list[str]:
        """List the folders not referenced by the last ``keep_commits`` commits, for a retention policy to remove.

        Includes folders left by aborted jobs, but not those a running job may be staging for the next commit.
        """
        if keep_commits < 1:
            raise ValueError("the current commit must be kept")
        versions = range(max(self.version - keep_commits, 0) + 1, self.version + 1)
        snapshots = [
            Store(self.spark, self._folder.path, version) for version in versions
        ]
        referenced = {
            folder
            for store in snapshots
            for name in store.table_names()
            for folder in store.parts(name).values()
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for name in self.table_names():
            for version_folder in self._folder.names(f"{name}/v[0-9]*-*"):
                folder = f"{name}/{version_folder}"
                if folder in referenced_parents:
                    candidates += [
                        f"{folder}/{child}"
                        for child in self._folder.names(f"{folder}/*=*")
                    ]
                elif int(version_folder[1:].partition("-")[0]) <= self.version:
                    candidates.append(folder)
        abandoned = (
            managed.name
            for managed in self._own_folders
            if managed.abandoned and managed.name not in referenced_parents
        )
        candidates += filter(self._folder.exists, abandoned)
        return [
            self._folder / folder
            for folder in dict.fromkeys(candidates)
            if folder not in referenced
        ]

    def _schema(self, name: str) -> StructType:
        if name not in self:
            raise NotPublishedError(
                f"{name} has not been published under {self._folder.path}"
            )
        return StructType.fromJson(self._tables[name]["schema"])

    def _new_folder(self, name: str) -> str:
        folder = ManagedFolder(self._folder, f"{name}/v{self.version + 1:06d}")
        self._own_folders.append(folder)
        self._uncommitted.append(folder)
        return folder.name

    def _stage(
        self,
        name: str,
        schema: StructType,
        new_parts: dict[str, str],
        replacing: Iterable[str],
    ) -> None:
        replaced_parts = set(replacing)
        retained_parts = {
            part: folder
            for part, folder in self.parts(name).items()
            if part not in replaced_parts
        }
        self._tables[name] = {
            "schema": schema.jsonValue(),
            "parts": retained_parts | new_parts,
        }
