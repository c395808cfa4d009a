"""Atomic publishing of multiple Parquet tables.

Every write goes to a new folder, `<root>/<name>/<version>`. A numbered JSON manifest in
`<root>/_releases` lists the current folders, and creating the next manifest is the only step
visible to readers. A run that fails before this commit leaves the published tables unchanged.

This module never deletes data; `superseded` lists what a retention job may remove. A warehouse
supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldmarts.session import create_small_dataframe
from fieldmarts.sources import files
from fieldmarts.sources.scratch import materialize

_RELEASES = "_releases"
_PART = "part"
_UNPARTITIONED = ""


class Snapshot:
    """The contents of a warehouse as of one release."""

    def __init__(
        self, spark: SparkSession, root: files.Location, number: int, manifest: dict
    ):
        self.spark = spark
        self.root = root
        self.number = number
        self.manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self.manifest["entries"]

    @property
    def tables(self) -> list[str]:
        return sorted(
            name
            for name, entry in self.manifest["entries"].items()
            if "schema" in entry
        )

    @property
    def marks(self) -> dict:
        """Small metadata values committed with the tables, such as a stream's last batch ID."""
        return self.manifest["marks"]

    def folders(self, name: str, partitions: Iterable | None = None) -> list[str]:
        if name not in self:
            raise LookupError(f"{name} has not been published in {self.root}")
        partition_folders = self.manifest["entries"][name]["folders"]
        selected = (
            partition_folders if partitions is None else set(map(str, partitions))
        )
        return [
            files.join(self.root, folder)
            for part in sorted(selected)
            for folder in partition_folders.get(part, [])
        ]

    def location(self, name: str) -> str:
        """Return the path of an entry that is stored in exactly one folder."""
        (folder,) = self.folders(name)
        return folder

    def partitions(self, name: str) -> list[str]:
        return sorted(self.manifest["entries"][name]["folders"])

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        folders = self.folders(name, partitions)
        schema = StructType.fromJson(self.manifest["entries"][name]["schema"])
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def unseen(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of `df` whose key is not in the table, or all rows if the table doesn't exist yet."""
        return (
            materialize(df.join(self.read(name).select(key), key, "left_anti"))
            if name in self
            else df
        )


class Release(Snapshot):
    """A staged, uncommitted release. Reads include its own pending writes."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table's data and schema."""
        self.manifest["entries"].pop(name, None)
        self.append(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        version = self._new_version(name)
        df.write.parquet(files.join(self.root, version))
        self._folders_of(name, df).setdefault(_UNPARTITIONED, []).append(version)

    def append_unseen(self, name: str, df: DataFrame) -> None:
        """Append the distinct rows that are not already in the table."""
        self.append(
            name,
            df.distinct().subtract(self.read(name)) if name in self else df.distinct(),
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partition_expr: Column
    ) -> None:
        """Overwrite the partitions present in `df`. `partition_expr` must evaluate to a date."""
        self._folders_of(name, df).update(
            {
                part: [folder]
                for part, folder in self._write_partitions(
                    name, df, partition_expr
                ).items()
            }
        )

    def take_partitions(self, name: str, partitions: Iterable) -> DataFrame:
        """Remove partitions from a table and return their rows, for updates that may move rows between partitions."""
        partitions = list(map(str, partitions))
        removed_df = self.read(name, partitions)
        for part in partitions:
            self.manifest["entries"][name]["folders"].pop(part, None)
        return removed_df

    def append_partitions(
        self, name: str, df: DataFrame, partition_expr: Column
    ) -> None:
        folders = self._folders_of(name, df)
        for part, folder in self._write_partitions(name, df, partition_expr).items():
            folders.setdefault(part, []).append(folder)

    def merge(
        self,
        name: str,
        changes: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing rows, changes)`."""
        if name in self:
            changes = materialize(changes)
            affected_partitions = [
                row[0] for row in changes.select(partition_expr).distinct().collect()
            ]
            changes = merge_fn(self.read(name, affected_partitions), changes)
        self.replace_partitions(name, changes, partition_expr)

    def upsert(
        self, name: str, changes: DataFrame, keys: Sequence[str], partition_expr: Column
    ) -> None:
        """Insert `changes`, replacing rows with matching keys. The keys must determine the partition."""

        def upsert_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return updates.unionByName(existing.join(updates, list(keys), "left_anti"))

        self.merge(name, changes, partition_expr, upsert_rows)

    def reserve(self, name: str) -> str:
        """Register and return a new folder for a non-table artifact, such as a model."""
        version = self._new_version(name)
        self.manifest["entries"][name] = {"folders": {_UNPARTITIONED: [version]}}
        return files.join(self.root, version)

    def _new_version(self, name: str) -> str:
        return f"{name}/{self.number}-{files.unique_name()}"

    def _folders_of(self, name: str, df: DataFrame) -> dict[str, list[str]]:
        entry = {"schema": df.schema.toNullable().jsonValue(), "folders": {}}
        return self.manifest["entries"].setdefault(name, entry)["folders"]

    def _write_partitions(
        self, name: str, df: DataFrame, partition_expr: Column
    ) -> dict[str, str]:
        version = self._new_version(name)
        location = files.join(self.root, version)
        files.partitioned_writer(df.withColumn(_PART, partition_expr), _PART).parquet(
            location
        )
        written_folders = files.list_names(self.spark, location)
        return {
            folder.removeprefix(f"{_PART}="): f"{version}/{folder}"
            for folder in written_folders
        }


class Warehouse:
    """A folder of named tables that are updated only through atomic releases."""

    def __init__(self, spark: SparkSession, root: files.Location):
        self.spark = spark
        self.root = root

    def snapshot(self) -> Snapshot:
        """Return the current release. Reads through one snapshot are consistent with each other."""
        return self._open(max(self._release_numbers(), default=0))

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Stage changes and commit them atomically if the block exits without an error."""
        current = self.snapshot()
        staged = Release(
            self.spark, self.root, current.number + 1, copy.deepcopy(current.manifest)
        )
        yield staged
        if staged.manifest != current.manifest:
            files.create_text(
                self.spark,
                self._manifest_path(staged.number),
                json.dumps(staged.manifest),
            )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and return a DataFrame that reads the published data."""
        with self.release() as release:
            release.replace(name, df)
        return release.read(name)

    def superseded(self, keep_releases: int = 2) -> list[str]:
        """List version folders not referenced by the retained releases or by an in-progress release."""
        retained = self._release_numbers()[-max(keep_releases, 1) :]
        in_use = set()
        for number in retained:
            for entry in self._open(number).manifest["entries"].values():
                for folders in entry["folders"].values():
                    in_use.update(tuple(folder.split("/")[:2]) for folder in folders)
        return [
            files.join(self.root, name, version)
            for name in files.list_names(self.spark, files.join(self.root))
            for version in files.list_names(self.spark, files.join(self.root, name))
            if (name, version) not in in_use
            and int(version.split("-")[0]) <= max(retained, default=0)
        ]

    def _release_numbers(self) -> list[int]:
        names = files.list_names(self.spark, files.join(self.root, _RELEASES))
        return [int(name.removesuffix(".json")) for name in names]

    def _manifest_path(self, number: int) -> str:
        return files.join(self.root, _RELEASES, f"{number:010d}.json")

    def _open(self, number: int) -> Snapshot:
        if number == 0:
            return Snapshot(self.spark, self.root, 0, {"entries": {}, "marks": {}})
        manifest = json.loads(files.read_text(self.spark, self._manifest_path(number)))
        return Snapshot(self.spark, self.root, number, manifest)
