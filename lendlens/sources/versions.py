"""Versioned Parquet tables, stored as immutable numbered directories.

All tables in a version are committed by one atomic rename, and earlier versions are never modified.
An interrupted update therefore leaves the previous state readable. Assumes a single writer.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from lendlens.operators.ordering import Ordering, first_per_group
from lendlens.sources.folders import Folder, publishing

_PREFIX = "version-"


class VersionStore:
    """Manages the numbered version directories under a root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def folder(self, version: int) -> Folder:
        """Return the directory that a version is published to."""
        return self.root.child(f"{_PREFIX}{version:010d}")

    def numbers(self) -> list[int]:
        """Return the published version numbers, oldest first."""
        names = self.root.names()
        return [
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        ]

    def has(self, version: int) -> bool:
        """Return whether the version has been published."""
        return self.folder(version).exists()

    def adding(self, version: int | None = None) -> AbstractContextManager[str]:
        """Yield a staging directory for a version's tables. Defaults to the next version."""
        if version is None:
            version = max(self.numbers(), default=-1) + 1
        return publishing(self.spark, self.folder(version).path)

    def newest_first(self) -> Iterator[Folder]:
        """Iterate over the published version directories, newest first."""
        return map(self.folder, reversed(self.numbers()))

    def _paths(self, name: str) -> Iterator[str]:
        tables = (version_dir.child(name) for version_dir in self.newest_first())
        return (table.path for table in tables if table.exists())

    def holds(self, name: str) -> bool:
        """Return whether any version contains the named table."""
        return any(self._paths(name))

    def latest_path(self, name: str) -> str:
        """Return the path to the latest version of the named table."""
        path = next(self._paths(name), None)
        if path is None:
            raise FileNotFoundError(f"no version under {self.root.path} holds {name}")
        return path

    def latest(self, name: str) -> DataFrame:
        """Read the latest version of the named table."""
        return self.spark.read.parquet(self.latest_path(name))

    def appended(self, name: str) -> DataFrame:
        """Read the union of all versions of the named table."""
        reader = self.spark.read.schema(self.latest(name).schema)
        return reader.parquet(f"{self.root.path}/{_PREFIX}*/{name}")


class UpsertTable:
    """A keyed merge-on-read table in which each version stores a delta of the changed rows.

    Reads return the first row per key in ``newest_first`` order. Once a read would have to merge
    ``max_parts`` parts, the next write compacts them into a full snapshot.
    """

    def __init__(
        self,
        versions: VersionStore,
        name: str,
        keys: Sequence[str],
        newest_first: Ordering,
        max_parts: int = 32,
    ):
        self._versions = versions
        self._changed = f"{name}-changed"
        self._whole = f"{name}-whole"
        self._keys = keys
        self._newest_first = newest_first
        self._max_parts = max_parts

    def _parts(self) -> list[str]:
        parts = []
        for version_dir in self._versions.newest_first():
            names = version_dir.names()
            if self._whole in names:
                return [*parts, version_dir.child(self._whole).path]
            if self._changed in names:
                parts.append(version_dir.child(self._changed).path)
        return parts

    def exists(self) -> bool:
        """Return whether the table has been written in any version."""
        return bool(self._parts())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        parts = self._parts()
        if not parts:
            raise FileNotFoundError(
                f"nothing is stored under {self._versions.root.path} yet"
            )
        df = self._versions.spark.read.parquet(*parts)
        return (
            df
            if len(parts) == 1
            else first_per_group(df, self._keys, self._newest_first)
        )

    def write(self, updates: DataFrame, staging_dir: str) -> None:
        """Upsert rows into the version being staged. ``updates`` must have one row per key."""
        parts = self._parts()
        if len(parts) < self._max_parts:
            updates.write.parquet(f"{staging_dir}/{self._changed}")
            return
        combined = updates.unionByName(updates.sparkSession.read.parquet(*parts))
        snapshot = first_per_group(combined, self._keys, self._newest_first)
        snapshot.write.parquet(f"{staging_dir}/{self._whole}")
