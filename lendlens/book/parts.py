"""Hash-partitioned loan table in which a batch reads and rewrites only the affected partitions."""

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from lendlens.sources.folders import Folder
from lendlens.sources.versions import VersionStore

ROWS_PER_PARTITION = 500_000

# Caps the size of the in-memory partition index. Past this limit, partitions get larger instead.
_MAX_PARTITIONS = 1 << 20
_INDEX_FILE = "parts.json"


class PartitionSubset(NamedTuple):
    """All ``rows`` in the partitions listed in ``parts``, out of ``n_parts`` total partitions."""

    rows: DataFrame
    parts: frozenset[int]
    n_parts: int


def _partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("loan_id"), lit(num_partitions))


class PartitionedTable:
    """A table hash-partitioned by ``loan_id``, so all rows for a loan share one directory.

    Each version stores the partitions it rewrote and an index mapping every partition to its
    current version. Until the first write, reads return ``initial``, whose row count also
    determines the number of partitions.
    """

    def __init__(
        self,
        versions: VersionStore,
        initial: DataFrame,
        rows_per_part: int = ROWS_PER_PARTITION,
    ):
        self._versions = versions
        self._initial = initial
        self._rows_per_part = rows_per_part

    def _index(self) -> list[int | None]:
        """Return each partition's version (None if empty), or ``[]`` before the first write."""
        if not self._versions.holds(_INDEX_FILE):
            return []
        index_file = Folder(
            self._versions.spark, self._versions.latest_path(_INDEX_FILE)
        )
        return json.loads(index_file.read_text())

    def _read(
        self, index: list[int | None], partition_ids: frozenset[int] | range
    ) -> DataFrame:
        version_dirs = {
            version: self._versions.folder(version).path
            for version in set(index) - {None}
        }
        paths = [
            f"{version_dirs[index[p]]}/rows/part={p}"
            for p in partition_ids
            if index[p] is not None
        ]
        reader = self._versions.spark.read.schema(self._initial.schema)
        return reader.parquet(*paths) if paths else self._initial.limit(0)

    def read(self) -> DataFrame:
        """Read the full table with a plain scan."""
        index = self._index()
        return self._read(index, range(len(index))) if index else self._initial

    def around(self, loans: DataFrame) -> PartitionSubset:
        """Return the partitions the given loans hash to, or all of them before the first write."""
        index = self._index()
        if not index:
            required_partitions = math.ceil(self._initial.count() / self._rows_per_part)
            num_partitions = min(max(required_partitions, 1), _MAX_PARTITIONS)
            return PartitionSubset(
                self._initial, frozenset(range(num_partitions)), num_partitions
            )
        partition_ids = frozenset(
            p for (p,) in loans.select(_partition_id(len(index))).distinct().collect()
        )
        return PartitionSubset(
            self._read(index, partition_ids), partition_ids, len(index)
        )

    def replace(
        self, subset: PartitionSubset, df: DataFrame, **derived_tables: DataFrame
    ) -> None:
        """Replace the partitions in ``subset`` and write any derived tables as a single version."""
        spark = self._versions.spark
        version = max(self._versions.numbers(), default=-1) + 1
        index = self._index() or [None] * subset.n_parts
        with self._versions.adding(version) as version_dir:
            partitioned = df.withColumn("part", _partition_id(subset.n_parts)).hint(
                "rebalance", "part"
            )
            partitioned.write.partitionBy("part").parquet(f"{version_dir}/rows")
            written = set(Folder(spark, f"{version_dir}/rows").names())
            for partition_id in subset.parts:
                index[partition_id] = (
                    version if f"part={partition_id}" in written else None
                )
            Folder(spark, version_dir).child(_INDEX_FILE).write_bytes(
                json.dumps(index).encode()
            )
            for name, table in derived_tables.items():
                table.write.parquet(f"{version_dir}/{name}")
