"""Persisted loan book, updated by merging batches of changes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from lendlens.book import changes
from lendlens.book.parts import ROWS_PER_PARTITION, PartitionSubset, PartitionedTable
from lendlens.operators.lookup import filter_by_id
from lendlens.operators.materialize import checkpoint
from lendlens.schema import CHANGE_SCHEMA, LOAN_COLUMNS
from lendlens.sources.versions import VersionStore

_CHANGE_COLUMNS = ("change_id", "change_type", "changed_at")


@dataclass(frozen=True)
class MergePlan:
    """The changes to apply from a batch (``winners``) and the affected partitions (``touched``)."""

    winners: DataFrame
    touched: PartitionSubset

    def changes_nothing(self) -> bool:
        """Return whether every change is already applied or older than the stored record."""
        return self.winners.isEmpty()

    def movements(self) -> DataFrame:
        """Return the rows added to the book (``direction`` 1) and retracted from it (-1)."""
        retracted = filter_by_id(
            self.touched.rows, self.winners.select("loan_id"), keep=True
        )
        deltas = retracted.withColumn("direction", lit(-1)).unionByName(
            self.winners.withColumn("direction", lit(1))
        )
        return changes.filter_active_records(deltas).drop(*_CHANGE_COLUMNS)


class StoredBook:
    """The current loan book, stored under ``root`` with each row's change metadata.

    The first merge copies the opening book into a `PartitionedTable`. Later merges read and rewrite
    only the affected partitions, and reads require no join. Cancellations are kept as tombstones so
    that a late-arriving amendment cannot restore a cancelled loan. Pass ``columns`` to store only
    the columns a job needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        opening_path: str,
        root: str,
        columns: Sequence[str] = LOAN_COLUMNS,
        rows_per_part: int = ROWS_PER_PARTITION,
    ):
        self.opening = spark.read.parquet(opening_path).select(*columns)
        self.versions = VersionStore(spark, root)
        initial = self.opening.withColumns(
            {
                name: lit(None).cast(CHANGE_SCHEMA[name].dataType)
                for name in _CHANGE_COLUMNS
            }
        )
        self._table = PartitionedTable(self.versions, initial, rows_per_part)

    def read(self) -> DataFrame:
        """Return the book as of the last commit. ``change_id`` is null for unchanged rows."""
        return changes.filter_active_records(self._table.read()).select(
            *self.opening.columns, "change_id"
        )

    def plan(self, batch: DataFrame) -> MergePlan:
        """Build the merge plan for a batch without modifying the book."""
        records = batch.select(*self.opening.columns, *_CHANGE_COLUMNS)
        incoming = checkpoint(changes.get_latest_changes(records))
        subset = self._table.around(incoming)
        ordering_key = struct("changed_at", "change_id")
        existing = subset.rows.dropna(subset="change_id").select(
            "loan_id", ordering_key.alias("_stored")
        )
        matched = filter_by_id(existing, incoming.select("loan_id"), keep=True)
        is_newer = coalesce(ordering_key > col("_stored"), lit(True))
        newer_changes = (
            incoming.join(matched, "loan_id", "left").filter(is_newer).drop("_stored")
        )
        return MergePlan(checkpoint(newer_changes), subset)

    def commit(self, plan: MergePlan, **derived_tables: DataFrame) -> None:
        """Atomically commit a merge plan and its derived tables as a single version."""
        unchanged = filter_by_id(
            plan.touched.rows, plan.winners.select("loan_id"), keep=False
        )
        self._table.replace(
            plan.touched, unchanged.unionByName(plan.winners), **derived_tables
        )

    def merge(self, batch: DataFrame) -> None:
        """Apply a batch of upserts and deletes. Replaying a batch is a no-op."""
        plan = self.plan(batch)
        if not plan.changes_nothing():
            self.commit(plan)
