"""Loan history as a slowly changing dimension (SCD Type 2), for point-in-time queries."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from lendlens.book.changes import filter_active_records
from lendlens.book.parts import ROWS_PER_PARTITION, PartitionedTable
from lendlens.operators.lookup import filter_by_id, salted_join
from lendlens.operators.materialize import checkpoint
from lendlens.operators.ordering import first_per_group, with_position
from lendlens.operators.rows import union_all
from lendlens.schema import BIGINT, LOAN_COLUMNS, STRING, TIMESTAMP
from lendlens.sources.versions import VersionStore

_VERSION_TYPES = {
    "change_type": STRING,
    "change_id": BIGINT,
    "valid_from": TIMESTAMP,
    "valid_to": TIMESTAMP,
}
_VERSION_KEY = ["loan_id", "valid_from"]


class LoanHistory:
    """History table of the opening book and all subsequent changes, stored under ``root``.

    Each version is valid over ``[valid_from, valid_to)``; a null bound is open-ended. Cancellations
    are stored because they close the previous version, but are excluded from reads. Batches may
    arrive out of order: a late-arriving change corrects its loan's validity intervals.
    """

    def __init__(
        self,
        spark: SparkSession,
        opening_path: str,
        root: str,
        rows_per_part: int = ROWS_PER_PARTITION,
    ):
        opening = spark.read.parquet(opening_path).select(*LOAN_COLUMNS)
        null_columns = {
            name: lit(None).cast(dtype) for name, dtype in _VERSION_TYPES.items()
        }
        self.versions = VersionStore(spark, root)
        self._table = PartitionedTable(
            self.versions, opening.withColumns(null_columns), rows_per_part
        )

    def read(self) -> DataFrame:
        """Return all versions. Opening book rows have null ``change_id`` and ``valid_from``."""
        return filter_active_records(self._table.read()).drop("change_type")

    def as_of(self, timestamp: datetime.datetime) -> DataFrame:
        """Return the versions valid at ``timestamp``. Naive datetimes are treated as UTC."""
        if timestamp.tzinfo:
            timestamp = timestamp.astimezone(datetime.UTC).replace(tzinfo=None)
        ts = lit(timestamp.isoformat()).cast(TIMESTAMP)
        has_started = col("valid_from").isNull() | (col("valid_from") <= ts)
        return self.read().filter(
            has_started & (col("valid_to").isNull() | (ts < col("valid_to")))
        )

    def record(self, batch: DataFrame) -> None:
        """Merge a batch of changes, keeping the highest ``change_id`` per loan and timestamp.

        Nothing is written if the batch contains no new changes.
        """
        loan_ids = checkpoint(batch.select("loan_id").distinct())
        subset = self._table.around(loan_ids)
        affected = checkpoint(
            filter_by_id(subset.rows, loan_ids, keep=True).drop("valid_to")
        )
        existing = affected.filter("change_id IS NOT NULL")
        incoming = batch.withColumnRenamed("changed_at", "valid_from").select(
            existing.columns
        )
        changes = checkpoint(
            first_per_group(existing.union(incoming), _VERSION_KEY, [desc("change_id")])
        )
        if changes.join(existing, "change_id", "left_anti").isEmpty():
            return
        first_changes = changes.groupBy("loan_id").agg(
            F.min("valid_from").alias("valid_to")
        )
        dfs = [
            filter_by_id(subset.rows, loan_ids, keep=False),
            salted_join(
                affected.filter("change_id IS NULL"), first_changes, ["loan_id"]
            ),
            changes.join(
                _add_valid_to(changes.select(_VERSION_KEY)), _VERSION_KEY, "left"
            ),
        ]
        self._table.replace(subset, union_all(dfs))


def _add_valid_to(version_keys: DataFrame) -> DataFrame:
    """Set ``valid_to`` to the loan's next ``valid_from``. Scales to loans with many versions."""
    numbered = with_position(version_keys, ["loan_id"], ["valid_from"])
    next_versions = numbered.selectExpr(
        "loan_id", "position - 1 AS position", "valid_from AS valid_to"
    )
    return numbered.join(next_versions, ["loan_id", "position"]).select(
        *_VERSION_KEY, "valid_to"
    )
