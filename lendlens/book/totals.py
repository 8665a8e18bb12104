"""Aggregates updated incrementally from the change feed by retracting old rows and adding new ones.

Aggregates are committed in the same version as the underlying changes, so the two are always
consistent and replaying a batch is a no-op.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from lendlens.book.stored import StoredBook
from lendlens.functions.lending import parse_grade
from lendlens.functions.numbers import finite_or_null
from lendlens.functions.text import fold_case
from lendlens.operators.counting import (
    count_by,
    reindex_to_domain,
    sum_by,
    with_percentage,
)
from lendlens.operators.materialize import create_local_dataframe
from lendlens.schema import GRADES
from lendlens.sources.versions import VersionStore

# Amounts below this are summed as decimals.
_MAX_REGULAR_AMOUNT = 1e12


class IndustryCounts:
    """Incrementally maintained loan counts per lowercased industry."""

    def __init__(self, spark: SparkSession, opening_path: str, root: str):
        self._book = StoredBook(spark, opening_path, root, ["loan_id", "industry"])

    def read(self) -> DataFrame:
        """Return the current counts as ``(industry, n)``."""
        if not self._book.versions.holds("counts"):
            return count_by(
                self._book.opening, fold_case(col("industry")).alias("industry")
            )
        stored = self._book.versions.latest("counts")
        return stored.select("industry", col("n_after").alias("n")).filter(col("n") > 0)

    def refresh(self, batch: DataFrame) -> DataFrame:
        """Apply a batch and return the before, removed, added and after counts per industry."""
        plan = self._book.plan(batch)
        deltas = plan.movements().withColumn("industry", fold_case(col("industry")))
        counts = (
            self.read()
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy("industry")
            .agg(
                zeroifnull(F.sum("n")).alias("n_before"),
                count_if(col("direction") < 0).alias("n_removed"),
                count_if(col("direction") > 0).alias("n_added"),
            )
            .withColumn("n_after", col("n_before") - col("n_removed") + col("n_added"))
        )
        if plan.changes_nothing():
            return counts
        self._book.commit(plan, counts=counts)
        return self._book.versions.latest("counts")


def _grade_contributions(df: DataFrame, direction: Column) -> DataFrame:
    """Compute each row's signed contribution to its grade's totals.

    Retracting an amount from a floating-point sum leaves a rounding error that depends on batching.
    Decimals avoid this; the rare amounts too large for the decimal column are summed separately.
    """
    amount = finite_or_null(col("total_loan")) * direction
    fits_decimal = F.abs(amount) < _MAX_REGULAR_AMOUNT
    return df.select(
        parse_grade(col("class")).alias("grade"),
        direction.alias("n"),
        when(fits_decimal, amount.try_cast("decimal(28,12)")).alias("ordinary"),
        when(~fits_decimal, amount).alias("outsize"),
    )


class GradeTotals:
    """Incrementally maintained loan count and total principal per grade."""

    def __init__(self, spark: SparkSession, opening_path: str, root: str):
        self._book = StoredBook(
            spark, opening_path, root, ["loan_id", "class", "total_loan"]
        )

    def open(self) -> None:
        """Initialize the totals from the opening book if none exist yet."""
        if not self._book.versions.holds("grades"):
            with self._book.versions.adding() as version_dir:
                contributions = _grade_contributions(self._book.opening, lit(1))
                sum_by(contributions, ["grade"]).write.parquet(f"{version_dir}/grades")

    def refresh(self, batch: DataFrame) -> None:
        """Apply a batch and commit the updated totals."""
        self.open()
        plan = self._book.plan(batch)
        if not plan.changes_nothing():
            deltas = _grade_contributions(plan.movements(), col("direction"))
            previous = self._book.versions.latest("grades")
            self._book.commit(
                plan, grades=sum_by(previous.unionByName(deltas), ["grade"])
            )


def read_grade_mix(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest `GradeTotals` output: loan count, principal and percentage per grade."""
    principal = zeroifnull("ordinary").cast("double") + zeroifnull("outsize")
    stored = VersionStore(spark, root).latest("grades")
    totals = stored.select("grade", "n", principal.alias("principal"))
    grades = create_local_dataframe(spark, zip(GRADES), "grade string")
    return with_percentage(reindex_to_domain(totals, grades, zeros=["n", "principal"]))
