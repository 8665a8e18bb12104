"""Change data capture (CDC) logic for issued, amended and cancelled loans.

Conflicts are resolved per loan by last-write-wins on event time, regardless of arrival time. This
makes merges idempotent and independent of batch order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from lendlens.functions.lending import parse_grade
from lendlens.operators.counting import count_by
from lendlens.operators.lookup import filter_by_id
from lendlens.operators.ordering import first_per_group


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each loan, breaking ties by highest ``change_id``."""
    return first_per_group(
        changes, ["loan_id"], [desc("changed_at"), desc("change_id")]
    )


def filter_active_records(records: DataFrame) -> DataFrame:
    """Filter out cancellations. Unchanged records (null ``change_type``) are kept."""
    return records.filter(~col("change_type").eqNullSafe("cancel"))


def compute_grade_transitions(book: DataFrame, changes: DataFrame) -> DataFrame:
    """Count changed loans per grade transition, with each transition's share of its source grade.

    Loans missing from the book transition from ``new``, and cancelled loans to ``cancelled``.
    A missing or invalid grade maps to ``ungraded`` on either side. If a loan has conflicting rows
    in the book, its best grade is used.
    """
    grade = coalesce(parse_grade(col("class")), lit("ungraded"))
    to_grade = when(col("change_type") == "cancel", "cancelled").otherwise(grade)
    after = get_latest_changes(changes).select("loan_id", to_grade.alias("to_grade"))
    existing_loans = filter_by_id(book, changes.select("loan_id").distinct(), keep=True)
    before = existing_loans.groupBy("loan_id").agg(F.min(grade).alias("grade"))
    from_grade = coalesce("grade", lit("new")).alias("from_grade")
    counts = count_by(after.join(before, "loan_id", "left"), from_grade, "to_grade")
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("from_grade"))
    )
