"""Loan book maintenance queries: merging the change feed, refreshing aggregates and exporting."""

from pyspark.sql import DataFrame, SparkSession

from lendlens.book.changes import compute_grade_transitions
from lendlens.book.export import export_book, read_export
from lendlens.book.history import LoanHistory
from lendlens.book.stored import StoredBook
from lendlens.book.totals import IndustryCounts
from lendlens.session import new_scratch_path
from lendlens.sources.tables import read_table, table_path


def merge_loan_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Merge issued, amended and cancelled loans into the stored loan book and return it."""
    book = StoredBook(
        spark, table_path(tables, "loans"), new_scratch_path(spark, "book")
    )
    book.merge(read_table(spark, tables, "loan_changes"))
    return book.read()


def loan_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Store and return every loan version with its validity interval (SCD Type 2)."""
    history = LoanHistory(
        spark, table_path(tables, "loans"), new_scratch_path(spark, "history")
    )
    history.record(read_table(spark, tables, "loan_changes"))
    return history.read()


def refresh_industry_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh the stored industry counts from the change feed and return them with the deltas."""
    counts = IndustryCounts(
        spark, table_path(tables, "loans"), new_scratch_path(spark, "industries")
    )
    return counts.refresh(read_table(spark, tables, "loan_changes"))


def grade_migration(spark: SparkSession, tables: str) -> DataFrame:
    """Compute grade transitions from the change feed, including new and cancelled loans."""
    changes_df = read_table(spark, tables, "loan_changes")
    return compute_grade_transitions(read_table(spark, tables, "loans"), changes_df)


def export_loan_files(spark: SparkSession, tables: str) -> DataFrame:
    """Export the loan book as CSV with and without a header, then read the export back."""
    output_path = new_scratch_path(spark, "export")
    export_book(read_table(spark, tables, "loans"), output_path)
    return read_export(spark, output_path)
