"""Queries that parse raw lines into typed tables and run data quality checks on lines and loans.

To ingest files into stored tables and quarantine rejected records, use `positional.load_lines`,
`headered.load_csv` and `by_header.load_by_header`, or the ``load-lines``, ``load-csv`` and
``load-by-header`` commands.
"""

from pyspark.sql import DataFrame, SparkSession

from lendlens.quality import columns, lines, repeats
from lendlens.sources import by_header, headered, inference, positional
from lendlens.sources.tables import read_table


def load_positional_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Parse well-formed headerless lines into typed report fields."""
    return positional.parse_valid_lines(read_table(spark, tables, "loan_lines"))


def quarantined_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rejected headerless lines unchanged, with the rejection reason."""
    return positional.get_rejected_lines(read_table(spark, tables, "loan_lines"))


def load_headered_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the CSV records using the declared loan schema."""
    return headered.parse_loans(read_table(spark, tables, "loan_csv_lines"))


def _read_branch_lines(spark: SparkSession, tables: str) -> DataFrame:
    return by_header.to_positioned_lines(read_table(spark, tables, "branch_csv_lines"))


def csv_header_check(spark: SparkSession, tables: str) -> DataFrame:
    """Report header mismatches against the declared loan schema, by branch file and position."""
    return by_header.compare_headers(
        by_header.extract_file_headers(_read_branch_lines(spark, tables))
    )


def load_csv_by_header(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the branch files into one loan table, mapping columns by each file's header."""
    return by_header.parse_by_header(_read_branch_lines(spark, tables))


def infer_csv_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the narrowest type that fits every value of each CSV column."""
    return inference.infer_types(read_table(spark, tables, "loan_csv_lines"))


def line_defect_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count, per headerless file, the line defects that would break or distort the reports."""
    return lines.count_defects_per_file(read_table(spark, tables, "loan_lines"))


def reconcile_lines_with_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Return the headerless lines that fail reconciliation against the typed loans table."""
    loans_df = read_table(spark, tables, "loans")
    return lines.reconcile(read_table(spark, tables, "loan_lines"), loans_df)


def column_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Count the populated and missing values in each column of the loans table."""
    return columns.compute_completeness(read_table(spark, tables, "loans"))


def numeric_column_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the min, max, exact median, mean and standard deviation of each numeric feature.

    The mean and standard deviation are reported both before and after filling missing values.
    """
    return columns.summarize_numeric_columns(read_table(spark, tables, "loans"))


def repeated_loan_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report duplicate loan ids and the columns in which their rows conflict."""
    return repeats.audit_duplicates(read_table(spark, tables, "loans"))
