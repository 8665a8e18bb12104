"""Standard reports on raw files and SQL queries on the loan book.

Each report also has a CLI command of the same name that reads text files and writes to an output
directory; see `lendlens.cli.files` and the writers in `lendlens.reports.batch`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendlens.operators.rows import union_all
from lendlens.reports import batch, sql_view, text_reports
from lendlens.reports.profile import profile_csv
from lendlens.session import new_scratch_path
from lendlens.sources.by_header import parse_by_header, to_positioned_lines
from lendlens.sources.csv_files import read_csv
from lendlens.sources.positional import parse_valid_lines, with_loan_fields
from lendlens.sources.tables import read_table

LOANS_PER_EMPLOYER_TYPE = """
    SELECT employer_type, count(loan_id) AS n FROM loan GROUP BY employer_type
"""
DEFAULTS_PER_PURPOSE_AND_TERM = """
    SELECT use AS purpose, year_of_loan, count(*) AS n,
           avg(is_default) FILTER (WHERE is_default IN (0, 1)) AS default_rate
    FROM loan
    GROUP BY use, year_of_loan
"""
TOTALS_PER_FILE = """
    SELECT file_name, count(*) AS n, count(DISTINCT loan_id) AS n_loans,
           count_if(is_priced) AS n_priced,
           sum(if(is_priced, total_loan, NULL)) AS principal,
           sum(if(is_priced, year_of_loan * monthly_payment * 12 - total_loan, NULL)) AS total_money
    FROM (
        SELECT *, year_of_loan IS NOT NULL AND abs(monthly_payment) < double('inf')
                  AND abs(total_loan) < double('inf') AS is_priced
        FROM loan
    )
    GROUP BY file_name
"""


def _read_report_records(spark: SparkSession, tables: str, *fields: str) -> DataFrame:
    """Parse the given fields (default: all report fields), splitting only as far as needed."""
    lines = read_table(spark, tables, "loan_lines")
    return (
        with_loan_fields(lines, *fields)
        if fields
        else text_reports.parse_report_records(lines)
    )


def industry_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank lowercased industries by loan line count, descending."""
    return text_reports.rank_industries(_read_report_records(spark, tables, "industry"))


def amount_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count loan lines per 1,000-wide amount bucket."""
    return text_reports.compute_amount_histogram(
        _read_report_records(spark, tables, "total_loan")
    )


def employer_share(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each employer type's share of the loan lines."""
    return text_reports.compute_employer_shares(
        _read_report_records(spark, tables, "employer_type")
    )


def borrower_interest(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the total interest payable for each loan line."""
    return text_reports.compute_interest_per_line(_read_report_records(spark, tables))


def tenured_borrowers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the loan lines of borrowers employed for more than five years."""
    return text_reports.filter_by_tenure(_read_report_records(spark, tables))


def tenured_status_share(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the status code distribution for borrowers employed for more than five years."""
    return text_reports.compute_tenured_status_shares(
        _read_report_records(spark, tables)
    )


def report_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Write all five text reports and return their row counts."""
    lines = read_table(spark, tables, "loan_lines")
    return batch.run_reports(lines, new_scratch_path(spark, "reports"))


def portfolio_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the grade and amount distributions of the loans in the CSV files."""
    return profile_csv(read_table(spark, tables, "loan_csv_lines"))


def employer_counts_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Count loans per employer type using SQL on the loan view."""
    return sql_view.run_sql(read_table(spark, tables, "loans"), LOANS_PER_EMPLOYER_TYPE)


def file_control_totals_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Compute counts, principal and interest per source file from its raw lines using SQL."""
    branch_lines = to_positioned_lines(read_table(spark, tables, "branch_csv_lines"))
    views = {
        "text": parse_valid_lines(
            read_table(spark, tables, "loan_lines"), keep=["file_name"]
        ),
        "csv": parse_by_header(branch_lines),
    }
    return union_all(
        sql_view.run_sql(view, TOTALS_PER_FILE).select(
            lit(file_format).alias("form"), "*"
        )
        for file_format, view in views.items()
    )


def adhoc_loan_sql(
    spark: SparkSession, tables: str, statement: str = DEFAULTS_PER_PURPOSE_AND_TERM
) -> DataFrame:
    """Run an ad hoc SQL statement, write the result as CSV and read it back."""
    output_path = new_scratch_path(spark, "answer")
    schema = sql_view.save_query_result(
        read_table(spark, tables, "loans"), statement, output_path
    )
    return read_csv(spark, output_path, schema, header=True)
