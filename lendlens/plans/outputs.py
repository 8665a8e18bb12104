"""Round-trip queries that write and read back each output format to show what consumers see."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlens.features.encoding import write_prepared
from lendlens.reports.batch import REPORT_WRITERS
from lendlens.reports.text_reports import parse_report_records
from lendlens.session import new_scratch_path
from lendlens.sources.csv_files import read_csv
from lendlens.sources.tables import read_table
from lendlens.sources.text_files import read_lines


def _write_report(spark: SparkSession, tables: str, report_name: str) -> str:
    output_path = new_scratch_path(spark, report_name)
    REPORT_WRITERS[report_name](
        parse_report_records(read_table(spark, tables, "loan_lines")), output_path
    )
    return output_path


def saved_interest_records(spark: SparkSession, tables: str) -> DataFrame:
    """Write the interest report as headerless CSV and read it back."""
    schema = StructType.fromDDL("user_id string, total_money double")
    return read_csv(spark, _write_report(spark, tables, "borrower_interest"), schema)


def saved_ranking_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Write the industry ranking and read back its tab-separated lines."""
    return read_lines(spark, _write_report(spark, tables, "industry_ranking"))


def saved_histogram_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Write the amount histogram and read back its ``((lo,hi),count)`` lines."""
    return read_lines(spark, _write_report(spark, tables, "amount_distribution"))


def saved_prepared_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Write the prepared loans to Parquet and read them back as downstream jobs would."""
    output_path = new_scratch_path(spark, "prepared")
    write_prepared(read_table(spark, tables, "loans"), output_path)
    return spark.read.parquet(output_path)
