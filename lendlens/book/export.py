"""Export the loan book in the two CSV formats used by the file-based jobs."""

from pyspark.sql import DataFrame, SparkSession

from lendlens.schema import LOAN_COLUMNS, LOAN_SCHEMA
from lendlens.sources.csv_files import copy_without_header, read_csv, write_csv
from lendlens.sources.folders import publishing

WITH_HEADER = "with_header"
HEADERLESS = "headerless"


def export_book(loans: DataFrame, output_path: str) -> None:
    """Write the same records to ``with_header`` and ``headerless`` under a new directory.

    The loans are read and serialized once; the headerless files are copied from ``with_header``.
    """
    spark = loans.sparkSession
    records = loans.select(*LOAN_COLUMNS)
    with publishing(spark, output_path) as staging:
        write_csv(records, f"{staging}/{WITH_HEADER}", header=True)
        copy_without_header(
            spark, f"{staging}/{WITH_HEADER}", f"{staging}/{HEADERLESS}"
        )


def read_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Read an export's ``with_header`` files using the loan schema."""
    return read_csv(spark, f"{export_path}/{WITH_HEADER}", LOAN_SCHEMA, header=True)
