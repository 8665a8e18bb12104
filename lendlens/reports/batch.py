"""Writers for the five text reports, each in its own format, run individually or as a batch.

They take `text_reports.parse_report_records` output and fail on an existing path unless ``replace``.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from lendlens.operators.materialize import materialize_as_parquet
from lendlens.operators.rows import union_all
from lendlens.reports import text_reports
from lendlens.session import run_in_parallel
from lendlens.sources.csv_files import write_csv
from lendlens.sources.folders import Folder, validate_output_path, publishing
from lendlens.sources.text_files import read_lines, write_histogram, write_ranking

logger = logging.getLogger(__name__)

_MANIFEST_COLUMNS = ("report", "n_lines", "n_rows")
_IDENTITY_FILE = "identity.txt"


def write_industry_ranking(
    records: DataFrame, output: str, replace: bool = False
) -> None:
    """Write industry<TAB>count lines, largest industry first."""
    validate_output_path(records.sparkSession, output, replace)
    write_ranking(text_reports.rank_industries(records), "industry", output, replace)


def write_amount_distribution(
    records: DataFrame, output: str, replace: bool = True
) -> None:
    """Write a ((lo,hi),count) line per 1,000-wide amount bucket, overwriting by default."""
    write_histogram(text_reports.count_amounts(records), output, replace)


def write_employer_share(
    records: DataFrame, output: str, replace: bool = False
) -> None:
    """Write employer_type,share as CSV."""
    write_csv(text_reports.compute_employer_shares(records), output, replace=replace)


def write_borrower_interest(
    records: DataFrame, output: str, replace: bool = False
) -> None:
    """Write user_id,total_money as CSV, one record per input line."""
    write_csv(text_reports.compute_interest_per_line(records), output, replace=replace)


def write_tenured_borrowers(
    records: DataFrame, output: str, replace: bool = False
) -> None:
    """Write user_id,censor_status,work_year as CSV for employment tenure above five years."""
    write_csv(text_reports.filter_by_tenure(records), output, replace=replace)


REPORT_WRITERS: dict[str, Callable[..., None]] = {
    "industry_ranking": write_industry_ranking,
    "amount_distribution": write_amount_distribution,
    "employer_share": write_employer_share,
    "borrower_interest": write_borrower_interest,
    "tenured_borrowers": write_tenured_borrowers,
}


def _register_input_identity(
    spark: SparkSession, root: str, fingerprint: str, has_reports: bool
) -> None:
    """Store the input fingerprint on the first run; later, raise if it is missing or differs."""
    metadata_folder = Folder(spark, root).child("_input")
    if not metadata_folder.exists() and not has_reports:
        with publishing(spark, metadata_folder.path) as staging_path:
            Folder(spark, staging_path).child(_IDENTITY_FILE).write_bytes(
                fingerprint.encode()
            )
    if (
        not metadata_folder.exists()
        or metadata_folder.child(_IDENTITY_FILE).read_text() != fingerprint
    ):
        raise ValueError(f"the reports under {root} were begun from other input")


def run_reports(lines: DataFrame, root: str) -> DataFrame:
    """Write the reports missing from ``root`` and return a manifest of all five with row counts.

    A report is complete only once its folder is marked finished, so a rerun on the same input
    skips completed reports and writes the rest. Different input is detected by its line count and
    an order-independent checksum, and rejected. The input is read once into a narrow table from
    which each report selects its columns. ``n_rows`` is counted from the written files.
    """
    spark = lines.sparkSession
    folders = {name: Folder(spark, root).child(name) for name in REPORT_WRITERS}
    pending = [name for name, folder in folders.items() if not folder.is_finished()]
    logger.info(
        "reports still to write under %s: %s", root, ", ".join(pending) or "none"
    )
    records = text_reports.parse_report_records(
        lines.withColumn("digest", xxhash64("line")), "digest"
    )
    if pending:
        records = materialize_as_parquet(records)
    count, checksum = records.agg(
        F.count("*"), F.sum(col("digest").cast("decimal(28)"))
    ).first()
    _register_input_identity(
        spark, root, f"{count} lines, checksum {checksum}", len(pending) < len(folders)
    )

    def write_report(name: str) -> None:
        REPORT_WRITERS[name](records, folders[name].path, replace=True)

    run_in_parallel(spark, write_report, pending)
    n_lines = lit(count).cast("bigint")
    return union_all(
        read_lines(spark, folder.path)
        .agg(lit(name), n_lines, F.count("*"))
        .toDF(*_MANIFEST_COLUMNS)
        for name, folder in folders.items()
    )
