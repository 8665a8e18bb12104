"""Streaming versions of the text reports, updated as raw loan lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lendlens.operators.ordering import rank_by_count
from lendlens.reports import text_reports
from lendlens.reports.text_reports import parse_report_records
from lendlens.sources.csv_files import CSV_WRITE_OPTIONS, read_csv
from lendlens.sources.versions import UpsertTable, VersionStore
from lendlens.streaming.runtime import StreamJob


def start_industry_ranking(lines: DataFrame, job: StreamJob) -> StreamingQuery:
    """Republish the full industry ranking after each batch."""

    def write_batch(counts: DataFrame, staging_dir: str) -> None:
        rank_by_count(counts, "industry").write.parquet(f"{staging_dir}/ranking")

    return job.publish(
        text_reports.count_industries(parse_report_records(lines)),
        "complete",
        write_batch,
    )


def read_industry_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest published industry ranking."""
    return VersionStore(spark, root).latest("ranking")


def _running_counts_table(spark: SparkSession, root: str, key: str) -> UpsertTable:
    """Return an upsert table of counts. ``n`` only increases, so a key's highest ``n`` is latest."""
    return UpsertTable(VersionStore(spark, root), "totals", [key], [desc("n")])


def start_amount_histogram(lines: DataFrame, job: StreamJob) -> StreamingQuery:
    """Upsert the amount buckets that each batch changes."""
    table = _running_counts_table(lines.sparkSession, job.root, "lo")
    return job.publish(
        text_reports.count_amounts(parse_report_records(lines)), "update", table.write
    )


def read_amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Read the current loan amount histogram."""
    return _running_counts_table(spark, root, "lo").read()


def start_borrower_totals(lines: DataFrame, job: StreamJob) -> StreamingQuery:
    """Upsert the running line count and total interest for the borrowers in each batch."""
    totals = text_reports.compute_interest_per_borrower(parse_report_records(lines))
    table = _running_counts_table(lines.sparkSession, job.root, "user_id")
    return job.publish(totals, "update", table.write)


def read_borrower_totals(spark: SparkSession, root: str) -> DataFrame:
    """Read the current totals, one row per borrower."""
    return _running_counts_table(spark, root, "user_id").read()


def start_tenured_borrowers(lines: DataFrame, job: StreamJob) -> StreamingQuery:
    """Append records with more than five years of employment to the ``tenured`` CSV directory."""
    tenured = text_reports.filter_by_tenure(
        parse_report_records(lines, "line_id"), keep=("line_id",)
    )
    writer = tenured.writeStream.format("csv")
    return job.start(writer.options(**CSV_WRITE_OPTIONS, path=f"{job.root}/tenured"))


def read_tenured_borrowers(spark: SparkSession, root: str) -> DataFrame:
    """Read the appended rows. Spark reads only files committed to the sink's metadata log."""
    schema_ddl = "line_id bigint, user_id string, censor_status string, work_year int"
    return read_csv(spark, f"{root}/tenured", StructType.fromDDL(schema_ddl))
