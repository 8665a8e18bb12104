"""Queries that run a streaming job on all available data in a table and return its output."""

from pyspark.sql import DataFrame, SparkSession

from lendlens.book.totals import read_grade_mix
from lendlens.session import new_scratch_path, get_shuffle_partitions
from lendlens.sources.tables import read_table, table_path
from lendlens.streaming import (
    feed_reports,
    line_reports,
    retraining,
    scorecards,
    scoring,
)
from lendlens.streaming.runtime import StreamJob, stream_table


def _create_stream_and_job(
    spark: SparkSession, tables: str, name: str
) -> tuple[DataFrame, StreamJob]:
    """Return a table as a stream and a new job with state partitions sized to the table."""
    input_splits = read_table(spark, tables, name).rdd.getNumPartitions()
    partitions = min(
        max(input_splits, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )
    job = StreamJob(new_scratch_path(spark, "stream"), state_partitions=partitions)
    return stream_table(spark, tables, name), job


def stream_industry_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the industry ranking as loan lines arrive."""
    lines, job = _create_stream_and_job(spark, tables, "loan_lines")
    line_reports.start_industry_ranking(lines, job).awaitTermination()
    return line_reports.read_industry_ranking(spark, job.root)


def stream_amount_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the amount histogram as loan lines arrive."""
    lines, job = _create_stream_and_job(spark, tables, "loan_lines")
    line_reports.start_amount_histogram(lines, job).awaitTermination()
    return line_reports.read_amount_histogram(spark, job.root)


def stream_borrower_interest(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update total interest per borrower as loan lines arrive."""
    lines, job = _create_stream_and_job(spark, tables, "loan_lines")
    line_reports.start_borrower_totals(lines, job).awaitTermination()
    return line_reports.read_borrower_totals(spark, job.root)


def stream_tenured_borrowers(spark: SparkSession, tables: str) -> DataFrame:
    """Append borrowers employed for more than five years to a CSV sink as loan lines arrive."""
    lines, job = _create_stream_and_job(spark, tables, "loan_lines")
    line_reports.start_tenured_borrowers(lines, job).awaitTermination()
    return line_reports.read_tenured_borrowers(spark, job.root)


def stream_daily_employer_share(spark: SparkSession, tables: str) -> DataFrame:
    """Count new loans in the change feed by day and employer type, separating late arrivals."""
    changes, job = _create_stream_and_job(spark, tables, "loan_changes")
    feed_reports.start_daily_issues(changes, job).awaitTermination()
    return feed_reports.read_daily_issues(spark, job.root)


def stream_current_grade_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the grade distribution as loans are issued, regraded and cancelled."""
    changes, job = _create_stream_and_job(spark, tables, "loan_changes")
    feed_reports.start_grade_mix(
        changes, job, table_path(tables, "loans")
    ).awaitTermination()
    return read_grade_mix(spark, job.root)


def stream_scorecard_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Update each scorecard's monthly precision, recall and accuracy as scores are logged."""
    scores, job = _create_stream_and_job(spark, tables, "risk_scores")
    scorecards.start_monthly_metrics(scores, job).awaitTermination()
    return scorecards.read_monthly_metrics(spark, job.root)


def stream_score_new_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Score new loans as they arrive, using a model pretrained on the loan book."""
    new_loans, job = _create_stream_and_job(spark, tables, "new_loans")
    scoring.start_scoring(
        new_loans, job, table_path(tables, "loans")
    ).awaitTermination()
    return scoring.read_scores(spark, job.root)


def stream_model_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Retrain as outcomes arrive and return each candidate's evaluation and promotion decision."""
    changes, job = _create_stream_and_job(spark, tables, "loan_changes")
    retraining.start_model_refresh(
        changes, job, table_path(tables, "loans")
    ).awaitTermination()
    return retraining.read_decisions(spark, job.root)
