"""Commands that run streaming jobs and read their output."""

from argparse import Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lendlens.book.totals import read_grade_mix
from lendlens.cli.common import Commands, add_command, add_query_command
from lendlens.schema import CHANGE_SCHEMA, LINE_SCHEMA, NEW_LOAN_SCHEMA, SCORE_SCHEMA
from lendlens.streaming import feed_reports as feed
from lendlens.streaming import line_reports as lines
from lendlens.streaming import retraining, scorecards, scoring
from lendlens.streaming.runtime import StreamJob, stream_lines, stream_parquet


class _StreamingJob(NamedTuple):
    """Streaming job definition. The source is Parquet if ``schema`` is set, otherwise text."""

    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    schema: StructType | None = None
    needs_book: bool = False


_STREAMING_JOBS = {
    "industry-ranking": _StreamingJob(
        lines.start_industry_ranking, lines.read_industry_ranking
    ),
    "amount-distribution": _StreamingJob(
        lines.start_amount_histogram, lines.read_amount_histogram
    ),
    "borrower-interest": _StreamingJob(
        lines.start_borrower_totals, lines.read_borrower_totals
    ),
    "tenured-borrowers": _StreamingJob(
        lines.start_tenured_borrowers, lines.read_tenured_borrowers, LINE_SCHEMA
    ),
    "daily-issues": _StreamingJob(
        feed.start_daily_issues, feed.read_daily_issues, CHANGE_SCHEMA
    ),
    "grade-mix": _StreamingJob(
        feed.start_grade_mix, read_grade_mix, CHANGE_SCHEMA, needs_book=True
    ),
    "scorecard-metrics": _StreamingJob(
        scorecards.start_monthly_metrics, scorecards.read_monthly_metrics, SCORE_SCHEMA
    ),
    "scoring": _StreamingJob(
        scoring.start_scoring, scoring.read_scores, NEW_LOAN_SCHEMA, needs_book=True
    ),
    "model-refresh": _StreamingJob(
        retraining.start_model_refresh,
        retraining.read_decisions,
        CHANGE_SCHEMA,
        needs_book=True,
    ),
}


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    job_spec = _STREAMING_JOBS[args.job]
    if job_spec.needs_book and not args.book:
        raise ValueError(f"{args.job} needs --book")
    if job_spec.schema is None:
        source = stream_lines(spark, args.input, args.files_per_batch)
    else:
        source = stream_parquet(
            spark, args.input, job_spec.schema, args.files_per_batch
        )
    book_args = [args.book] if job_spec.needs_book else []
    job = StreamJob(args.root, args.interval, args.state_partitions)
    job_spec.start(source, job, *book_args).awaitTermination()


def _read_stream_result(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the current output of a streaming job."""
    return _STREAMING_JOBS[args.job].read(spark, args.root)


def register(commands: Commands) -> None:
    """Register the streaming subcommands."""
    stream_parser = add_command(commands, "stream", _run_stream)
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    stream_parser.add_argument("input", help="folder in which files arrive")
    stream_parser.add_argument("root", help="folder for the job's progress and output")
    stream_parser.add_argument("--book", help="Parquet table of the opening book")
    stream_parser.add_argument(
        "--interval", help="keep running and look this often, e.g. '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="take in at most so many files at once"
    )
    stream_parser.add_argument(
        "--state-partitions", type=int, help="fixed by the first start"
    )

    result_parser = add_query_command(commands, "stream-result", _read_stream_result)
    result_parser.add_argument("job", choices=_STREAMING_JOBS)
    result_parser.add_argument("root", help="the job's folder")
