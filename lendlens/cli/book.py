"""Commands that maintain and export the loan book."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendlens.book.export import export_book
from lendlens.book.history import LoanHistory
from lendlens.book.stored import StoredBook
from lendlens.book.totals import IndustryCounts
from lendlens.cli.common import (
    LOAN_TABLE_HELP,
    OUTPUT_DIR_HELP,
    Commands,
    add_command,
    add_query_command,
)
from lendlens.sources.tables import write_table


def _merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of changes into the stored loan book."""
    book = StoredBook(spark, args.book, args.root)
    book.merge(spark.read.parquet(args.delivery))
    if args.snapshot:
        write_table(book.read(), args.snapshot)


def _refresh_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the stored industry counts from a batch of changes and report the deltas."""
    counts = IndustryCounts(spark, args.book, args.root)
    return counts.refresh(spark.read.parquet(args.delivery))


def _record_history(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of changes into the loan history table."""
    LoanHistory(spark, args.book, args.root).record(spark.read.parquet(args.delivery))


def _read_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the full loan history or a point-in-time snapshot."""
    history = LoanHistory(spark, args.book, args.root)
    return history.as_of(args.as_of) if args.as_of else history.read()


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export loans as CSV, with and without a header."""
    export_book(spark.read.parquet(args.input), args.output)


def register(commands: Commands) -> None:
    """Register the loan book subcommands."""
    arg_help = {
        "book": "Parquet table of the opening book; the same on every run",
        "delivery": "Parquet table of changes",
        "root": "folder that keeps the state between runs",
    }
    merge_parser = add_command(commands, "merge-changes", _merge_changes, **arg_help)
    merge_parser.add_argument(
        "--snapshot", help="also store the merged book here as one Parquet table"
    )
    add_query_command(commands, "refresh-counts", _refresh_counts, **arg_help)
    add_command(commands, "record-history", _record_history, **arg_help)
    history_arg_help = {name: arg_help[name] for name in ("book", "root")}
    history_parser = add_query_command(
        commands, "read-history", _read_history, **history_arg_help
    )
    history_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="e.g. 2019-02-01T12:00 (UTC)"
    )
    add_command(
        commands, "export", _export, input=LOAN_TABLE_HELP, output=OUTPUT_DIR_HELP
    )
