"""Shared helpers for the CLI subcommands."""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendlens.sources.by_header import read_loans_by_header
from lendlens.sources.folders import validate_output_path
from lendlens.sources.headered import read_loan_csv
from lendlens.sources.positional import parse_valid_lines
from lendlens.sources.tables import write_table
from lendlens.sources.text_files import read_located_lines

Commands = argparse._SubParsersAction
Handler = Callable[[SparkSession, argparse.Namespace], None]
QueryHandler = Callable[[SparkSession, argparse.Namespace], DataFrame]

LOAN_TABLE_HELP = "Parquet table of loans"
LOANS_HELP = "file, folder or glob of loans; see --form"
CSV_FILES_HELP = "file, folder or glob of UTF-8 CSV with a header"
OUTPUT_DIR_HELP = "folder to write"

_INPUT_FORMATS = {
    "parquet": "a table (the default)",
    "csv": "files bound by their headers",
    "positional-csv": "files with a header, bound by position",
    "text": "headerless lines",
    "prepared": "the table that prepare-loans wrote",
}


def add_command(
    commands: Commands,
    name: str,
    run: Handler,
    summary: str | None = None,
    **arg_help: str,
) -> argparse.ArgumentParser:
    """Add a subcommand. ``arg_help`` maps its positional argument names to their help text."""
    summary = summary or run.__doc__
    parser = commands.add_parser(name, help=summary, description=summary)
    for arg_name, help_text in arg_help.items():
        parser.add_argument(arg_name, help=help_text)
    parser.set_defaults(run=run)
    return parser


def add_query_command(
    commands: Commands, name: str, handler: QueryHandler, **arg_help: str
) -> argparse.ArgumentParser:
    """Add a subcommand that either writes its full result or prints a preview."""

    def run(spark: SparkSession, args: argparse.Namespace) -> None:
        if args.output:
            validate_output_path(spark, args.output)
            write_table(handler(spark, args), args.output)
        else:
            handler(spark, args).show(args.preview, truncate=False)

    parser = add_command(commands, name, run, handler.__doc__, **arg_help)
    output_group = parser.add_mutually_exclusive_group(required=True)
    output_group.add_argument("--output", help="store the whole result here as Parquet")
    output_group.add_argument(
        "--preview", type=int, metavar="ROWS", help="show so many rows"
    )
    return parser


def add_strict_option(parser: argparse.ArgumentParser) -> None:
    """Add ``--strict``, which fails a positional CSV read if a header differs from the schema."""
    parser.add_argument(
        "--strict", action="store_true", help="exit with 1 if a header differs"
    )


def add_format_option(parser: argparse.ArgumentParser, *extra_formats: str) -> None:
    """Add ``--form``, which selects the input format used by `read_loans`."""
    formats = ("parquet", "csv", "positional-csv", *extra_formats)
    help_text = "; ".join(f"{fmt}: {_INPUT_FORMATS[fmt]}" for fmt in formats)
    parser.add_argument("--form", choices=formats, default="parquet", help=help_text)


def read_loans(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read loans from ``args.input`` in the format given by ``--form``."""
    match args.form:
        case "csv":
            return read_loans_by_header(spark, args.input)
        case "positional-csv":
            return read_loan_csv(spark, args.input)
        case "text":
            return parse_valid_lines(
                read_located_lines(spark, args.input), keep=["file_name"]
            )
    return spark.read.parquet(args.input)
