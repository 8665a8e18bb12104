"""Reporting, validation and ingestion commands for raw text and CSV files."""

from argparse import ArgumentTypeError, Namespace

from pyspark.sql import DataFrame, SparkSession

from lendlens.cli.common import (
    CSV_FILES_HELP,
    OUTPUT_DIR_HELP,
    Commands,
    add_command,
    add_query_command,
    add_strict_option,
)
from lendlens.quality.lines import scan_files_for_defects
from lendlens.reports.batch import REPORT_WRITERS, run_reports
from lendlens.reports.profile import write_profile
from lendlens.reports.text_reports import parse_report_records
from lendlens.schema import BIGINT, DOUBLE, INT, STRING
from lendlens.sources import by_header, positional
from lendlens.sources.headered import load_csv, read_csv_lines
from lendlens.sources.inference import infer_named_types, infer_types
from lendlens.sources.text_files import read_lines

_TEXT_FILES_HELP = "file, folder or glob of headerless UTF-8 loan lines"
_FIELD_TYPES = {dtype.simpleString(): dtype for dtype in (STRING, INT, BIGINT, DOUBLE)}


def _write_report(spark: SparkSession, args: Namespace) -> None:
    args.write(parse_report_records(read_lines(spark, args.input)), args.output)


def _write_report_batch(spark: SparkSession, args: Namespace) -> None:
    """Write all five text reports; rerun to resume after an interruption."""
    run_reports(read_lines(spark, args.input), args.output).show(truncate=False)


def _write_portfolio_profile(spark: SparkSession, args: Namespace) -> None:
    """Write the grade mix and amount profile, overwriting any previous output."""
    write_profile(read_csv_lines(spark, args.input, args.strict), args.output)


def _check_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the lines in each file that would cause report failures or incorrect results."""
    return scan_files_for_defects(spark, args.input)


def _load_lines(spark: SparkSession, args: Namespace) -> None:
    """Load lines into a typed table by field position, quarantining invalid records."""
    layout = dict(args.field) if args.field else positional.REPORT_LAYOUT
    positional.load_lines(
        read_lines(spark, args.input), args.output, layout, args.fields_per_line
    )


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load CSV into a typed table, quarantine invalid records and validate the headers."""
    if load_csv(spark, args.input, args.output) and args.strict:
        raise ValueError("header names differ from the declared schema")


def _infer_schema(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer each CSV column's type from all records."""
    if args.by_header:
        types = infer_named_types(by_header.read_positioned_lines(spark, args.input))
    else:
        types = infer_types(read_csv_lines(spark, args.input, args.strict))
    return types.orderBy("position")


def _check_headers(spark: SparkSession, args: Namespace) -> DataFrame:
    """List header mismatches against the loan schema by file and column position."""
    headers = by_header.extract_file_headers(
        by_header.read_positioned_lines(spark, args.input)
    )
    return by_header.compare_headers(headers)


def _load_by_header(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files with differing headers into one typed table, quarantining invalid records."""
    by_header.load_by_header(
        by_header.read_positioned_lines(spark, args.input), args.output
    )


def _parse_field_spec(text: str) -> tuple[int, positional.Field]:
    match text.split(":"):
        case [position, name, type_name] if (
            position.isdecimal() and type_name in _FIELD_TYPES
        ):
            return int(position), positional.Field(name, _FIELD_TYPES[type_name])
    raise ArgumentTypeError(f"expected POSITION:NAME:{{{','.join(_FIELD_TYPES)}}}")


def register(commands: Commands) -> None:
    """Register the text and CSV file subcommands."""
    text_arg_help = {"input": _TEXT_FILES_HELP, "output": OUTPUT_DIR_HELP}
    csv_arg_help = {"input": CSV_FILES_HELP, "output": OUTPUT_DIR_HELP}
    for name, writer in REPORT_WRITERS.items():
        report_parser = add_command(
            commands,
            name.replace("_", "-"),
            _write_report,
            writer.__doc__,
            **text_arg_help,
        )
        report_parser.set_defaults(write=writer)
    add_command(commands, "report-batch", _write_report_batch, **text_arg_help)
    add_strict_option(
        add_command(
            commands, "portfolio-profile", _write_portfolio_profile, **csv_arg_help
        )
    )
    add_query_command(commands, "check-lines", _check_lines, input=_TEXT_FILES_HELP)
    add_query_command(commands, "check-headers", _check_headers, input=CSV_FILES_HELP)

    infer_parser = add_query_command(
        commands, "infer-schema", _infer_schema, input=CSV_FILES_HELP
    )
    infer_parser.add_argument(
        "--by-header", action="store_true", help="take the headers' own names"
    )
    add_strict_option(infer_parser)

    lines_parser = add_command(commands, "load-lines", _load_lines, **text_arg_help)
    lines_parser.add_argument(
        "--field",
        type=_parse_field_spec,
        action="append",
        help="POSITION:NAME:TYPE, once per column",
    )
    lines_parser.add_argument(
        "--fields-per-line", type=int, default=positional.FIELDS_PER_LINE
    )

    add_strict_option(add_command(commands, "load-csv", _load_csv, **csv_arg_help))
    add_command(commands, "load-by-header", _load_by_header, **csv_arg_help)
