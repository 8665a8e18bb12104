"""Commands that run named queries or ad hoc SQL."""

from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import DataFrame, SparkSession

from lendlens.cli.common import (
    LOANS_HELP,
    OUTPUT_DIR_HELP,
    Commands,
    add_command,
    add_format_option,
    add_query_command,
    read_loans,
)
from lendlens.plans.catalog import QUERIES
from lendlens.reports.sql_view import DEFAULT_VIEW, save_query_result


def _run_named_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against a directory of tables."""
    return QUERIES[args.name](spark, args.tables)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the loans and write the result as CSV."""
    save_query_result(read_loans(spark, args), args.statement, args.output, args.view)


def register(commands: Commands) -> None:
    """Register the query subcommands."""
    query_parser = add_query_command(commands, "query", _run_named_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument(
        "tables", help="folder with one <table>.parquet per table"
    )
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:30}{query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )

    sql_parser = add_command(
        commands,
        "sql",
        _run_sql,
        input=LOANS_HELP,
        statement="Spark SQL over the view",
        output=OUTPUT_DIR_HELP,
    )
    add_format_option(sql_parser, "text")
    sql_parser.add_argument(
        "--view", default=DEFAULT_VIEW, help="the table's name (default: %(default)s)"
    )
