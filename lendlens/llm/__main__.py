"""Run one corpus operator with its production settings: python -m lendlens.llm --help."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendlens.llm import queries
from lendlens.llm.token_counts import count_tokens
from lendlens.session import build_session
from lendlens.sources.folders import validate_output_path
from lendlens.sources.tables import write_table

_QUERIES = (
    queries.sharded_documents,
    queries.simhash_groups,
    queries.packed_pieces,
    queries.document_licenses,
    queries.repeated_substrings,
    queries.benchmark_leaks,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
)


def _table_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return args.query(spark, args.tables)


def _token_counts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Where every document of some flat token files starts, and how many tokens it has."""
    return count_tokens(spark, args.files, args.separator, args.id_bytes)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its full result as Parquet."""
    parser = argparse.ArgumentParser(
        "lendlens.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.add_argument(
            "tables", help="the folder of documents, labels and benchmark"
        )
        subparser.set_defaults(run=_table_query, query=query)
    subparser = subparsers.add_parser("token-counts", help=_token_counts.__doc__)
    subparser.add_argument(
        "files", help="a file, folder or glob of little-endian token ids"
    )
    subparser.add_argument(
        "--separator", type=int, required=True, help="the end-of-document id"
    )
    subparser.add_argument(
        "--id-bytes", type=int, choices=(1, 2, 4), default=2, help="an id's size"
    )
    subparser.set_defaults(run=_token_counts)
    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "output", help="the folder to write, which must not exist"
        )
    args = parser.parse_args(argv)
    spark = build_session()
    validate_output_path(spark, args.output)
    write_table(args.run(spark, args), args.output)


if __name__ == "__main__":
    main()
