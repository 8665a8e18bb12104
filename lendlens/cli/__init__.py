"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on invalid arguments."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from lendlens.cli import book, files, models, queries, streams
from lendlens.session import build_session

logger = logging.getLogger("lendlens")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        "lendlens", description="Consumer-loan analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for group in (files, models, book, streams, queries):
        group.register(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (OSError, ValueError, AnalysisException) as exc:
        logger.error("%s failed: %s", args.command, exc)
        return 1
    except Exception:
        logger.exception("%s failed", args.command)
        return 1
    return 0
