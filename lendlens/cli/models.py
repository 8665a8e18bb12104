"""Commands that prepare loan features and train, compare and apply default prediction models."""

from argparse import ArgumentParser, Namespace
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from lendlens.cli.common import (
    CSV_FILES_HELP,
    LOANS_HELP,
    OUTPUT_DIR_HELP,
    Commands,
    add_command,
    add_format_option,
    add_query_command,
    add_strict_option,
    read_loans,
)
from lendlens.features.encoding import write_prepared
from lendlens.features.split import (
    DEFAULT_SPLIT,
    DEFAULT_WEIGHTS,
    ClassWeights,
    TrainTestSplit,
)
from lendlens.models.classifiers import KINDS
from lendlens.models.experiments import compare_on_csv
from lendlens.models.holdout import score_prepared
from lendlens.models.serving import train_and_save, write_scores
from lendlens.similarity.profiles import assign_profiles, report_invalid_profiles
from lendlens.sources.folders import validate_output_path
from lendlens.sources.headered import read_csv_lines
from lendlens.sources.tables import write_table


def _book(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the input loans, dropping the ``file_name`` column and rows with a null ``loan_id``."""
    return read_loans(spark, args).drop("file_name").dropna(subset="loan_id")


def _prepare_loans(spark: SparkSession, args: Namespace) -> None:
    """Clean and encode loans with a non-null id, and write them out for modelling."""
    validate_output_path(spark, args.output)
    write_prepared(_book(spark, args), args.output)


def _compare_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the four classifiers on CSV files and compare them on held-out loans."""
    split = TrainTestSplit(args.seed, args.train_percent)
    weights = ClassWeights(*args.weights)
    return compare_on_csv(
        read_csv_lines(spark, args.input, args.strict), weights, split
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a default prediction model using all labelled loans with a non-null id."""
    validate_output_path(spark, args.model)
    weights = ClassWeights(*args.weights)
    is_prepared = args.form == "prepared"
    train_and_save(_book(spark, args), args.model, args.kind, weights, is_prepared)


def _train_from_prepared(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit on the training split and score the test split, using only a prepared table."""
    split = TrainTestSplit(args.seed, args.train_percent)
    weights = ClassWeights(*args.weights)
    return score_prepared(spark.read.parquet(args.input), args.kind, split, weights)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score loans with a saved model and write the scores."""
    write_scores(read_loans(spark, args), args.model, args.output)


def _assign_profiles(spark: SparkSession, args: Namespace) -> None:
    """Write each loan's nearest behaviour profile and a report of invalid profiles."""
    validate_output_path(spark, args.output)
    profiles = spark.read.parquet(args.profiles)
    report_invalid_profiles(profiles, args.unusable)
    write_table(assign_profiles(read_loans(spark, args), profiles), args.output)


def _add_weights_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--weights",
        type=float,
        nargs=2,
        default=astuple(DEFAULT_WEIGHTS),
        metavar=("DEFAULTED", "REPAID"),
        help="training weights of the two classes (default: %(default)s)",
    )


def _add_split_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--seed", type=int, default=DEFAULT_SPLIT.seed, help="seed of the split"
    )
    parser.add_argument(
        "--train-percent", type=int, default=DEFAULT_SPLIT.train_percent
    )


def register(commands: Commands) -> None:
    """Register the modelling subcommands."""
    add_format_option(
        add_command(
            commands,
            "prepare-loans",
            _prepare_loans,
            input=LOANS_HELP,
            output=OUTPUT_DIR_HELP,
        )
    )

    compare_parser = add_query_command(
        commands, "compare-models", _compare_models, input=CSV_FILES_HELP
    )
    add_strict_option(compare_parser)
    _add_split_options(compare_parser)
    _add_weights_option(compare_parser)

    train_parser = add_command(
        commands, "train", _train, input=LOANS_HELP, model=OUTPUT_DIR_HELP
    )
    add_format_option(train_parser, "prepared")
    holdout_parser = add_query_command(
        commands, "train-from-prepared", _train_from_prepared, input="saved table"
    )
    _add_split_options(holdout_parser)
    for parser in (train_parser, holdout_parser):
        parser.add_argument("--kind", choices=KINDS, default="logistic")
        _add_weights_option(parser)

    arg_help = {"input": LOANS_HELP, "model": "saved model", "output": OUTPUT_DIR_HELP}
    add_format_option(add_command(commands, "score", _score, **arg_help))
    arg_help = {
        "profiles": "Parquet table of profiles",
        "output": OUTPUT_DIR_HELP,
        "unusable": OUTPUT_DIR_HELP,
    }
    add_format_option(
        add_command(
            commands, "assign-profiles", _assign_profiles, input=LOANS_HELP, **arg_help
        )
    )
