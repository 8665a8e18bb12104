"""Line-by-line parsing of loan CSV files with a header row.

Spark's CSV reader tolerates malformed quotes and shifts the fields that follow. Parsing with
column expressions instead allows a malformed line to be quarantined unchanged.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, lit, nullif, posexplode

from lendlens.functions.numbers import parse_as
from lendlens.functions.text import csv_fields, has_sound_quoting, is_header
from lendlens.functions.wide import unfused
from lendlens.operators.rows import with_pushdown_barrier
from lendlens.schema import LOAN_COLUMNS, LOAN_TYPES, STRING
from lendlens.sources.folders import publishing
from lendlens.sources.positional import loan_field
from lendlens.sources.text_files import read_first_lines, read_lines

logger = logging.getLogger(__name__)


def parse_csv_records(lines: DataFrame, max_position: int | None = None) -> DataFrame:
    """Parse lines into unquoted ``fields``, skipping empty, header and misquoted lines."""
    line = col("line")
    records = lines.filter((line != "") & ~is_header(line) & has_sound_quoting(line))
    return with_pushdown_barrier(
        records, {"fields": csv_fields(line, max_position)}
    ).select("fields")


def _cast_field(name: str) -> Column:
    if LOAN_TYPES[name] == STRING:
        return nullif(loan_field(name), lit(""))
    return parse_as(loan_field(name), LOAN_TYPES[name], allow_nan=True)


def cast_loan_fields(
    records: DataFrame, columns: Sequence[str] = LOAN_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast ``fields``, given in schema order. Missing, empty and invalid values become null."""
    *leading, last = map(_cast_field, columns)
    return records.select(*keep, *leading, unfused(last)).toDF(*keep, *columns)


def parse_loans(lines: DataFrame, columns: Sequence[str] = LOAN_COLUMNS) -> DataFrame:
    """Parse each record into a typed row by field position. Extra fields are ignored."""
    return cast_loan_fields(
        parse_csv_records(lines, max(map(LOAN_COLUMNS.index, columns))), columns
    )


def find_misquoted_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that violate the CSV quoting rules."""
    return lines.filter(~has_sound_quoting(col("line")))


def find_header_mismatches(
    first_lines: DataFrame, expected_names: Sequence[str] = LOAN_COLUMNS
) -> DataFrame:
    """Return one row per file and position where the header differs from the expected name."""
    name_pairs = arrays_zip(
        lit(list(expected_names)).alias("expected"),
        csv_fields(col("line")).alias("found"),
    )
    return (
        first_lines.select(
            "file_name", posexplode(name_pairs).alias("position", "name")
        )
        .select("file_name", "position", "name.expected", "name.found")
        .filter(~col("expected").eqNullSafe(col("found")))
    )


def read_csv_lines(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Validate the CSV headers and return the raw lines for positional parsing.

    A header that differs from the declared schema logs a warning, or raises if ``strict`` is set.
    """
    if n_mismatches := find_header_mismatches(read_first_lines(spark, path)).count():
        message = f"{n_mismatches} header names differ from the schema; check-headers lists them"
        if strict:
            raise ValueError(message)
        logger.warning(message)
    return read_lines(spark, path)


def read_loan_csv(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read UTF-8 CSV files into the declared loan schema by position; see `read_csv_lines`."""
    return parse_loans(read_csv_lines(spark, path, strict))


def load_csv(spark: SparkSession, path: str, output_path: str) -> int:
    """Atomically publish the ``loans``, ``quarantine`` and ``header_mismatches`` tables.

    Fields are always mapped by position. Returns the number of mismatched header names.
    """
    lines = read_lines(spark, path)
    mismatches = find_header_mismatches(read_first_lines(spark, path))
    with publishing(spark, output_path) as staging_dir:
        parse_loans(lines).write.parquet(f"{staging_dir}/loans")
        find_misquoted_lines(lines).write.parquet(f"{staging_dir}/quarantine")
        mismatches.write.parquet(f"{staging_dir}/header_mismatches")
    n_mismatches = spark.read.parquet(f"{output_path}/header_mismatches").count()
    if n_mismatches:
        logger.warning(
            "%d header names differ; see %s/header_mismatches",
            n_mismatches,
            output_path,
        )
    return n_mismatches
