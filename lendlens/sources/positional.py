"""Positional parsing of headerless loan lines. Every comma is a delimiter, even inside quotes."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, when
from pyspark.sql.types import DataType

from lendlens.functions.numbers import parse_as, parse_integer
from lendlens.functions.text import split_fields
from lendlens.operators.rows import with_pushdown_barrier
from lendlens.schema import LOAN_COLUMNS, LOAN_TYPES
from lendlens.sources.folders import publishing

FIELDS_PER_LINE = len(LOAN_COLUMNS)


class Field(NamedTuple):
    """The column name and data type of a positional field."""

    name: str
    data_type: DataType


Layout = Mapping[int, Field]

# The fields that the text reports rely on.
REPORT_LAYOUT: Layout = {
    position: Field(LOAN_COLUMNS[position], LOAN_TYPES[LOAN_COLUMNS[position]])
    for position in (0, 1, 2, 3, 5, 9, 10, 11, 14)
}


def split_lines(lines: DataFrame, max_position: int | None = None) -> DataFrame:
    """Add a ``fields`` array by splitting each line, up to ``max_position`` if given."""
    return with_pushdown_barrier(
        lines, {"fields": split_fields(col("line"), ",", max_position)}
    )


def loan_field(name: str) -> Column:
    """Return a loan column's raw text from ``fields``: '' if empty, null if the line is too short."""
    return get("fields", LOAN_COLUMNS.index(name))


def _typed_fields(layout: Layout) -> list[Column]:
    return [
        parse_as(get("fields", position), field.data_type).alias(field.name)
        for position, field in layout.items()
    ]


def project_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Select the fields in ``layout`` as typed columns. Missing or invalid values become null."""
    return split_lines(lines, max(layout)).select(_typed_fields(layout))


def with_loan_fields(lines: DataFrame, *names: str) -> DataFrame:
    """Add the named loan columns to each line as raw strings."""
    split_df = split_lines(lines, max(map(LOAN_COLUMNS.index, names)))
    return split_df.withColumns({name: loan_field(name) for name in names}).drop(
        "fields"
    )


def _rejection_reason(n_fields: int) -> Column:
    return (
        when(size("fields") < n_fields, "too_few_fields")
        .when(size("fields") > n_fields, "too_many_fields")
        .when(parse_integer(get("fields", 0), "bigint").isNull(), "bad_id")
    )


def parse_valid_lines(
    lines: DataFrame,
    layout: Layout = REPORT_LAYOUT,
    n_fields: int = FIELDS_PER_LINE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return a typed row for each line with exactly ``n_fields`` fields and a leading integer ID."""
    valid_df = split_lines(lines).filter(_rejection_reason(n_fields).isNull())
    return valid_df.select(*keep, *_typed_fields(layout))


def get_rejected_lines(lines: DataFrame, n_fields: int = FIELDS_PER_LINE) -> DataFrame:
    """Return the raw lines that `parse_valid_lines` rejects, with a ``reason`` column."""
    flagged_df = split_lines(lines).withColumn("reason", _rejection_reason(n_fields))
    return flagged_df.filter(col("reason").isNotNull()).drop("fields")


def load_lines(
    lines: DataFrame,
    output_path: str,
    layout: Layout = REPORT_LAYOUT,
    n_fields: int = FIELDS_PER_LINE,
) -> None:
    """Atomically publish the ``loans`` and ``quarantine`` tables. Each line goes to exactly one."""
    with publishing(lines.sparkSession, output_path) as staging_dir:
        parse_valid_lines(lines, layout, n_fields).write.parquet(f"{staging_dir}/loans")
        get_rejected_lines(lines, n_fields).write.parquet(f"{staging_dir}/quarantine")
