"""Validation of headerless loan lines, and reconciliation against the typed loan table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from lendlens.functions.lending import parse_tenure
from lendlens.functions.numbers import finite_or_null, parse_decimal
from lendlens.functions.text import is_header, matches
from lendlens.operators.lookup import salted_join
from lendlens.operators.materialize import checkpoint, materialize_as_parquet
from lendlens.sources.positional import FIELDS_PER_LINE, loan_field, split_lines
from lendlens.sources.text_files import read_located_lines


def _validation_status() -> Column:
    """Return a split line's first defect, checking structure before field values, or ``ok``."""
    valid_loan_id, valid_user_id = (
        matches(loan_field(name), "[0-9]++") for name in ("loan_id", "user_id")
    )
    valid_amount, valid_term, valid_payment = (
        parse_decimal(loan_field(name)).isNotNull()
        for name in ("total_loan", "year_of_loan", "monthly_payment")
    )
    return (
        when(col("line") == "", "empty")
        .when(is_header(col("line")), "header")
        .when(size("fields") < FIELDS_PER_LINE, "too_few_fields")
        .when(size("fields") > FIELDS_PER_LINE, "too_many_fields")
        .when(~(valid_loan_id & valid_user_id), "bad_id")
        .when(~(valid_amount & valid_term & valid_payment), "bad_number")
        .when(parse_tenure(loan_field("work_year")).isNull(), "bad_tenure")
        .otherwise("ok")
    )


def _aggregate_per_file(partial_counts: DataFrame) -> DataFrame:
    """Merge partial counts per file and status. Each row counts ``n`` lines, first at ``line_no``."""
    counts = partial_counts.groupBy("file_name", "verdict").agg(
        F.sum("n").alias("n"), F.min("line_no").alias("first_line_no")
    )
    share = col("n") / F.sum("n").over(Window.partitionBy("file_name"))
    return counts.select(
        "file_name", "verdict", "n", share.alias("share"), "first_line_no"
    )


def count_defects_per_file(lines: DataFrame) -> DataFrame:
    """Return the count, share and first line number of numbered lines per file and status."""
    return _aggregate_per_file(
        split_lines(lines).withColumns({"verdict": _validation_status(), "n": lit(1)})
    )


def scan_files_for_defects(spark: SparkSession, path: str) -> DataFrame:
    """Compute `count_defects_per_file` from text files in a single pass, without shuffling lines.

    A file can be split across many tasks, so no task knows its absolute line numbers. They are
    derived after aggregation, from the line counts of the file's preceding splits.
    """
    split_counts = (
        split_lines(read_located_lines(spark, path))
        .groupBy("file_name", "split_start", _validation_status().alias("verdict"))
        .agg(count("*").alias("n"), F.min("order_in_split").alias("first"))
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    prior_line_count = zeroifnull(
        F.sum("n").over(file_window.rangeBetween(Window.unboundedPreceding, -1))
    )
    offset_in_split = col("first") - F.min("first").over(file_window.rangeBetween(0, 0))
    return _aggregate_per_file(
        split_counts.withColumn("line_no", prior_line_count + offset_in_split + 1)
    )


def _reconciliation_key(amount: Column, grade: Column, industry: Column) -> Column:
    """Build a composite join key from the compared values. Struct comparison is null-safe."""
    return struct(
        amount.alias("amount"),
        coalesce(grade, lit("")).alias("grade"),
        coalesce(industry, lit("")).alias("industry"),
    ).alias("values")


def reconcile(lines: DataFrame, loans: DataFrame) -> DataFrame:
    """Return lines with no matching loan row, marked ``unreadable``, ``not_in_book`` or ``differs``.

    Lines are joined to distinct loan values, so duplicates on either side cause no fan-out.
    Only the few unmatched lines are joined a second time, on loan id alone.
    """
    raw_loan_id = loan_field("loan_id")
    is_parseable = (size("fields") == FIELDS_PER_LINE) & matches(
        raw_loan_id, "[0-9]{1,18}"
    )
    parsed_lines = split_lines(lines).select(
        "line_id",
        "file_name",
        when(is_parseable, raw_loan_id.try_cast("bigint")).alias("loan_id"),
        _reconciliation_key(
            parse_decimal(loan_field("total_loan")),
            loan_field("class"),
            loan_field("industry"),
        ),
    )
    loan_values = loans.select(
        "loan_id",
        _reconciliation_key(
            finite_or_null(col("total_loan")), col("class"), col("industry")
        ),
    )
    materialized_lines = materialize_as_parquet(parsed_lines)
    unmatched = salted_join(
        materialized_lines,
        loan_values.distinct(),
        ["loan_id", "values"],
        "left_anti",
        spread_by=["line_id"],
    )
    unmatched = checkpoint(unmatched.drop("values"))
    known_ids = loans.select("loan_id", lit(True).alias("in_book")).distinct()
    status = (
        when(col("loan_id").isNull(), "unreadable")
        .when(col("in_book"), "differs")
        .otherwise("not_in_book")
    )
    return salted_join(unmatched, known_ids, ["loan_id"], spread_by=["line_id"]).select(
        "line_id", "file_name", "loan_id", status.alias("status")
    )
