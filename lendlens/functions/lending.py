"""Column expressions for parsing and deriving loan fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    substring_index,
    when,
)

from lendlens.functions.numbers import parse_integer
from lendlens.schema import GRADES, LABEL, MISSING_NUMBER


def parse_tenure(text: Column) -> Column:
    """Parse years of employment from strings like ``3 years``, ``10+ years`` or ``< 1 year``.

    Only the first token is used. Returns 0 for null or empty input and null for invalid input.
    """
    first_token = substring_index(text, " ", 1)
    is_zero_tenure = text.isNull() | (text == "") | text.startswith("<")
    return (
        when(is_zero_tenure, 0)
        .when(first_token == "10+", 10)
        .otherwise(parse_integer(first_token))
    )


def filled_tenure(text: Column) -> Column:
    """Apply `parse_tenure`, falling back to `MISSING_NUMBER` for invalid input."""
    return coalesce(parse_tenure(text), lit(MISSING_NUMBER))


def total_interest(
    years_col: str = "year_of_loan",
    payment_col: str = "monthly_payment",
    principal_col: str = "total_loan",
) -> Column:
    """Return total payments minus the principal; negative if the payments don't cover it."""
    return col(years_col) * col(payment_col) * 12 - col(principal_col)


def parse_grade(text: Column) -> Column:
    """Return the value if it exactly matches a grade from ``A`` to ``G``, otherwise null."""
    return when(text.isin(*GRADES), text)


def is_labelled() -> Column:
    """Return whether the loan's outcome is known."""
    return col(LABEL).isin(0, 1)


def default_indicator() -> Column:
    """Return 1 if defaulted, 0 if repaid and null otherwise, so the mean is the default rate."""
    return when(is_labelled(), col(LABEL))


def outcome_counts() -> list[Column]:
    """Return count aggregates for all rows (``n``), ``labelled`` rows and ``defaults``."""
    return [
        count("*").alias("n"),
        count_if(is_labelled()).alias("labelled"),
        count_if(col(LABEL) == 1).alias("defaults"),
    ]
