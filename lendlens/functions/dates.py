"""Issue dates, 30-day periods and calendar months."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    datediff,
    floor,
    lit,
    lower,
    nullifzero,
    substring,
    when,
)

from lendlens.functions.text import category, matches
from lendlens.schema import MISSING_TEXT

# Issue periods are 30-day intervals starting from this date.
PERIOD_ORIGIN = datetime.date(2007, 7, 1)
PERIOD_DAYS = 30

_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]


def parse_date(value: Column) -> Column:
    """Strictly parse a date value or a valid ``yyyy-M-d`` string (zero-padding optional)."""
    text = value.cast("string")
    return when(
        matches(text, "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), text.try_cast("date")
    )


def period_index(
    date: Column, origin: datetime.date = PERIOD_ORIGIN, days: int = PERIOD_DAYS
) -> Column:
    """Return the zero-based period index of a date, negative for dates before ``origin``."""
    return floor(datediff(date, lit(origin)) / days).cast("int")


def issue_period(
    value: Column, origin: datetime.date = PERIOD_ORIGIN, days: int = PERIOD_DAYS
) -> Column:
    """Return the period index of an issue date: 0 if it is missing, null if it is invalid."""
    is_missing = category(value.cast("string")) == MISSING_TEXT
    return when(is_missing, 0).otherwise(period_index(parse_date(value), origin, days))


def month_number(date: Column) -> Column:
    """Return a sequential month number, so that subtracting two gives the months between them."""
    return F.year(date) * 12 + F.month(date)


def parse_month_number(text: Column) -> Column:
    """Parse a string like ``Mar-1999`` (case-insensitive) into its `month_number`."""
    month = nullifzero(array_position(lit(_MONTHS), lower(substring(text, 1, 3))))
    year = substring(text, 5, 4).try_cast("int")
    return when(matches(text, "[A-Za-z]{3}-[0-9]{4}"), year * 12 + month.cast("int"))
