"""Strict number parsing and guards against null, NaN and infinity.

Spark's built-in casts accept ``1d``, ``0x1p3``, ``inf`` and tabs, so values are validated
against a regex before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trim, when
from pyspark.sql.types import DataType

from lendlens.functions.text import matches
from lendlens.schema import BIGINT, DOUBLE, INT, MISSING_NUMBER, STRING

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(number: Column) -> Column:
    """Return whether the number is finite, or null for null. Spark orders NaN above infinity."""
    return F.abs(number.cast("double")) < math.inf


def finite_or_null(number: Column) -> Column:
    """Return the number if it is finite, otherwise null."""
    return when(is_finite(number), number)


def fill_non_finite(column: str) -> Column:
    """Cast the named column to double, replacing null, NaN and infinity with `MISSING_NUMBER`."""
    cast_expr = f"double(`{column}`)"
    return expr(f"if(abs({cast_expr}) < double('inf'), {cast_expr}, {MISSING_NUMBER})")


def parse_integer(text: Column, integer_type: str = "int") -> Column:
    """Parse an optionally signed ASCII integer that fits the type, ignoring surrounding spaces."""
    return when(matches(text, f" *+{INTEGER_PATTERN} *+"), text.try_cast(integer_type))


def parse_decimal(text: Column, allow_nan: bool = False) -> Column:
    """Parse a finite ASCII decimal with an optional sign, exponent and surrounding spaces."""
    value = text.try_cast("double")
    parsed = when(matches(text, f" *+{DECIMAL_PATTERN} *+") & is_finite(value), value)
    return parsed.when(trim(text) == "NaN", math.nan) if allow_nan else parsed


def parse_as(text: Column, data_type: DataType, allow_nan: bool = False) -> Column:
    """Parse a field as a string, int, bigint or double."""
    if data_type == STRING:
        return text
    if data_type in (INT, BIGINT):
        return parse_integer(text, data_type.simpleString())
    if data_type == DOUBLE:
        return parse_decimal(text, allow_nan)
    raise ValueError(f"fields cannot be read as {data_type.simpleString()}")
