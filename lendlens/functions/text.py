"""String expressions for regex matching, case folding and CSV parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

from lendlens.schema import LOAN_COLUMNS, MISSING_TEXT

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD = rf'(?:"({_QUOTED_CONTENT_PATTERN})"|([^",]*+))'


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def fold_case(text: Column) -> Column:
    """Lower-case a grouping key by Unicode rules, without trimming or normalising it."""
    return lower(text)


def category(text: Column) -> Column:
    """Replace null with `MISSING_TEXT`, leaving other values unchanged."""
    return coalesce(text, lit(MISSING_TEXT))


def is_header(line: Column) -> Column:
    """Return whether a line of a loan file is a header, regardless of its position."""
    return line.startswith(f"{LOAN_COLUMNS[0]},")


def split_fields(line: Column, separator: str, max_index: int | None = None) -> Column:
    """Split a line on ``separator``, leaving everything after field ``max_index`` unsplit."""
    return split(line, separator, -1 if max_index is None else max_index + 2)


def has_sound_quoting(line: Column) -> Column:
    """Return whether a line follows the quoting rules of RFC 4180."""
    return ~line.contains('"') | matches(line, rf"{_CSV_FIELD}(?:,{_CSV_FIELD})*+")


def csv_fields(line: Column, max_index: int | None = None) -> Column:
    """Parse a CSV line with valid quoting into an array of unquoted fields.

    A line never contains a newline, so newlines can serve as temporary delimiters while quotes
    are stripped. Lines without quotes, the common case, are split directly.
    """
    newline_delimited = regexp_replace(
        concat(lit(","), line), f",{_CSV_FIELD}", "\n$1$2"
    )
    unquoted = replace(substr(newline_delimited, lit(2)), lit('""'), lit('"'))
    fields = when(line.contains('"'), split_fields(unquoted, "\n", max_index))
    return fields.otherwise(split_fields(line, ",", max_index))
