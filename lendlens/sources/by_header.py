"""Read CSV files with varying column order and count, resolving columns by each file's header.

The functions take *positioned* lines: a ``file_name``, a ``line``, and a ``place`` sort key that
orders the lines within a file. A file's header is its first non-empty line. Column name matching
ignores ASCII case and surrounding spaces. A byte order mark at the start of a line is ignored.
"""

import logging
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrays_zip,
    broadcast,
    col,
    count_distinct,
    count_if,
    get,
    lit,
    min_by,
    nullifzero,
    octet_length,
    posexplode,
    struct,
    substr,
    transform,
    translate,
    trim,
    when,
)

from lendlens.functions.text import csv_fields, has_sound_quoting
from lendlens.operators.lookup import salted_join
from lendlens.operators.materialize import checkpoint
from lendlens.operators.rows import with_pushdown_barrier
from lendlens.schema import LOAN_COLUMNS
from lendlens.sources.folders import publishing
from lendlens.sources.headered import cast_loan_fields
from lendlens.sources.text_files import read_located_lines

logger = logging.getLogger(__name__)

_BYTE_ORDER_MARK = "\ufeff"
_MAX_BROADCAST_BYTES = 32 << 20


def to_positioned_lines(lines: DataFrame) -> DataFrame:
    """Convert a table with the ``loan_lines`` schema to positioned lines."""
    return lines.select(
        "file_name", struct("line_no", "line_id").alias("place"), "line"
    )


def read_positioned_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read positioned lines from a UTF-8 file, directory or glob."""
    sort_key = struct("split_start", "order_in_split").alias("place")
    return read_located_lines(spark, path).select("file_name", sort_key, "line")


def _strip_bom() -> Column:
    line = col("line")
    return when(line.startswith(_BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def _normalize_column_name(name: Column) -> Column:
    return translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)


def _position_of(key: Column) -> Column:
    return (nullifzero(array_position("keys", key)) - 1).cast("int")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return the ``header``, its column ``names`` and their normalized ``keys`` per ``file_name``.

    ``names`` is empty if the file has no non-empty line or its header has malformed quoting.
    """
    header = col("header")
    first_line = min_by(_strip_bom(), when(_strip_bom() != "", col("place")))
    names = when(has_sound_quoting(header), csv_fields(header)).otherwise(array())
    headers = (
        lines.groupBy("file_name")
        .agg(first_line.alias("header"))
        .withColumn("names", names)
    )
    return headers.withColumn("keys", transform("names", _normalize_column_name))


def compare_headers(
    headers: DataFrame, columns: Sequence[str] = LOAN_COLUMNS
) -> DataFrame:
    """Return a row per file and ``position`` where the ``found`` and ``expected`` names differ.

    The shorter list is padded with nulls. ``found_at`` is the expected column's actual position.
    """
    pairs = arrays_zip(
        lit(list(columns)).alias("expected"), col("names").alias("found")
    )
    exploded = headers.select(
        "file_name", "keys", posexplode(pairs).alias("position", "name")
    )
    expected = col("name.expected")
    found = col("name.found")
    return exploded.filter(
        ~_normalize_column_name(expected).eqNullSafe(_normalize_column_name(found))
    ).select(
        "file_name",
        "position",
        expected,
        found,
        _position_of(_normalize_column_name(expected)).alias("found_at"),
    )


def _with_header_positions(
    lines: DataFrame, headers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join each line to its file's ``header`` and the ``positions`` of ``keys`` within it.

    Broadcast the headers if their estimated size is small enough. Otherwise use a salted join to
    avoid skew from large files.
    """
    positions = transform(lit(list(keys)).cast("array<string>"), _position_of)
    header_lookup = checkpoint(
        headers.select("file_name", "header", positions.alias("positions"))
    )
    row_bytes = octet_length("file_name") + octet_length("header") + 8 * len(keys)
    if (header_lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= _MAX_BROADCAST_BYTES:
        return lines.join(broadcast(header_lookup), "file_name", "left")
    return salted_join(
        lines.drop("place"), header_lookup, ["file_name"], spread_by=["line"]
    )


def align_records_by_header(
    lines: DataFrame, headers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each record's ``file_name`` and its ``fields``, reordered to match ``keys``.

    Each key resolves to the first matching column, or null. Files missing from ``headers``, empty
    lines, lines equal to the header and lines with malformed quoting are skipped.
    """
    line = col("line")
    joined = _with_header_positions(lines, headers, keys).withColumn(
        "line", _strip_bom()
    )
    records = joined.filter(
        (line != "") & (line != col("header")) & has_sound_quoting(line)
    )
    parsed = with_pushdown_barrier(records.drop("header"), {"fields": csv_fields(line)})
    aligned_fields = transform("positions", lambda position: get("fields", position))
    return with_pushdown_barrier(parsed, {"fields": aligned_fields}).select(
        "file_name", "fields"
    )


def _filter_loan_headers(headers: DataFrame) -> DataFrame:
    return headers.filter(array_contains("keys", "loan_id"))


def parse_by_header(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse typed loans, with their ``file_name``, from files that have a ``loan_id`` column.

    Missing columns are null and extra columns are ignored. Column renames are never inferred.
    """
    headers = _filter_loan_headers(
        extract_file_headers(lines) if headers is None else headers
    )
    return cast_loan_fields(
        align_records_by_header(lines, headers, LOAN_COLUMNS), keep=["file_name"]
    )


def find_rejected_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return raw rejected lines with a ``reason``: malformed quoting or no ``loan_id`` column."""
    reason = when(col("header").isNull(), "no_loan_id_column").when(
        ~has_sound_quoting(_strip_bom()), "broken_quoting"
    )
    joined = _with_header_positions(lines, _filter_loan_headers(headers), [])
    return joined.select("file_name", "line", reason.alias("reason")).dropna(
        subset="reason"
    )


def read_loans_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files with `parse_by_header`, warning about missing columns and rejected files."""
    lines = read_positioned_lines(spark, path)
    headers = checkpoint(extract_file_headers(lines))
    missing_columns = compare_headers(headers).filter(
        "expected IS NOT NULL AND found_at IS NULL"
    )
    n_incomplete, n_rejected = missing_columns.agg(
        count_distinct("file_name"), count_if(col("expected") == "loan_id")
    ).first()
    if n_incomplete:
        message = "%d headers lack loan columns, and %d of those files are skipped for lack of ids"
        logger.warning(f"{message}; check-headers lists them", n_incomplete, n_rejected)
    return parse_by_header(lines, headers)


def load_by_header(lines: DataFrame, output: str) -> None:
    """Atomically publish the ``loans``, ``quarantine`` and ``header_mismatches`` tables."""
    with publishing(lines.sparkSession, output) as staging:
        headers = checkpoint(extract_file_headers(lines))
        parse_by_header(lines, headers).write.parquet(f"{staging}/loans")
        find_rejected_lines(lines, headers).write.parquet(f"{staging}/quarantine")
        compare_headers(headers).write.parquet(f"{staging}/header_mismatches")
