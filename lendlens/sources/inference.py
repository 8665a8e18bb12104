"""CSV schema inference that scans every record instead of sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    bit_and,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    nullif,
    octet_length,
    posexplode,
    size,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from lendlens.functions.dates import parse_date
from lendlens.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from lendlens.functions.text import matches
from lendlens.functions.wide import unfused
from lendlens.operators.materialize import (
    checkpoint,
    collect_if_small,
    create_local_dataframe,
)
from lendlens.schema import LOAN_COLUMNS
from lendlens.sources.by_header import align_records_by_header, extract_file_headers
from lendlens.sources.headered import parse_csv_records

# More distinct column names than this probably means the files have no header row.
MAX_COLUMNS = 20_480

# One bit per type, narrowest type first.
_INT, _BIGINT, _DOUBLE, _DATE = 1, 2, 4, 8
_TYPE_NAMES = {_INT: "int", _BIGINT: "bigint", _DOUBLE: "double", _DATE: "date"}


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types that the text can be parsed as."""
    as_bigint = text.try_cast("bigint")
    integer_mask = (
        when(as_bigint.between(-(2**31), 2**31 - 1), _INT | _BIGINT | _DOUBLE)
        .when(as_bigint.isNotNull(), _BIGINT | _DOUBLE)
        .otherwise(_DOUBLE)
    )
    return (
        when(matches(text, INTEGER_PATTERN), integer_mask)
        .when(
            matches(text, f" *+(?:{DECIMAL_PATTERN}|[+-]?(?:NaN|Infinity)) *+"), _DOUBLE
        )
        .when(
            (octet_length(text) == len("yyyy-MM-dd")) & parse_date(text).isNotNull(),
            _DATE,
        )
        .otherwise(0)
    )


def infer_types(lines: DataFrame, names: Sequence[str] = LOAN_COLUMNS) -> DataFrame:
    """Count each position's non-empty values and infer the narrowest type that fits them all."""
    return _infer_column_types(parse_csv_records(lines), names)


def _infer_column_types(records: DataFrame, names: Sequence[str]) -> DataFrame:
    values = records.select(posexplode("fields").alias("position", "text"))
    column_stats = (
        values.filter((col("position") < len(names)) & (col("text") != ""))
        .select("position", _compatible_type_mask(col("text")).alias("fits"))
        .groupBy("position")
        .agg(bit_and("fits").alias("fits"), count("*").alias("n_values"))
    )
    candidate_types = [
        when(col("fits").bitwiseAND(bit) > 0, name) for bit, name in _TYPE_NAMES.items()
    ]
    schema = "position int, column_name string"
    columns_df = create_local_dataframe(records.sparkSession, enumerate(names), schema)
    return columns_df.join(column_stats, "position", "left").select(
        "position",
        "column_name",
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        zeroifnull("n_values").alias("n_values"),
    )


def _align_records_by_header(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """Align records to the union of all header columns; return the records and column names.

    ``lines`` must include file position metadata. Columns are ordered by first occurrence, file by
    file. A column whose name is empty or repeats an earlier one in its file is ``_c<position>``.
    """

    def normalize_names(column: str) -> Column:
        def resolve_name(key: Column, position: Column) -> Column:
            is_valid = (key != "") & (array_position("keys", key) == position + 1)
            default_name = concat(lit("_c"), position.cast("string"))
            return when(is_valid, trim(get(column, position))).otherwise(default_name)

        return transform("keys", resolve_name)

    headers = extract_file_headers(lines).filter(size("names") > 0)
    headers = checkpoint(
        headers.withColumns({name: normalize_names(name) for name in ("names", "keys")})
    )
    exploded = headers.select("file_name", posexplode(arrays_zip("keys", "names")))
    first_seen = F.min(struct("file_name", "pos", "col.names")).alias("seen")
    columns = collect_if_small(
        exploded.groupBy("col.keys").agg(first_seen), MAX_COLUMNS
    )
    if columns is None:
        raise ValueError(f"the headers name more than {MAX_COLUMNS} different columns")
    columns.sort(key=lambda column: column.seen)
    records = align_records_by_header(
        lines, headers, [column["keys"] for column in columns]
    )
    return records, [column.seen.names for column in columns]


def infer_named_types(lines: DataFrame) -> DataFrame:
    """Like `infer_types`, but match columns by header name. Lines need file position metadata."""
    return _infer_column_types(*_align_records_by_header(lines))


def parse_inferred(lines: DataFrame) -> DataFrame:
    """Parse arbitrary CSV files, taking names from the headers and inferring types from all values.

    ``lines`` must include file position metadata, as in `lendlens.sources.by_header`. Column order
    may differ between files, and a column missing from a file is null in that file's rows.
    """
    records, names = _align_records_by_header(lines)
    typed_columns = [
        nullif(get("fields", column.position), lit("")).cast(column.inferred_type)
        for column in sorted(_infer_column_types(records, names).collect())
    ]
    return records.select(*typed_columns[:-1], *map(unfused, typed_columns[-1:])).toDF(
        *names
    )
