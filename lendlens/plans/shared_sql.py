"""DuckDB SQL fragments for the parsing rules shared by the ``*_sql`` modules.

Parquet statistics exclude NaN, and DuckDB uses those statistics to optimize away predicates.
Every statement therefore excludes NaN explicitly instead of relying on a range filter.
"""

from lendlens.schema import (
    CATEGORY_COLUMNS,
    DOUBLE,
    GRADES,
    LOAN_COLUMNS,
    LOAN_TYPES,
    STRING,
)

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_CSV_FIELD = r'"(?:[^"]|"")*"|[^",]*'


def quoted_list(values: tuple[str, ...]) -> str:
    """Format strings as a SQL list literal."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def finite(expr: str) -> str:
    """Build SQL that replaces non-finite values with NULL."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def filled(column: str) -> str:
    """Build SQL that casts a column to double and fills null or non-finite values with -1."""
    as_double = f'"{column}"::DOUBLE'
    return f"coalesce({finite(as_double)}, -1)"


def decimal(expr: str) -> str:
    """Build SQL that parses a finite ASCII decimal, yielding NULL if invalid."""
    value = finite(f"try_cast(trim({expr}) AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, ' *{DECIMAL} *') THEN {value} END"


def integer(expr: str, integer_type: str = "INT") -> str:
    """Build SQL that parses an optionally signed ASCII integer, yielding NULL if invalid."""
    value = f"try_cast(trim({expr}) AS {integer_type})"
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN {value} END"


def parse_tenure(expr: str) -> str:
    """Build SQL that parses employment tenure into whole years."""
    token = f"split_part({expr}, ' ', 1)"
    return f"""CASE WHEN coalesce({expr}, '') = '' OR {token} LIKE '<%' THEN 0
                    WHEN {token} = '10+' THEN 10 ELSE {integer(token)} END"""


def field(name: str) -> str:
    """Build SQL that extracts a loan column from the field list ``f`` as a string."""
    return f"f[{LOAN_COLUMNS.index(name) + 1}]"


def typed_field(name: str) -> str:
    """Build SQL that extracts a loan column from the field list ``f`` as its schema type."""
    if LOAN_TYPES[name] == STRING:
        return field(name)
    if LOAN_TYPES[name] == DOUBLE:
        return decimal(field(name))
    return integer(field(name), LOAN_TYPES[name].simpleString())


def bucket(amount: str) -> str:
    """Build SQL for the lower bound of an amount's 1,000-wide bucket."""
    lo = f"(floor(round_even({amount}, 0) / 1000) * 1000)::BIGINT"
    return f"CASE WHEN isfinite({amount}) AND abs({amount}) < 1e15 THEN {lo} END"


ISSUE_DAY = """CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    AND issue_date NOT LIKE '0000%' THEN try_cast(issue_date AS DATE) END"""
PERIOD = f"floor(({ISSUE_DAY} - DATE '2007-07-01') / 30)::INT"
FILLED_PERIOD = f"CASE WHEN coalesce(issue_date, '-1') = '-1' THEN 0 ELSE {PERIOD} END"
INTEREST = "(year_of_loan * monthly_payment * 12 - total_loan)"
DEFAULT_RATE = "avg(is_default) FILTER (is_default IN (0, 1))"
IS_TRAIN = "('0x' || md5('42:' || loan_id)[1:8])::BIGINT % 100 < 80"

GRADE_LIST = quoted_list(GRADES)
GRADE_DOMAIN = f"(SELECT unnest({GRADE_LIST}) AS grade)"
BAND_DOMAIN = "(SELECT range AS lo, range + 2000 AS hi FROM range(0, 40000, 2000))"
SPLIT_LINES = "(SELECT *, string_split(line, ',') AS f FROM loan_lines)"
HAS_VALID_QUOTING = f"regexp_full_match(line, '({_CSV_FIELD})(,({_CSV_FIELD}))*')"
UNQUOTED_FIELDS = f"""list_transform(
    regexp_extract_all(',' || line, ',({_CSV_FIELD})', 1),
    lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
)"""
CSV_RECORDS = f"""(
    SELECT list_transform({UNQUOTED_FIELDS}, lambda x: nullif(x, '')) AS f
    FROM loan_csv_lines
    WHERE line <> '' AND NOT starts_with(line, 'loan_id,') AND {HAS_VALID_QUOTING}
)"""


def unpivot_categories(table: str) -> str:
    """Build SQL that unpivots the categorical columns into ``column_name`` and ``category``."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, coalesce({name}, '-1') AS category, * FROM {table}"
        for name in CATEGORY_COLUMNS
    )
