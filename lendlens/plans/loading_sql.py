"""DuckDB SQL for the queries in `lendlens.plans.loading`."""

from lendlens.plans.shared_sql import (
    CSV_RECORDS,
    DECIMAL,
    HAS_VALID_QUOTING,
    SPLIT_LINES,
    UNQUOTED_FIELDS,
    decimal,
    field,
    finite,
    quoted_list,
    parse_tenure,
    typed_field,
)
from lendlens.schema import DOUBLE, LOAN_COLUMNS, LOAN_TYPES, NUMERIC_INPUTS, STRING
from lendlens.sources.positional import REPORT_LAYOUT

REPORT_FIELDS = ", ".join(
    f"{typed_field(name)} AS {name}" for name, _ in REPORT_LAYOUT.values()
)

LOADED_LINES = f"""
SELECT {REPORT_FIELDS} FROM {SPLIT_LINES} WHERE len(f) = 42 AND loan_id IS NOT NULL
"""

QUARANTINED_LINES = f"""
SELECT line_id, file_name, line_no, line,
       CASE WHEN len(f) < 42 THEN 'too_few_fields' WHEN len(f) > 42 THEN 'too_many_fields'
            WHEN {typed_field("loan_id")} IS NULL THEN 'bad_id' END AS reason
FROM {SPLIT_LINES}
WHERE reason IS NOT NULL
"""


def _csv_value(name: str) -> str:
    if LOAN_TYPES[name] != DOUBLE:
        return f'{typed_field(name)} AS "{name}"'
    return f"""if(trim({field(name)}, ' ') = 'NaN', 'NaN'::DOUBLE, {typed_field(name)}) AS {name}"""


CSV_LOANS = f"SELECT {', '.join(map(_csv_value, LOAN_COLUMNS))} FROM {CSV_RECORDS}"

_BRANCH_FILES = f"""
WITH lines AS (
    SELECT * REPLACE (regexp_replace(line, '^' || chr(65279), '') AS line) FROM branch_csv_lines
), firsts AS (
    SELECT file_name, first(line ORDER BY line_no, line_id) FILTER (line <> '') AS line
    FROM lines GROUP BY file_name
), headers AS (
    SELECT *, list_transform(names, lambda name: translate(
               trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS keys
    FROM (
        SELECT file_name, line AS header, if({HAS_VALID_QUOTING}, {UNQUOTED_FIELDS}, []) AS names
        FROM firsts
    )
)"""

HEADER_DIFFERENCES = f"""{_BRANCH_FILES}
SELECT file_name, place::INT AS position, {quoted_list(LOAN_COLUMNS)}[place + 1] AS expected,
       names[place + 1] AS found, (list_position(keys, expected) - 1)::INT AS found_at
FROM (SELECT *, unnest(range(greatest(len(names), 42))) AS place FROM headers)
WHERE expected IS DISTINCT FROM keys[place + 1]
"""

LOANS_BY_HEADER = f"""{_BRANCH_FILES}, records AS (
    SELECT file_name, keys, {UNQUOTED_FIELDS} AS fields
    FROM lines JOIN headers USING (file_name)
    WHERE 'loan_id' IN keys AND line NOT IN ('', header) AND {HAS_VALID_QUOTING}
)
SELECT file_name, {", ".join(map(_csv_value, LOAN_COLUMNS))}
FROM (
    SELECT file_name, list_transform(
        {quoted_list(LOAN_COLUMNS)}, lambda name: nullif(fields[list_position(keys, name)], '')
    ) AS f
    FROM records
)
"""

INFERRED_TYPES = f"""
WITH fields AS (
    SELECT unnest(range(len(f))) AS position, unnest(f) AS x FROM {CSV_RECORDS}
), names AS (
    SELECT unnest(range(42)) AS position, unnest({quoted_list(LOAN_COLUMNS)}) AS column_name
)
SELECT position::INT AS position, column_name,
       CASE WHEN count(x) = 0 THEN 'string'
            WHEN bool_and(is_whole AND try_cast(x AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_whole AND try_cast(x AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(x, ' *({DECIMAL}|[+-]?(NaN|Infinity)) *')) THEN 'double'
            WHEN bool_and(coalesce(try_cast(x AS DATE)::VARCHAR = x AND len(x) = 10, false))
                THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(x) AS n_values
FROM names
LEFT JOIN (
    SELECT *, regexp_full_match(x, '[+-]?[0-9]+') AS is_whole FROM fields WHERE x IS NOT NULL
) USING (position)
GROUP BY position, column_name
"""

LINE_DEFECTS = f"""
SELECT file_name, verdict, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share,
       min(line_no) AS first_line_no
FROM (
    SELECT file_name, line_no,
           CASE WHEN line = '' THEN 'empty'
                WHEN starts_with(line, 'loan_id,') THEN 'header'
                WHEN len(f) < 42 THEN 'too_few_fields'
                WHEN len(f) > 42 THEN 'too_many_fields'
                WHEN NOT regexp_matches(line, '^[0-9]+,[0-9]+,') THEN 'bad_id'
                WHEN {decimal(field("total_loan"))} IS NULL
                  OR {decimal(field("year_of_loan"))} IS NULL
                  OR {decimal(field("monthly_payment"))} IS NULL THEN 'bad_number'
                WHEN {parse_tenure(field("work_year"))} IS NULL THEN 'bad_tenure'
                ELSE 'ok' END AS verdict
    FROM {SPLIT_LINES}
)
GROUP BY file_name, verdict
"""

UNRECONCILED_LINES = f"""
WITH claimed AS (
    SELECT line_id, file_name, f, {decimal(field("total_loan"))} AS amount,
           CASE WHEN len(f) = 42 AND regexp_full_match(f[1], '[0-9]{{1,18}}')
                THEN try_cast(f[1] AS BIGINT) END AS loan_id
    FROM {SPLIT_LINES}
)
SELECT line_id, file_name, claimed.loan_id,
       CASE WHEN claimed.loan_id IS NULL THEN 'unreadable'
            WHEN count(loans.loan_id) = 0 THEN 'not_in_book'
            WHEN bool_or(amount IS NOT DISTINCT FROM {finite("total_loan")}
                         AND {field("class")} = coalesce(class, '')
                         AND {field("industry")} = coalesce(industry, '')) THEN 'agrees'
            ELSE 'differs' END AS status
FROM claimed LEFT JOIN loans ON claimed.loan_id = loans.loan_id
GROUP BY line_id, file_name, claimed.loan_id
HAVING status <> 'agrees'
"""


def _completeness_sql(name: str) -> str:
    is_nan = f'isnan("{name}")' if LOAN_TYPES[name] == DOUBLE else "false"
    is_empty = f"{name} = ''" if LOAN_TYPES[name] == STRING else "false"
    return f"""
        SELECT '{name}' AS column_name, count(*) AS n_rows, count("{name}") AS n_values,
               count(*) FILTER ({is_nan}) AS n_nan, count(*) FILTER ({is_empty}) AS n_empty
        FROM loans"""


COLUMN_COMPLETENESS = f"""
SELECT *, (n_rows - n_values + n_nan) / nullif(n_rows, 0) AS missing_share
FROM ({" UNION ALL ".join(map(_completeness_sql, LOAN_COLUMNS))})
"""

NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(x) AS n, min(x) AS minimum, max(x) AS maximum,
           quantile_disc(x, 0.5) AS median, avg(x) AS mean, stddev_samp(x) AS stddev,
           avg(coalesce(x, -1)) AS filled_mean, stddev_samp(coalesce(x, -1)) AS filled_stddev
    FROM (SELECT {finite(f"loans.{name}::DOUBLE")} AS x FROM loans)"""
    for name in NUMERIC_INPUTS
)

_CONFLICTING_COLUMNS = ", ".join(
    f"""CASE WHEN count(DISTINCT ["{name}"]) > 1 THEN '{name}' END"""
    for name in LOAN_COLUMNS
)

DUPLICATE_LOANS = f"""
SELECT loan_id, count(*) AS n_rows, count(DISTINCT loans) AS n_versions,
       concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns
FROM loans
GROUP BY loan_id
HAVING count(*) > 1
"""
