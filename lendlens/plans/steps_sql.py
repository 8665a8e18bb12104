"""DuckDB SQL for the queries in `lendlens.plans.steps`."""

from lendlens.plans import loading_sql
from lendlens.plans.features_sql import (
    INDEX_COLUMNS,
    WEIGHTED_SPLIT,
    filled_column,
    with_category_indexes,
    one_hot_columns,
)
from lendlens.plans.shared_sql import (
    BAND_DOMAIN,
    GRADE_DOMAIN,
    FILLED_PERIOD,
    INTEREST,
    SPLIT_LINES,
    bucket,
    parse_tenure,
)
from lendlens.schema import LOAN_COLUMNS

REPORT_FIELDS = f"SELECT {loading_sql.REPORT_FIELDS} FROM {SPLIT_LINES}"

INTEREST_PER_LOAN = f"SELECT loan_id, {INTEREST} AS total_money FROM loans"

LOWERCASED_INDUSTRIES = "SELECT loan_id, lower(industry) AS industry FROM loans"

AMOUNT_BUCKETS = (
    f"SELECT loan_id, {bucket('total_loan')} AS lo, lo + 1000 AS hi FROM loans"
)

AMOUNT_LABELS = f"""
SELECT loan_id, '(' || lo || ',' || hi || ')' AS pair_label, lo || '-' || hi AS range_label
FROM ({AMOUNT_BUCKETS})
"""

TENURES = f"SELECT loan_id, work_year, {parse_tenure('work_year')} AS tenure FROM loans"

ISSUE_PERIODS = f"SELECT loan_id, issue_date, {FILLED_PERIOD} AS period FROM loans"

LONG_TENURES = f"SELECT * FROM ({TENURES}) WHERE tenure > 5"

TOP_GRADE_DEFAULTS = """
SELECT loan_id, user_id, total_loan FROM loans WHERE class = 'A' AND is_default = 1
"""

LOWEST_BAND_LOANS = """
SELECT loan_id, user_id, total_loan FROM loans WHERE total_loan >= 0 AND total_loan < 2000
"""

FILLED_LOANS = f"SELECT {', '.join(map(filled_column, LOAN_COLUMNS))} FROM loans"

OCCUPATION_COUNTS = "SELECT work_type, count(*) AS n FROM loans GROUP BY work_type"

OCCUPATION_TOTALS = (
    f"SELECT *, (SELECT count(*) FROM loans) AS total FROM ({OCCUPATION_COUNTS})"
)

OCCUPATION_SHARES = f"SELECT work_type, n / total AS share FROM ({OCCUPATION_TOTALS})"

OCCUPATION_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY n DESC, work_type NULLS LAST) AS position
FROM ({OCCUPATION_COUNTS})
"""

LABEL_COVERAGE = "SELECT count(*) AS n_rows, count(is_default) AS n_values FROM loans"

GRADE_COUNTS = f"""
SELECT grade AS class, count(loan_id) AS n,
       100 * count(loan_id) / nullif(sum(count(loan_id)) OVER (), 0) AS pct
FROM {GRADE_DOMAIN} LEFT JOIN loans ON loans.class = grade
GROUP BY grade
"""

BUCKET_COUNTS = f"""
SELECT lo, hi, count(*) AS n FROM ({AMOUNT_BUCKETS}) WHERE lo IS NOT NULL GROUP BY lo, hi
"""

BAND_COUNTS = f"""
SELECT lo, hi, count(loan_id) AS n
FROM {BAND_DOMAIN} LEFT JOIN loans ON total_loan >= lo AND total_loan < hi
GROUP BY lo, hi
"""

INDEXED_LOANS = f"SELECT loan_id, {INDEX_COLUMNS} FROM {with_category_indexes('loans')}"

ONE_HOT_LOANS = (
    f"SELECT loan_id, {one_hot_columns()} FROM {with_category_indexes('loans')}"
)

SPLIT_ASSIGNMENTS = f"SELECT loan_id, subset FROM ({WEIGHTED_SPLIT})"

TRAINING_WEIGHTS = f"""
SELECT loan_id, is_default, weight FROM ({WEIGHTED_SPLIT}) WHERE subset = 'train'
"""
