"""DuckDB SQL for the queries in `lendlens.plans.reports`."""

from lendlens.plans.loading_sql import LOANS_BY_HEADER, REPORT_FIELDS
from lendlens.plans.shared_sql import (
    CSV_RECORDS,
    DEFAULT_RATE,
    BAND_DOMAIN,
    GRADE_DOMAIN,
    INTEREST,
    SPLIT_LINES,
    bucket,
    decimal,
    field,
    parse_tenure,
)

INDUSTRY_RANKING = f"""
SELECT industry, n, row_number() OVER (ORDER BY n DESC, industry NULLS LAST) AS position
FROM (SELECT lower({field("industry")}) AS industry, count(*) AS n FROM {SPLIT_LINES} GROUP BY 1)
"""

AMOUNT_DISTRIBUTION = f"""
SELECT lo, lo + 1000 AS hi, '(' || lo || ',' || (lo + 1000) || ')' AS label, count(*) AS n
FROM (
    SELECT {bucket("amount")} AS lo
    FROM (SELECT {decimal(field("total_loan"))} AS amount FROM {SPLIT_LINES})
)
WHERE lo IS NOT NULL
GROUP BY lo
"""

EMPLOYER_SHARE = f"""
SELECT {field("employer_type")} AS employer_type,
       count(*) / (SELECT count(*) FROM loan_lines) AS share
FROM {SPLIT_LINES}
GROUP BY 1
"""

BORROWER_INTEREST = f"""
SELECT {field("user_id")} AS user_id,
       {decimal(field("year_of_loan"))} * {decimal(field("monthly_payment"))} * 12
           - {decimal(field("total_loan"))} AS total_money
FROM {SPLIT_LINES}
"""

TENURED_LINES = f"""
SELECT line_id, {field("user_id")} AS user_id, {field("censor_status")} AS censor_status,
       {parse_tenure(field("work_year"))} AS work_year
FROM {SPLIT_LINES}
WHERE work_year > 5
"""

TENURED_BORROWERS = f"SELECT user_id, censor_status, work_year FROM ({TENURED_LINES})"

TENURED_STATUS_SHARE = f"""
SELECT censor_status, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT nullif(user_id, '')) AS n_users
FROM ({TENURED_LINES})
GROUP BY censor_status
"""

REPORT_BATCH = f"""
SELECT report, (SELECT count(*) FROM loan_lines) AS n_lines, n_rows
FROM (
    SELECT 'industry_ranking' AS report, count(*) AS n_rows FROM ({INDUSTRY_RANKING})
    UNION ALL SELECT 'amount_distribution', count(*) FROM ({AMOUNT_DISTRIBUTION})
    UNION ALL SELECT 'employer_share', count(*) FROM ({EMPLOYER_SHARE})
    UNION ALL SELECT 'borrower_interest', count(*) FROM ({BORROWER_INTEREST})
    UNION ALL SELECT 'tenured_borrowers', count(*) FROM ({TENURED_BORROWERS})
)
"""

PORTFOLIO_PROFILE = f"""
WITH records AS (
    SELECT {field("class")} AS class, {decimal(field("total_loan"))} AS amount FROM {CSV_RECORDS}
), counts AS (
    SELECT 'grade' AS series, grade AS label, count(class) AS n
    FROM {GRADE_DOMAIN} LEFT JOIN records ON class = grade
    GROUP BY grade
    UNION ALL
    SELECT 'amount', lo || '-' || hi, count(amount)
    FROM {BAND_DOMAIN} LEFT JOIN records ON amount >= lo AND amount < hi
    GROUP BY lo, hi
)
SELECT *, 100 * n / nullif(sum(n) OVER (PARTITION BY series), 0) AS pct FROM counts
"""

EMPLOYER_COUNTS = (
    "SELECT employer_type, count(*) AS n FROM loans GROUP BY employer_type"
)

DEFAULTS_PER_PURPOSE_AND_TERM = f"""
SELECT "use" AS purpose, year_of_loan, count(*) AS n, {DEFAULT_RATE} AS default_rate
FROM loans
GROUP BY ALL
"""

FILE_CONTROL_TOTALS = f"""
SELECT form, file_name, count(*) AS n, count(DISTINCT loan_id) AS n_loans,
       count(*) FILTER (is_priced) AS n_priced, sum(total_loan) FILTER (is_priced) AS principal,
       sum({INTEREST}) FILTER (is_priced) AS total_money
FROM (
    SELECT *, isfinite(year_of_loan) AND isfinite(monthly_payment) AND isfinite(total_loan)
                  AS is_priced
    FROM (
        SELECT 'text' AS form, file_name, {REPORT_FIELDS} FROM {SPLIT_LINES}
        WHERE len(f) = 42 AND loan_id IS NOT NULL
        UNION ALL BY NAME
        SELECT 'csv' AS form, * FROM ({LOANS_BY_HEADER})
    )
)
GROUP BY form, file_name
"""
