"""DuckDB SQL for the queries in `lendlens.plans.portfolio`."""

from lendlens.plans.shared_sql import (
    DEFAULT_RATE,
    BAND_DOMAIN,
    GRADE_LIST,
    INTEREST,
    ISSUE_DAY,
    PERIOD,
    unpivot_categories,
    finite,
    parse_tenure,
)

_PREVIEW_COLUMNS = (
    "loan_id, work_type, employer_type, industry, issue_date, class, sub_class"
)
_PREVIEW_ORDER = ",".join(f"{name} NULLS FIRST" for name in _PREVIEW_COLUMNS.split(","))

FIRST_ROWS = f"""
SELECT (row_number() OVER (ORDER BY {_PREVIEW_ORDER}))::INT AS position, {_PREVIEW_COLUMNS}
FROM loans
QUALIFY position <= 10
"""

SEGMENT = """
SELECT * FROM loans
WHERE class = 'C' AND is_default = 1 AND total_loan >= 10000 AND total_loan < 20000
"""

_FACTORS = f"""(
    SELECT column_name AS factor, category, is_default FROM ({unpivot_categories("loans")})
    UNION ALL
    SELECT 'tenure', coalesce({parse_tenure("work_year")}, -1)::VARCHAR, is_default FROM loans
)"""

DEFAULT_RATES = f"""
SELECT factor, category, count(*) AS n, count(*) / (SELECT count(*) FROM loans) AS share,
       {DEFAULT_RATE} AS default_rate,
       {DEFAULT_RATE} / (SELECT nullif({DEFAULT_RATE}, 0) FROM loans) AS lift
FROM {_FACTORS}
GROUP BY factor, category
"""

WEIGHT_OF_EVIDENCE = f"""
WITH shares AS (
    SELECT factor, category, count(*) FILTER (is_default = 0) AS repaid,
           count(*) FILTER (is_default = 1) AS defaults,
           (repaid + 1 - book_rate) / nullif(sum(repaid) OVER (PARTITION BY factor), 0) AS good,
           (defaults + book_rate) / nullif(sum(defaults) OVER (PARTITION BY factor), 0) AS bad
    FROM (SELECT *, (SELECT {DEFAULT_RATE} FROM loans) AS book_rate FROM {_FACTORS})
    GROUP BY factor, category, book_rate
)
SELECT factor, category, repaid, defaults, ln(good / bad) AS weight,
       sum((good - bad) * ln(good / bad)) OVER (PARTITION BY factor) AS information_value
FROM shares
"""

GRADE_AMOUNT_GRID = f"""
SELECT grade, lo, hi, count(loan_id) AS n,
       count(loan_id) / nullif(sum(count(loan_id)) OVER (PARTITION BY grade), 0) AS grade_share,
       {DEFAULT_RATE} AS default_rate
FROM (SELECT unnest({GRADE_LIST}) AS grade, * FROM {BAND_DOMAIN})
LEFT JOIN loans ON class = grade AND total_loan >= lo AND total_loan < hi
GROUP BY grade, lo, hi
"""

SUBTOTALS = f"""
SELECT CASE grouping(industry, employer_type) WHEN 0 THEN 'both' WHEN 1 THEN 'industry'
            WHEN 2 THEN 'employer_type' ELSE 'total' END AS breakdown,
       industry, employer_type, count(*) AS n, count(*) / (SELECT count(*) FROM loans) AS share,
       sum({finite(INTEREST)}) AS total_money
FROM (SELECT * REPLACE (lower(industry) AS industry) FROM loans)
GROUP BY CUBE (industry, employer_type)
HAVING count(*) > 0
"""

BORROWER_TOTALS = f"""
SELECT user_id, count(*) AS n, count(*) FILTER (priced) AS n_priced,
       sum(total_loan) FILTER (priced) AS principal, sum({INTEREST}) FILTER (priced) AS total_money
FROM (
    SELECT *,
           year_of_loan IS NOT NULL AND isfinite(monthly_payment) AND isfinite(total_loan) AS priced
    FROM loans
)
GROUP BY user_id
"""

TOP_BORROWERS = f"""
SELECT industry,
       (row_number() OVER (PARTITION BY industry ORDER BY interest_cents DESC, user_id))::INT
           AS position,
       user_id, n, interest_cents
FROM (
    SELECT lower(industry) AS industry, user_id, count(*) AS n,
           sum(round_even({INTEREST} * 100, 0)::BIGINT)::BIGINT AS interest_cents
    FROM loans
    WHERE user_id IS NOT NULL AND isfinite({INTEREST}) AND abs({INTEREST}) < 1e9
    GROUP BY 1, 2
)
QUALIFY position <= 10
"""

LOAN_HISTORY = f"""
WITH single_loans AS (
    SELECT user_id, loan_id, min({ISSUE_DAY}) AS issue_day,
           coalesce(max({finite("total_loan")}), 0) AS amount
    FROM loans
    WHERE user_id IS NOT NULL AND {ISSUE_DAY} IS NOT NULL
    GROUP BY user_id, loan_id
)
SELECT this.user_id, this.loan_id, this.issue_day, count(earlier.loan_id) AS prior_loans,
       coalesce(sum(earlier.amount), 0) AS prior_principal,
       count(*) FILTER (this.issue_day - earlier.issue_day <= 360) AS recent_loans,
       min(this.issue_day - earlier.issue_day)::INT AS days_since_previous
FROM single_loans AS this
LEFT JOIN single_loans AS earlier
    ON earlier.user_id = this.user_id AND earlier.issue_day < this.issue_day
GROUP BY this.user_id, this.loan_id, this.issue_day
"""

PERIOD_TREND = f"""
SELECT period, n, principal, sum(principal) OVER (ORDER BY period) AS running_principal,
       defaults / nullif(labelled, 0) AS default_rate,
       sum(defaults) OVER recent / nullif(sum(labelled) OVER recent, 0) AS trailing_default_rate
FROM (
    SELECT {PERIOD} AS period, count(*) AS n, coalesce(sum({finite("total_loan")}), 0) AS principal,
           count(*) FILTER (is_default = 1) AS defaults,
           count(*) FILTER (is_default IN (0, 1)) AS labelled
    FROM loans
    GROUP BY 1
)
WHERE period IS NOT NULL
WINDOW recent AS (ORDER BY period RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

MONTH_OFFSETS = f"""
SELECT loan_id, datediff('month', min(issued) OVER (), issued)::INT AS issue_months,
       datediff('month', min(first_credit) OVER (), first_credit)::INT AS credit_months,
       datediff('month', first_credit, issued)::INT AS history_months
FROM (
    SELECT loan_id, {ISSUE_DAY} AS issued,
           CASE WHEN regexp_full_match(earlies_credit_mon, '[A-Za-z]{{3}}-[0-9]{{4}}')
                THEN try_strptime(earlies_credit_mon, '%b-%Y')::DATE END AS first_credit
    FROM loans
)
"""


def _drift_series_sql(table: str) -> str:
    return f"""
        SELECT '{table}' AS source, column_name AS series, category AS label
        FROM ({unpivot_categories(table)})
        UNION ALL
        SELECT '{table}', 'amount', coalesce(lo || '-' || hi, 'other')
        FROM {table} LEFT JOIN {BAND_DOMAIN} ON total_loan >= lo AND total_loan < hi"""


DRIFT = f"""
WITH counts AS (
    SELECT series, label, count(*) FILTER (source = 'loans') AS n_book,
           count(*) FILTER (source = 'new_loans') AS n_new,
           (SELECT count(*) FROM loans) AS all_book, (SELECT count(*) FROM new_loans) AS all_new
    FROM ({_drift_series_sql("loans")} UNION ALL {_drift_series_sql("new_loans")})
    GROUP BY series, label
), drifts AS (
    SELECT *, greatest(n_book / all_book, 0.0001) AS p, greatest(n_new / all_new, 0.0001) AS q,
           CASE WHEN all_book > 0 AND all_new > 0 THEN (q - p) * ln(q / p) END AS drift
    FROM counts
)
SELECT series, label, n_book, n_new, drift, sum(drift) OVER (PARTITION BY series) AS series_drift
FROM drifts
"""

FREQUENT_BORROWERS = """
SELECT user_id, count(*) AS n_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM loans
WHERE user_id IS NOT NULL
GROUP BY user_id
QUALIFY n_estimate >= 0.0035::DOUBLE * n_total
"""

MONTHLY_CASH_FLOWS = f"""
WITH RECURSIVE schedule AS (
    SELECT interest, monthly_payment, 12 * year_of_loan AS months_left,
           date_trunc('month', {ISSUE_DAY})::DATE AS due,
           NULL::DOUBLE AS charge, NULL::DOUBLE AS payment, total_loan AS balance
    FROM loans
    WHERE isfinite(total_loan + monthly_payment + interest) AND due IS NOT NULL
      AND total_loan BETWEEN 1 AND 1e9 AND monthly_payment BETWEEN 1 AND 1e9
      AND year_of_loan BETWEEN 1 AND 100 AND interest BETWEEN 0 AND 100
    UNION ALL
    SELECT interest, monthly_payment, months_left - 1, (due + INTERVAL 1 MONTH)::DATE,
           charged, paid, balance + charged - paid
    FROM (
        SELECT *, balance * interest / 1200 AS charged,
               if(months_left = 1, balance + charged, least(monthly_payment, balance + charged))
                   AS paid
        FROM schedule WHERE months_left > 0
    )
)
SELECT year(due)::INT AS due_year, month(due)::INT AS due_month, count(*) AS n,
       sum(charge) AS interest_due, sum(payment - charge) AS principal_due,
       sum(balance) AS outstanding
FROM schedule
WHERE charge IS NOT NULL
GROUP BY due
"""
