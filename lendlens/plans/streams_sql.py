"""DuckDB SQL for the queries in `lendlens.plans.streams`."""

from lendlens.plans.book_sql import MERGED_BOOK
from lendlens.plans.evaluation_sql import CONFUSION_COUNTS, VALID_SCORES
from lendlens.plans.reports_sql import AMOUNT_DISTRIBUTION, BORROWER_INTEREST
from lendlens.plans.shared_sql import GRADE_DOMAIN, finite

AMOUNT_COUNTS = f"SELECT lo, hi, n FROM ({AMOUNT_DISTRIBUTION})"

INTEREST_PER_BORROWER = f"""
SELECT user_id, count(*) AS n, sum(total_money) AS total_money
FROM ({BORROWER_INTEREST})
WHERE user_id <> '' AND total_money IS NOT NULL
GROUP BY user_id
"""

DAILY_ISSUES = """
SELECT *, n / nullif(sum(n) OVER (PARTITION BY issue_day), 0) AS share
FROM (
    SELECT changed_at::DATE AS issue_day, employer_type,
           count(DISTINCT change_id) FILTER (received_at <= changed_at + INTERVAL 24 HOURS) AS n,
           count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS n_late
    FROM loan_changes
    WHERE change_type = 'issue'
    GROUP BY 1, 2
)
"""

CURRENT_GRADE_MIX = f"""
SELECT grade, count(loan_id) AS n, coalesce(sum({finite("total_loan")}), 0) AS principal,
       100 * count(loan_id) / nullif(sum(count(loan_id)) OVER (), 0) AS pct
FROM {GRADE_DOMAIN} LEFT JOIN ({MERGED_BOOK}) ON class = grade
GROUP BY grade
"""

MONTHLY_METRICS = f"""
SELECT scorecard, date_trunc('month', scored_at)::DATE AS score_month, {CONFUSION_COUNTS},
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       (tp + tn) / count(*) AS accuracy
FROM {VALID_SCORES}
GROUP BY 1, 2
"""
