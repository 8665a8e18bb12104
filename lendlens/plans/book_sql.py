"""DuckDB SQL for the queries in `lendlens.plans.book`."""

from lendlens.plans.shared_sql import GRADE_LIST

_LATEST_CHANGES = """(
    SELECT * FROM loan_changes
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

MERGED_BOOK = f"""
SELECT *, NULL::BIGINT AS change_id FROM loans
WHERE loan_id NOT IN (SELECT loan_id FROM loan_changes)
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, changed_at, received_at) FROM {_LATEST_CHANGES}
WHERE change_type <> 'cancel'
"""

LOAN_VERSIONS = """
WITH counting AS (
    SELECT * FROM loan_changes
    QUALIFY row_number() OVER (PARTITION BY loan_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS valid_from,
       (SELECT min(changed_at) FROM counting WHERE loan_id = loans.loan_id) AS valid_to
FROM loans
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, changed_at, received_at), changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY loan_id ORDER BY changed_at) AS valid_to
FROM counting
QUALIFY change_type <> 'cancel'
"""

INDUSTRY_MOVEMENTS = f"""
SELECT lower(industry) AS industry, count(*) FILTER (source = 'book') AS n_before,
       count(*) FILTER (source = 'book' AND is_changed) AS n_removed,
       count(*) FILTER (source = 'merged' AND is_changed) AS n_added,
       count(*) FILTER (source = 'merged') AS n_after
FROM (
    SELECT 'book' AS source, industry, loan_id IN (SELECT loan_id FROM loan_changes) AS is_changed
    FROM loans
    UNION ALL
    SELECT 'merged', industry, change_id IS NOT NULL FROM ({MERGED_BOOK})
)
GROUP BY 1
"""

GRADE_TRANSITIONS = f"""
SELECT *, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY from_grade) AS share
FROM (
    SELECT coalesce((SELECT min(class) FROM loans
                     WHERE loan_id = winner.loan_id AND class IN {GRADE_LIST}),
                    if(winner.loan_id IN (SELECT loan_id FROM loans), 'ungraded', 'new'))
               AS from_grade,
           CASE WHEN change_type = 'cancel' THEN 'cancelled'
                WHEN class IN {GRADE_LIST} THEN class ELSE 'ungraded' END AS to_grade
    FROM {_LATEST_CHANGES} AS winner
)
GROUP BY from_grade, to_grade
"""

UNCHANGED_BOOK = "SELECT * FROM loans"
