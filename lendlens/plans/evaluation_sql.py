"""DuckDB SQL for the queries in `lendlens.plans.evaluation`."""

from lendlens.plans.shared_sql import GRADE_LIST

VALID_SCORES = """(
    SELECT DISTINCT * FROM risk_scores
    WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) AND is_default IN (0, 1)
)"""

CONFUSION_COUNTS = """
    count(*) FILTER (is_default = 1 AND score > 0.5) AS tp,
    count(*) FILTER (is_default = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (is_default = 0 AND score <= 0.5) AS tn,
    count(*) FILTER (is_default = 0 AND score > 0.5) AS fp"""

CONFUSION_MATRIX = (
    f"SELECT scorecard, {CONFUSION_COUNTS} FROM {VALID_SCORES} GROUP BY scorecard"
)

CLASSIFICATION_METRICS = f"""
SELECT *, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       2 * nullif(tp, 0) / (2 * tp + fp + fn) AS f1, (tp + tn) / (tp + fn + tn + fp) AS accuracy
FROM ({CONFUSION_MATRIX})
"""


def _rank_sum_auc_sql(relation: str, keys: str) -> str:
    """Build SQL for each group's confusion matrix and AUC, using the rank-sum formula."""
    return f"""
        SELECT {keys}, {CONFUSION_COUNTS}, tp + fn AS positives, tn + fp AS negatives,
               (sum(mid_rank * is_default) - positives * (positives + 1) / 2)
                   / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                          + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
            FROM {relation}
        )
        GROUP BY {keys}"""


ROC_AUC = f"""
SELECT scorecard, positives, negatives, auc FROM ({_rank_sum_auc_sql(VALID_SCORES, "scorecard")})
"""

ROC_CURVE = f"""
SELECT scorecard, threshold, tp, fp,
       tp / nullif(max(tp) OVER (PARTITION BY scorecard), 0) AS recall,
       fp / nullif(max(fp) OVER (PARTITION BY scorecard), 0) AS false_positive_rate,
       tp / (tp + fp) AS "precision"
FROM (
    SELECT DISTINCT scorecard, score AS threshold, (sum(is_default) OVER downward)::BIGINT AS tp,
           (sum(1 - is_default) OVER downward)::BIGINT AS fp
    FROM {VALID_SCORES}
    WINDOW downward AS (PARTITION BY scorecard ORDER BY score DESC)
)
"""

KS_STATISTIC = f"""
SELECT scorecard, threshold, recall, false_positive_rate,
       recall - false_positive_rate AS separation
FROM ({ROC_CURVE})
WHERE separation IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY scorecard ORDER BY round(separation, 14) DESC, threshold DESC) = 1
"""

MIN_COST_THRESHOLDS = f"""
WITH candidates AS (
    SELECT scorecard, score AS threshold, sum(is_default) OVER upward AS fn,
           sum(1 - is_default) OVER (PARTITION BY scorecard) - sum(1 - is_default) OVER upward AS fp
    FROM {VALID_SCORES}
    WINDOW upward AS (PARTITION BY scorecard ORDER BY score)
    UNION
    SELECT scorecard, -1, 0, sum(1 - is_default) FROM {VALID_SCORES} GROUP BY scorecard
)
SELECT scorecard, miss_cost, threshold, fn::BIGINT AS fn, fp::BIGINT AS fp,
       (miss_cost * fn + fp)::BIGINT AS cost
FROM (SELECT *, unnest([1, 2, 4]) AS miss_cost FROM candidates)
QUALIFY row_number() OVER (PARTITION BY scorecard, miss_cost ORDER BY cost, threshold DESC) = 1
"""

DECILE_LIFT = f"""
SELECT *, defaults / n / nullif(sum(defaults) OVER whole / sum(n) OVER whole, 0) AS lift,
       sum(defaults) OVER so_far / nullif(sum(defaults) OVER whole, 0) AS captured_share
FROM (
    SELECT scorecard, (1 + 10 * i // size)::INT AS decile, count(*) AS n,
           sum(is_default)::BIGINT AS defaults, min(score) AS min_score
    FROM (
        SELECT *, row_number() OVER (PARTITION BY scorecard ORDER BY score DESC, score_id) - 1 AS i,
               count(*) OVER (PARTITION BY scorecard) AS size
        FROM {VALID_SCORES}
    )
    GROUP BY 1, 2
)
WINDOW whole AS (PARTITION BY scorecard), so_far AS (PARTITION BY scorecard ORDER BY decile)
"""

CALIBRATION = f"""
SELECT scorecard, band::INT AS band, count(score) AS n, avg(score) AS mean_score,
       avg(is_default) AS default_rate, avg((score - is_default) ^ 2) AS squared_error
FROM (SELECT scorecard, unnest(range(10)) AS band FROM (SELECT DISTINCT scorecard FROM {VALID_SCORES}))
LEFT JOIN (SELECT *, least(floor(score * 10), 9)::BIGINT AS band FROM {VALID_SCORES})
    USING (scorecard, band)
GROUP BY scorecard, band
"""

_SCORES_WITH_GRADE = f"""(
    SELECT * FROM {VALID_SCORES}
    LEFT JOIN (
        SELECT loan_id, min(class) AS grade FROM loans WHERE class IN {GRADE_LIST} GROUP BY loan_id
    ) USING (loan_id)
)"""

METRICS_BY_GRADE = f"""
SELECT scorecard, grade, positives + negatives AS n, positives AS defaults,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(positives, 0) AS recall, auc
FROM ({_rank_sum_auc_sql(_SCORES_WITH_GRADE, "scorecard, grade")})
"""

DISAGREEMENT = f"""
WITH latest AS (
    SELECT scorecard, loan_id, (score > 0.5) = (is_default = 1) AS is_right
    FROM {VALID_SCORES}
    QUALIFY row_number() OVER (
        PARTITION BY scorecard, loan_id ORDER BY scored_at DESC, score_id DESC
    ) = 1
)
SELECT a.scorecard AS scorecard_a, b.scorecard AS scorecard_b, count(*) AS n,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong
FROM latest AS a JOIN latest AS b ON a.loan_id = b.loan_id AND a.scorecard < b.scorecard
GROUP BY 1, 2
"""
