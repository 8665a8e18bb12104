"""DuckDB SQL for the text formats in `lendlens.plans.outputs`."""

from lendlens.plans.reports_sql import AMOUNT_DISTRIBUTION, INDUSTRY_RANKING

RANKING_LINES = (
    rf"SELECT coalesce(industry, '\N') || chr(9) || n AS line FROM ({INDUSTRY_RANKING})"
)

HISTOGRAM_LINES = (
    f"SELECT '(' || label || ',' || n || ')' AS line FROM ({AMOUNT_DISTRIBUTION})"
)
