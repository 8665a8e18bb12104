"""DuckDB SQL for the queries in `lendlens.plans.features`."""

from lendlens.plans.shared_sql import (
    FILLED_PERIOD,
    IS_TRAIN,
    unpivot_categories,
    filled,
    quoted_list,
    parse_tenure,
)
from lendlens.schema import (
    CATEGORY_COLUMNS,
    DOUBLE,
    LABEL,
    LOAN_COLUMNS,
    LOAN_TYPES,
    NUMERIC_INPUTS,
    ONE_HOT_COLUMNS,
    STRING,
)

CATEGORY_INDEXES = f"""
SELECT column_name, category, count(*) AS n,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT
           AS category_index
FROM ({unpivot_categories("loans")})
GROUP BY column_name, category
"""

INDEX_COLUMNS = ", ".join(f"{name}_index" for name in CATEGORY_COLUMNS)
_TENURE = f"coalesce({parse_tenure('work_year')}, -1)"


def with_category_indexes(table: str) -> str:
    """Build a subquery adding each categorical column's ``_index`` and dictionary ``_size``."""
    index_exprs = ", ".join(
        f"""(SELECT count(*)::INT FROM entries WHERE column_name = '{name}') AS {name}_size,
            coalesce((SELECT category_index FROM entries
                      WHERE column_name = '{name}' AND category = coalesce({name}, '-1')),
                     (SELECT count(*)::INT FROM entries WHERE column_name = '{name}')
            ) AS {name}_index"""
        for name in CATEGORY_COLUMNS
    )
    return (
        f"(WITH entries AS ({CATEGORY_INDEXES}) SELECT *, {index_exprs} FROM {table})"
    )


def _one_hot(name: str, extra_slots: int = 0) -> str:
    slots = f"range({name}_size + {extra_slots})"
    return f"list_transform({slots}, lambda slot: (slot = {name}_index)::DOUBLE)"


def one_hot_columns(extra_slots: int = 0) -> str:
    """Build SQL for the three ``_onehot`` columns over a `with_category_indexes` subquery."""
    return ", ".join(
        f"{_one_hot(name, extra_slots)} AS {name}_onehot" for name in ONE_HOT_COLUMNS
    )


def filled_column(name: str) -> str:
    """Build SQL that replaces null and NaN in a loan column with -1."""
    if LOAN_TYPES[name] == DOUBLE:
        return f"CASE WHEN NOT isnan({name}) THEN {name} ELSE -1 END AS {name}"
    fill_value = "'-1'" if LOAN_TYPES[name] == STRING else "-1"
    return f'coalesce("{name}", {fill_value}) AS "{name}"'


_PARSED = {
    "work_year": f"{_TENURE} AS work_year",
    "issue_date": f"{FILLED_PERIOD} AS issue_date",
}

PREPARED_LOANS = f"""
SELECT {", ".join(_PARSED.get(name) or filled_column(name) for name in LOAN_COLUMNS)},
       {INDEX_COLUMNS}, {one_hot_columns()}
FROM {with_category_indexes("loans")}
"""

ENCODED_NEW_LOANS = f"""
SELECT loan_id, {INDEX_COLUMNS}, {one_hot_columns(extra_slots=1)},
       {" + ".join(f"({name}_index = {name}_size)::INT" for name in CATEGORY_COLUMNS)} AS n_unseen
FROM {with_category_indexes("new_loans")}
"""


def _numeric_array_sql(column_names: str) -> str:
    return f"[{', '.join(map(filled, column_names.split()))}]"


_TRAILING_FEATURES = """house_exist house_loan_status censor_status marriage offsprings use post_code
    region debt_loan_ratio del_in_18month scoring_low scoring_high pub_dero_bankrup early_return
    early_return_amount early_return_amount_3mon recircle_b recircle_u initial_list_status title
    policy_code f0 f1 f2 f3 f4 f5"""

FEATURE_VECTORS = f"""
SELECT loan_id, is_default, flatten([
    {_numeric_array_sql("total_loan year_of_loan interest monthly_payment class_index sub_class_index")},
    {_one_hot("work_type")},
    [{_TENURE}::DOUBLE],
    {_one_hot("employer_type")},
    {_one_hot("industry")},
    [coalesce({FILLED_PERIOD}, -1)::DOUBLE],
    {_numeric_array_sql(_TRAILING_FEATURES)}
]) AS features
FROM {with_category_indexes("loans")}
"""

STANDARDIZED_FEATURES = f"""
WITH slots AS (
    SELECT row_id, loan_id, unnest(range(len(features))) AS slot, unnest(features) AS x
    FROM (SELECT row_number() OVER () AS row_id, * FROM ({FEATURE_VECTORS}))
), scaled AS (
    SELECT *, (x - avg(x) OVER by_slot) / nullif(stddev_samp(x) OVER by_slot, 0) AS z
    FROM slots
    WINDOW by_slot AS (PARTITION BY slot)
)
SELECT loan_id, list(coalesce(z, 0) ORDER BY slot) AS features FROM scaled GROUP BY row_id, loan_id
"""

WEIGHTED_SPLIT = f"""
SELECT loan_id, is_default, if({IS_TRAIN}, 'train', 'test') AS subset,
       CASE WHEN {IS_TRAIN} THEN if(is_default = 1, 0.7, 0.3)::DOUBLE END AS weight
FROM loans
WHERE is_default IN (0, 1)
"""


def _unpivot_sql(columns: tuple[str, ...]) -> str:
    return f"""
        SELECT row_id, is_default, unnest(range({len(columns)})) AS position,
               unnest({quoted_list(columns)}) AS column_name,
               unnest([{", ".join(map(filled, columns))}]) AS x
        FROM (SELECT row_number() OVER () AS row_id, * FROM loans WHERE is_default IN (0, 1))"""


_CORRELATION_COLUMNS = (*NUMERIC_INPUTS, LABEL)

CORRELATIONS = f"""
WITH cells AS MATERIALIZED ({_unpivot_sql(_CORRELATION_COLUMNS)}
), names AS (
    SELECT unnest(range({len(_CORRELATION_COLUMNS)})) AS position, unnest({quoted_list(_CORRELATION_COLUMNS)}) AS name
), measured AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, corr(a.x, b.x) AS correlation
    FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.position < b.position
    GROUP BY ALL
    HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
)
SELECT a.name AS column_a, b.name AS column_b, correlation
FROM names AS a JOIN names AS b ON a.position < b.position
LEFT JOIN measured ON column_a = a.name AND column_b = b.name
"""

BEST_SPLITS = f"""
WITH sides AS (
    SELECT column_name, x AS threshold,
           (sum(count(*)) OVER upward)::BIGINT AS n_left,
           (sum(sum(is_default)) OVER upward)::BIGINT AS defaults_left,
           sum(count(*)) OVER whole AS n, sum(sum(is_default)) OVER whole AS defaults
    FROM ({_unpivot_sql(NUMERIC_INPUTS)})
    GROUP BY column_name, x
    WINDOW whole AS (PARTITION BY column_name), upward AS (PARTITION BY column_name ORDER BY x)
), gains AS (
    SELECT *, 4 * defaults + 3 * n AS w, 4 * defaults_left + 3 * n_left AS w_left,
           7 * defaults / w AS p, 7 * defaults_left / w_left AS p_left,
           7 * (defaults - defaults_left) / (w - w_left) AS p_right,
           2 * p * (1 - p) - w_left / w * 2 * p_left * (1 - p_left)
               - (w - w_left) / w * 2 * p_right * (1 - p_right) AS gain
    FROM sides
    WHERE n_left < n
)
SELECT column_name, threshold, gain, n_left, defaults_left
FROM gains
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY round(gain, 14) DESC, threshold) = 1
"""
