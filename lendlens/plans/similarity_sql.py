"""Brute-force DuckDB SQL for the queries in `lendlens.plans.similarity`."""

from lendlens.schema import BEHAVIOUR_COLUMNS

_IS_COMPLETE = " AND ".join(f"isfinite({name})" for name in BEHAVIOUR_COLUMNS)

_POINT = f"CASE WHEN {_IS_COMPLETE} THEN [{', '.join(BEHAVIOUR_COLUMNS)}] END"
_LOAN_POINTS = f"(SELECT loan_id, is_default, {_POINT} AS point FROM loans)"

_PROFILES = """(
    SELECT profile_id, traits FROM loan_profiles
    WHERE len(traits) = 6 AND len(list_filter(traits, lambda x: isfinite(x))) = 6
)"""

_SQUARED_DIFFERENCES = (
    f"(point[{i}] - traits[{i}]) * (point[{i}] - traits[{i}])" for i in range(1, 7)
)
_DISTANCE = f"sqrt({' + '.join(_SQUARED_DIFFERENCES)})"

DISTANCES_TO_FIRST_PROFILE = f"""
SELECT loan_id, profile_id, {_DISTANCE} AS distance
FROM {_LOAN_POINTS}, (SELECT * FROM {_PROFILES} ORDER BY profile_id LIMIT 1)
"""


def _nearest_centroid_sql(centroids: str) -> str:
    return f"""(
        SELECT *, nearest.profile_id, nearest.distance
        FROM (
            SELECT *, (SELECT min({{'distance': {_DISTANCE}, 'profile_id': profile_id}})
                       FROM {centroids} WHERE point IS NOT NULL) AS nearest
            FROM {_LOAN_POINTS}
        )
    )"""


NEAREST_PROFILES = (
    f"SELECT loan_id, profile_id, distance FROM {_nearest_centroid_sql(_PROFILES)}"
)

PROFILE_NEIGHBOURS = f"""
SELECT profile_id,
       (row_number() OVER (PARTITION BY profile_id ORDER BY distance, loan_id))::INT AS position,
       loan_id, distance
FROM (
    SELECT profile_id, loan_id, min({_DISTANCE}) AS distance
    FROM {_LOAN_POINTS}, {_PROFILES}
    WHERE point IS NOT NULL
    GROUP BY profile_id, loan_id
)
QUALIFY position <= 20
"""

_MEAN_POINT = "[" + ", ".join(f"avg(point[{i}])" for i in range(1, 7)) + "]"
_ITERATIONS = ", ".join(f"""centres_{i + 1} AS MATERIALIZED (
        SELECT profile_id, if(count(point) > 0, {_MEAN_POINT}, any_value(traits)) AS traits
        FROM centres_{i} LEFT JOIN {_nearest_centroid_sql(f"centres_{i}")} USING (profile_id)
        GROUP BY profile_id
    )""" for i in range(10))

CLUSTERS = f"""
WITH centres_0 AS {_PROFILES}, {_ITERATIONS}
SELECT profile_id, {", ".join(f"traits[{i + 1}] AS c{i}" for i in range(6))}, count(point) AS n,
       avg(distance) AS mean_distance,
       avg(is_default) FILTER (is_default IN (0, 1)) AS default_rate
FROM centres_10 LEFT JOIN {_nearest_centroid_sql("centres_10")} USING (profile_id)
GROUP BY profile_id, traits
"""

NEAREST_PAST_LOANS = f"""
WITH past AS (
    SELECT loan_id AS past_loan_id, is_default, point AS traits
    FROM {_LOAN_POINTS}
    WHERE point IS NOT NULL AND is_default IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY point, is_default) = 1
), nearest AS (
    SELECT loan_id,
           min({{'distance': {_DISTANCE}, 'id': past_loan_id, 'label': is_default}}, 5) AS five
    FROM (SELECT loan_id, min({_POINT}) AS point FROM new_loans GROUP BY loan_id), past
    WHERE point IS NOT NULL
    GROUP BY loan_id
)
SELECT loan_id, position::INT AS position, found.id AS past_loan_id, found.label AS is_default,
       found.distance
FROM (SELECT loan_id, generate_subscripts(five, 1) AS position, unnest(five) AS found FROM nearest)
"""

INVALID_PROFILES = """
SELECT profile_id, profile_name,
       CASE WHEN traits IS NULL THEN 'no_traits'
            WHEN len(traits) <> 6 THEN 'wrong_length'
            WHEN len(list_filter(traits, lambda x: isfinite(x))) < 6 THEN 'missing_value'
       END AS reason
FROM loan_profiles
WHERE reason IS NOT NULL
"""
