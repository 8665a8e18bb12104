"""Compare loans with manually maintained behaviour profiles by unscaled Euclidean distance.

Loans and valid profiles are both represented as feature vectors in the columns ``f0`` to ``f5``.
"""

import logging
import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    exists,
    get,
    lit,
    posexplode,
    size,
    when,
)

from lendlens.functions.numbers import finite_or_null, is_finite
from lendlens.functions.vectors import distances_to, euclidean_distance
from lendlens.operators.lookup import salted_join
from lendlens.operators.materialize import collect_if_small
from lendlens.operators.ordering import top_per_group
from lendlens.schema import BEHAVIOUR_COLUMNS as AXES
from lendlens.similarity.neighbours import find_nearest_neighbours
from lendlens.similarity.tasks import KnnSearch
from lendlens.sources.tables import write_table

logger = logging.getLogger(__name__)

# Maximum number of profiles inlined as literals in the query plan. Larger sets use the kNN join.
MAX_INLINE_PROFILES = 100

# Fraction of the loans that `find_nearest_loans` samples to bound each search radius.
_PILOT_SAMPLE_FRACTION = 0.01


def select_behaviour_features(loans: DataFrame) -> DataFrame:
    """Select each loan's id and features, replacing non-finite values with null."""
    return loans.select(
        "loan_id", *[finite_or_null(col(axis)).alias(axis) for axis in AXES]
    )


def select_complete_behaviour_features(
    loans: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select ``extra_columns`` and the features of loans whose six features are all finite."""
    for axis in AXES:
        loans = loans.filter(is_finite(col(axis)))
    return loans.select(*extra_columns, *AXES)


def _invalid_reason() -> Column:
    traits = col("traits")
    return (
        when(traits.isNull(), "no_traits")
        .when(size(traits) != len(AXES), "wrong_length")
        .when(
            exists(traits, lambda value: finite_or_null(value).isNull()),
            "missing_value",
        )
    )


def get_valid_profiles(profiles: DataFrame) -> DataFrame:
    """Return the id and features of each profile that has exactly six traits, all finite."""
    features = [
        get("traits", position).alias(axis) for position, axis in enumerate(AXES)
    ]
    return profiles.filter(_invalid_reason().isNull()).select("profile_id", *features)


def find_invalid_profiles(profiles: DataFrame) -> DataFrame:
    """Return the profiles that fail validation, each with its ``reason``."""
    with_reason = profiles.select(
        "profile_id", "profile_name", _invalid_reason().alias("reason")
    )
    return with_reason.dropna(subset="reason")


def compute_distances_to_first_profile(
    loans: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each loan's distance to the lowest-id valid profile, or no rows if none is valid."""
    profile_id, *traits = get_valid_profiles(profiles).orderBy(
        "profile_id"
    ).first() or [None]
    target = lit(traits or None).cast("array<double>")
    distances = select_behaviour_features(loans).select(
        "loan_id",
        lit(profile_id).cast("bigint").alias("profile_id"),
        euclidean_distance(array(*AXES), target, len(AXES)).alias("distance"),
    )
    return distances.dropna(subset="profile_id")


def _ids_and_distances(centroids: list[Row]) -> tuple[Column, Column]:
    """Build parallel array columns of centroid ids (ascending) and a row's distance to each."""
    sorted_centroids = sorted(centroids, key=lambda centroid: centroid.profile_id)
    ids = lit([centroid.profile_id for centroid in sorted_centroids]).cast(
        "array<bigint>"
    )
    return ids, distances_to(
        AXES, [[centroid[axis] for axis in AXES] for centroid in sorted_centroids]
    )


def assign_nearest_centroid(
    points: DataFrame, centroids: DataFrame, max_inline: int = MAX_INLINE_PROFILES
) -> DataFrame:
    """Add the nearest centroid's ``profile_id`` and ``distance``, breaking ties by smallest id.

    Both columns are null if any feature is null or there are no centroids.
    """
    centroid_rows = collect_if_small(centroids, max_inline)
    if centroid_rows is None:
        distinct_points = points.select(*AXES).dropna().distinct()
        nearest = find_nearest_neighbours(
            distinct_points, centroids, KnnSearch(AXES, AXES, "profile_id", k=1)
        )
        return salted_join(points, nearest.drop("position"), AXES)
    ids, distances = _ids_and_distances(centroid_rows)
    min_distance = array_min("_distances")
    nearest_index = (array_position("_distances", min_distance) - 1).cast("int")
    return (
        points.withColumn("_distances", distances)
        .withColumns({"profile_id": get(ids, nearest_index), "distance": min_distance})
        .drop("_distances")
    )


def assign_profiles(loans: DataFrame, profiles: DataFrame) -> DataFrame:
    """Assign each loan to its nearest valid profile."""
    return assign_nearest_centroid(
        select_behaviour_features(loans), get_valid_profiles(profiles)
    ).drop(*AXES)


def report_invalid_profiles(profiles: DataFrame, output: str) -> None:
    """Write the result of `find_invalid_profiles` as a table, and warn if it is not empty."""
    write_table(find_invalid_profiles(profiles), output)
    if count := profiles.sparkSession.read.parquet(output).count():
        logger.warning("%d profiles are unusable; see %s", count, output)


def find_nearest_loans(
    loans: DataFrame,
    profiles: DataFrame,
    k: int = 20,
    max_inline: int = MAX_INLINE_PROFILES,
) -> DataFrame:
    """Return the ``k`` nearest loans per valid profile, deduplicating loans by minimum distance.

    The k-th nearest distance in any sample is an upper bound on that in the full dataset. A small
    pilot sample therefore gives each profile a radius that excludes no true neighbour, and the
    full scan shuffles only the loans within that radius.
    """
    columns = ("profile_id", "position", "loan_id", "distance")
    points = select_complete_behaviour_features(loans, "loan_id")
    centroids = get_valid_profiles(profiles)
    centroid_rows = collect_if_small(centroids, max_inline)
    if centroid_rows is None:
        search = KnnSearch(AXES, ("profile_id",), "loan_id", k)
        return find_nearest_neighbours(centroids, points, search).select(*columns)
    ids, distances = _ids_and_distances(centroid_rows)

    def find_top_k(candidates: DataFrame, radii: dict[int, float]) -> DataFrame:
        max_distances = lit(
            [radii.get(index, math.inf) for index in range(len(centroid_rows))]
        )
        deduplicated = (
            candidates.select(
                "loan_id", posexplode(distances).alias("slot", "distance")
            )
            .filter(col("distance") <= get(max_distances, "slot"))
            .groupBy("slot", "loan_id")
            .agg(F.min("distance").alias("distance"))
        )
        return top_per_group(deduplicated, ["slot"], ["distance", "loan_id"], k)

    sample_neighbours = find_top_k(
        points.sample(_PILOT_SAMPLE_FRACTION, seed=0), radii={}
    )
    kth_distances = (
        sample_neighbours.filter(col("position") == k)
        .select("slot", "distance")
        .collect()
    )
    neighbours = find_top_k(points, dict(kth_distances))
    return neighbours.withColumn("profile_id", get(ids, "slot")).select(*columns)
