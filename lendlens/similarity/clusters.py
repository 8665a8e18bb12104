"""k-means clustering of credit behaviour, initialised from the manually maintained profiles.

Spark ML's k-means does not accept initial centroids, and each cluster must keep its profile id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide

from lendlens.functions.lending import outcome_counts
from lendlens.operators.counting import reindex_to_domain
from lendlens.operators.materialize import (
    checkpoint,
    collect_if_small,
    create_local_dataframe,
)
from lendlens.schema import BEHAVIOUR_COLUMNS as AXES
from lendlens.schema import LABEL
from lendlens.similarity.profiles import (
    MAX_INLINE_PROFILES,
    assign_nearest_centroid,
    select_complete_behaviour_features,
    get_valid_profiles,
)

# Aliases for centroid coordinates, to avoid name collisions with the loan feature columns.
_CENTROID_COLUMNS = {axis: f"c{position}" for position, axis in enumerate(AXES)}


def _truncate_lineage(df: DataFrame, max_inline: int) -> DataFrame:
    """Materialize the DataFrame so that its lineage does not grow with every iteration."""
    rows = collect_if_small(df, max_inline)
    if rows is None:
        return checkpoint(df)
    return create_local_dataframe(df.sparkSession, rows, df.schema)


def _loan_weighted_mean(column: str) -> Column:
    return F.sum(col(column) * col("n")) / F.sum("n")


def run_kmeans(
    loans: DataFrame,
    profiles: DataFrame,
    iterations: int = 10,
    max_inline: int = MAX_INLINE_PROFILES,
) -> DataFrame:
    """Run k-means from the valid profiles; report cluster size, mean distance and default rate.

    An empty cluster keeps its previous centroid. The features are small counts, so a large
    portfolio has far fewer distinct feature vectors than loans, and the iterations run over those.
    """
    points = checkpoint(
        select_complete_behaviour_features(loans, LABEL)
        .groupBy(*AXES)
        .agg(*outcome_counts())
    )
    centroids = _truncate_lineage(get_valid_profiles(profiles), max_inline)
    update_exprs = [
        coalesce(_loan_weighted_mean(axis), F.max(previous))
        for axis, previous in _CENTROID_COLUMNS.items()
    ]
    for _ in range(iterations):
        with_previous_centroids = assign_nearest_centroid(
            points, centroids, max_inline
        ).unionByName(
            centroids.withColumnsRenamed(_CENTROID_COLUMNS), allowMissingColumns=True
        )
        means = (
            with_previous_centroids.groupBy("profile_id")
            .agg(*update_exprs)
            .toDF(*centroids.columns)
        )
        centroids = _truncate_lineage(means, max_inline).dropna(subset="profile_id")
    clusters = (
        assign_nearest_centroid(points, centroids, max_inline)
        .groupBy("profile_id")
        .agg(
            F.sum("n").alias("n"),
            _loan_weighted_mean("distance").alias("mean_distance"),
            try_divide(F.sum("defaults"), F.sum("labelled")).alias("default_rate"),
        )
    )
    return reindex_to_domain(
        _truncate_lineage(clusters, max_inline),
        centroids.withColumnsRenamed(_CENTROID_COLUMNS),
    )
