"""Observed defaults by score band: decile lift by rank and calibration by score value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from lendlens.operators.materialize import materialize_as_parquet
from lendlens.operators.ordering import with_running_totals, with_position
from lendlens.schema import LABEL


def _decile(rank: str) -> Column:
    """Return the decile (1-10) for a zero-based rank expression."""
    return expr(f"int(1 + 10 * ({rank}) div total_n)")


def _decile_aggregates() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("n", "defaults")]
    return [*sums, F.min("min_score").alias("min_score")]


def _aggregate_by_decile(
    scored: DataFrame, keys: Sequence[str], tie_break: str
) -> DataFrame:
    """Compute the row count, default count and minimum score per decile.

    Rows are pre-aggregated by score. At most nine scores per group span a decile boundary, and
    only rows with those scores are ranked individually.
    """
    score_counts = scored.groupBy(*keys, col("score").alias("min_score")).agg(
        count("*").alias("n"), F.sum(LABEL).alias("defaults")
    )
    score_counts = with_running_totals(score_counts, keys, [desc("min_score")], ["n"])
    first_decile = _decile("running_n - n")
    last_decile = _decile("running_n - 1")
    rows_before = when(first_decile != last_decile, expr("running_n - n")).alias(
        "rows_before"
    )
    partial_aggs = materialize_as_parquet(
        score_counts.groupBy(
            *keys, first_decile.alias("decile"), rows_before, "total_n"
        ).agg(*_decile_aggregates())
    )
    boundary_scores = partial_aggs.dropna(subset="rows_before").select(
        *keys, col("min_score").alias("score"), "rows_before", "total_n"
    )
    join_keys = [*keys, "score"]
    ranked_ties = with_position(
        scored.join(boundary_scores, join_keys, "left_semi"), join_keys, [tie_break]
    )
    boundary_rows = ranked_ties.join(boundary_scores, join_keys).select(
        *keys, _decile("rows_before + position - 1"), lit(1), LABEL, "score"
    )
    interior_aggs = partial_aggs.filter("rows_before IS NULL").select(
        *keys, "decile", "n", "defaults", "min_score"
    )
    return (
        interior_aggs.union(boundary_rows)
        .groupBy(*keys, "decile")
        .agg(*_decile_aggregates())
    )


def compute_decile_lift(
    scored: DataFrame, keys: Sequence[str], tie_break: str
) -> DataFrame:
    """Compute lift and cumulative default capture rate per group and exact decile, riskiest first.

    The keys and scores must not be null.
    """
    deciles = _aggregate_by_decile(scored, keys, tie_break)
    group_window = Window.partitionBy(*keys)
    total_defaults = F.sum("defaults").over(group_window)
    base_rate = total_defaults / F.sum("n").over(group_window)
    cumulative_defaults = F.sum("defaults").over(group_window.orderBy("decile"))
    return deciles.withColumns(
        {
            "lift": try_divide(col("defaults") / col("n"), base_rate),
            "captured_share": try_divide(cumulative_defaults, total_defaults),
        }
    )


def compute_calibration(
    scored: DataFrame, keys: Sequence[str], num_bands: int = 10
) -> DataFrame:
    """Compute mean score, default rate and mean squared error per band, including empty bands."""
    band = (
        least(floor(col("score") * num_bands), lit(num_bands - 1))
        .cast("int")
        .alias("band")
    )
    metrics = struct(
        count("*").alias("n"),
        avg("score").alias("mean_score"),
        avg(LABEL).alias("default_rate"),
        avg(F.pow(col("score") - col(LABEL), 2)).alias("squared_error"),
    )
    metrics_by_band = map_from_entries(collect_list(struct("band", "figures")))
    return (
        scored.groupBy(*keys, band)
        .agg(metrics.alias("figures"))
        .groupBy(*keys)
        .agg(metrics_by_band.alias("by_band"))
        .withColumn("band", explode(sequence(lit(0), lit(num_bands - 1))))
        .withColumn("figures", try_element_at("by_band", "band"))
        .select(*keys, "band", "figures.*")
        .fillna(0, "n")
    )
