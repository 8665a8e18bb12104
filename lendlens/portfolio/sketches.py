"""Estimates from fixed-size sketches, for portfolios too large to sort or deduplicate cheaply."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from lendlens.functions.lending import parse_grade
from lendlens.functions.numbers import is_finite
from lendlens.functions.text import fold_case
from lendlens.operators.counting import (
    count_by,
    limit_sketch_partitions,
    find_frequent_values,
    grand_total,
)
from lendlens.operators.materialize import checkpoint

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2^14 registers give a standard error of about 0.8%.
_HLL_LOG2_REGISTERS = 14


def estimate_amount_quantiles(
    loans: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate percentiles of finite amounts per grade and for ``all``, within ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    group_key = explode(array(lit("all"), parse_grade(col("class")))).alias("grade")
    quantiles = (
        limit_sketch_partitions(loans)
        .filter(is_finite(col("total_loan")))
        .select(group_key, "total_loan")
        .dropna(subset="grade")
        .groupBy("grade")
        .agg(
            count("*").alias("n"),
            percentile_approx("total_loan", probabilities, int(1 / rank_error)).alias(
                "amounts"
            ),
        )
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "amounts")
    exploded = quantiles.select(
        "grade", "n", explode(percentile_map).alias("percentile", "amount")
    )
    return exploded.select("grade", "percentile", "n", "amount")


def estimate_distinct_borrowers(loans: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct borrowers per lower-cased industry."""
    sketch = hll_sketch_agg("user_id", _HLL_LOG2_REGISTERS)
    return (
        limit_sketch_partitions(loans)
        .groupBy(fold_case(col("industry")).alias("industry"))
        .agg(count("*").alias("n"), hll_sketch_estimate(sketch).alias("borrowers"))
    )


def find_heavy_hitters(loans: DataFrame, min_share: float = 0.0035) -> DataFrame:
    """Find the borrowers with at least ``min_share`` of the rows, without a shuffle by borrower.

    A frequent-items sketch returns at most ``2 / min_share`` candidates, with no false negatives.
    A second pass counts those exactly, treating all other borrowers as one group.
    """
    users = loans.select("user_id").dropna()
    candidates = find_frequent_values(users, col("user_id"), min_share / 2)
    candidate_id = when(col("user_id").isin(candidates), col("user_id")).alias(
        "user_id"
    )
    counts = checkpoint(count_by(users, candidate_id))
    return (
        counts.withColumnRenamed("n", "n_estimate")
        .withColumn("n_total", grand_total(counts))
        .filter(col("user_id").isNotNull())
        .filter(col("n_estimate") >= min_share * col("n_total"))
    )
