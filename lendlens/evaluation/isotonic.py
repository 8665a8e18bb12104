"""Calibrate scores to observed default rates with isotonic regression.

Uses the pool adjacent violators algorithm (PAVA). The result is independent of merge order, so
small chunks of each group are pooled in parallel, then the remaining blocks are pooled in
progressively larger chunks. Pooling leaves few blocks, so no task loads all of a group's scores.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, sequence

from lendlens.operators.materialize import checkpoint
from lendlens.operators.ordering import with_running_totals
from lendlens.schema import LABEL
from lendlens.shipping import distribute_library

_CHUNK_GROWTH_FACTOR = 32


def recalibrate(
    scored: DataFrame, keys: Sequence[str], chunk_size: int = 1 << 18
) -> DataFrame:
    """Return ``n``, ``defaults`` and the ``calibrated`` probability per group and distinct score.

    The probability is the least-squares fit that is non-decreasing in the score.
    ``chunk_size`` is the number of rows per task in the first pass; it does not affect the result.
    """
    distribute_library(scored.sparkSession)
    count_aggs = count("*").alias("n"), F.sum(LABEL).alias("defaults")
    score_counts = with_running_totals(
        scored.groupBy(*keys, "score").agg(*count_aggs), keys, ["score"], ["n"]
    )
    score_counts = checkpoint(
        score_counts.withColumn("start", col("running_n") - col("n"))
    )
    max_group_size = score_counts.agg(F.max("total_n")).first()[0] or 0

    current_chunk_size = chunk_size
    blocks = _pool_by_chunk(
        score_counts.select(*keys, "start", "n", "defaults"), keys, current_chunk_size
    )
    while current_chunk_size < max_group_size:
        current_chunk_size *= _CHUNK_GROWTH_FACTOR
        blocks = _pool_by_chunk(blocks, keys, current_chunk_size)

    # Replicate each block to every chunk it overlaps, so its rate forward-fills onto its scores.
    chunk_ids = sequence(
        _chunk_id("start", chunk_size), _chunk_id("start + n - 1", chunk_size)
    )
    block_rates = blocks.select(
        *keys,
        "start",
        explode(chunk_ids).alias("stretch"),
        expr("defaults / n AS rate"),
    )
    combined = score_counts.withColumn(
        "stretch", _chunk_id("start", chunk_size)
    ).unionByName(block_rates, allowMissingColumns=True)
    chunk_window = Window.partitionBy(*keys, "stretch").orderBy("start")
    calibrated = F.max("rate").over(chunk_window).alias("calibrated")
    return combined.select(*keys, "score", "n", "defaults", calibrated).dropna(
        subset="n"
    )


def _chunk_id(offset_expr: str, chunk_size: int) -> Column:
    return expr(f"({offset_expr}) div {chunk_size}")


def _pool_by_chunk(
    blocks: DataFrame, keys: Sequence[str], chunk_size: int
) -> DataFrame:
    blocks = blocks.withColumn("stretch", _chunk_id("start", chunk_size))
    return blocks.groupBy(*keys, "stretch").applyInPandas(
        _pool_adjacent_violators, blocks.schema
    )


def _pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent blocks until default rates are strictly increasing, keeping counts exact."""
    blocks, pools = blocks.sort_values("start"), []
    for start_index, (n, defaults) in enumerate(
        blocks[["n", "defaults"]].to_numpy().tolist()
    ):
        while pools and pools[-1][2] * n >= defaults * pools[-1][1]:
            start_index, prev_n, prev_defaults = pools.pop()
            n, defaults = n + prev_n, defaults + prev_defaults
        pools.append((start_index, n, defaults))
    start_indices, sizes, defaults = map(list, zip(*pools, strict=True))
    return blocks.iloc[start_indices].assign(n=sizes, defaults=defaults)
