"""Running totals, row numbers and top-k over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from lendlens.operators.materialize import checkpoint

Ordering = Sequence[Column | str]

_GROUP = "_group"
_SLICE = "_slice"


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Add ``running_<c>`` (including the current row) and ``total_<c>`` within each group.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned into
    slices of similar size, each slice is summed locally, and offsets from the group's other
    slices are added afterwards. Range boundaries are sampled, so the partitioned data is
    checkpointed: both passes, and any retry, must see the same partitions.

    ``order_by`` should uniquely order the rows of a group, and ``columns`` must not contain nulls.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {_SLICE: spark_partition_id(), _GROUP: struct(*keys) if keys else lit(0)}
        )
    )
    slice_window = Window.partitionBy(_SLICE, _GROUP).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name in columns:
        sums[f"running_{name}"] = F.sum(name).over(running_window)
        sums[f"total_{name}"] = F.sum(name).over(total_window)

    n_partitions = partitioned_df.rdd.getNumPartitions()
    if n_partitions > 1:
        offsets_df = broadcast(_compute_slice_offsets(partitioned_df, columns))
        partitioned_df = partitioned_df.repartitionById(n_partitions, _SLICE).join(
            offsets_df, [_SLICE, _GROUP], "left"
        )
        sums = {
            name: local_sum + zeroifnull(f"_carried_{name}")
            for name, local_sum in sums.items()
        }
    return partitioned_df.withColumns(sums).select(*df.columns, *sums)


def _compute_slice_offsets(
    partitioned_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the offsets that turn per-slice running sums and totals into group-wide ones.

    Only a slice's first and last group can span other slices, so the result has at most two rows
    per slice regardless of the data. This bound makes it safe to broadcast.
    """
    group_window = Window.partitionBy(_GROUP)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_columns = {"_spans": count("*").over(group_window) > 1}
    for name in columns:
        offset_columns[f"_carried_running_{name}"] = F.sum(name).over(preceding_window)
        offset_columns[f"_carried_total_{name}"] = F.sum(name).over(group_window) - col(
            name
        )
    partial_sums_df = partitioned_df.groupBy(_SLICE, _GROUP).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    return partial_sums_df.withColumns(offset_columns).filter("_spans").drop(*columns)


def with_position(df: DataFrame, keys: Sequence[str], order_by: Ordering) -> DataFrame:
    """Add ``position`` (the 1-based row number within each group) and ``group_size``."""
    counted_df = with_running_totals(
        df.withColumn("_one", lit(1)), keys, order_by, ["_one"]
    )
    return counted_df.drop("_one").withColumnsRenamed(
        {"running__one": "position", "total__one": "group_size"}
    )


def rank_by_count(counts_df: DataFrame, key: str) -> DataFrame:
    """Rank groups by descending ``n``, breaking ties by key in code point order, nulls last."""
    return with_position(counts_df, [], [desc("n"), asc_nulls_last(key)]).drop(
        "group_size"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Keep the first ``k`` rows of each group and add their ``position``.

    Spark applies the limit in each task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so even a skewed group shuffles at most
    ``k`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Keep the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("position")


def first_rows(df: DataFrame, columns: Sequence[str], n: int = 10) -> DataFrame:
    """Return the first ``n`` rows, sorted by all selected columns for a deterministic result."""
    limited_df = df.select(*columns).orderBy(*columns).limit(n)
    return limited_df.select(
        row_number().over(Window.orderBy(*columns)).alias("position"), *columns
    )
