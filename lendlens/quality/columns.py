"""Column profiling: completeness and numeric summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    inline,
    isnan,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructField

from lendlens.functions.numbers import finite_or_null
from lendlens.operators.counting import count_by, reindex_to_domain
from lendlens.operators.materialize import checkpoint, create_local_dataframe
from lendlens.operators.ordering import with_running_totals
from lendlens.operators.rows import unpivot_values
from lendlens.schema import DOUBLE, MISSING_NUMBER, NUMERIC_INPUTS, STRING


def _completeness_counts(field: StructField) -> Column:
    column = col(field.name)
    zero = lit(0).cast("bigint")
    return struct(
        lit(field.name).alias("column_name"),
        F.count("*").alias("n_rows"),
        F.count(column).alias("n_values"),
        (count_if(isnan(column)) if field.dataType == DOUBLE else zero).alias("n_nan"),
        (count_if(column == "") if field.dataType == STRING else zero).alias("n_empty"),
    )


def compute_completeness(df: DataFrame) -> DataFrame:
    """Count rows, non-nulls, NaNs and empty strings per column, with the null-or-NaN share."""
    counts = df.agg(array(*map(_completeness_counts, df.schema)).alias("counts"))
    missing_count = col("n_rows") - col("n_values") + col("n_nan")
    return counts.select(inline("counts")).withColumn(
        "missing_share", try_divide(missing_count, "n_rows")
    )


def _weighted_mean(value: Column) -> Column:
    """Return the mean of the non-null values, weighted by their frequency ``n``."""
    return F.sum(value * col("n")) / F.sum(when(value.isNotNull(), col("n")))


def _weighted_stddev(value: Column, mean: Column) -> Column:
    """Return the weighted sample standard deviation, using a known mean to avoid cancellation."""
    count = F.sum(when(value.isNotNull(), col("n")))
    variance = try_divide(F.sum(F.pow(value - mean, 2) * col("n")), count - 1)
    return when(
        count > 1, when(F.min(value) == F.max(value), 0.0).otherwise(sqrt(variance))
    )


def _compute_medians(value_counts: DataFrame) -> DataFrame:
    """Compute each column's lower median from its cumulative value counts."""
    cumulative = with_running_totals(
        value_counts.dropna(), ["column_name"], ["value"], ["n"]
    )
    upper_half = cumulative.filter(2 * col("running_n") >= col("total_n"))
    return upper_half.groupBy("column_name").agg(F.min("value").alias("median"))


def summarize_numeric_columns(
    df: DataFrame, columns: Sequence[str] = NUMERIC_INPUTS
) -> DataFrame:
    """Summarize each column's finite values, plus its mean and standard deviation after imputation.

    The input is scanned once to count each column's distinct values. All statistics, including
    the median, are exact and derived from those counts.
    """
    values = {name: finite_or_null(col(name).cast("double")) for name in columns}
    unpivoted = unpivot_values(df, values, "column_name", "value")
    counts = checkpoint(count_by(unpivoted, "column_name", "value"))
    value = col("value")
    filled_value = coalesce(value, lit(MISSING_NUMBER))
    column_means = counts.groupBy("column_name").agg(
        _weighted_mean(value).alias("mean"),
        _weighted_mean(filled_value).alias("filled_mean"),
    )
    column_stats = (
        counts.join(broadcast(column_means), "column_name")
        .groupBy("column_name", "mean", "filled_mean")
        .agg(
            F.sum(when(value.isNotNull(), col("n"))).alias("n"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            _weighted_stddev(value, col("mean")).alias("stddev"),
            _weighted_stddev(filled_value, col("filled_mean")).alias("filled_stddev"),
        )
    )
    domain = create_local_dataframe(df.sparkSession, zip(columns), "column_name string")
    summary = reindex_to_domain(
        column_stats.join(_compute_medians(counts), "column_name", "left"), domain
    )
    stat_columns = (
        "minimum",
        "maximum",
        "median",
        "mean",
        "stddev",
        "filled_mean",
        "filled_stddev",
    )
    return summary.select("column_name", "n", *stat_columns)
