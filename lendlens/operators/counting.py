"""Counts, shares and histograms. Each scans its input once and aggregates before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from lendlens.functions.buckets import Bands, bucket_start
from lendlens.operators.materialize import create_local_dataframe

_MAX_SKETCHES = 2000


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count ``n`` per key, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, preserving their names."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def count_values(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the total row count and the non-null count of ``column``."""
    return df.agg(count("*").alias("n_rows"), count(column).alias("n_values"))


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since a single task must merge every partition's sketch."""
    return df.coalesce(
        max(_MAX_SKETCHES, df.sparkSession.sparkContext.defaultParallelism)
    )


def find_frequent_values(df: DataFrame, value: Column, min_share: float) -> list:
    """Return at most ``1 / min_share`` values, including all with frequency above ``min_share``."""
    values = limit_sketch_partitions(df.select(value.alias("value")))
    return values.freqItems(["value"], support=min_share).first()[0]


def grand_total(counts: DataFrame, column: str = "n") -> Column:
    """Return a column's sum as a scalar subquery, for use in row-level expressions."""
    return counts.agg(F.sum(column)).scalar()


def with_share(counts: DataFrame) -> DataFrame:
    """Add each group's ``share`` of the sum of ``n``."""
    return counts.withColumn("share", try_divide("n", grand_total(counts)))


def with_percentage(counts: DataFrame) -> DataFrame:
    """Add each group's percentage ``pct`` of the sum of ``n``; null if that sum is 0."""
    return counts.withColumn("pct", try_divide(100 * col("n"), grand_total(counts)))


def reindex_to_domain(
    counts: DataFrame, domain: DataFrame, zeros: Sequence[str] = ("n",)
) -> DataFrame:
    """Left-join counts onto ``domain``. Missing groups get 0 in ``zeros`` and null elsewhere."""
    join_keys = [name for name in domain.columns if name in counts.columns]
    return domain.join(counts, join_keys, "left").fillna(0, list(zeros))


def count_listed_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Count rows for each of ``values``, including zero counts and ignoring unlisted values."""
    domain = create_local_dataframe(df.sparkSession, zip(values), f"`{column}` string")
    return reindex_to_domain(
        count_by(df.filter(col(column).isin(*values)), column), domain
    )


def sparse_histogram(df: DataFrame, column: str, width: int = 1000) -> DataFrame:
    """Return ``(lo, hi, n)`` for each non-empty bucket. Supports streaming DataFrames."""
    buckets = df.select(bucket_start(col(column), width).alias("lo")).dropna()
    return count_by(buckets, "lo").select("lo", (col("lo") + width).alias("hi"), "n")


def dense_histogram(df: DataFrame, column: str, bands: Bands) -> DataFrame:
    """Return ``(lo, hi, n)`` for all bands, including empty ones. Out-of-range rows are ignored."""
    counts = count_by(df, bands.start_of(col(column)).alias("lo"))
    domain = create_local_dataframe(df.sparkSession, zip(bands.starts), "lo bigint")
    return reindex_to_domain(counts, domain).select(
        "lo", (col("lo") + bands.width).alias("hi"), "n"
    )
