"""Readers for UTF-8 text files (one ``line`` per row) and writers for the two text report formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    min_by,
    monotonically_increasing_id,
)

from lendlens.sources.folders import publishing

# Null marker for formats where an empty field would be indistinguishable from an empty string.
NULL_TOKEN = r"\N"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from a file, directory or glob, including empty lines."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_located_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their file path, input split byte offset and order within the split.

    ``order_in_split`` is consecutive within a split, but its starting value is arbitrary.
    """
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("order_in_split"),
        col("value").alias("line"),
    )


def read_first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, line)`` for the first line of each file."""
    first_splits = read_located_lines(spark, path).filter(col("split_start") == 0)
    return first_splits.groupBy("file_name").agg(
        min_by("line", "order_in_split").alias("line")
    )


def write_ranking(
    ranking: DataFrame, key: str, path: str, replace: bool = False
) -> None:
    """Publish ``key<TAB>n`` lines. The part files, read in name order, are in rank order."""
    line = concat_ws("\t", coalesce(key, lit(NULL_TOKEN)), "n")
    _write_lines(ranking.orderBy("position"), line, path, replace)


def write_histogram(histogram: DataFrame, path: str, replace: bool = False) -> None:
    """Publish one ``((lo,hi),n)`` line per bucket, in ascending bucket order."""
    line = format_string("((%d,%d),%d)", "lo", "hi", "n")
    _write_lines(histogram.orderBy("lo"), line, path, replace)


def _write_lines(df: DataFrame, line: Column, path: str, replace: bool) -> None:
    with publishing(df.sparkSession, path, replace) as staging_dir:
        df.select(line).write.text(staging_dir)
