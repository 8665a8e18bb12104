"""Parquet table I/O. A tables directory has one ``<name>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from lendlens.sources.folders import publishing


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of the named table under ``tables_dir``."""
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str, replace: bool = False) -> None:
    """Publish a DataFrame as Parquet, which preserves all types and values for downstream jobs."""
    with publishing(df.sparkSession, path, replace) as staging_dir:
        df.write.parquet(staging_dir)
