"""Materialize intermediate results with reliable checkpoints, scoped caches and bounded collects."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlens.session import new_scratch_path, ensure_shared_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like `checkpoint`, but write Parquet so readers can prune columns and partitions."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.partitionBy(*partition_by).parquet(path)
    materialized = df.sparkSession.read.schema(df.schema).parquet(path)
    return materialized.select(df.columns) if partition_by else materialized


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return None if they exceed ``max_rows`` so the caller can fall back."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame with known size statistics, without using Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
