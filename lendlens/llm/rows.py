"""Helpers for computing per-document annotations and joining them back to the documents."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lendlens.operators.materialize import materialize_as_parquet
from lendlens.shipping import distribute_library

Batches = Iterator[pa.RecordBatch]

# Rows are keyed by id and text hash. This distinguishes rows with null or duplicate ids and, unlike
# a generated id, is deterministic across task retries.
ROW_KEY_COLUMNS = ["row_id", "row_digest"]

# Process texts in slices of this size so their arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 18

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def row_key() -> list[Column]:
    """Return the expressions for a document's two `ROW_KEY_COLUMNS`."""
    digest = xxhash64("text")
    return [
        coalesce(col("doc_id").cast("long"), digest).alias(ROW_KEY_COLUMNS[0]),
        digest.alias(ROW_KEY_COLUMNS[1]),
    ]


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_bytes``. A longer text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    start = 0
    while start < len(texts):
        limit = target_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, "right")))
        yield slice(start, stop)
        start = stop


def _prepare_workers(spark: SparkSession) -> None:
    """Distribute the library and cap the Arrow batch size, unless the session already sets it.

    Spark's default batch size suits narrow rows. With documents, each of a batch's several copies
    in the JVM and the Python worker would take tens of megabytes.
    """
    distribute_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this library to the Arrow batches of each partition."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def annotate(
    docs: DataFrame,
    func: Callable[..., Sequence[tuple]],
    schema: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Add the columns of ``schema`` to the documents, without a shuffle.

    ``func`` takes a list of UTF-8 texts, plus one list for each of ``extra_cols``, and returns a
    tuple per text. No other columns are serialized to Python.
    """
    _prepare_workers(docs.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def annotate_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(
                func(*[column[row_slice].to_pylist() for column in columns]), arrow_type
            )
            for row_slice in slice_by_bytes(columns[0])
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic, or Spark would inline it into a later filter and run it twice.
    annotate_udf = arrow_udf(annotate_batch, return_type).asNondeterministic()
    struct_col = unique_column_name(docs, "_measured")
    annotated = docs.withColumn(struct_col, annotate_udf(text_bytes(), *extra_cols))
    return annotated.withColumns(
        {name: col(struct_col)[name] for name in return_type.names}
    ).drop(struct_col)


def join_on_row_key(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the documents to ``annotations``, which must be unique on `ROW_KEY_COLUMNS`."""
    join_keys = [unique_column_name(docs, name) for name in ROW_KEY_COLUMNS]
    struct_col = unique_column_name(docs, "_found")
    value_cols = [name for name in annotations.columns if name not in ROW_KEY_COLUMNS]
    packed = annotations.select(*ROW_KEY_COLUMNS, struct(*value_cols)).toDF(
        *join_keys, struct_col
    )
    joined = docs.withColumns(dict(zip(join_keys, row_key(), strict=True))).join(
        packed, join_keys, how
    )
    return joined.withColumns(
        {name: col(struct_col)[name] for name in value_cols}
    ).drop(*join_keys, struct_col)


def anti_join_on_row_key(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents with no match in ``rejected`` on `ROW_KEY_COLUMNS`.

    The keys are materialized first, so Spark knows their size and broadcasts them only if small.
    """
    return join_on_row_key(
        docs,
        materialize_as_parquet(rejected.select(ROW_KEY_COLUMNS).distinct()),
        "left_anti",
    )
