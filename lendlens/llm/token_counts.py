"""Count the tokens per document in flat, unindexed token files.

Each file is a plain array of little-endian token IDs with a separator after every document. Files
are scanned in independent blocks, and a prefix scan over the block summaries gives each block the
number of preceding documents and the start offset of its first document.
"""

from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    size,
    struct,
    transform,
    zeroifnull,
)

from lendlens.llm.rows import Batches, map_batches
from lendlens.operators.materialize import materialize_as_parquet
from lendlens.session import get_shuffle_partitions

_BLOCK_KEY = ["file", "block"]
_SCANNED_SCHEMA = "file string, block long, file_tokens long, ends array<long>"

# The prefix scan runs within sections, then across them, so no task gets all blocks of a huge file.
_SECTION_BLOCKS = 1024


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_bytes: int = 2,
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in the token files at ``path``, which may be a directory or glob.

    The columns are ``file``, ``position`` (zero-based within the file), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated``, so the result also serves as an index.

    Two consecutive separators delimit an empty document. IDs after a file's last separator form an
    unterminated document, trailing bytes of an incomplete ID are ignored, and an empty file or
    directory has no documents. A document may span any number of blocks, but not multiple files.

    Spark lists the files and tasks read byte ranges through PyArrow, so files can be any size but
    must be on a mounted file system, HDFS or an object store that PyArrow supports.
    """
    if id_bytes not in (1, 2, 4) or not 0 <= separator < 1 << (8 * id_bytes):
        raise ValueError(
            "ids must have 1, 2 or 4 bytes, and the separator must be such an id"
        )
    if block_tokens < 1:
        raise ValueError("a block needs at least one token")
    files_df = spark.read.format("binaryFile").load(path)
    files_df = files_df.selectExpr(
        "path AS file", f"length div {id_bytes} AS file_tokens"
    )
    block_ids = expr(f"sequence(0L, (file_tokens - 1) div {block_tokens})")
    blocks_df = files_df.filter("file_tokens > 0").withColumn(
        "block", explode(block_ids)
    )
    blocks_df = blocks_df.repartition(get_shuffle_partitions(spark), *_BLOCK_KEY)
    scan = partial(
        _scan_blocks, separator=separator, id_bytes=id_bytes, block_tokens=block_tokens
    )
    scanned_df = map_batches(blocks_df, scan, _SCANNED_SCHEMA)
    summary_cols = {"n_docs": size("ends").cast("long"), "last_end": array_max("ends")}
    scanned_df = materialize_as_parquet(scanned_df.withColumns(summary_cols))

    joined_df = scanned_df.join(
        _prefix_scan(scanned_df.select(*_BLOCK_KEY, *summary_cols)), _BLOCK_KEY
    )

    def build_document_struct(end: Column, index: Column) -> Column:
        start = coalesce(get("ends", index - 1), "end_before", lit(-1)) + 1
        return struct(
            (col("docs_before") + index).alias("position"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < col("file_tokens")).alias("terminated"),
        )

    return joined_df.select("file", inline(transform("ends", build_document_struct)))


def _scan_blocks(
    batches: Batches, separator: int, id_bytes: int, block_tokens: int
) -> Batches:
    """Yield the document end offsets of each block that has any. EOF ends a file's last document."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        offset = block["block"] * block_tokens
        n_tokens = min(block_tokens, block["file_tokens"] - offset)
        filesystem, file_path = resolve_filesystem(block["file"])
        with filesystem.open_input_file(file_path) as source:
            content = source.read_at(n_tokens * id_bytes, offset * id_bytes)
        token_ids = np.frombuffer(content, f"<u{id_bytes}", n_tokens)
        ends = offset + np.flatnonzero(token_ids == separator)
        if offset + n_tokens == block["file_tokens"] and token_ids[-1] != separator:
            ends = np.append(ends, block["file_tokens"])
        if len(ends):
            block_cols = {name: [block[name]] for name in (*_BLOCK_KEY, "file_tokens")}
            yield pa.record_batch({**block_cols, "ends": [ends]})


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped path, as reported by Spark, to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(quote(path, safe="/:@"))


def _prefix_scan(blocks_df: DataFrame) -> DataFrame:
    """Compute the count and last end offset of the documents that end before each block, per file."""

    def build_preceding_window(partition_cols: list[str], order_col: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    section_key = ["file", "section"]
    blocks_df = blocks_df.withColumn("section", expr(f"block div {_SECTION_BLOCKS}"))
    file_window = build_preceding_window(["file"], "section")
    section_window = build_preceding_window(section_key, "block")
    totals_df = blocks_df.groupBy(section_key).agg(
        F.sum("n_docs").alias("n"), F.max("last_end").alias("end")
    )
    section_offsets_df = totals_df.select(
        *section_key,
        F.sum("n").over(file_window).alias("n"),
        F.max("end").over(file_window).alias("end"),
    )
    return blocks_df.join(section_offsets_df, section_key).select(
        *_BLOCK_KEY,
        (zeroifnull("n") + zeroifnull(F.sum("n_docs").over(section_window))).alias(
            "docs_before"
        ),
        greatest("end", F.max("last_end").over(section_window)).alias("end_before"),
    )
