"""Pack tokenized documents into training sequences, splitting only those over the capacity."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from lendlens.llm.bin_plan import Placement, plan_bins
from lendlens.llm.rows import Batches, map_batches, slice_by_bytes, text_bytes
from lendlens.llm.tokenizing import (
    BATCH_BYTES,
    ID_TYPE,
    broadcast_tokenizer,
    worker_encoder,
)
from lendlens.llm.words import expand_ranges
from lendlens.operators.materialize import (
    materialize_as_parquet,
    create_local_dataframe,
)

# Limits the size of the length histogram, and therefore of the broadcast plan.
MAX_CAPACITY = 1 << 17

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLAN_SCHEMA = ", ".join(f"{name} long" for name in Placement._fields)

# Maximum number of salt buckets used to rank the chunks of one length.
_MAX_SALT_BUCKETS = 1 << 14
_MIN_SALT_BUCKET_SIZE = 64


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text produces one chunk with only
    the end id. Duplicate rows produce duplicate chunks.
    """
    _check_capacity(capacity)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    chunk_fn = partial(
        _chunk_batches, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    return map_batches(
        docs.select(col("doc_id").cast("long"), text_bytes()), chunk_fn, _PIECE_SCHEMA
    )


def _check_capacity(capacity: int) -> None:
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"the capacity must be from 1 to {MAX_CAPACITY}")


def _chunk_batches(
    batches: Batches, tokenizer: Broadcast, capacity: int, end_id: int
) -> Batches:
    for doc_ids, texts in (batch.columns for batch in batches):
        encoder = worker_encoder(tokenizer.value)
        for row_slice in slice_by_bytes(texts, BATCH_BYTES):
            token_ids, counts = encoder.encode(texts[row_slice], end_id)
            doc_indices, starts = expand_ranges(
                np.zeros_like(counts), -(-counts // capacity), capacity
            )
            lengths = np.minimum(counts[doc_indices] - starts, capacity)
            offsets = np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
            payload = pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[row_slice].take(doc_indices),
                    "piece": (starts // capacity).astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "ids": payload.cast(pa.binary()),
                }
            )


def pack(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a 0-based ``sequence_id`` and an ``offset``, based on its ``length``.

    `plan_bins` packs the whole corpus at once, and only the length histogram is collected to the
    driver. Each chunk is then joined to the broadcast plan on its length and its rank within that
    length. The chunks of a sequence are contiguous from offset 0.

    Ties in length are broken by row hash, so the result is independent of storage order. Duplicate
    rows are placed separately. Both columns are null if the length is null, below 1 or over the
    capacity.
    """
    _check_capacity(capacity)
    row = struct("*")
    materialized = materialize_as_parquet(
        chunks.select(
            col("length").cast("long"), row.alias("row"), xxhash64(row).alias("tie")
        )
    )
    valid_chunks = materialized.filter(col("length").between(1, capacity))
    counts = dict(valid_chunks.groupBy("length").count().collect())
    plan = create_local_dataframe(
        chunks.sparkSession, plan_bins(counts, capacity), _PLAN_SCHEMA
    )

    ranked = _rank_within_length(materialized, counts)
    in_rank_range = (col("rank") >= col("first_rank")) & (col("rank") < col("end_rank"))
    joined = ranked.join(
        broadcast(plan), (ranked["length"] == plan["length"]) & in_rank_range, "left"
    )
    sequence_id = expr("first_bin + (rank - first_rank) div per_bin")
    offset = col("offset") + expr("(rank - first_rank) % per_bin") * plan["length"]
    packed_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return joined.select(packed_row.alias("row")).select("row.*")


def _rank_within_length(chunks: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add each row's 0-based ``rank`` among rows of the same length.

    Lengths can be heavily skewed, so rows are salted into buckets that are ranked independently.
    The rows are shuffled once, and the ordered running total covers only the bucket sizes.
    """
    buckets_per_length = [
        (length, min(_MAX_SALT_BUCKETS, n // _MIN_SALT_BUCKET_SIZE + 1))
        for length, n in counts.items()
    ]
    bucket_counts = create_local_dataframe(
        chunks.sparkSession, buckets_per_length, "length long, n_lots long"
    )
    salt = pmod("tie", coalesce("n_lots", lit(_MAX_SALT_BUCKETS)))
    salted = chunks.join(broadcast(bucket_counts), "length", "left").withColumn(
        "lot", salt
    )

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    buckets = salted.groupBy("length", "lot").count()
    buckets = buckets.select(
        "length", "lot", (running_total - col("count")).alias("before")
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lot").orderBy("tie")) - 1
    )
    return salted.join(buckets, ["length", "lot"], "left").withColumn(
        "rank", col("before") + rank_in_bucket
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed chunks into one row per training sequence.

    Each row has the concatenated ``ids``, plus the ``doc_ids`` and ``offsets`` needed to build an
    attention mask. Chunks with a null ``sequence_id`` are dropped.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = (
        packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts)
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
