"""Sharding by consistent hashing, using a Maglev lookup table.

Follows Eisenbud et al., "Maglev" (NSDI 2016). Each shard has its own permutation of the slots in a
prime-sized table, and the shards claim their next free slot in round-robin order. Slot counts
therefore differ by at most one, and adding or removing a shard reassigns few other rows.
"""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from lendlens.llm.rows import unique_column_name
from lendlens.sources.folders import publishing

# Caps the broadcast size regardless of the input data.
MAX_TABLE_SIZE = 1 << 21


def preference_order(shard: int, table_size: int) -> Iterator[int]:
    """Return a shard's slot permutation. With a prime table size, any step hits each slot once."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    step = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((offset + i * step) % table_size for i in range(table_size))


def build_lookup_table(shards: Iterable[int], table_size: int) -> list[int]:
    """Build the slot-to-shard lookup table. The result is independent of the input order."""
    shards = sorted(set(shards))
    if not 2 <= table_size <= MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(f"the table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 1 <= len(shards) <= table_size:
        raise ValueError(
            f"a table of {table_size} slots serves 1 to {table_size} shards"
        )
    preferences = {shard: preference_order(shard, table_size) for shard in shards}
    slot_to_shard = [None] * table_size
    for shard in itertools.islice(itertools.cycle(shards), table_size):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))


def assign_shards(
    df: DataFrame,
    shards: Iterable[int] = range(256),
    key_cols: Sequence[str] = ("doc_id",),
    table_size: int = 65_537,
) -> DataFrame:
    """Add each row's ``slot`` (its key's hash modulo the table size) and that slot's ``shard``.

    Uses a single broadcast hash join, so rows are not shuffled and stay in the JVM. Use at least
    100 slots per shard, and keep the table size fixed when the shards change.

    All rows are preserved. Rows with equal keys, including nulls, go to the same shard, so choose
    a high-cardinality key. Non-key columns, such as the text, do not affect the assignment.
    """
    lookup_csv = ",".join(map(str, build_lookup_table(shards, table_size)))
    slot_col = unique_column_name(df, "_slot")
    shard_col = unique_column_name(df, "_shard")
    # A single string literal keeps the plan small; an array would need one expression per slot.
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(split(lit(lookup_csv), ",").cast("array<int>")).alias(
            slot_col, shard_col
        )
    )
    hashed = df.withColumn(
        slot_col, pmod(xxhash64(*key_cols), lit(table_size)).cast("int")
    )
    sharded = hashed.join(broadcast(lookup_df), slot_col, "left")
    return sharded.withColumns({"slot": col(slot_col), "shard": col(shard_col)}).drop(
        slot_col, shard_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Publish the result of `assign_shards` as Parquet, partitioned by shard.

    The rebalance hint lets several tasks write a large shard.
    """
    with publishing(sharded.sparkSession, path) as staging_path:
        sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
            staging_path
        )
