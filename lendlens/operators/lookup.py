"""Join a large DataFrame with skewed keys to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from lendlens.operators.counting import find_frequent_values
from lendlens.operators.materialize import checkpoint
from lendlens.session import get_shuffle_partitions

_SALT = "_salt"
_MAX_SALTS = 512

# About 100 MB as a hash table of 64-bit ids.
_MAX_BROADCAST_IDS = 2_000_000


def _get_num_salts(df: DataFrame) -> int:
    return min(get_shuffle_partitions(df.sparkSession), _MAX_SALTS)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of keys that may overload a task, using a single-pass, fixed-size sketch.

    The result has at most two entries per salt. It may include false positives, which are harmless.
    """
    return find_frequent_values(df, xxhash64(*keys), min_share=0.5 / _get_num_salts(df))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot_keys: Sequence[int] | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (inner, left, left_semi or left_anti), salting hot keys.

    Rows with a hot key are salted with their partition id. This distributes even exact duplicates
    and is deterministic across task retries. Only lookup rows with a hot key are replicated for
    each salt. The salt also gives each side its own shuffle, which adaptive query execution needs
    to split any remaining skewed partitions. No broadcast hint is applied: Spark broadcasts the
    lookup table automatically if its measured size is small enough.

    Pass ``hot_keys`` from `find_hot_keys` if they can be computed from a cheaper table than ``df``.
    Use ``spread_by`` to add columns that vary within a key to the salt, which also distributes a
    key whose rows all arrive in one partition.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(df, keys)
    n_salts = when(xxhash64(*keys).isin(list(hot_keys)), _get_num_salts(df)).otherwise(
        1
    )
    salt_offset = F.hash(*spread_by).cast("long") if spread_by else 0
    salted = df.withColumn(_SALT, pmod(spark_partition_id() + salt_offset, n_salts))
    replicated = lookup_df.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    joined = salted.join(replicated, [*keys, _SALT], how)
    lookup_columns = [name for name in joined.columns if name not in salted.columns]
    return joined.select(*df.columns, *lookup_columns)


def filter_by_id(
    df: DataFrame, ids: DataFrame, keep: bool, max_broadcast: int = _MAX_BROADCAST_IDS
) -> DataFrame:
    """Keep or drop rows whose id appears in ``ids``, a single-column table of distinct ids.

    Spark can only estimate the size of a derived table, and a bad estimate shuffles every column
    of ``df``. The ids are therefore counted first: small sets are broadcast, and larger ones use
    `salted_join`.
    """
    ids = checkpoint(ids)
    how = "left_semi" if keep else "left_anti"
    if ids.count() <= max_broadcast:
        return df.join(broadcast(ids), ids.columns, how).select(df.columns)
    return salted_join(df, ids, ids.columns, how)
