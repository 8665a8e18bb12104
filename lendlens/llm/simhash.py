"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints (Charikar, STOC 2002) match if they are within a small Hamming distance. The hash
tables use the covering masks of Pagh (SODA 2016), so every such pair collides in at least one table
and there are no false negatives.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    lower,
    lpad,
    sequence,
    struct,
    transform,
)

from lendlens.llm.components import connected_components
from lendlens.llm.rows import ROW_KEY_COLUMNS, annotate, unique_column_name, row_key
from lendlens.operators.lookup import salted_join
from lendlens.operators.materialize import checkpoint, materialize_as_parquet

MAX_DISTANCE = 5

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_BUCKET_KEY = ["mask", "masked"]


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text with too few words is a
    single shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _fingerprints(texts: list[bytes], shingle_words: int) -> list[tuple[int]]:
    return [(fingerprint(text, shingle_words),) for text in texts]


def covering_masks(fixed_bits: Column, distance: int) -> Column:
    """Build an array of ``2 ** (distance + 1) - 1`` masks that each extend ``fixed_bits``.

    The other bits are labelled cyclically with the non-zero binary vectors of length
    ``distance + 1``. A vector's mask selects the bits whose label has an odd inner product with it.
    Any ``distance`` labels are orthogonal to some non-zero vector, whose mask excludes their bits.
    """
    n_masks = (1 << (distance + 1)) - 1
    all_bits = expr(
        f"transform(sequence(0, {_BITS - 1}), place -> shiftleft(1L, place))"
    )
    free_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(fixed_bits) == 0)

    def build_mask(vector: Column) -> Column:
        selected_bits = F.filter(
            free_bits,
            lambda _, i: bit_count(vector.bitwiseAND(i % n_masks + 1)) % 2 == 1,
        )
        return aggregate(selected_bits, fixed_bits, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(1), lit(n_masks)), build_mask)


def find_near_duplicate_pairs(
    fingerprints: DataFrame, distance: int, max_bucket_size: int = 128
) -> DataFrame:
    """Find pairs ``(a, b)`` of distinct ``fingerprint`` values within the given Hamming distance.

    Fingerprints are deduplicated first. A bucket's members are compared only once it has at most
    ``max_bucket_size`` of them. A larger bucket is split with new covering masks over the bits its
    mask excludes. Each split halves those bits without losing any pair, so every bucket is small
    after a few iterations. A pair is returned once for each hash table in which it collides.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the bit distance must be from 0 to {MAX_DISTANCE}")
    initial_masks = fingerprints.sparkSession.range(1, numPartitions=1).select(
        covering_masks(lit(0).cast("long"), distance)
    )
    pending = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("masks", initial_masks.scalar())
    )
    # A mask that excludes too few bits to label cannot be refined, but its bucket size is bounded.
    is_refinable = bit_count(bitwise_not("mask")) >= 1 << distance
    pairs = None
    while pairs is None or not pending.isEmpty():
        entries = pending.select("fingerprint", explode("masks").alias("mask"))
        entries = entries.withColumn(
            "masked", col("fingerprint").bitwiseAND(col("mask"))
        )
        buckets = entries.groupBy(_BUCKET_KEY).count().filter("count > 1")
        needs_split = ((col("count") > max_bucket_size) & is_refinable).alias("crowded")
        bucket_flags = buckets.select(*_BUCKET_KEY, needs_split)
        # Fingerprints are deduplicated, so skip salting. Adaptive execution splits skewed buckets.
        candidates = checkpoint(
            salted_join(entries, bucket_flags, _BUCKET_KEY, "inner", hot_keys=[])
        )
        new_pairs = _verify_candidate_pairs(candidates.filter("NOT crowded"), distance)
        pairs = new_pairs if pairs is None else pairs.union(new_pairs)
        refined_masks = array_distinct(covering_masks(col("mask"), distance))
        pending = candidates.filter("crowded").select(
            "fingerprint", refined_masks.alias("masks")
        )
    return pairs


def _verify_candidate_pairs(candidates: DataFrame, distance: int) -> DataFrame:
    def is_match(other: Column) -> Column:
        return (other > col("a")) & (bit_count(other.bitwiseXOR(col("a"))) <= distance)

    buckets = candidates.groupBy(_BUCKET_KEY).agg(
        collect_set("fingerprint").alias("members")
    )
    members = buckets.select(explode("members").alias("a"), "members")
    return members.select("a", explode(F.filter("members", is_match)).alias("b"))


def _assign_components(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """Return the row key, ``doc_id``, ``fingerprint`` and ``component`` (a member fingerprint)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    compute_fingerprints = partial(_fingerprints, shingle_words=shingle_words)
    annotated = annotate(
        docs.select("doc_id", "text"), compute_fingerprints, "fingerprint long"
    )
    fingerprints = materialize_as_parquet(
        annotated.select(*row_key(), "doc_id", "fingerprint")
    )
    labels = connected_components(
        find_near_duplicate_pairs(fingerprints, distance)
    ).toDF("fingerprint", "component")
    labelled = salted_join(
        fingerprints, labels, ["fingerprint"], spread_by=ROW_KEY_COLUMNS
    )
    return checkpoint(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits, and the
    component id is the smallest ``doc_id`` in the connected component. Texts without words have
    fingerprint 0, so they form one group. Duplicate rows are preserved. The component id is null
    only if all ids in the group are null.
    """
    components = _assign_components(docs, shingle_words, distance)
    component_ids = components.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    joined = salted_join(components, component_ids, ["component"], spread_by=["doc_id"])
    return joined.select("doc_id", hex_fingerprint, "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `near_duplicate_groups`.

    Null ids sort last, and ties are broken by text hash. Rows with the same id and text are
    deduplicated.
    """
    sort_key = struct(col("doc_id").isNull(), *ROW_KEY_COLUMNS)
    groups = _assign_components(docs, shingle_words, distance).groupBy("component")
    canonical_keys = groups.agg(F.min(sort_key).alias("first")).select(
        [f"first.{name}" for name in ROW_KEY_COLUMNS]
    )
    join_keys = [unique_column_name(docs, name) for name in ROW_KEY_COLUMNS]
    keyed = docs.withColumns(dict(zip(join_keys, row_key(), strict=True)))
    return (
        keyed.dropDuplicates(join_keys)
        .join(canonical_keys.toDF(*join_keys), join_keys, "left_semi")
        .drop(*join_keys)
    )
