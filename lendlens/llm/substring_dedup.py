"""Exact substring deduplication across a corpus, using a partitioned suffix array.

The task follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (ACL 2022).
Sampled splitters range-partition the suffixes into buckets of similar size. One task sorts each
bucket by multikey quicksort and compares adjacent suffixes. Matches are always verified bytewise.

A hot key that spans several buckets, as with boilerplate or heavily duplicated text, must also be
compared across bucket boundaries. Each of those buckets emits only its distinct suffixes, which are
repartitioned and sorted under a longer key. Bucket size therefore does not grow with the number of
duplicates.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    octet_length,
    rand,
    sequence,
    shiftleft,
    struct,
    substring,
    transform,
)

from lendlens.llm import suffix_buckets
from lendlens.llm.rows import (
    ROW_KEY_COLUMNS,
    annotate,
    join_on_row_key,
    map_batches,
    row_key,
    text_bytes,
)
from lendlens.llm.suffix_buckets import MAX_WIDTH, SuffixKeyScheme
from lendlens.llm.suffix_sort import WORD_BYTES
from lendlens.operators.counting import count_by
from lendlens.operators.materialize import materialize_as_parquet
from lendlens.operators.ordering import with_running_totals
from lendlens.session import get_shuffle_partitions

# Caps the size of the collected and broadcast splitters. Past this limit, buckets grow instead.
_MAX_SPLITTER_BYTES = 1 << 26
_MIN_BUCKET_SUFFIXES = 1 << 12
_SAMPLES_PER_BUCKET = 64

_REMOVAL_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: int, end: int>>, kept_bytes binary"


def remove_repeats(
    docs: DataFrame, width: int = 200, bucket_bytes: int = 1 << 24
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that occurs more than once.

    All occurrences are removed, even if they overlap or are in the same document. Substrings never
    cross document boundaries. Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed byte
    ranges, half-open) and ``kept_bytes``, which can contain partial UTF-8 characters.

    Every row is returned. Nothing is removed from a null text or one shorter than ``width``. Other
    rows with identical texts are duplicates regardless of id, so their entire text is removed.
    ``bucket_bytes`` is the approximate size each task sorts; it does not affect the result.
    """
    return annotate(
        _with_spans(docs, width, bucket_bytes),
        _remove_byte_spans,
        _REMOVAL_SCHEMA,
        "spans",
    )


def drop_repeats(
    docs: DataFrame, width: int = 200, bucket_bytes: int = 1 << 24
) -> DataFrame:
    """Return the documents with the spans found by `remove_repeats` removed from ``text``.

    A character split by a span boundary is also removed, so the text stays valid UTF-8. Documents
    reduced to only whitespace are dropped, and those without duplicate substrings are unchanged.
    """
    packed_docs = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduplicated = annotate(
        _with_spans(packed_docs, width, bucket_bytes),
        _remove_text_spans,
        "rest string",
        "spans",
    )
    filtered = deduplicated.filter(col("rest").isNull() | col("rest").rlike(r"\S"))
    updated_row = col("row").withField("text", coalesce("rest", "text"))
    return filtered.select(updated_row.alias("row")).select("row.*")


def _with_spans(docs: DataFrame, width: int, bucket_bytes: int) -> DataFrame:
    """Add ``spans``: unordered duplicate byte ranges packed as ``start << 32 | end``, or null."""
    if not WORD_BYTES <= width <= MAX_WIDTH:
        raise ValueError(f"the width must be from {WORD_BYTES} to {MAX_WIDTH} bytes")
    passages = docs.select(
        *row_key(), lit(0).alias("start"), text_bytes().alias("content")
    )
    spans = reduce(DataFrame.union, _repeated_spans(passages, width, bucket_bytes))
    packed_span = shiftleft(col("start").cast("long"), 32) + col("end")
    return join_on_row_key(
        docs,
        spans.groupBy(ROW_KEY_COLUMNS).agg(collect_set(packed_span).alias("spans")),
    )


def _repeated_spans(
    passages: DataFrame, width: int, bucket_bytes: int
) -> Iterator[DataFrame]:
    """Yield the duplicate spans of each sort pass, re-sorting suffixes whose keys span buckets."""
    spark = passages.sparkSession
    for key_length in chain([width // 6, width - width // 8], repeat(width)):
        keying = SuffixKeyScheme(width, max(key_length, WORD_BYTES))
        passages = passages.filter(_suffix_count(width) > 0)
        splitters = _sample_splitters(passages, keying, bucket_bytes)
        broadcast_splitters = spark.sparkContext.broadcast(splitters)
        partition_suffixes = partial(
            suffix_buckets.deal, keying=keying, splitters=broadcast_splitters
        )
        shuffle_blocks = map_batches(
            passages, partition_suffixes, suffix_buckets.SHUFFLE_BLOCK_SCHEMA
        )
        buckets = shuffle_blocks.repartitionById(len(splitters) + 1, "bucket")
        search_bucket = partial(suffix_buckets.search_bucket, keying=keying)
        results = materialize_as_parquet(
            map_batches(buckets, search_bucket, suffix_buckets.SPAN_SCHEMA)
        )
        yield results.filter("content IS NULL").drop("content")
        if len(np.unique(splitters)) == len(splitters):
            return
        passages = results.drop("end")


def _suffix_count(width: int) -> Column:
    return octet_length("content") - (width - 1)


def _sample_splitters(
    passages: DataFrame, keying: SuffixKeyScheme, bucket_bytes: int
) -> np.ndarray:
    """Return the sorted bucket boundary keys, chosen from a uniform sample of all suffixes."""
    suffix_count = _suffix_count(keying.width)
    n_suffixes = passages.agg(F.sum(suffix_count)).first()[0] or 0
    required_buckets = math.ceil(n_suffixes * keying.bytes_per_suffix / bucket_bytes)
    n_buckets = min(
        max(required_buckets, get_shuffle_partitions(passages.sparkSession)),
        n_suffixes // _MIN_BUCKET_SUFFIXES,
        _MAX_SPLITTER_BYTES // keying.key_length,
    )
    splitters = []
    if n_buckets > 1:
        # Splitters do not affect the result, so the sample need not be stable across retries.
        stride = n_suffixes // (n_buckets * _SAMPLES_PER_BUCKET)
        with_offset = passages.withColumn("phase", (rand(0) * stride).cast("long"))
        positions = sequence("phase", suffix_count - 1, lit(stride))
        prefixes = transform(
            positions, lambda pos: substring("content", pos + 1, lit(keying.width))
        )
        sample = with_offset.filter(col("phase") < suffix_count).select(
            explode(prefixes)
        )
        keys = map_batches(
            sample, partial(suffix_buckets.sample_keys, keying=keying), "key binary"
        )
        ranked = with_running_totals(count_by(keys, "key"), [], ["key"], ["n"])
        step = _SAMPLES_PER_BUCKET
        n_splitters = expr(f"int(running_n div {step} - (running_n - n) div {step})")
        splitters = (
            ranked.select(explode(array_repeat("key", n_splitters)))
            .toArrow()[0]
            .to_pylist()
        )
    return np.sort(np.array(splitters, f"S{keying.key_length}"))


def _merge_spans(packed_spans: list[int] | None) -> list[tuple[int, int]]:
    """Unpack the spans and merge those that overlap or are adjacent."""
    merged = []
    for start, end in (divmod(span, 1 << 32) for span in sorted(packed_spans or ())):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _segments_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    boundaries = [0, *chain.from_iterable(spans), len(text)]
    return [
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]


def _remove_byte_spans(
    texts: list[bytes], packed_spans: list[list[int] | None]
) -> list[tuple]:
    results = []
    for text, spans in zip(texts, map(_merge_spans, packed_spans), strict=True):
        kept_bytes = b"".join(_segments_outside_spans(text, spans))
        results.append((len(text), len(text) - len(kept_bytes), spans, kept_bytes))
    return results


def _remove_text_spans(
    texts: list[bytes], packed_spans: list[list[int] | None]
) -> list[tuple]:
    results = []
    for text, spans in zip(texts, map(_merge_spans, packed_spans), strict=True):
        segments = (
            segment.decode(errors="ignore")
            for segment in _segments_outside_spans(text, spans)
        )
        results.append(("".join(segments) if spans else None,))
    return results
