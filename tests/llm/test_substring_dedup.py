"""Tests for substring deduplication against a brute-force reference."""

import random
import re
from collections import Counter
from hashlib import sha256
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlens.llm import queries
from lendlens.llm.substring_dedup import drop_repeats, remove_repeats
from lendlens.llm.suffix_buckets import SuffixKeyScheme, deal, search_bucket
from lendlens.llm.suffix_sort import TextBuffer, multikey_quicksort
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    read_document_rows,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def reference_removal_masks(texts: list[bytes], width: int) -> list[bytearray]:
    """Return a mask for each text, with 1 at every byte covered by a repeated window."""
    counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks, strict=True):
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                mask[i : i + width] = b"\1" * width
    return masks


def reference_dedup(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    result = []
    for (doc_id, _), text, mask in zip(
        rows, texts, reference_removal_masks(texts, width), strict=True
    ):
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, mask, strict=True) if not is_removed
        )
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        result.append((doc_id, len(text), sum(mask), spans, kept_bytes))
    return result


def assert_matches_brute_force(spark, rows: list[tuple], width: int, **options) -> None:
    deduplicated_df = remove_repeats(
        with_conflicting_columns(make_documents_df(spark, rows)), width, **options
    )
    actual_df = deduplicated_df.select(
        "doc_id", "n_bytes", "n_removed", "spans", "kept_bytes"
    )
    assert_rows(actual_df, reference_dedup(rows, width))


@given(st.lists(st.text("ab\xff", max_size=20).map(str.encode)))
def test_multikey_quicksort_ranks_match_builtin_sort(strings):
    ends = np.cumsum([len(string) for string in strings], dtype=np.int64)
    starts = ends - np.array([len(string) for string in strings], np.int64)
    ranks = multikey_quicksort(TextBuffer(b"".join(strings)), starts, ends)
    assert ranks.tolist() == [sorted(strings).index(string) for string in strings]


@settings(deadline=None, max_examples=300)
@given(st.randoms(use_true_random=True), st.integers(8, 24))
def test_search_bucket_finds_exactly_the_repeated_windows(rng, key_length):
    fragments = [
        bytes(rng.choices(b"\0ab", k=rng.randint(1, 14)))
        for _ in range(rng.randint(1, 6))
    ]
    texts = [b"".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(12)]
    zeros = [0] * len(texts)
    key_scheme = SuffixKeyScheme(24, key_length)
    batch = {
        "row_id": range(len(texts)),
        "row_digest": zeros,
        "start": zeros,
        "content": texts,
    }
    no_splitters = SimpleNamespace(value=np.array([], f"S{key_length}"))
    masks = [bytearray(len(text)) for text in texts]
    for span_batch in search_bucket(
        deal([pa.record_batch(batch)], key_scheme, no_splitters), key_scheme
    ):
        for row_id, _, start, end, _ in (
            span.values() for span in span_batch.to_pylist()
        ):
            masks[row_id][start:end] = b"\1" * (end - start)
    assert masks == reference_removal_masks(texts, 24)


def test_bucket_assignment_is_independent_of_row_order_on_task_retry():
    text = random_text(0).encode()[:200]
    key_scheme = SuffixKeyScheme(200, 33)
    splitters = SimpleNamespace(
        value=np.repeat(key_scheme.keys(text, key_scheme.anchors(text)), 4)
    )

    def get_row_ids_by_bucket(ids: range) -> list[set[int]]:
        zeros, row_ids_by_bucket = [0] * len(ids), []
        batch = {
            "row_id": ids,
            "row_digest": zeros,
            "start": zeros,
            "content": [text] * len(ids),
        }
        (bucket_payloads,) = deal([pa.record_batch(batch)], key_scheme, splitters)
        for bucket in range(len(bucket_payloads)):
            spans = pa.Table.from_batches(
                search_bucket([bucket_payloads.slice(bucket, 1)], key_scheme)
            )
            row_ids_by_bucket.append(set(spans["row_id"].to_pylist()))
        return row_ids_by_bucket

    first_attempt = get_row_ids_by_bucket(range(400))
    assert [60 < len(row_ids) < 140 for row_ids in first_attempt] == [True] * 4
    assert get_row_ids_by_bucket(range(399, -1, -1)) == first_attempt


def test_handles_edge_case_rows_and_window_width_boundaries(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=1000))
    rows = make_edge_case_rows() + [
        (10, "<" + letters[:199] + ">"),
        (11, "[" + letters[:199] + "]"),
        (12, "<" + letters[300:500] + ">"),
        (13, letters[300:500]),
        (14, letters[600:700]),
        (15, letters[700:800]),
        (16, letters[600:800]),
        (17, "-" * 200),
        (18, "=" * 201),
        (19, "x" + "abc" * 100_000 + "y"),
        (20, random_text(20) + random_text(21) + random_text(20)),
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_finds_duplicates_when_keys_span_multiple_buckets(spark):
    rng = random.Random(0)
    passage = random_text(0, 32)
    affixes = [random_text(seed, 3) for seed in range(1, 300)]
    rows = [(i, random_text(-1)) for i in range(300)]
    for i in range(300, 1500):
        rows.append(
            (i, passage[: rng.randint(150, 190)].join(rng.choices(affixes, k=2)))
        )
    assert_matches_brute_force(spark, rows, 200, bucket_bytes=1)


def test_query_matches_brute_force(spark, small_tables):
    rows = read_document_rows(spark, small_tables)
    expected = [
        (*id_and_sizes, len(spans), sha256(kept_bytes).hexdigest(), spans)
        for *id_and_sizes, spans, kept_bytes in reference_dedup(rows, 200)
    ]
    assert_rows(queries.repeated_substrings(spark, small_tables), expected)


def test_deduplication_preserves_valid_utf8_and_drops_emptied_documents(spark):
    rows = [(1, "A:shared wordsä."), (2, "B;shared wordsö!"), (3, " shared words")]
    rows += [(4, None), (5, "")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_repeats(docs_df, width=10)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (1, "A:.", "mine"),
        (2, "B;!", "mine"),
        (4, None, "mine"),
        (5, "", "mine"),
    ]
    assert_rows(deduplicated_df.select("doc_id", "text", "spans"), expected)


def test_handles_empty_input_and_rejects_invalid_width(spark):
    assert_rows(remove_repeats(make_documents_df(spark, [])), [])
    with pytest.raises(ValueError):
        remove_repeats(make_documents_df(spark, []), width=7)
