"""Tests for tokenization, bin planning and sequence packing."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendlens.llm import queries
from lendlens.llm.bin_plan import plan_bins
from lendlens.llm.packing import assemble_sequences, tokenize_and_chunk, pack
from lendlens.llm.tokenizing import Encoder, tokenizer_file
from lendlens.operators.materialize import create_local_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    read_document_rows,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def reference_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items into bins one at a time, as a reference implementation for `plan_bins`."""
    sorted_lengths = sorted(lengths, reverse=True)
    large_lengths = [length for length in sorted_lengths if 3 * length > capacity]
    bins = []
    small_lengths = sorted_lengths[len(large_lengths) :]
    while large_lengths:
        bins.append([large_lengths.pop(0)])
        if candidate_lengths := [
            length for length in large_lengths if length + bins[-1][0] <= capacity
        ]:
            large_lengths.remove(candidate_lengths[0])
            bins[-1].append(candidate_lengths[0])
    for length in small_lengths:
        if candidate_bins := [
            items for items in bins if sum(items) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def get_contiguous_bin_loads(placements: list[tuple[int, int, int]]) -> list[int]:
    """Assert that (bin, offset, length) placements are contiguous and return sorted bin loads."""
    loads = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@given(st.lists(st.integers(1, 30), max_size=80))
def test_bin_plan_matches_reference_packing(lengths):
    placements = [
        (p.first_bin + i // p.per_bin, p.offset + i % p.per_bin * p.length, p.length)
        for p in plan_bins(Counter(lengths), 30)
        for i in range(p.end_rank - p.first_rank)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert get_contiguous_bin_loads(placements) == sorted(
        map(sum, reference_bins(lengths, 30))
    )


def test_bin_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    assert (
        len(plan_bins({n: rng.randrange(10**9) for n in range(1, 2049)}, 2048)) < 20_000
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(tokenizer.to_str())
    edge_cases = st.sampled_from(
        [" ", "\n", "\x1c", " ", "́", "'s", "Σ", "~", "<|endoftext|>"]
    )

    @settings(deadline=None)
    @given(
        st.lists(
            st.lists(edge_cases | st.text(max_size=4)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        ids, counts = encoder.encode(
            pa.array([text.encode() for text in texts]), end_id=7
        )
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_token_ids_match()


def test_cache_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("lendlens.llm.tokenizing._CACHE_BITS", 2)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encoder = Encoder(tokenizer.to_str())
    stem = "internationalisationness"
    for text in [
        f"{random_text(1)} a a\0 {stem} {stem}es",
        f"{stem}es",
        "a\0",
        "a",
    ] * 2:
        ids, _ = encoder.encode(pa.array([text.encode()]), end_id=0)
        assert ids.tolist() == [*tokenizer.encode(text).ids, 0]


def test_edge_case_rows_round_trip_through_packed_sequences(spark, as_if_large):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    packed_df = pack(
        tokenize_and_chunk(docs_df, tokenizer_file("word_bpe_49k.json"), 100), 100
    )
    chunks = packed_df.collect()
    assert Counter(chunk[:5] for chunk in chunks) == Counter(
        reference_chunks(make_edge_case_rows(), 100)
    )
    loads = get_contiguous_bin_loads(
        [(chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks]
    )
    assert loads == sorted(
        map(sum, reference_bins([chunk.length for chunk in chunks], 100))
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_pack_leaves_invalid_lengths_unassigned_and_preserves_other_columns(spark):
    rows = [(length, "mine", "old") for length in (None, 0, 11, 4, 6)]
    packed_df = pack(
        create_local_dataframe(spark, rows, "length int, rank string, offset string"),
        10,
    )
    assert packed_df.columns == ["length", "rank", "offset", "sequence_id"]
    unassigned_rows = [(length, "mine", None, None) for length in (None, 0, 11)]
    assert_rows(packed_df, [*unassigned_rows, (6, "mine", 0, 0), (4, "mine", 6, 0)])


def test_query_packs_all_chunks_near_optimally(spark, small_tables):
    rows = read_document_rows(spark, small_tables)
    chunks = queries.packed_pieces(spark, small_tables).collect()
    expected = [(*chunk[:4], crc32(chunk[4])) for chunk in reference_chunks(rows, 2048)]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    loads = get_contiguous_bin_loads(
        [(chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks]
    )
    assert max(loads) <= 2048 and len(loads) <= sum(loads) / 2048 + 2


def test_empty_input_returns_no_sequences(spark):
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, []), tokenizer_file("word_bpe_49k.json")
    )
    assert_rows(assemble_sequences(pack(chunks_df)), [])
