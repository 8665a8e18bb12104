"""Tests for license detection, using notices embedded in synthetic text."""

import random

import pytest

from lendlens.llm import queries
from lendlens.llm.license_notices import NOTICES
from lendlens.llm.licenses import NoticeIndex, bands_needed, scan_licenses
from lendlens.llm.words import Words
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def search(texts: list[str], notices=NOTICES) -> list[list]:
    index = NoticeIndex(notices, min_containment=0.8, shingle_words=3, recall=0.999)
    return index.search(Words([text.encode() for text in texts]))


def shingles(words: list[str]) -> set[tuple]:
    return set(zip(words, words[1:], words[2:], strict=False))


@pytest.mark.parametrize("similarity", [0.3, 0.6, 0.9])
def test_bands_needed_returns_minimum_for_target_recall(similarity):
    n_bands = bands_needed(similarity, 0.999)
    assert (
        (1 - similarity**2) ** n_bands <= 0.001 < (1 - similarity**2) ** (n_bands - 1)
    )


def test_each_notice_matches_at_every_offset_and_outranks_similar_notices():
    for name, notice in NOTICES:
        texts = [
            f"{random_text(n, n)}\n{notice.upper()}\n{random_text(1, n % 3)}"
            for n in range(17)
        ]
        for text, (match,) in zip(texts, search(texts), strict=True):
            assert (match.license, match.containment) == (name, 1.0)
            assert text[match.start : match.end] == notice.upper()


def test_modified_notices_match_iff_containment_meets_threshold():
    rng = random.Random(0)
    notices = [(str(size), random_text(size, size)) for size in (7, 12, 20, 27, 41, 90)]
    texts, expected = [], []
    for seed in range(600):
        name, notice = rng.choice(notices)
        modified_words = [
            "other" if rng.random() < 0.07 else word for word in notice.split()
        ]
        containment = len(shingles(modified_words) & shingles(notice.split())) / len(
            shingles(notice.split())
        )
        texts.append(
            f"{random_text(1000 + seed, seed % 20)} begin {' '.join(modified_words)} end"
        )
        expected.append([(name, containment)] if containment >= 0.8 else [])
    assert 100 < sum(map(bool, expected)) < 500
    assert [
        [match[:2] for match in matches] for matches in search(texts, notices)
    ] == expected


def test_does_not_match_fragments_far_apart_or_across_documents():
    fragmented_text = f"Released under the MIT {random_text(1)} the MIT License"
    assert search([fragmented_text, "all rights", "reserved"]) == [[], [], []]


def test_handles_edge_case_rows_and_notices_at_end_of_long_text(spark):
    long_text = (
        f"{random_text(1, 60_000)}. Released under the MIT License. All rights reserved"
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*make_edge_case_rows(), (50, long_text)])
    )
    expected = [(doc_id, []) for doc_id, _ in make_edge_case_rows()]
    expected.append((50, ["LicenseRef-All-Rights-Reserved", "MIT"]))
    assert_rows(scan_licenses(docs_df).select("doc_id", "licenses"), expected)
    assert_rows(scan_licenses(make_documents_df(spark, [])), [])
    assert (
        search(["", "a"]) == search(["some words of text", ""], notices=[]) == [[], []]
    )


def test_query_matches_substring_search(spark, medium_tables):
    phrases = {
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by-nc",
        "GPL-3.0-only": "general public license",
        "LicenseRef-All-Rights-Reserved": "rights reserved",
        "MIT": "mit license",
    }
    rows = spark.read.parquet(f"{medium_tables}/documents.parquet").collect()
    expected = [
        (
            row.doc_id,
            [name for name, phrase in phrases.items() if phrase in row.text.lower()],
        )
        for row in rows
    ]
    assert_rows(
        queries.document_licenses(spark, medium_tables).drop("license_matches"),
        expected,
    )
