"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import array_sort, collect_list, lit

from lendlens.llm import queries
from lendlens.llm.components import connected_components
from lendlens.llm.simhash import (
    find_near_duplicate_pairs,
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)
from lendlens.operators.materialize import create_local_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    read_document_rows,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    expected = []
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        component = [fingerprint]
        for node in component:
            component += {
                other for other in fingerprints if (node ^ other).bit_count() <= 2
            } - {*component}
        member_ids = {
            row[0]
            for row, other in zip(rows, fingerprints, strict=True)
            if other in component
        }
        expected.append(
            (doc_id, f"{fingerprint:016x}", min(member_ids - {None}, default=None))
        )
    return expected


@pytest.mark.parametrize(
    "distance, fixed", [(0, 0), (2, 0), (2, 0x7FFF_FFFF_0000), (3, -256)]
)
def test_masks_cover_all_bit_differences_within_hamming_distance(
    spark, distance, fixed
):
    (masks,) = (
        spark.range(1).select(covering_masks(lit(fixed).cast("long"), distance)).first()
    )
    assert len(masks) == 2 ** (distance + 1) - 1
    assert all(mask & fixed == fixed != mask for mask in masks)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    for differing_bits in combinations(free_bits, distance):
        assert any(mask & sum(differing_bits) == 0 for mask in masks)


@pytest.mark.parametrize("max_bucket", [3, 1000])
def test_finds_all_near_duplicate_pairs_in_skewed_buckets(spark, max_bucket):
    rng = random.Random(1)
    variable_bits = [1 << bit for bit in rng.sample(range(63), 14)] + [-(2**63)]
    fingerprints = {
        0x1234_5678_9ABC ^ sum(rng.sample(variable_bits, rng.randint(0, 4)))
        for _ in range(300)
    }
    fingerprints_df = create_local_dataframe(
        spark, zip([*fingerprints, *fingerprints]), "fingerprint long"
    )
    pairs = combinations(sorted(fingerprints), 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= 2]
    assert_rows(
        find_near_duplicate_pairs(fingerprints_df, 2, max_bucket).distinct(), expected
    )


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_path_and_star_graphs_each_form_one_component(spark, max_broadcast):
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(100, i) for i in range(101, 400)]
        + [(500, 500)]
    )
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), max_broadcast
    )
    members_df = components_df.groupBy("component").agg(
        array_sort(collect_list("node"))
    )
    assert_rows(
        members_df.drop("component"), [(list(range(61)),), (list(range(100, 400)),)]
    )


def test_edge_case_rows_and_near_duplicates_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (100 + i, f"{random_text(1, 900).upper()} {random_text(i, i % 4)}")
        for i in range(20)
    ]
    expected = reference_groups(rows)
    assert len({row[1] for row in expected if row[2] == 100}) > 2
    assert_rows(
        near_duplicate_groups(with_conflicting_columns(make_documents_df(spark, rows))),
        expected,
    )


def test_query_matches_brute_force(spark, small_tables):
    rows = read_document_rows(spark, small_tables)
    assert_rows(queries.simhash_groups(spark, small_tables), reference_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (None, random_text(1)),
        (9, random_text(1)),
        (8, random_text(1)),
        (8, random_text(1)),
        (8, random_text(2)),
    ]
    rows += [(None, random_text(3)), (None, random_text(3)), (5, None), (4, "")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (8, random_text(1)),
        (8, random_text(2)),
        (None, random_text(3)),
        (4, ""),
    ]
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert_rows(near_duplicate_groups(make_documents_df(spark, [])), [])
