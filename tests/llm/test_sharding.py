"""Tests for shard assignment using a consistent-hashing lookup table."""

from collections import Counter

import pytest
import xxhash

from lendlens.llm.sharding import (
    assign_shards,
    build_lookup_table,
    preference_order,
    write_shards,
)
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def test_assigns_slots_round_robin_in_preference_order():
    preferences = {shard: list(preference_order(shard, 13)) for shard in (3, 5, 9)}
    assert all(sorted(order) == list(range(13)) for order in preferences.values())
    shard_by_slot = {}
    for i in range(13):
        shard = (3, 5, 9)[i % 3]
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
    assert build_lookup_table([9, 3, 5], 13) == [
        shard_by_slot[slot] for slot in range(13)
    ]


def test_lookup_table_is_balanced_and_shard_removal_reassigns_few_other_slots():
    before = build_lookup_table(range(100), 65_537)
    after = build_lookup_table(range(1, 100), 65_537)
    assert set(Counter(before).values()) == {655, 656}
    n_reassigned = sum(
        old not in (0, new) for old, new in zip(before, after, strict=True)
    )
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, size", [([0], 12), ([], 13), (range(14), 13), ([0], 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_edge_case_rows_by_key_hash(spark):
    def compute_slot(doc_id: int | None) -> int:
        if doc_id is None:
            return 42
        digest = xxhash.xxh64_digest(doc_id.to_bytes(8, "little", signed=True), 42)
        return int.from_bytes(digest, signed=True) % 101

    lookup = build_lookup_table(range(4), 101)
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    sharded_df = assign_shards(docs_df, range(4), table_size=101)
    assert sharded_df.columns == docs_df.columns
    expected = [
        (*row, compute_slot(row[0]), lookup[compute_slot(row[0])], "mine")
        for row in make_edge_case_rows()
    ]
    assert_rows(sharded_df.select("doc_id", "text", "slot", "shard", "_slot"), expected)
    assert assign_shards(make_documents_df(spark, [])).count() == 0


def test_shard_assignment_uses_jvm_only_broadcast_join(
    spark, small_tables, tmp_path, capsys
):
    sharded_df = assign_shards(
        spark.read.parquet(f"{small_tables}/documents.parquet"), range(3)
    )
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan
        for keyword in ("hashpartitioning", "Python", "Arrow", "ExistingRDD")
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
    assert_rows(spark.read.parquet(str(tmp_path / "shards")), sharded_df.collect())
