"""Tests for the generic operators: correctness and partition balance under key skew."""

import math
import random
from collections import Counter

import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import col, desc, expr, spark_partition_id, when

from lendlens.functions.buckets import Bands
from lendlens.operators import counting, ordering, rows
from lendlens.operators.lookup import filter_by_id, salted_join
from lendlens.operators.materialize import (
    cached,
    collect_if_small,
    materialize_as_parquet,
    create_local_dataframe,
)
from tests.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_partition_share(df):
    records = df.withColumn("partition", spark_partition_id()).collect()
    return max(Counter(row.partition for row in records).values()) / len(records)


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(0)
    records = [
        (rng.choice(["hot"] * 6 + ["b", None]), i, rng.randrange(-3, 9))
        for i in range(400)
    ]
    totals = Counter()
    running_totals = Counter()
    expected = []
    for key, _, value in records:
        totals[key] += value
    for key, sort_key, value in reversed(records):
        running_totals[key] += value
        expected.append((key, sort_key, value, running_totals[key], totals[key]))
    df = create_local_dataframe(spark, records, "key string, i int, v int")
    assert_rows(ordering.with_running_totals(df, ["key"], [desc("i")], ["v"]), expected)


def test_row_numbering_spreads_single_group_across_partitions(spark):
    numbered = ordering.with_position(spark.range(4000), [], ["id"])
    assert_rows(numbered, [(i, i + 1, 4000) for i in range(4000)])
    assert largest_partition_share(numbered) < 0.25


def test_ranking_breaks_ties_by_code_point_with_nulls_last(spark):
    counts = [(None, 1), ("\U0001f600", 1), ("Ａ", 1), ("", 1), ("z", 2)]
    ranked = ordering.rank_by_count(
        create_local_dataframe(spark, counts, "key string, n bigint"), "key"
    )
    ordered_keys = [row.key for row in ranked.orderBy("position").collect()]
    assert ordered_keys == ["z", "", "Ａ", "\U0001f600", None]


def test_top_per_group_limits_before_shuffle(spark, capsys):
    df = spark.range(100).withColumn("key", col("id") % 2)
    top = ordering.top_per_group(df, ["key"], ["id"], 2)
    top.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
    assert_rows(top, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])


def test_first_rows_sorts_nulls_first_and_keeps_duplicates(spark):
    df = create_local_dataframe(spark, [("b",), ("a",), (None,), ("a",)], "x string")
    assert_rows(ordering.first_rows(df, ["x"], n=3), [(1, None), (2, "a"), (3, "a")])


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows are exact duplicates and some keys are null."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id"))
    return spark.range(4000, numPartitions=8).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 4000, 3).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert_rows(
        salted_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(4000).select(
        col("id").alias("key"), col("id").alias("value")
    )
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 0.5
    assert largest_partition_share(salted_join(skewed, lookup_df, ["key"])) < 0.3


def test_salted_join_spreads_hot_key_from_single_input_partition(spark):
    single_partition_df = spark.range(4000, numPartitions=1).withColumn(
        "key", expr("id div 3900")
    )
    lookup_df = spark.range(2).select(
        col("id").alias("key"), (col("id") + 7).alias("value")
    )
    joined = salted_join(single_partition_df, lookup_df, ["key"], spread_by=["id"])
    assert_rows(joined, [(i, i // 3900, i // 3900 + 7) for i in range(4000)])
    assert largest_partition_share(joined) < 0.4


@pytest.mark.parametrize(("max_broadcast", "is_broadcast"), [(3, True), (2, False)])
def test_filter_by_id_broadcasts_only_within_limit(
    spark, capsys, max_broadcast, is_broadcast
):
    matched_df, unmatched_df = (
        filter_by_id(spark.range(5), spark.range(3), keep, max_broadcast)
        for keep in (True, False)
    )
    matched_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert_rows(matched_df, zip([0, 1, 2]))
    assert_rows(unmatched_df, zip([3, 4]))


def test_count_listed_values_keeps_zero_counts_and_drops_unlisted_values(spark):
    df = create_local_dataframe(
        spark, zip(["A", "A", "A", "C", "H", "a", None]), "x string"
    )
    counts = counting.with_percentage(
        counting.count_listed_values(df, "x", ["A", "B", "C"])
    )
    assert_rows(counts, [("A", 3, 75.0), ("B", 0, 0.0), ("C", 1, 25.0)])


def test_sparse_and_dense_histograms_handle_bin_edges_differently(spark):
    df = create_local_dataframe(spark, zip([0.0, 9.5, 30.0, -1.0, None]), "x double")
    expected_sparse = [(-10, 0, 1), (0, 10, 1), (10, 20, 1), (30, 40, 1)]
    assert_rows(counting.sparse_histogram(df, "x", 10), expected_sparse)
    expected_dense = [(0, 10, 2), (10, 20, 0), (20, 30, 0)]
    assert_rows(counting.dense_histogram(df, "x", Bands(0, 10, 3)), expected_dense)


def test_filters_never_match_null_or_nan(spark):
    df = create_local_dataframe(spark, zip([5.0, 6.0, 7.0, math.nan, None]), "x double")
    assert_rows(rows.where_above(df, "x", 5), [(6.0,), (7.0,)])
    assert_rows(rows.where_in_range(df, "x", 5, 7), [(5.0,), (6.0,)])
    assert_rows(rows.where_equal(df, {"x": 7}), [(7.0,)])


def test_fill_missing_values_preserves_empty_strings(spark):
    df = create_local_dataframe(
        spark, [(None, None), (math.nan, "")], "x double, s string"
    )
    assert_rows(rows.fill_missing_values(df), [(-1.0, "-1"), (-1.0, "")])


def test_collect_if_small_respects_row_limit(spark):
    assert len(collect_if_small(spark.range(3), 3)) == 3
    assert collect_if_small(spark.range(4), 3) is None


def test_nested_cached_unpersists_only_on_outermost_exit(spark):
    df = spark.range(17)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel != StorageLevel.NONE
    assert df.storageLevel == StorageLevel.NONE


def test_partitioned_materialization_preserves_rows_and_column_order(spark):
    records = [("A", 1), ("B", 2), ("B", 2)]
    assert_rows(
        materialize_as_parquet(
            create_local_dataframe(spark, records, "key string, v int"), ["key"]
        ),
        records,
    )
