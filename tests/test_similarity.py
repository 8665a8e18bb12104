"""Tests for the k-NN join against brute force, and for profile jobs with many profiles."""

import math
import random

import pytest

from lendlens.operators.materialize import create_local_dataframe
from lendlens.plans import similarity_sql
from lendlens.similarity import clusters, profiles
from lendlens.similarity.neighbours import PartitionConfig, find_nearest_neighbours
from lendlens.similarity.tasks import KnnSearch
from lendlens.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_rows

MANY_CELLS = PartitionConfig(smallest_cell=70, usual_cell=70)
CROWDED_CELLS = PartitionConfig(max_cells=2, points_per_task=40, queries_per_task=1)

POINT_GENERATORS = {
    "scattered": lambda rng: [rng.gauss(0, scale) for scale in (1, 10, 0.1)],
    "full_of_ties": lambda rng: [float(rng.randrange(7)) for _ in range(3)],
    "one_hot_spot": lambda rng: (
        [0.0] * 3 if rng.random() < 0.6 else [rng.expovariate(1) ** 5, 0.0, 1.0]
    ),
}


def brute_force_knn(queries, points, k):
    for query_id, query in queries:
        min_distances = {}
        for point_id, point in points:
            squared_dist = 0.0
            for a, b in zip(query, point, strict=True):
                squared_dist += (a - b) * (a - b)
            min_distances[point_id] = min(
                math.sqrt(squared_dist), min_distances.get(point_id, math.inf)
            )
        ranked = sorted(
            (distance, point_id) for point_id, distance in min_distances.items()
        )
        for rank, (distance, point_id) in enumerate(ranked[:k], start=1):
            yield query_id, point_id, distance, rank


def assert_matches_brute_force(spark, queries, points, k, config):
    def make_points_df(id_col, rows):
        flat_rows = [(key, *point) for key, point in rows]
        return create_local_dataframe(
            spark, flat_rows, f"{id_col} bigint, x double, y double, z double"
        )

    search = KnnSearch(("x", "y", "z"), ("query",), "point", k)
    result_df = find_nearest_neighbours(
        make_points_df("query", queries),
        make_points_df("point", points),
        search,
        config,
    )
    assert_rows(result_df, brute_force_knn(queries, points, k), tolerance=0)


@pytest.mark.parametrize("sizing", [MANY_CELLS, CROWDED_CELLS], ids=["many", "crowded"])
@pytest.mark.parametrize("shape", POINT_GENERATORS)
def test_knn_join_matches_brute_force(spark, shape, sizing):
    rng = random.Random(0)
    points = [
        (2**60 + rng.randrange(900), POINT_GENERATORS[shape](rng)) for _ in range(1500)
    ]
    queries = list(
        enumerate(
            [[1e6, -1e6, 0.0], *(POINT_GENERATORS[shape](rng) for _ in range(120))]
        )
    )
    assert_matches_brute_force(spark, queries, points, 5, sizing)


def test_knn_join_returns_all_ids_when_fewer_than_k(spark):
    points = [(i % 3, [float(i), 0.0, 0.0]) for i in range(600)]
    assert_matches_brute_force(
        spark, [(0, [300.2, 1.0, 0.0]), (1, [-5.0] * 3)], points, 5, MANY_CELLS
    )


def test_knn_join_returns_no_rows_for_empty_queries(spark):
    assert_matches_brute_force(spark, [], [(1, [0.0] * 3)], 5, MANY_CELLS)


@pytest.fixture
def loans(spark, odd_tables):
    return read_table(spark, odd_tables, "loans")


@pytest.fixture
def kept_profiles(spark, odd_tables):
    return read_table(spark, odd_tables, "loan_profiles")


def test_centroid_assignment_join_fallback_matches_sql(
    loans, kept_profiles, odd_tables
):
    points = profiles.select_behaviour_features(loans)
    centroids = profiles.get_valid_profiles(kept_profiles)
    assigned_df = profiles.assign_nearest_centroid(points, centroids, max_inline=1)
    result_df = assigned_df.select("loan_id", "profile_id", "distance")
    assert_matches_sql(result_df, similarity_sql.NEAREST_PROFILES, odd_tables)


def test_nearest_loans_join_fallback_matches_sql(loans, kept_profiles, odd_tables):
    result_df = profiles.find_nearest_loans(loans, kept_profiles, max_inline=1)
    assert_matches_sql(result_df, similarity_sql.PROFILE_NEIGHBOURS, odd_tables)


def test_kmeans_join_fallback_matches_inlined_result(loans, kept_profiles):
    inlined_rows = clusters.run_kmeans(loans, kept_profiles, iterations=1).collect()
    assert_rows(
        clusters.run_kmeans(loans, kept_profiles, iterations=1, max_inline=1),
        inlined_rows,
    )


def test_radius_pruning_preserves_all_neighbours(spark, medium_tables):
    tables = (
        read_table(spark, medium_tables, name) for name in ("loans", "loan_profiles")
    )
    result_df = profiles.find_nearest_loans(*tables)
    assert_matches_sql(result_df, similarity_sql.PROFILE_NEIGHBOURS, medium_tables)


def test_loans_are_unassigned_without_valid_profiles(loans, kept_profiles):
    invalid_df = kept_profiles.filter("profile_id < 2")
    unassigned_rows = [(row.loan_id, None, None) for row in loans.collect()]
    assert_rows(profiles.assign_profiles(loans, invalid_df), unassigned_rows)
    assert_rows(profiles.compute_distances_to_first_profile(loans, invalid_df), [])
    assert_rows(profiles.find_nearest_loans(loans, invalid_df), [])
    assert_rows(clusters.run_kmeans(loans, invalid_df, iterations=2), [])


def test_invalid_profiles_are_reported(spark, kept_profiles, tmp_path, caplog):
    expected = [(0, "no_traits"), (1, "wrong_length")]
    expected += [(profile_id, "missing_value") for profile_id in range(7, 11)]
    profiles.report_invalid_profiles(kept_profiles, f"{tmp_path}/out")
    assert_rows(spark.read.parquet(f"{tmp_path}/out").drop("profile_name"), expected)
    assert "6 profiles are unusable" in caplog.text
