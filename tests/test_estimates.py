"""Tests comparing sketches and numerical solvers against exact brute-force results."""

import math
import random
from bisect import bisect_left, bisect_right
from itertools import product

import pytest
from pyspark.sql.functions import col
from lendlens.operators.materialize import create_local_dataframe
from lendlens.plans import evaluation, evaluation_sql, portfolio
from lendlens.portfolio import sketches
from lendlens.portfolio.pricing import with_implied_rate
from tests.comparing import assert_rows, connect_duckdb

PRICING_SCHEMA = "total_loan double, year_of_loan int, monthly_payment double"


def solve_rate_by_bisection(principal, years, payment):
    lo, hi = 0.0, 2 * payment / principal
    for _ in range(200):
        rate = (lo + hi) / 2
        present_value = -payment * math.expm1(-12 * years * math.log1p(rate)) / rate
        lo, hi = (rate, hi) if present_value > principal else (lo, rate)
    return 1200 * rate


def test_implied_rate_matches_bisection_across_extreme_loan_terms(spark):
    interest_amounts = [1.01, *(10 ** (power / 3) for power in range(1, 36))]
    loan_terms = [
        (principal, years, (principal + interest) / (12 * years))
        for principal, years, interest in product(
            [1.0, 1e4, 1e9], [1, 5, 100], interest_amounts
        )
    ]
    solvable_loans = [loan for loan in loan_terms if 1 <= loan[2] <= 1e9]
    rates_df = with_implied_rate(
        create_local_dataframe(spark, solvable_loans, PRICING_SCHEMA)
    )
    assert_rows(
        rates_df,
        [(*loan, solve_rate_by_bisection(*loan)) for loan in solvable_loans],
        tolerance=1e-11,
    )


def test_implied_rate_is_null_for_unsolvable_loans(spark):
    loans = [
        (3600.0, 3, 100.0),
        (0.5, 3, 100.0),
        (math.nan, 3, 100.0),
        (3000.0, 101, 100.0),
    ]
    loans += [
        (3000.0, 0, 100.0),
        (3000.0, None, 100.0),
        (3000.0, 3, math.nan),
        (0.0, 3, 1e10),
    ]
    assert_rows(
        with_implied_rate(create_local_dataframe(spark, loans, PRICING_SCHEMA)),
        [(*x, None) for x in loans],
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark):
    rng = random.Random(0)
    loans = [
        (
            rng.choice(["A", "A", "B", "a", None]),
            rng.choice([1e4, rng.lognormvariate(9, 1) - 500]),
        )
        for _ in range(60_000)
    ]
    invalid_loans = [
        ("G", invalid_amount) for invalid_amount in (None, math.nan, math.inf)
    ]
    loans_df = create_local_dataframe(
        spark, loans + invalid_loans, "class string, total_loan double"
    )
    amounts = {
        g: sorted(x for grade, x in loans if g in (grade, "all"))
        for g in ("A", "B", "all")
    }
    quantiles = sketches.estimate_amount_quantiles(loans_df).collect()
    assert {row[:2] for row in quantiles} == set(product(amounts, sketches.PERCENTILES))
    for grade, percentile, n, amount in quantiles:
        lower_rank = bisect_left(amounts[grade], amount)
        upper_rank = bisect_right(amounts[grade], amount)
        assert n == len(amounts[grade]) and lower_rank < upper_rank
        assert lower_rank - 0.001 * n <= percentile / 100 * n <= upper_rank + 0.001 * n


def test_approx_distinct_borrowers_is_within_five_percent(spark):
    loans_df = spark.range(300_000).selectExpr(
        "element_at(array('Big', 'BIG', '', null), int(id % 4) + 1) AS industry",
        "CASE WHEN id % 4 < 2 THEN id % 200000 WHEN id % 4 = 2 THEN id % 3 END AS user_id",
    )
    estimates_df = sketches.estimate_distinct_borrowers(loans_df).withColumn(
        "borrowers", col("borrowers") * 1.0
    )
    expected = [("big", 150_000, 100_000.0), ("", 75_000, 3.0), (None, 75_000, 0.0)]
    assert_rows(estimates_df, expected, tolerance=0.05)


def test_finds_heavy_hitters_among_many_infrequent_keys(spark):
    repeated_key_cases = (
        "WHEN id % 3 = 1 THEN -1 WHEN id % 249 = 0 THEN -2 WHEN id % 399 = 2 THEN -3"
    )
    loans_df = spark.range(99_600).selectExpr(
        f"CASE {repeated_key_cases} ELSE id END AS user_id"
    )
    assert_rows(
        sketches.find_heavy_hitters(loans_df), [(-1, 33_200, 99_600), (-2, 400, 99_600)]
    )


def test_approx_auc_matches_exact_auc_on_edge_case_scores(spark, odd_tables):
    expected = connect_duckdb(odd_tables).sql(evaluation_sql.ROC_AUC).fetchall()
    assert_rows(evaluation.approx_roc_auc(spark, odd_tables), expected, tolerance=0.001)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.approx_roc_auc,
        portfolio.approx_amount_quantiles,
        portfolio.approx_distinct_borrowers,
        portfolio.implied_interest_rate,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
