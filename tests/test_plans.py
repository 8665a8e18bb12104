"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from lendlens.plans import evaluation, features, loading, portfolio, reports, similarity


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(query, mode="formatted"):
        query(spark, small_tables).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        reports.industry_ranking,
        reports.employer_share,
        reports.portfolio_profile,
        loading.reconcile_lines_with_loans,
        portfolio.borrower_loan_history,
        portfolio.portfolio_drift,
        evaluation.roc_curve,
        evaluation.scorecard_disagreement,
        similarity.profile_neighbours,
    ],
)
def test_plans_avoid_nested_loop_joins_and_python_udfs(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        reports.borrower_interest,
        reports.tenured_borrowers,
        loading.load_headered_csv,
        portfolio.implied_interest_rate,
        features.feature_vectors,
        similarity.nearest_profile,
    ],
)
def test_row_wise_jobs_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


def test_segment_filter_is_pushed_down_to_scan(plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*)\]", plan_of(portfolio.segment_extract)
    )
    assert (
        "EqualTo(class,C)" in pushed_filters
        and "LessThan(total_loan,20000.0)" in pushed_filters
    )


def test_scan_prunes_unused_columns(plan_of):
    schemas = re.findall("ReadSchema: (.*)", plan_of(portfolio.grade_amount_grid))
    assert schemas == ["struct<total_loan:double,class:string,is_default:int>"]


def test_filters_do_not_duplicate_split_expression(plan_of):
    assert plan_of(reports.tenured_borrowers).count("split(") == 1


@pytest.mark.parametrize(
    "query",
    [loading.load_headered_csv, features.prepared_loans, features.feature_vectors],
)
def test_wide_projections_stay_under_jit_method_size_limit(spark, plan_of, query):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(query, "codegen"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(map(int, method_sizes)) < 8000
