"""Small hand-calculated examples that illustrate the analyses. All rows are synthetic."""

import datetime
import math
import random

import pytest

from lendlens.book.changes import compute_grade_transitions
from lendlens.evaluation import bands, isotonic
from lendlens.operators.materialize import create_local_dataframe
from lendlens.portfolio import borrowers, cash_flows, segments, trends
from lendlens.quality import columns, lines, repeats
from lendlens.schema import CHANGE_SCHEMA, LINE_SCHEMA
from tests.comparing import assert_rows
from tests.samples import make_change, make_df, make_loan_line, loan


def make_scores_df(spark, *scores_and_labels):
    rows = [("card", index, *pair) for index, pair in enumerate(scores_and_labels)]
    return create_local_dataframe(
        spark, rows, "card string, number int, score double, is_default int"
    )


def test_tied_scores_are_assigned_to_deciles_by_tiebreaker(spark):
    scores_df = make_scores_df(spark, (0.5, 0), (0.5, 1), (0.9, 1))
    lift_df = bands.compute_decile_lift(scores_df, ["card"], "number").select(
        "decile", "lift", "captured_share"
    )
    assert_rows(lift_df, [(1, 1.5, 0.5), (4, 0.0, 0.5), (7, 1.5, 1.0)])


@pytest.mark.parametrize("stretch", [2, 10_000])
def test_isotonic_recalibration_matches_max_min_formula(spark, stretch):
    rng = random.Random(0)
    rows = [
        (step / 40, int(rng.random() < step / 40))
        for step in rng.choices(range(40), k=300)
    ]
    label_groups = [
        [label for row_score, label in rows if row_score == score]
        for score in sorted(dict(rows))
    ]

    def compute_pooled_rate(first, last):
        labels = sum(label_groups[first : last + 1], [])
        return sum(labels) / len(labels)

    def compute_calibrated_score(index):
        return max(
            min(compute_pooled_rate(i, j) for j in range(index, len(label_groups)))
            for i in range(index + 1)
        )

    expected = [
        (
            "card",
            score,
            len(label_groups[index]),
            sum(label_groups[index]),
            compute_calibrated_score(index),
        )
        for index, score in enumerate(sorted(dict(rows)))
    ]
    assert_rows(
        isotonic.recalibrate(make_scores_df(spark, *rows), ["card"], stretch), expected
    )
    assert_rows(isotonic.recalibrate(make_scores_df(spark), ["card"], stretch), [])


def test_weight_of_evidence_is_zero_without_valid_labels_and_positive_without_defaults(
    spark,
):
    labels_by_grade = {"A": [0], "B": [0, 0, 0, 1], "C": [None, -1]}
    loans = [
        loan(1, grade=grade, is_default=y)
        for grade, labels in labels_by_grade.items()
        for y in labels
    ]
    woe_df = segments.compute_weight_of_evidence(make_df(spark, loans)).filter(
        "factor = 'class'"
    )
    expected = [
        ("A", math.log(1.8 / 4 / 0.2)),
        ("B", math.log(3.8 / 4 / 1.2)),
        ("C", 0.0),
    ]
    assert_rows(woe_df.select("category", "weight"), expected)


def test_grade_transitions_report_new_and_ungraded_loans_separately(spark):
    book_df = make_df(
        spark, [loan(1, grade="?"), loan(2, grade=None), loan(2, grade="C"), loan(9)]
    )
    changes = [
        make_change(1, "amend", 0, 1),
        make_change(2, "cancel", 0, 2),
        make_change(3, "issue", 0, 3),
    ]
    changes.append(make_change(4, "issue", 0, 4, grade="a"))
    expected = [("ungraded", "A", 1, 1.0), ("C", "cancelled", 1, 1.0)]
    expected += [("new", "A", 1, 0.5), ("new", "ungraded", 1, 0.5)]
    assert_rows(
        compute_grade_transitions(book_df, make_df(spark, changes, CHANGE_SCHEMA)),
        expected,
    )


def test_amortization_ends_with_early_payoff_or_balloon_payment(spark):
    terms = {"year_of_loan": 1, "total_loan": 1000.0, "issue_date": "2018-11-30"}
    early_payoff_loan = loan(1, interest=12.0, monthly_payment=610.0, **terms)
    balloon_loan = loan(2, interest=0.0, monthly_payment=10.0, **terms)
    cash_flows_df = cash_flows.compute_monthly_cash_flows(
        make_df(spark, [early_payoff_loan, balloon_loan, loan(3, interest=math.nan)])
    )
    expected = [(2018, 12, 2, 10.0, 610.0, 1390.0), (2019, 1, 2, 4.0, 410.0, 980.0)]
    expected += [
        (2019, month, 2, 0.0, 10.0, 990.0 - 10 * month) for month in range(2, 11)
    ]
    assert_rows(cash_flows_df, [*expected, (2019, 11, 2, 0.0, 890.0, 0.0)])


def test_loan_history_deduplicates_loans_and_uses_only_prior_days(spark):
    start_date = datetime.date(2016, 1, 1)
    days_and_amounts = {1: (0, 100.0), 2: (0, math.nan), 3: (360, 5.0), 4: (361, 7.0)}
    loans = [
        loan(
            loan_id,
            issue_date=str(start_date + datetime.timedelta(days)),
            total_loan=amount,
        )
        for loan_id, (days, amount) in days_and_amounts.items()
    ]
    later_duplicate = loan(1, issue_date="2018-1-1", total_loan=200.0)
    history_df = borrowers.compute_loan_history(
        make_df(spark, [*loans, later_duplicate])
    )
    expected_first_day = [(1, 0, 0.0, 0, None), (2, 0, 0.0, 0, None)]
    expected_later_days = [(3, 2, 200.0, 2, 360), (4, 3, 205.0, 1, 1)]
    assert_rows(
        history_df.drop("user_id", "issue_day"),
        expected_first_day + expected_later_days,
    )


def test_psi_is_finite_when_category_is_missing_from_one_dataset(spark):
    book_df = make_df(spark, [loan(1)])
    new_loans_df = make_df(spark, [loan(2), loan(3, grade="B")])
    drift_df = (
        trends.compute_psi(book_df, new_loans_df)
        .filter("series = 'class'")
        .select("label", "drift")
    )
    assert_rows(drift_df, [("A", -0.5 * math.log(0.5)), ("B", 0.4999 * math.log(5000))])


def test_numeric_summary_uses_lower_median_of_finite_values(spark):
    df = create_local_dataframe(spark, zip([1.0, 3.0, math.inf]), "x double")
    expected = ("x", 2, 1.0, 3.0, 1.0, 2.0, math.sqrt(2), 1.0, 2.0)
    assert_rows(columns.summarize_numeric_columns(df, ["x"]), [expected])


def test_duplicate_audit_treats_nans_as_equal_and_null_as_distinct_from_values(spark):
    exact_duplicates = [loan(1, f0=math.nan)] * 2
    conflicting_rows = [loan(2), loan(2, industry="milling", user_id=None), loan(2)]
    audit_df = repeats.audit_duplicates(
        make_df(spark, [*exact_duplicates, *conflicting_rows, loan(3)])
    )
    assert_rows(audit_df, [(1, 2, 1, ""), (2, 3, 2, "user_id,industry")])


def test_reconcile_requires_all_compared_fields_to_match_same_row(spark):
    loans = [
        loan(1, grade="A", total_loan=1.0),
        loan(1, grade=None, total_loan=math.nan),
    ]
    raw_lines = [
        make_loan_line(1, grade="", total_loan="n/a"),
        make_loan_line(1, grade="", total_loan=1),
        make_loan_line(2),
        "1,2",
    ]
    line_records = [
        {"line_id": line_id, "line": line} for line_id, line in enumerate(raw_lines)
    ]
    result_df = lines.reconcile(
        make_df(spark, line_records, LINE_SCHEMA), make_df(spark, loans)
    )
    expected = [(1, 1, "differs"), (2, 2, "not_in_book"), (3, None, "unreadable")]
    assert_rows(result_df.drop("file_name"), expected)
