"""Tests for borrower histories: consistent metrics across account sizes, and shuffle volume."""

import datetime
import math

import pytest
from pyspark.sql.functions import spark_partition_id

from lendlens.operators.materialize import create_local_dataframe
from lendlens.portfolio.borrowers import compute_loan_history
from tests.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "user_id bigint, loan_id bigint, issue_date string, total_loan double"
BROKER_USER_ID = 0


def date_from_offset(days):
    return datetime.date(2016, 1, 1) + datetime.timedelta(days)


def count_shuffled_rows(plan):
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_unskewed_loans_are_shuffled_once_after_deduplication(spark):
    loans = [(i % 1000, i, str(date_from_offset(i)), 1.0) for i in range(3000)]
    history_df = compute_loan_history(create_local_dataframe(spark, loans, SCHEMA))
    assert len(history_df.collect()) == 3000
    assert (
        3000
        <= count_shuffled_rows(history_df._jdf.queryExecution().executedPlan())
        < 3600
    )


def test_hot_key_is_spread_across_partitions_even_within_one_day(spark):
    loans = [
        (BROKER_USER_ID, i, str(date_from_offset(min(i, 1))), 5.0) for i in range(3000)
    ]
    history_df = compute_loan_history(create_local_dataframe(spark, loans, SCHEMA))
    second_day_rows = [
        (BROKER_USER_ID, i, date_from_offset(1), 1, 5.0, 1, 1) for i in range(1, 3000)
    ]
    assert_rows(
        history_df,
        [(BROKER_USER_ID, 0, date_from_offset(0), 0, 0.0, 0, None), *second_day_rows],
    )
    partition_counts = history_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 0.5 * len(loans)


def test_edge_case_metrics_match_for_hot_and_regular_keys(spark):
    # Synthetic edge cases: duplicates, null IDs, invalid amounts and unparseable dates.
    edge_case_rows = [
        *[(1, str(date_from_offset(0)), 100.0)] * 2,
        *(
            (1, "2018-1-1", 200.0),
            (2, str(date_from_offset(0)), math.nan),
            (3, str(date_from_offset(360)), None),
        ),
        *(
            (None, str(date_from_offset(361)), -7.0),
            (None, str(date_from_offset(400)), math.inf),
            (4, str(date_from_offset(361)), 2.5),
        ),
        *(
            (5, str(date_from_offset(900)), 1.0),
            (5, "2015-02-30", 9.0),
            (6, None, 9.0),
            (7, "", 9.0),
        ),
    ]
    expected_metrics = [
        *[(loan_id, date_from_offset(0), 0, 0.0, 0, None) for loan_id in (1, 2)],
        (3, date_from_offset(360), 2, 200.0, 2, 360),
        *[(loan_id, date_from_offset(361), 3, 200.0, 1, 1) for loan_id in (None, 4)],
        (5, date_from_offset(900), 5, 195.5, 0, 539),
    ]
    user_ids = [BROKER_USER_ID, *range(1, 100)]
    broker_loan_ids = range(10, 500)
    loans = [(user_id, *row) for user_id in (*user_ids, None) for row in edge_case_rows]
    loans += [
        (BROKER_USER_ID, i, str(date_from_offset(901)), 1.0) for i in broker_loan_ids
    ]
    expected = [(user_id, *row) for user_id in user_ids for row in expected_metrics]
    expected += [
        (BROKER_USER_ID, i, date_from_offset(901), 6, 196.5, 1, 1)
        for i in broker_loan_ids
    ]
    assert_rows(
        compute_loan_history(create_local_dataframe(spark, loans, SCHEMA)),
        expected,
        tolerance=0,
    )


@pytest.mark.parametrize("loans", [[], [(None, 1, "2016-1-1", 1.0), (1, 2, None, 1.0)]])
def test_history_is_empty_without_valid_loans(spark, loans):
    assert_rows(compute_loan_history(create_local_dataframe(spark, loans, SCHEMA)), [])
