"""Tests that streaming results match batch results regardless of micro-batching or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendlens.book.totals import read_grade_mix
from lendlens.features.split import TrainTestSplit
from lendlens.models.scoring import DefaultModel
from lendlens.models.serving import predict_default_risk
from lendlens.plans import reports_sql, streams_sql
from lendlens.schema import CHANGE_SCHEMA, NEW_LOAN_SCHEMA, TABLE_SCHEMAS
from lendlens.session import get_shuffle_partitions
from lendlens.sources.folders import Folder
from lendlens.sources.tables import read_table, table_path
from lendlens.streaming import feed_reports as feed
from lendlens.streaming import line_reports as lines
from lendlens.streaming import retraining, scorecards, scoring
from lendlens.streaming.runtime import StreamJob, stream_lines, stream_parquet
from tests.comparing import assert_matches_sql, assert_rows
from tests.samples import (
    make_change,
    make_df,
    make_loan_line,
    loan,
    write_parquet,
    write_text,
)


class StreamingJobHarness:
    """Feeds a table to a streaming job as three files, restarting the job for each file."""

    def __init__(self, spark, tables, work_dir):
        self._spark = spark
        self._tables = tables
        self._inbox = work_dir / "inbox"
        self._inbox.mkdir()
        self.job = StreamJob(str(work_dir / "job"), state_partitions=2)

    def feed(self, table_name, start_query, *args, crash=True):
        """Stream the table. With ``crash``, fail once between publishing and committing a batch."""
        table = pq.read_table(table_path(self._tables, table_name))
        source_df = stream_parquet(
            self._spark, str(self._inbox), TABLE_SCHEMAS[table_name]
        )
        for batch_index in range(3):
            batch = table.take(list(range(batch_index, len(table), 3)))
            pq.write_table(batch, self._inbox / f"{batch_index}.parquet")
            if batch_index == 1 and crash:
                with pytest.MonkeyPatch.context() as patch:
                    patch.setattr(
                        Folder, "rename_to", _inject_crash_after(Folder.rename_to)
                    )
                    with pytest.raises(StreamingQueryException, match="crashed"):
                        start_query(source_df, self.job, *args).awaitTermination()
            else:
                start_query(source_df, self.job, *args).awaitTermination()
        return self.job.root


def _inject_crash_after(func):
    def wrapper(*args):
        func(*args)
        raise OSError("crashed")

    return wrapper


@pytest.fixture
def arrivals(spark, odd_tables, tmp_path):
    return StreamingJobHarness(spark, odd_tables, tmp_path)


def test_industry_ranking(spark, arrivals, odd_tables):
    root = arrivals.feed("loan_lines", lines.start_industry_ranking)
    ranking_df = lines.read_industry_ranking(spark, root)
    assert_matches_sql(ranking_df, reports_sql.INDUSTRY_RANKING, odd_tables)


def test_amount_histogram(spark, arrivals, odd_tables):
    root = arrivals.feed("loan_lines", lines.start_amount_histogram)
    histogram_df = lines.read_amount_histogram(spark, root)
    assert_matches_sql(histogram_df, streams_sql.AMOUNT_COUNTS, odd_tables)


def test_job_sets_state_partitions_without_changing_session_config(spark, tmp_path):
    input_dir = Path(
        write_text(tmp_path / "inbox" / "book.txt", [make_loan_line()])
    ).parent
    job = StreamJob(str(tmp_path / "job"), state_partitions=3)
    query = lines.start_borrower_totals(stream_lines(spark, str(input_dir)), job)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert get_shuffle_partitions(spark) == 8


def test_borrower_totals(spark, arrivals, odd_tables):
    root = arrivals.feed("loan_lines", lines.start_borrower_totals)
    totals_df = lines.read_borrower_totals(spark, root)
    assert_matches_sql(totals_df, streams_sql.INTEREST_PER_BORROWER, odd_tables)


def test_tenured_borrowers_ignore_uncommitted_files(spark, arrivals, odd_tables):
    root = arrivals.feed("loan_lines", lines.start_tenured_borrowers, crash=False)
    Path(root, "tenured", "part-unfinished.csv").write_text("1,1,1,9\n")
    tenured_df = lines.read_tenured_borrowers(spark, root)
    assert_matches_sql(tenured_df, reports_sql.TENURED_LINES, odd_tables)


def test_daily_issues_and_late_records(spark, arrivals, odd_tables):
    root = arrivals.feed("loan_changes", feed.start_daily_issues)
    assert_matches_sql(
        feed.read_daily_issues(spark, root), streams_sql.DAILY_ISSUES, odd_tables
    )
    late_ids_sql = """
        SELECT DISTINCT change_id FROM loan_changes
        WHERE change_type = 'issue' AND received_at > changed_at + INTERVAL 24 HOURS"""
    assert_matches_sql(
        feed.read_late_issues(spark, root).select("change_id"), late_ids_sql, odd_tables
    )


def test_grade_mix(spark, arrivals, odd_tables):
    root = arrivals.feed(
        "loan_changes", feed.start_grade_mix, table_path(odd_tables, "loans")
    )
    assert_matches_sql(
        read_grade_mix(spark, root), streams_sql.CURRENT_GRADE_MIX, odd_tables
    )


def test_monthly_scorecard_metrics(spark, arrivals, odd_tables):
    root = arrivals.feed("risk_scores", scorecards.start_monthly_metrics)
    metrics_df = scorecards.read_monthly_metrics(spark, root)
    assert_matches_sql(metrics_df, streams_sql.MONTHLY_METRICS, odd_tables)


def test_saved_model_scores_each_loan_exactly_once(
    spark, arrivals, odd_tables, small_tables
):
    root = arrivals.feed(
        "new_loans", scoring.start_scoring, table_path(small_tables, "loans")
    )
    model = DefaultModel.load(spark, f"{root}/model")
    expected = predict_default_risk(
        model, read_table(spark, odd_tables, "new_loans")
    ).collect()
    assert all(0 <= row.probability <= 1 for row in expected)
    assert_rows(scoring.read_scores(spark, root), expected)


def test_retrained_model_is_promoted_only_if_auc_improves(spark, tmp_path):
    # No feature predicts default in the initial loan book; f0 is predictive in later loans.
    book_path = write_parquet(
        tmp_path / "book.parquet", [loan(i, is_default=i % 2) for i in range(60)]
    )
    predictive_changes = [
        make_change(i, "amend", 0, i, is_default=i % 2, f0=i % 2 * 9.0)
        for i in range(100, 300)
    ]
    stale_changes = [make_change(1000, "amend", -1, 100, is_default=1)]
    held_out_id = (
        TrainTestSplit()
        .apply(make_df(spark, map(loan, range(300, 330))))[1]
        .first()
        .loan_id
    )
    single_outcome_batch = [
        make_change(1001, "issue", 0, held_out_id),
        make_change(1002, "cancel", 0, 999),
    ]
    job = StreamJob(str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    for batch_index, batch in enumerate(
        [predictive_changes, predictive_changes + stale_changes, single_outcome_batch]
    ):
        write_parquet(input_dir / f"{batch_index}.parquet", batch, CHANGE_SCHEMA)
        changes_df = stream_parquet(spark, str(input_dir), CHANGE_SCHEMA)
        retraining.start_model_refresh(changes_df, job, book_path).awaitTermination()

    decisions_df = retraining.read_decisions(spark, job.root)
    initial, improved, replayed, unimproved = sorted(decisions_df.collect())
    assert initial.promoted and initial.serving_auc is None
    assert improved.promoted and improved.n_new_outcomes == 200
    assert improved.candidate_auc > 0.9 > improved.serving_auc
    assert (
        replayed.n_new_outcomes == 0
        and not replayed.retrained
        and not replayed.promoted
    )
    assert (
        unimproved.n_new_outcomes == 1
        and unimproved.retrained
        and not unimproved.promoted
    )
    assert unimproved.candidate_auc == unimproved.serving_auc
    applicants_df = make_df(spark, [loan(1, f0=0.0), loan(2, f0=9.0)], NEW_LOAN_SCHEMA)
    scored_df = retraining.load_serving_model(spark, job.root).score(applicants_df)
    assert_rows(scored_df.select("loan_id", "prediction"), [(1, 0), (2, 1)])


def test_retraining_does_not_group_and_sort_training_data(spark, tmp_path, monkeypatch):
    def fail_if_called(*_):
        pytest.fail("a logistic fit needs its rows in no particular order")

    monkeypatch.setattr("lendlens.models.training._dealt_by_value", fail_if_called)
    loans = [loan(i, is_default=i % 2, f0=i % 2 * 9.0) for i in range(60)]
    book_path = write_parquet(tmp_path / "book.parquet", loans)
    root = str(tmp_path / "job")
    retraining.ModelRefresh(spark, book_path, root).open()
    decisions_df = retraining.read_decisions(spark, root)
    assert_rows(decisions_df.select("candidate_auc", "promoted"), [(1.0, True)])


def test_retry_retrains_on_outcomes_merged_before_crash(spark, tmp_path):
    book_path = write_parquet(tmp_path / "book.parquet", [loan(1)])
    refresh = retraining.ModelRefresh(spark, book_path, str(tmp_path / "job"))
    refresh.open()
    batch_df = make_df(spark, [make_change(1, "amend", 0, loan_id=2)], CHANGE_SCHEMA)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="crashed"):
        patch.setattr(Folder, "rename_to", _inject_crash_after(Folder.rename_to))
        refresh.take_in(batch_df, 0)
    refresh.take_in(batch_df, 0)
    refresh.take_in(batch_df, 1)
    decisions_df = retraining.read_decisions(spark, str(tmp_path / "job"))
    expected = [(0, 0, True), (1, 1, True), (2, 0, False)]
    assert_rows(decisions_df.select("version", "n_new_outcomes", "retrained"), expected)
