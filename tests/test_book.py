"""Tests for merging change batches into the stored loan book and its aggregates."""

import datetime
import itertools

import pytest

from lendlens.book.history import LoanHistory
from lendlens.book.stored import StoredBook
from lendlens.book.totals import GradeTotals, IndustryCounts, read_grade_mix
from lendlens.schema import CHANGE_SCHEMA
from lendlens.sources.folders import Folder
from tests.comparing import assert_rows
from tests.samples import BASE_TIMESTAMP, make_change, make_df, loan, write_parquet

INITIAL_LOANS = [
    loan(1),
    loan(1),
    loan(2),
    loan(3),
    loan(4, industry=None),
    loan(4, industry=None),
]

# Loan 2's amendment predates its cancellation. Loan 3's ties on timestamp and has the higher change_id.
CHANGE_BATCHES = [
    [
        make_change(10, "amend", 1, loan_id=1, industry="Old", total_loan=1e300),
        make_change(11, "cancel", 5, loan_id=2),
        make_change(12, "cancel", 5, loan_id=3),
    ],
    [
        make_change(
            13, "amend", 2, loan_id=1, industry="NEW", grade="B", total_loan=0.1
        ),
        make_change(14, "amend", 4, loan_id=2, industry="Stale"),
        make_change(15, "amend", 5, loan_id=3, industry="Revived"),
        *[
            make_change(
                16, "issue", 6, loan_id=5, industry="new", grade="B", total_loan=0.2
            )
        ]
        * 2,
    ],
]
EXPECTED_MERGED_ROWS = [
    (1, "NEW", 13),
    (3, "Revived", 15),
    (4, None, None),
    (4, None, None),
    (5, "new", 16),
]

parametrize_batch_order = pytest.mark.parametrize(
    "deliveries", list(itertools.permutations(CHANGE_BATCHES))
)


@pytest.fixture
def paths(tmp_path):
    return write_parquet(tmp_path / "opening.parquet", INITIAL_LOANS), str(
        tmp_path / "root"
    )


def read_compared_columns(book):
    return book.read().select("loan_id", "industry", "change_id")


@parametrize_batch_order
def test_merge_keeps_latest_change_and_is_idempotent(spark, paths, deliveries):
    for batch in deliveries * 2:
        StoredBook(spark, *paths).merge(make_df(spark, batch, CHANGE_SCHEMA))
    book = StoredBook(spark, *paths)
    assert_rows(read_compared_columns(book), EXPECTED_MERGED_ROWS)
    assert book.versions.numbers() == [0, 1]


def test_failed_merge_preserves_previous_version_and_can_be_retried(spark, paths):
    first_batch_df, second_batch_df = (
        make_df(spark, batch, CHANGE_SCHEMA) for batch in CHANGE_BATCHES
    )
    book = StoredBook(spark, *paths)
    book.merge(first_batch_df)
    previous_rows = read_compared_columns(book).collect()

    def fail_rename(*_):
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "rename_to", fail_rename)
        book.merge(second_batch_df)
    assert_rows(read_compared_columns(book), previous_rows)
    book.merge(second_batch_df)
    assert_rows(read_compared_columns(book), EXPECTED_MERGED_ROWS)


@parametrize_batch_order
def test_incremental_industry_counts_match_full_recompute(spark, paths, deliveries):
    counts = IndustryCounts(spark, *paths)
    for batch in deliveries:
        counts.refresh(make_df(spark, batch, CHANGE_SCHEMA))
    expected = [("new", 2), ("revived", 1), (None, 2)]
    replay_df = counts.refresh(make_df(spark, deliveries[0], CHANGE_SCHEMA))
    assert_rows(replay_df, [(industry, n, 0, 0, n) for industry, n in expected])
    assert_rows(counts.read(), expected)


@parametrize_batch_order
def test_retracting_huge_amount_does_not_lose_precision(spark, paths, deliveries):
    for batch in deliveries:
        GradeTotals(spark, *paths).refresh(make_df(spark, batch, CHANGE_SCHEMA))
    grade_mix_df = read_grade_mix(spark, paths[1]).filter("n > 0")
    assert_rows(
        grade_mix_df, [("A", 3, 9000.0, 60.0), ("B", 2, 0.3, 40.0)], tolerance=0
    )


def test_small_batch_rewrites_one_partition_and_read_needs_no_join(
    spark, tmp_path, capsys
):
    initial_path = write_parquet(tmp_path / "opening.parquet", map(loan, range(400)))
    book = StoredBook(spark, initial_path, str(tmp_path / "root"), rows_per_part=20)
    book.merge(make_df(spark, [make_change(1, "cancel", 0, loan_id=7)], CHANGE_SCHEMA))
    merge_plan = book.plan(
        make_df(spark, [make_change(2, "amend", 0, 8, industry="New")], CHANGE_SCHEMA)
    )
    assert (
        len(merge_plan.touched.rows.inputFiles()) == 1
        and merge_plan.touched.rows.count() < 40
    )
    book.commit(merge_plan)
    assert len(list(tmp_path.glob("root/version-*1/rows/part=*"))) == 1

    unchanged_rows = [
        (loan_id, "Milling", None) for loan_id in range(400) if loan_id not in (7, 8)
    ]
    assert_rows(read_compared_columns(book), [*unchanged_rows, (8, "New", 2)])
    book.read().explain()
    physical_plan = capsys.readouterr().out
    assert "Exchange" not in physical_plan and "Join" not in physical_plan


@parametrize_batch_order
def test_history_applies_late_arriving_changes_and_is_idempotent(
    spark, paths, deliveries
):
    def at_hour(hour):
        return BASE_TIMESTAMP + datetime.timedelta(hours=hour)

    history = LoanHistory(spark, *paths, rows_per_part=1)
    for batch in [*deliveries, deliveries[0]]:
        history.record(make_df(spark, batch, CHANGE_SCHEMA))
    expected_intervals = [
        *[(1, None, None, at_hour(1))] * 2,
        (1, 10, at_hour(1), at_hour(2)),
        (1, 13, at_hour(2), None),
        (2, None, None, at_hour(4)),
        (2, 14, at_hour(4), at_hour(5)),
        (3, None, None, at_hour(5)),
        (3, 15, at_hour(5), None),
        *[(4, None, None, None)] * 2,
        (5, 16, at_hour(6), None),
    ]
    assert_rows(
        history.read().select("loan_id", "change_id", "valid_from", "valid_to"),
        expected_intervals,
    )
    assert history.versions.numbers() == [0, 1]
    expected_at_hour_4 = [(1, 13), (2, 14), (3, None), (4, None), (4, None)]
    assert_rows(
        history.as_of(at_hour(4)).select("loan_id", "change_id"), expected_at_hour_4
    )
    assert_rows(
        history.as_of(at_hour(9)).select("loan_id", "industry", "change_id"),
        EXPECTED_MERGED_ROWS,
    )
