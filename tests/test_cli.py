"""End-to-end tests for the CLI commands. The malformed input lines are synthetic."""

import csv
from pathlib import Path

import pytest

from lendlens.book.export import read_export
from lendlens.cli import main
from lendlens.plans.catalog import QUERIES
from lendlens.reports import batch
from lendlens.schema import CHANGE_SCHEMA, PROFILE_SCHEMA
from lendlens.sources.headered import read_loan_csv
from tests.comparing import assert_rows
from tests.samples import (
    HEADER,
    make_change,
    make_loan_line,
    loan,
    write_parquet,
    write_text,
    read_output_lines,
)

pytestmark = pytest.mark.usefixtures("spark")

LINES = [
    make_loan_line(1, industry="IT", total_loan=999.5, work_year="10+ years"),
    make_loan_line(
        2, industry="it", user_id=None, work_year="6 years", employer_type=" Guild"
    ),
    make_loan_line(3, industry="金融", total_loan=12000.0, work_year="5 years"),
    "cut,off",
]
EXPECTED_REPORTS = {
    "industry_ranking": ["it\t2", "金融\t1", "\\N\t1"],
    "amount_distribution": ["((1000,2000),1)", "((3000,4000),1)", "((12000,13000),1)"],
    "employer_share": [" Guild,0.25", ",0.25", "Guild,0.5"],
    "borrower_interest": ["1,2618.5", '"",618.0', "1,-8382.0", "off,"],
    "tenured_borrowers": ["1,1,10", '"",1,6'],
}


def run(*args: object) -> int:
    return main([str(arg) for arg in args])


def assert_report(output_dir: Path, report: str) -> None:
    lines = read_output_lines(output_dir)
    assert (sorted(lines) if report == "employer_share" else lines) == EXPECTED_REPORTS[
        report
    ]


@pytest.fixture
def text_file(tmp_path):
    return write_text(tmp_path / "in" / "book.txt", LINES)


@pytest.fixture
def book(tmp_path):
    loans = [loan(1), loan(2, industry="Rope, Net", f0=None)]
    return write_parquet(tmp_path / "loans.parquet", loans)


@pytest.mark.parametrize("report", EXPECTED_REPORTS)
def test_report_matches_expected_format_and_only_histogram_overwrites(
    tmp_path, text_file, report
):
    command = (report.replace("_", "-"), text_file, tmp_path / "out")
    assert run(*command) == 0
    assert run(*command) == (0 if report == "amount_distribution" else 1)
    assert_report(tmp_path / "out", report)


def test_missing_input_exits_with_code_1(tmp_path):
    assert run("industry-ranking", tmp_path / "absent", tmp_path / "out") == 1
    assert not (tmp_path / "out").exists()


def test_fails_fast_when_output_exists(tmp_path, caplog):
    assert run("compare-models", tmp_path / "absent", "--output", tmp_path) == 1
    assert "already exists" in caplog.text


def test_invalid_arguments_exit_with_code_2():
    with pytest.raises(SystemExit, match="2"):
        run("load-lines", "in", "out", "--field", "1:name:blob")


def test_failed_batch_resumes_without_rewriting_completed_reports(tmp_path, text_file):
    root = tmp_path / "reports"

    def fail_after_partial_write(records, output, replace):
        write_text(root / "employer_share" / "part-00000.csv", ["half,0.1"])
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(batch.REPORT_WRITERS, "employer_share", fail_after_partial_write)
        assert run("report-batch", text_file, root) == 1
    completed_files = sorted((root / "industry_ranking").iterdir())

    assert run("report-batch", text_file, root) == 0
    assert sorted((root / "industry_ranking").iterdir()) == completed_files
    for report in EXPECTED_REPORTS:
        assert_report(root / report, report)


def test_batch_rerun_accepts_reordered_input_and_rejects_changed_input(
    tmp_path, text_file, caplog
):
    root = tmp_path / "reports"
    assert run("report-batch", text_file, root) == 0
    output_paths = sorted(root.rglob("*"))
    assert (
        run("report-batch", write_text(tmp_path / "reordered.txt", LINES[::-1]), root)
        == 0
    )
    assert (
        run(
            "report-batch",
            write_text(tmp_path / "other.txt", [*LINES[:3], "cut"]),
            root,
        )
        == 1
    )
    assert "other input" in caplog.text and sorted(root.rglob("*")) == output_paths


def test_results_are_truncated_only_with_explicit_preview(tmp_path, text_file, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("check-lines", text_file)
    assert run("check-lines", text_file, "--preview", 1) == 0
    assert text_file in capsys.readouterr().out


def test_assign_profiles_writes_all_invalid_profiles(spark, tmp_path, book):
    rows = [{"profile_id": n, "traits": [1.0] * (5 if n else 6)} for n in range(31)]
    profiles_path = write_parquet(tmp_path / "profiles.parquet", rows, PROFILE_SCHEMA)
    assert (
        run(
            "assign-profiles",
            book,
            profiles_path,
            tmp_path / "out",
            tmp_path / "unusable",
        )
        == 0
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [(1, 0, 0.0), (2, None, None)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/unusable").select("profile_id"),
        zip(range(1, 31)),
    )


@pytest.fixture
def swapped_csv(tmp_path):
    header = HEADER.replace("total_loan,year_of_loan", "year_of_loan,total_loan")
    return write_text(
        tmp_path / "swapped.csv",
        [header, make_loan_line(total_loan=5, year_of_loan=7000)],
    )


@pytest.mark.parametrize(
    "command", ["portfolio-profile", "compare-models --output", "infer-schema --output"]
)
def test_positional_commands_fail_on_header_mismatch_in_strict_mode(
    tmp_path, swapped_csv, command, caplog
):
    name, *options = command.split()
    assert run(name, swapped_csv, *options, tmp_path / "out", "--strict") == 1
    assert "2 header names differ" in caplog.text and not (tmp_path / "out").exists()


def test_positional_read_warns_on_header_mismatch(spark, swapped_csv, caplog):
    read_loan_csv(spark, swapped_csv)
    assert "2 header names differ" in caplog.text


def test_headers_are_validated_and_columns_resolved_by_name(
    spark, tmp_path, swapped_csv
):
    assert run("check-headers", swapped_csv, "--output", tmp_path / "check") == 0
    mismatches_df = spark.read.parquet(f"{tmp_path}/check").select(
        "position", "expected", "found_at"
    )
    assert_rows(mismatches_df, [(2, "total_loan", 3), (3, "year_of_loan", 2)])
    assert run("load-by-header", swapped_csv, tmp_path / "out") == 0
    assert spark.read.parquet(f"{tmp_path}/out/loans").first().total_loan == 7000
    assert (
        run("infer-schema", swapped_csv, "--by-header", "--output", tmp_path / "types")
        == 0
    )
    assert (
        sorted(spark.read.parquet(f"{tmp_path}/types").collect())[2][1]
        == "year_of_loan"
    )


def test_sql_queries_raw_files_directly(tmp_path, text_file, swapped_csv):
    statement = (
        "SELECT count(DISTINCT file_name) AS files, sum(total_loan) AS lent FROM loan"
    )
    for file_format, input_path, expected_total in [
        ("text", text_file, 15999.5),
        ("csv", swapped_csv, 7000.0),
    ]:
        assert (
            run(
                "sql",
                input_path,
                statement,
                tmp_path / file_format,
                "--form",
                file_format,
            )
            == 0
        )
        assert read_output_lines(tmp_path / file_format) == [
            "files,lent",
            f"1,{expected_total}",
        ]


def test_read_history_returns_point_in_time_snapshot(spark, tmp_path, book):
    changes_path = write_parquet(
        tmp_path / "d.parquet", [make_change(1, "cancel", 5, 2)], CHANGE_SCHEMA
    )
    root = tmp_path / "history"
    output_dir = tmp_path / "out"
    assert run("record-history", book, changes_path, root) == 0
    five_am_utc = "2019-01-01T04:00-01:00"
    assert (
        run("read-history", book, root, "--as-of", five_am_utc, "--output", output_dir)
        == 0
    )
    assert_rows(spark.read.parquet(str(output_dir)).select("loan_id"), [(1,)])


def test_rerun_overwrites_portfolio_profile(spark, tmp_path):
    for grade in "AB":
        input_path = write_text(
            tmp_path / f"{grade}.csv", [HEADER, make_loan_line(grade=grade)]
        )
        assert run("portfolio-profile", input_path, tmp_path / "out") == 0
    profile_df = spark.read.parquet(f"{tmp_path}/out")
    assert profile_df.count() == 27
    expected = [("grade", "B", 1, 100.0), ("amount", "2000-4000", 1, 100.0)]
    assert_rows(profile_df.filter("n > 0"), expected)


def test_check_lines_reports_first_line_of_each_error_type(spark, tmp_path, text_file):
    assert run("check-lines", text_file, "--output", tmp_path / "out") == 0
    summary_df = spark.read.parquet(f"{tmp_path}/out").drop("file_name")
    assert_rows(
        summary_df,
        [("ok", 2, 0.5, 1), ("bad_id", 1, 0.25, 2), ("too_few_fields", 1, 0.25, 4)],
    )


def test_load_lines_applies_custom_field_layout(spark, tmp_path, text_file):
    assert (
        run("load-lines", text_file, tmp_path / "out", "--field", "2:amount:double")
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/loans"), zip([999.5, 3000.0, 12000.0])
    )


def test_load_csv_fails_on_header_mismatch_only_in_strict_mode(tmp_path, text_file):
    assert run("load-csv", text_file, tmp_path / "lenient") == 0
    assert run("load-csv", text_file, tmp_path / "strict", "--strict") == 1


def test_infer_schema_prints_inferred_types(tmp_path, capsys):
    input_path = write_text(tmp_path / "in.csv", [HEADER, make_loan_line()])
    assert run("infer-schema", input_path, "--preview", 42) == 0
    assert "|issue_date|date|" in capsys.readouterr().out.replace(" ", "")


def test_sql_writes_arbitrary_results_as_csv(tmp_path, book):
    statement = "SELECT sort_array(collect_list(loan_id)) AS x, count(*) AS X, NULL AS `a.b` FROM b"
    assert run("sql", book, statement, tmp_path / "out", "--view", "b") == 0
    records = list(csv.reader(read_output_lines(tmp_path / "out")))
    assert records == [["x", "X_1", "a.b"], ["[1,2]", "2", ""]]
    assert run("sql", book, "SELECT nothing FROM loan", tmp_path / "bad") == 1
    assert run("sql", book, "DROP VIEW b", tmp_path / "no-answer") == 0


def test_export_round_trips_through_csv_readers(spark, tmp_path, book):
    output_dir = tmp_path / "export"
    assert run("export", book, output_dir) == 0
    assert run("export", book, output_dir) == 1
    assert read_output_lines(output_dir / "with_header") == [
        HEADER,
        *read_output_lines(output_dir / "headerless"),
    ]
    loans = spark.read.parquet(book).collect()
    assert_rows(read_export(spark, str(output_dir)), loans)
    assert_rows(read_loan_csv(spark, f"{output_dir}/with_header"), loans)


def test_prepare_loans_writes_features(spark, tmp_path, book):
    assert run("prepare-loans", book, tmp_path / "out") == 0
    features_df = spark.read.parquet(f"{tmp_path}/out").select(
        "work_year", "f0", "industry_onehot"
    )
    assert_rows(features_df, [(3, 1.0, [1.0, 0.0]), (3, -1.0, [0.0, 1.0])])


def test_changes_update_snapshot_and_industry_counts(spark, tmp_path, book):
    changes_path = write_parquet(
        tmp_path / "d.parquet", [make_change(1, "cancel", 0, 2)], CHANGE_SCHEMA
    )
    assert (
        run(
            "merge-changes",
            book,
            changes_path,
            tmp_path / "a",
            "--snapshot",
            tmp_path / "s",
        )
        == 0
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/s").select("loan_id"), [(1,)])
    assert (
        run(
            "refresh-counts",
            book,
            changes_path,
            tmp_path / "b",
            "--output",
            tmp_path / "c",
        )
        == 0
    )
    expected_counts = [("milling", 1, 0, 0, 1), ("rope, net", 1, 1, 0, 0)]
    assert_rows(spark.read.parquet(f"{tmp_path}/c"), expected_counts)


def test_stream_processes_available_input_and_result_is_readable(
    spark, tmp_path, text_file
):
    job_args = ("amount-distribution", tmp_path / "job")
    assert run("stream", job_args[0], Path(text_file).parent, job_args[1]) == 0
    assert run("stream-result", *job_args, "--output", tmp_path / "out") == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3
    assert run("stream", "grade-mix", tmp_path, tmp_path / "no-book") == 1


def test_named_query_runs_against_table_directory(spark, tmp_path, book):
    assert (
        run(
            "query",
            "employer_counts_sql",
            Path(book).parent,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [("Guild", 2)])


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        run("query", "--help")
    help_text = capsys.readouterr().out
    assert all(query.__doc__ in help_text for query in QUERIES.values())
