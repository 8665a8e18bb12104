"""Tests for file readers and writers. All malformed lines are synthetic."""

import math
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import desc, substring_index

from lendlens.operators.materialize import create_local_dataframe
from lendlens.quality.lines import scan_files_for_defects
from lendlens.schema import DOUBLE, LOAN_COLUMNS, STRING
from lendlens.sources import by_header, headered, inference, positional, text_files
from lendlens.sources.csv_files import read_csv, write_csv
from lendlens.sources.folders import publishing
from lendlens.sources.tables import write_table
from lendlens.sources.versions import UpsertTable, VersionStore
from tests.comparing import assert_rows
from tests.samples import HEADER, make_loan_line, make_lines_df, write_text


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def test_failed_write_publishes_nothing_and_allows_retry(spark, tmp_path):
    output = tmp_path / "out"
    with pytest.raises(SimulatedCrash), publishing(spark, str(output)) as staging:
        spark.range(9).write.parquet(staging)
        raise SimulatedCrash
    assert not output.exists()
    write_table(spark.range(2), str(output))
    assert_rows(spark.read.parquet(str(output)), [(0,), (1,)])


def test_write_fails_if_output_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_table(spark.range(2), str(tmp_path))


def test_replace_backs_up_previous_output(spark, tmp_path):
    output = str(tmp_path / "out")
    write_table(spark.range(5), output, replace=True)
    write_table(spark.range(1), output, replace=True)
    assert_rows(spark.read.parquet(output), [(0,)])
    (backup_dir,) = tmp_path.glob("_out.replaced-*")
    assert list(backup_dir.glob("part-*"))


@pytest.mark.parametrize("target", [".", "notes.txt", "_notes.txt"])
def test_replace_rejects_paths_that_are_not_previous_outputs(spark, tmp_path, target):
    note_paths = [
        Path(write_text(tmp_path / name, ["keep"]))
        for name in ("notes.txt", "_notes.txt")
    ]
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path / target), replace=True)
    assert all(path.read_text() == "keep\n" for path in note_paths)


@pytest.mark.parametrize("header", [False, True])
def test_csv_round_trip_is_lossless(spark, tmp_path, header):
    rng = random.Random(0)
    strings = [None, "", '""', "\\N", "null", "e\u0301", "x" * 100_000]
    strings += [
        "".join(rng.choices('a ,"\\\n\r\t#金\0', k=rng.randrange(6)))
        for _ in range(600)
    ]
    numbers = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
    ]
    records = [(rng.choice(numbers), text, rng.choice(strings)) for text in strings] + [
        (None,) * 3
    ]
    df = create_local_dataframe(spark, records, "x double, middle string, last string")
    write_csv(df, str(tmp_path / "out"), header)
    assert_rows(
        read_csv(spark, str(tmp_path / "out"), df.schema, header), records, tolerance=0
    )


def test_single_column_csv_preserves_nulls(spark, tmp_path):
    records = [(None,), ("",), ("a",)]
    df = create_local_dataframe(spark, records, "x string")
    write_csv(df, str(tmp_path / "out"))
    assert_rows(read_csv(spark, str(tmp_path / "out"), df.schema), records)


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.usefixtures("tiny_splits")
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    write_text(
        tmp_path / "a",
        [
            make_loan_line(1),
            *[make_loan_line(2)] * 20,
            "",
            "",
            make_loan_line(3),
            "cut,off",
            "",
        ],
    )
    write_text(tmp_path / "b", ["cut,off", HEADER, make_loan_line(4)])
    file_name = substring_index("file_name", "/", -1)
    defects_df = scan_files_for_defects(spark, str(tmp_path))
    expected_a = [
        ("a", "ok", 22, 1),
        ("a", "empty", 3, 22),
        ("a", "too_few_fields", 1, 25),
    ]
    expected_b = [
        ("b", "too_few_fields", 1, 1),
        ("b", "header", 1, 2),
        ("b", "ok", 1, 3),
    ]
    assert_rows(
        defects_df.select(file_name, "verdict", "n", "first_line_no"),
        expected_a + expected_b,
    )
    first_lines_df = text_files.read_first_lines(spark, str(tmp_path))
    assert_rows(
        first_lines_df.select(file_name, "line"),
        [("a", make_loan_line(1)), ("b", "cut,off")],
    )


def test_every_positional_line_is_loaded_or_quarantined(spark, tmp_path):
    layout = {
        2: positional.Field("amount", DOUBLE),
        1: positional.Field("note", STRING),
    }
    lines_df = make_lines_df(
        spark, ["1, a ,2.5", " 2 ,,NaN", "3,a", "", '4,"a,b",1', "U5,a,1"]
    )
    positional.load_lines(lines_df, str(tmp_path / "out"), layout, n_fields=3)
    assert_rows(spark.read.parquet(f"{tmp_path}/out/loans"), [(2.5, " a "), (None, "")])
    rejected = [
        ("3,a", "too_few_fields"),
        ("", "too_few_fields"),
        ('4,"a,b",1', "too_many_fields"),
        ("U5,a,1", "bad_id"),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/out/quarantine"), rejected)


def test_load_csv_quarantines_malformed_quotes_and_reports_header_mismatches(
    spark, tmp_path
):
    records = [make_loan_line(1, industry='Rope, "Net"'), "", '2,"open']
    write_text(tmp_path / "in" / "good.csv", [HEADER, *records])
    renamed_header = HEADER.replace("total_loan", "amount").replace(
        "user_id", '"user_id"'
    )
    write_text(tmp_path / "in" / "renamed.csv", [renamed_header + ",note", "3,,n/a"])

    assert headered.load_csv(spark, str(tmp_path / "in"), str(tmp_path / "out")) == 2

    loans_df = spark.read.parquet(f"{tmp_path}/out/loans")
    assert tuple(loans_df.columns) == LOAN_COLUMNS
    expected = [(1, 3000.0, 'Rope, "Net"'), (3, None, None)]
    assert_rows(loans_df.select("loan_id", "total_loan", "industry"), expected)
    assert_rows(spark.read.parquet(f"{tmp_path}/out/quarantine"), [('2,"open',)])
    mismatches_df = spark.read.parquet(f"{tmp_path}/out/header_mismatches").drop(
        "file_name"
    )
    assert_rows(mismatches_df, [(2, "total_loan", "amount"), (42, None, "note")])


def test_quoted_and_unquoted_fields_parse_identically(spark):
    unquoted = make_loan_line(1, work_year=None)
    quoted = ",".join(f'"{field}"' for field in unquoted.split(","))
    first, second = headered.parse_loans(
        make_lines_df(spark, [unquoted, quoted])
    ).collect()
    assert first == second


def test_single_nonconforming_value_widens_inferred_type(spark, tmp_path):
    columns = {
        "int": ["1", "-2147483648", ""],
        "bigint": ["1", "2147483648", "1"],
        "double": ["9223372036854775808", " 3 ", "-Infinity"],
        "date": ["2016-07-01", '"2016-02-29"', ""],
        "string": ["2016-07-01", "2016-7-1", ""],
        "string of both kinds": ["2016-07-01", "1", "1"],
        "string of nothing": ["", '""', ""],
    }
    csv_lines = list(map(",".join, zip(*columns.values(), strict=True)))
    inferred = sorted(
        inference.infer_types(make_lines_df(spark, csv_lines), list(columns)).collect()
    )
    expected = [name.split()[0] for name in columns]
    assert [row.inferred_type for row in inferred] == expected
    assert [row.n_values for row in inferred] == [2, 3, 3, 2, 2, 3, 0]
    path = write_text(tmp_path / "in.csv", [",".join(columns), *csv_lines])
    typed_df = inference.parse_inferred(by_header.read_positioned_lines(spark, path))
    assert [dtype for _, dtype in typed_df.dtypes] == expected
    assert_rows(
        typed_df.select("int", "double"),
        [(1, 2.0**63), (-(2**31), 3.0), (None, -math.inf)],
    )


def test_inferred_schema_takes_column_names_from_file_headers(spark, tmp_path):
    write_text(tmp_path / "a.csv", ["id,Net.Amount", "1,2.5", "id,Net.Amount", "2,3"])
    write_text(
        tmp_path / "b.csv", ['\ufeff"net.amount"," ID ",,id', '"4",3,x,2020-01-02']
    )
    typed_df = inference.parse_inferred(
        by_header.read_positioned_lines(spark, str(tmp_path))
    )
    assert (
        typed_df.schema.simpleString()
        == "struct<id:int,Net.Amount:double,_c2:string,_c3:date>"
    )
    assert_rows(typed_df.drop("_c3"), [(1, 2.5, None), (2, 3.0, None), (3, 4.0, "x")])


@pytest.mark.usefixtures("tiny_splits")
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_columns_are_mapped_by_header_per_file(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(by_header, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    header = 'Class ,amount,"LOAN_ID",class'
    write_text(
        tmp_path / "in" / "a",
        [*[""] * 300, header, '"B,1",9,1,C', header, ",,x", '"open'],
    )
    write_text(tmp_path / "in" / "b", ["\ufeffloan_id,total_loan", "2,7.5,extra", "3"])
    write_text(tmp_path / "in" / "c", ["id,class", "4,A"])
    lines_df = by_header.read_positioned_lines(spark, f"{tmp_path}/in")
    by_header.load_by_header(lines_df, f"{tmp_path}/out")

    loans_df = spark.read.parquet(f"{tmp_path}/out/loans").select(
        "loan_id", "class", "total_loan"
    )
    assert_rows(
        loans_df,
        [(1, "B,1", None), (None, None, None), (2, None, 7.5), (3, None, None)],
    )
    rejected = [('"open', "broken_quoting")]
    rejected += [(line, "no_loan_id_column") for line in ("id,class", "4,A")]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").drop("file_name"), rejected
    )


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.latest("t")
    with store.adding() as version_dir:
        spark.range(1).write.parquet(f"{version_dir}/t")
    with pytest.raises(SimulatedCrash), store.adding() as version_dir:
        spark.range(9).write.parquet(f"{version_dir}/t")
        raise SimulatedCrash
    assert store.numbers() == [0]
    assert_rows(store.latest("t"), [(0,)])


def test_compaction_preserves_upserts(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    table = UpsertTable(store, "t", ["key"], [desc("step")], max_parts=2)
    expected = {}
    for step, keys in enumerate(["abc", "a", "bd", "a"]):
        updates = dict.fromkeys(keys, step)
        with store.adding() as version_dir:
            table.write(
                create_local_dataframe(spark, updates.items(), "key string, step int"),
                version_dir,
            )
        expected |= updates
        assert_rows(table.read(), expected.items())
    assert len(list(tmp_path.glob("*/t-whole"))) == 1
