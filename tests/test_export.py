"""Tests that the loan book export writes the same records to both CSV formats in a single pass."""

import math

import pytest
from pyspark.sql.functions import udf

from lendlens.book.export import HEADERLESS, WITH_HEADER, export_book, read_export
from lendlens.schema import LOAN_SCHEMA
from lendlens.sources.csv_files import read_csv
from tests.comparing import assert_rows
from tests.samples import HEADER, make_df, loan

# Synthetic values that a line-based copy could split, drop or mistake for a header.
TEXTS = [
    None,
    "",
    " ",
    "a\n\nb",
    "a\r\nb\r",
    '"\n"',
    f"\n{HEADER}\n",
    "\n\ufeff金\0",
    "x\n" * 5000,
]
LOANS = [
    *[loan(i, industry=text, f0=math.nan) for i, text in enumerate(TEXTS)] * 2,
    {"loan_id": 1},
    {},
]


def read_part_files(output_dir):
    return sorted(part_file.read_bytes() for part_file in output_dir.glob("part-*.csv"))


def assert_exported(spark, output_dir, loans_df):
    expected_contents = [
        f"{HEADER}\n".encode() + content
        for content in read_part_files(output_dir / HEADERLESS)
    ]
    assert expected_contents and expected_contents == read_part_files(
        output_dir / WITH_HEADER
    )
    rows = loans_df.collect()
    assert_rows(read_export(spark, str(output_dir)), rows, tolerance=0)
    assert_rows(
        read_csv(spark, str(output_dir / HEADERLESS), LOAN_SCHEMA), rows, tolerance=0
    )


def test_each_loan_is_read_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_read(loan_id):
        read_count.add(1)
        return loan_id

    export_book(
        make_df(spark, LOANS).withColumn("loan_id", count_read("loan_id")),
        f"{tmp_path}/out",
    )
    assert read_count.value == len(LOANS)


@pytest.mark.parametrize("rows", [LOANS, []], ids=["odd", "empty"])
def test_export_formats_differ_only_by_header(spark, tmp_path, rows):
    loans_df = make_df(spark, rows)
    export_book(loans_df, f"{tmp_path}/out")
    assert_exported(spark, tmp_path / "out", loans_df)


def test_export_preserves_records_and_session_config_under_low_file_limits(
    spark, tmp_path
):
    session = spark.newSession()
    file_limits = {
        "maxPartitionBytes": 512,
        "maxPartitionNum": 1,
        "maxRecordsPerFile": 2,
    }
    for name, value in file_limits.items():
        session.conf.set(f"spark.sql.files.{name}", value)
    loans_df = make_df(session, LOANS).repartition(3)
    original_conf = session.conf.getAll
    export_book(loans_df, f"{tmp_path}/out")
    assert_exported(spark, tmp_path / "out", loans_df)
    assert session.conf.getAll == original_conf


def test_glob_characters_in_output_path_are_treated_literally(spark, tmp_path):
    output_dir = tmp_path / "loans [2019] {a,b}*?\\"
    export_book(make_df(spark, [{"loan_id": 1}]), str(output_dir))
    assert read_part_files(output_dir / HEADERLESS) == [b"1" + b"," * 41 + b"\n"]
