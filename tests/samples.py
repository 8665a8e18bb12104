"""Synthetic loan data for tests. Many rows are intentionally malformed."""

import csv
import datetime
import io
import math
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlens.operators.materialize import create_local_dataframe
from lendlens.schema import (
    BEHAVIOUR_COLUMNS,
    DOUBLE,
    LOAN_COLUMNS,
    LOAN_SCHEMA,
    LOAN_TYPES,
    STRING,
    TABLE_SCHEMAS,
)

HEADER = ",".join(LOAN_COLUMNS)
BASE_TIMESTAMP = datetime.datetime(2019, 1, 1)

_BASE_LOAN = {
    **{
        name: 1.0 if dtype == DOUBLE else 1
        for name, dtype in LOAN_TYPES.items()
        if dtype != STRING
    },
    "total_loan": 3000.0,
    "year_of_loan": 3,
    "monthly_payment": 100.5,
    "class": "A",
    "sub_class": "A1",
    "work_type": "Clerk",
    "employer_type": "Guild",
    "industry": "Milling",
    "work_year": "3 years",
    "issue_date": "2016-07-01",
    "earlies_credit_mon": "Mar-1999",
    "title": None,
    "policy_code": 0.1,
    "is_default": 0,
}

_NOT_FINITE = [None, math.nan, math.inf, -math.inf]
# The last two values sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_TEXTS = [
    "Öl",
    "öl",
    "ÖL",
    " Öl",
    "",
    None,
    "-1",
    "a,b",
    'a "b"',
    "金融",
    "Ａ",
    "\U0001f600",
]
_EDGE_CASE_VALUES = {
    "user_id": [7, 7, 7, 7, None, 2**60 + 1, *range(8, 14)],
    "total_loan": [
        0.0,
        -0.5,
        -1.0,
        999.5,
        1999.5,
        1e4,
        19999.5,
        2e4,
        4e4,
        1e15,
        *_NOT_FINITE,
    ],
    "year_of_loan": [3, 3, 5, 0, -1, None],
    "monthly_payment": [0.0, 100.125, 350.5, 700.25, 1200.75, None, math.nan],
    "class": ["A", "B", "C", "C", "C", "G", "a", "H", "B ", "", None],
    "sub_class": ["A1", "B2", "b2", None],
    "work_type": _EDGE_CASE_TEXTS,
    "employer_type": _EDGE_CASE_TEXTS,
    "industry": _EDGE_CASE_TEXTS,
    "work_year": [
        *(
            "< 1 year",
            "5 years",
            "6 YEARS",
            "+7",
            "10+ years",
            "12 years",
            "-1",
            "",
            None,
        ),
        *(
            "n/a",
            "10+years",
            "11+ years",
            " 8 years",
            "2.5 years",
            "2147483648 years",
            "７ years",
        ),
    ],
    "censor_status": [0, 1, 2, None],
    "issue_date": [
        *(
            "2016-07-01",
            "2016-7-1",
            "2017-06-26",
            "2017-06-27",
            "2018-12-01",
            "2007-06-30",
        ),
        *(
            "2016/7/1",
            "2015-02-30",
            "0000-00-00",
            " 2016-07-01",
            "2016-07-01T00",
            "-1",
            "",
            None,
        ),
    ],
    "earlies_credit_mon": [
        *("Mar-1999", "DEC-2020", "jan-1970"),
        *("Mar-99", "Mrz-1999", "x" * 9000, None),
    ],
    "recircle_u": [0.1, 0.2, 55.5, *_NOT_FINITE],
    **{name: [*map(float, range(3))] * 20 + _NOT_FINITE for name in BEHAVIOUR_COLUMNS},
    "is_default": [0, 0, 0, 1, 1, -1, None],
}
_EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        " 12 ",
        "+5",
        "3.0",
        "5.",
        ".5",
        "1.25e4",
        "1e999",
        "1d",
        "0x10",
        "1_0",
        "\t3",
    ),
    *(
        "NaN",
        " NaN ",
        "Infinity",
        "n/a",
        "U123",
        "٣",
        "2147483648",
        "9223372036854775808",
    ),
    *('"7"', '""', '"12,500.00"', '"a""b"', '"open', 'mid"dle', '"a"b'),
]


def loan(loan_id: int, **values: object) -> dict:
    """Build a loan from valid defaults and overrides. ``grade`` is an alias for column ``class``."""
    if "grade" in values:
        values["class"] = values.pop("grade")
    return {**_BASE_LOAN, "loan_id": loan_id, **values}


def make_loan_line(loan_id: object = 1, **values: object) -> str:
    """Return a `loan` record as a CSV line without a header."""
    return _to_csv_line(loan(loan_id, **values))


def make_change(
    change_id: int, kind: str, hour: int, loan_id: int, delay: int = 0, **values
) -> dict:
    """Build a change event that occurs ``hour`` hours into 2019 and arrives ``delay`` hours later."""
    changed_at = BASE_TIMESTAMP + datetime.timedelta(hours=hour)
    record = {"loan_id": loan_id} if kind == "cancel" else loan(loan_id, **values)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + datetime.timedelta(hours=delay),
    }
    return {"change_id": change_id, "change_type": kind, **timestamps, **record}


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = LOAN_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_local_dataframe(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Create a DataFrame with one ``line`` per row."""
    return create_local_dataframe(spark, zip(lines), "line string")


def write_parquet(
    path: Path, rows: Iterable[dict], schema: StructType = LOAN_SCHEMA
) -> str:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_text(path: Path, lines: Iterable[str]) -> str:
    """Write the lines to a single text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read all lines from an output directory's part files, in file name order."""
    part_files = sorted(output_dir.glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]


def write_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write one Parquet file per table. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def _to_csv_line(record: dict) -> str:
    buffer = io.StringIO()
    csv.DictWriter(buffer, LOAN_COLUMNS, lineterminator="").writerow(record)
    return buffer.getvalue()


def _sample_edge_case_values(rng: random.Random) -> dict:
    return {name: rng.choice(choices) for name, choices in _EDGE_CASE_VALUES.items()}


def _maybe_corrupt_line(rng: random.Random, line: str) -> str:
    fields = line.split(",")
    position = rng.choice([0, 1, 2, 2, 3, 5, 6, 12, 19, 41])
    mutated = ",".join(
        [*fields[:position], rng.choice(_EDGE_CASE_FIELDS), *fields[position + 1 :]]
    )
    truncated = ",".join(fields[: rng.randrange(16)])
    rare_case = rng.choice(["", HEADER, line + ",extra", line.replace(",", ";")])
    return rng.choice(
        [line, line, line, mutated, mutated, mutated, truncated, rare_case]
    )


def _add_duplicates_and_skew(
    rng: random.Random, rows: list[dict], hot_row: dict
) -> list[dict]:
    """Duplicate some rows and repeat ``hot_row`` until it makes up about a third of the table."""
    rows = [*rows, *rng.sample(rows, len(rows) // 10), *[hot_row] * (len(rows) // 2)]
    return rng.sample(rows, len(rows))


def _make_edge_case_scores(rng: random.Random) -> list[dict]:
    scores = [0.0, 0.1, 0.3, 0.5, 0.5, 0.7, 1.0, -1.0, 1.5, None, math.nan]
    rows = [
        {
            "score_id": score_id,
            "loan_id": rng.randrange(-10, 80),
            "scorecard": rng.choice(["ash", "ash", "Ash", "", "Ａ", "\U0001f600"]),
            "scored_at": BASE_TIMESTAMP
            + datetime.timedelta(days=rng.randrange(4) * 15),
            "score": rng.choice([rng.random(), rng.choice(scores)]),
            "is_default": rng.choice(_EDGE_CASE_VALUES["is_default"]),
        }
        for score_id in range(500)
    ]
    hot_row = {**rows[0], "score_id": 500, "score": 0.5, "is_default": 1}
    non_default_row = {
        **hot_row,
        "score_id": 501,
        "scorecard": "lucky",
        "is_default": 0,
    }
    return _add_duplicates_and_skew(rng, [*rows, non_default_row], hot_row)


def _make_edge_case_branch_lines(
    rng: random.Random, csv_lines: list[str]
) -> list[dict]:
    """Build rows for files covering each header variant, plus one file with a third of the lines."""
    header_variants = [
        [HEADER],
        ["", "\ufeff", "\ufeff" + HEADER.upper().replace(",", " , ")],
        [",".join(f'"{name}"' for name in reversed(LOAN_COLUMNS))],
        [
            ","
            + HEADER.replace("interest", "total_loan").replace("class", "Ｃlass")
            + ',"a ""b"""'
        ],
        ["user_id,LOAN_ID,wor\u212a_year,\ttotal_loan"],
        [HEADER.removeprefix("loan_id,")],
        [HEADER.replace(",", ";")],
        ['loan_id,"open'],
        [],
    ]
    files = [
        [*header, *rng.sample(csv_lines, 40), "\ufeff" + csv_lines[0], *header]
        for header in header_variants
    ]
    files += [[""], [HEADER], [HEADER, *csv_lines[-200:]]]
    rows = [
        {
            "file_name": f"branch-{file_index}",
            "line_no": line_index // 2 + 1,
            "line": line,
        }
        for file_index, lines in enumerate(files)
        for line_index, line in enumerate(lines)
    ]
    return [{"line_id": line_id, **row} for line_id, row in enumerate(rows)][::-1]


def odd_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all tables with missing values, edge cases, ties, duplicates and hot keys."""
    rng = random.Random(seed)
    loans = [
        loan(rng.randrange(250), **_sample_edge_case_values(rng)) for _ in range(300)
    ]
    new_loans = [
        loan(rng.randrange(1000, 1040), **_sample_edge_case_values(rng))
        for _ in range(50)
    ]
    csv_lines = [
        _maybe_corrupt_line(rng, _to_csv_line(record)) for record in loans * 2
    ] + [make_loan_line(5)] * 200
    line_rows = [
        {"line_id": i, "file_name": f"file-{i % 3}", "line_no": i + 1, "line": line}
        for i, line in enumerate(csv_lines)
    ]
    changes = [
        make_change(
            change_id,
            rng.choice(["issue", "issue", "amend", "cancel", "Cancel"]),
            hour=rng.randrange(6) * 12,
            loan_id=rng.randrange(200, 300),
            delay=rng.choice([-1, 0, 24, 25, 400]),
            **_sample_edge_case_values(rng),
        )
        for change_id in range(200)
    ]
    traits = [
        None,
        [1.0] * 5,
        [1.0] * 6,
        [1.0] * 6,
        [0.0, 2.0] * 3,
        [0.25] * 6,
        [400.0] * 6,
    ]
    traits += [[1.0] * 5 + [invalid_value] for invalid_value in _NOT_FINITE]
    return {
        "loans": _add_duplicates_and_skew(rng, loans, loan(5)),
        "new_loans": _add_duplicates_and_skew(
            rng, new_loans, loan(1000, industry="Unseen", grade="Z")
        ),
        "loan_lines": line_rows,
        "loan_csv_lines": line_rows,
        "loan_changes": _add_duplicates_and_skew(
            rng, changes, make_change(200, "issue", 0, loan_id=5)
        ),
        "risk_scores": _make_edge_case_scores(rng),
        "loan_profiles": [
            {"profile_id": i, "traits": vector} for i, vector in enumerate(traits)
        ],
        "branch_csv_lines": _make_edge_case_branch_lines(rng, csv_lines),
    }
