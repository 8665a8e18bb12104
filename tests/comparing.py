"""Helpers for comparing query results, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from lendlens.schema import TABLE_SCHEMAS

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    if isinstance(value, list | tuple):
        return (1, tuple(map(_sort_key, value)))
    return (1, value)


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        pairs = zip(left, right, strict=False)
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows(
    actual: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(str(Path(tables_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def _duckdb_type(spark_type: str) -> str:
    if spark_type.startswith("array<"):
        return _duckdb_type(spark_type.removeprefix("array<").removesuffix(">")) + "[]"
    return _DUCKDB_TYPES.get(spark_type, spark_type.upper())


def assert_matches_sql(actual: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    expected = connect_duckdb(tables_dir).sql(sql)
    actual_schema = [
        (name, _duckdb_type(spark_type)) for name, spark_type in actual.dtypes
    ]
    expected_schema = list(zip(expected.columns, map(str, expected.types), strict=True))
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    assert_rows(actual, expected.fetchall())


def pairwise_auc(scores_and_labels: Iterable[Sequence]) -> float:
    """Compute a reference AUC by comparing every defaulted loan with every repaid loan."""
    scores, labels = np.array(list(scores_and_labels)).T
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.sign(differences).mean() + 1) / 2
