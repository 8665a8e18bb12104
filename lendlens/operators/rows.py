"""Narrow (shuffle-free) transformations: filtering, filling missing values and reshaping."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnan, struct

from lendlens.functions.buckets import in_half_open_range
from lendlens.schema import MISSING_NUMBER, MISSING_TEXT


def where_equal(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Keep the rows in which every column in ``filters`` equals the given value."""
    for name, value in filters.items():
        df = df.filter(col(name) == value)
    return df


def where_in_range(df: DataFrame, column: str, lower: float, upper: float) -> DataFrame:
    """Keep the rows with ``lower <= column < upper``. Null and NaN never match."""
    return df.filter(in_half_open_range(col(column), lower, upper))


def where_above(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Keep the rows with ``column > threshold``. Null and NaN never match."""
    return df.filter((col(column) > threshold) & ~isnan(column))


def fill_missing_values(
    df: DataFrame, numeric_fill: float = MISSING_NUMBER, string_fill: str = MISSING_TEXT
) -> DataFrame:
    """Fill null and NaN numeric values and null strings. Empty strings are left unchanged."""
    return df.fillna(numeric_fill).fillna(string_fill)


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so filters don't re-evaluate them.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference, which would parse the same line many times. It doesn't push past a generator.
    """
    struct_col = struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, inline(array(struct_col)))


def unpivot_values(
    df: DataFrame,
    values: Mapping[str, Column],
    variable_column: str,
    value_column: str,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Unpivot ``values`` to one row per input row and entry, so one aggregation covers them all."""
    id_columns = list(keep)
    wide_df = df.select(
        *id_columns, *[column.alias(name) for name, column in values.items()]
    )
    return wide_df.unpivot(id_columns, list(values), variable_column, value_column)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
