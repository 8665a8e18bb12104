"""Distances and one-hot vectors."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    concat,
    expr,
    get,
    lit,
    raise_error,
    sqrt,
    when,
)

from lendlens.functions.wide import unfused

# Projections with more squared-difference terms than this are excluded from whole-stage codegen.
_MAX_FUSED_TERMS = 72


def euclidean_distance(left: Column, right: Column, dimensions: int) -> Column:
    """Compute the Euclidean distance between two arrays; null if either is or contains null.

    A length mismatch raises an error, since padding would give a plausible but wrong distance.
    """
    squared_diffs = [F.pow(get(left, i) - get(right, i), 2) for i in range(dimensions)]
    length_mismatch = (array_size(left) != dimensions) | (
        array_size(right) != dimensions
    )
    error = raise_error(lit(f"both vectors must have {dimensions} values"))
    return when(length_mismatch, error).otherwise(
        sqrt(sum(squared_diffs[1:], squared_diffs[0]))
    )


def distances_to(columns: Sequence[str], targets: Sequence[Sequence[float]]) -> Column:
    """Return an array of distances from the point in ``columns`` to a few constant points.

    Built as one SQL string because hundreds of `Column` calls take longer than the query itself.
    """

    def build_distance_sql(target: Sequence[float]) -> str:
        pairs = zip(columns, target, strict=True)
        sum_of_squares = " + ".join(
            f"pow(`{name}` - double('{value}'), 2)" for name, value in pairs
        )
        return f"sqrt({sum_of_squares})"

    distances = expr(f"array({', '.join(map(build_distance_sql, targets))})").cast(
        "array<double>"
    )
    return (
        distances
        if len(columns) * len(targets) <= _MAX_FUSED_TERMS
        else unfused(distances)
    )


def one_hot(index: Column, size: int) -> Column:
    """Return a vector with 1 at ``index`` and 0 elsewhere, or all zeros if ``index == size``.

    Each vector is a slice of one constant array, so the expression tree does not grow with the
    vector size.
    """
    zeros = array_repeat(lit(0.0), size)
    return F.slice(concat(zeros, lit([1.0]), zeros), size + 1 - index, size)
