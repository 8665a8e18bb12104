"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendlens.plans import (
    book,
    evaluation,
    features,
    loading,
    models,
    outputs,
    portfolio,
    reports,
    similarity,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    loading,
    portfolio,
    features,
    models,
    evaluation,
    similarity,
    book,
    streams,
    outputs,
    steps,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
