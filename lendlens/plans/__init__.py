"""Named queries. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

A query only selects its input tables and parameters; the logic is in the other packages, whose
functions take DataFrames. Each ``*_sql`` module holds the equivalent DuckDB SQL for its sibling
module, which the tests use as an independent reference implementation.
"""
