"""Detection of duplicate keys and the columns in which their rows conflict."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, when

from lendlens.operators.counting import count_by
from lendlens.operators.lookup import filter_by_id


def _has_conflicting_values(name: str) -> Column:
    """Check whether a group contains multiple distinct values, or both a value and a null."""
    return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)


def audit_duplicates(df: DataFrame, key: str = "loan_id") -> DataFrame:
    """Return the row count, distinct version count and differing columns for each duplicate key.

    Duplicates are found from the key column alone, so only their rows are compared in full.
    Partial aggregation combines exact duplicates within each task before the shuffle.
    """
    duplicate_keys = count_by(df, key).filter(col("n") > 1).select(key)
    versions = count_by(filter_by_id(df, duplicate_keys, keep=True), *df.columns)
    differing_columns = [
        when(_has_conflicting_values(name), name) for name in df.columns if name != key
    ]
    return versions.groupBy(key).agg(
        F.sum("n").alias("n_rows"),
        count("*").alias("n_versions"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
    )
