"""Similarity queries comparing loans with behaviour profiles and with other loans."""

from pyspark.sql import DataFrame, SparkSession

from lendlens.session import new_scratch_path
from lendlens.similarity import clusters, precedents, profiles
from lendlens.sources.tables import read_table


def _read_loans_and_profiles(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "loans"), read_table(
        spark, tables, "loan_profiles"
    )


def vector_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each loan's distance to the first valid behaviour profile."""
    return profiles.compute_distances_to_first_profile(
        *_read_loans_and_profiles(spark, tables)
    )


def nearest_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each loan to its nearest behaviour profile and write invalid profiles to a table."""
    loans, loan_profiles = _read_loans_and_profiles(spark, tables)
    profiles.report_invalid_profiles(
        loan_profiles, new_scratch_path(spark, "unusable-profiles")
    )
    return profiles.assign_profiles(loans, loan_profiles)


def unusable_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the invalid behaviour profiles with the reason each failed validation."""
    return profiles.find_invalid_profiles(read_table(spark, tables, "loan_profiles"))


def profile_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the twenty loans nearest to each behaviour profile."""
    return profiles.find_nearest_loans(*_read_loans_and_profiles(spark, tables), k=20)


def loan_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Return k-means loan clusters, seeded from the behaviour profiles, with default rates."""
    return clusters.run_kmeans(*_read_loans_and_profiles(spark, tables), iterations=10)


def similar_past_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Find the five nearest historical loans and their outcomes for each new loan."""
    new_loans = read_table(spark, tables, "new_loans")
    return precedents.find_nearest_past_loans(
        new_loans, read_table(spark, tables, "loans"), k=5
    )
