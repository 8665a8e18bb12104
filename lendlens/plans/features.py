"""Feature engineering and feature screening queries over the raw loan book.

`encoding.write_prepared` and the ``prepare-loans`` command store the prepared loans for reuse.
"""

from pyspark.sql import DataFrame, SparkSession

from lendlens.features import encoding, screening
from lendlens.features.dictionary import (
    CategoryDictionary,
    count_categories,
    index_categories,
)
from lendlens.features.scaling import FEATURES_COL, standardize
from lendlens.features.split import assign_subsets
from lendlens.schema import LABEL
from lendlens.sources.tables import read_table


def category_indexes(spark: SparkSession, tables: str) -> DataFrame:
    """Index each column's categories by descending frequency."""
    return index_categories(count_categories(read_table(spark, tables, "loans")))


def prepared_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Clean and encode the loan book for modelling."""
    return encoding.prepare_loans(read_table(spark, tables, "loans"))


def encode_new_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Encode new loans with the dictionary fitted on the loan book, keeping unseen categories."""
    dictionary = CategoryDictionary.fit(read_table(spark, tables, "loans"))
    return encoding.encode_unseen(read_table(spark, tables, "new_loans"), dictionary)


def feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble each loan's 38 features into one numeric vector."""
    loans_df = read_table(spark, tables, "loans")
    encoded_df = encoding.with_features(loans_df, CategoryDictionary.fit(loans_df))
    return encoded_df.select("loan_id", LABEL, FEATURES_COL)


def standardized_features(spark: SparkSession, tables: str) -> DataFrame:
    """Standardize each feature vector dimension to zero mean and unit variance."""
    return standardize(feature_vectors(spark, tables).drop(LABEL))


def weighted_train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assign labelled loans to a deterministic 80/20 train/test split, with training weights."""
    split_df = assign_subsets(read_table(spark, tables, "loans"))
    return split_df.select("loan_id", LABEL, "subset", "weight")


def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the label."""
    return screening.compute_correlations(read_table(spark, tables, "loans"))


def best_gini_splits(spark: SparkSession, tables: str) -> DataFrame:
    """Find the split threshold with the highest Gini gain for each numeric feature."""
    return screening.find_best_splits(read_table(spark, tables, "loans"))
