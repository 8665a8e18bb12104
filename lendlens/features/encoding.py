"""Clean and encode loans as named columns or as one feature vector per loan."""

from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit

from lendlens.features.dictionary import CategoryDictionary
from lendlens.functions.dates import issue_period
from lendlens.functions.lending import filled_tenure
from lendlens.functions.numbers import fill_non_finite
from lendlens.functions.vectors import one_hot
from lendlens.functions.wide import unfused
from lendlens.operators.rows import fill_missing_values
from lendlens.schema import (
    CATEGORY_COLUMNS,
    INPUT_COLUMNS,
    MISSING_NUMBER,
    NUMERIC_INPUTS,
    ONE_HOT_COLUMNS,
)
from lendlens.sources.folders import validate_output_path
from lendlens.sources.tables import write_table


def _one_hot(
    name: str, dictionary: CategoryDictionary, slot_for_unseen: bool = False
) -> Column:
    return one_hot(col(f"{name}_index"), dictionary.sizes[name] + int(slot_for_unseen))


def with_one_hots(
    df: DataFrame, dictionary: CategoryDictionary, slot_for_unseen: bool = False
) -> DataFrame:
    """Add ``_index`` columns for all categorical inputs and ``_onehot`` for the nominal ones."""
    vectors = {
        f"{name}_onehot": unfused(_one_hot(name, dictionary, slot_for_unseen))
        for name in ONE_HOT_COLUMNS
    }
    return dictionary.encode(df).withColumns(vectors)


def prepare_loans(loans: DataFrame) -> DataFrame:
    """Convert tenure and issue date to numbers, fill missing values and encode categories.

    Tenure is parsed before the fill so that a missing value becomes 0 years rather than -1. The
    date is parsed afterwards so that an invalid date stays null and isn't mistaken for period -1.
    """
    with_tenure = loans.withColumn("work_year", filled_tenure(col("work_year")))
    cleaned = fill_missing_values(with_tenure).withColumn(
        "issue_date", issue_period(col("issue_date"))
    )
    return with_one_hots(cleaned, CategoryDictionary.fit(loans))


def write_prepared(loans: DataFrame, output_path: str) -> None:
    """Write the prepared loans so that downstream jobs read the same types and values."""
    validate_output_path(loans.sparkSession, output_path)
    write_table(prepare_loans(loans), output_path)


def encode_unseen(new_loans: DataFrame, dictionary: CategoryDictionary) -> DataFrame:
    """Encode new loans with a previously fitted dictionary and count unseen categories per loan."""
    encoded = with_one_hots(new_loans, dictionary, slot_for_unseen=True)
    added_columns = [name for name in encoded.columns if name not in new_loans.columns]
    unseen_flags = [
        col(f"{name}_index") == size for name, size in dictionary.sizes.items()
    ]
    n_unseen = sum(flag.cast("int") for flag in unseen_flags)
    return encoded.select("loan_id", *added_columns, n_unseen.alias("n_unseen"))


def _assemble_features(
    tenure: Column, period: Column, one_hots: Mapping[str, Column]
) -> Column:
    """Assemble the inputs into a single array in `INPUT_COLUMNS` order."""
    scalar_exprs = {name: col(f"{name}_index") for name in CATEGORY_COLUMNS}
    scalar_exprs |= {name: fill_non_finite(name) for name in NUMERIC_INPUTS}
    scalar_exprs |= {
        "work_year": tenure,
        "issue_date": coalesce(period, lit(MISSING_NUMBER)),
    }
    arrays = []
    for is_one_hot, names in groupby(INPUT_COLUMNS, key=lambda name: name in one_hots):
        if is_one_hot:
            arrays += [one_hots[name] for name in names]
        else:
            arrays.append(array([scalar_exprs[name] for name in names]))
    return unfused(concat(*arrays))


def with_features(loans: DataFrame, dictionary: CategoryDictionary) -> DataFrame:
    """Add a ``features`` array built from the 38 raw loan inputs, three of them one-hot encoded.

    Every value is finite. An unseen category is one-hot encoded as all zeros.
    """
    features = _assemble_features(
        filled_tenure(col("work_year")),
        issue_period(col("issue_date")),
        {name: _one_hot(name, dictionary) for name in ONE_HOT_COLUMNS},
    )
    encoded = dictionary.encode(loans).withColumn("features", features)
    return encoded.drop(*[f"{name}_index" for name in CATEGORY_COLUMNS])


def with_saved_features(prepared: DataFrame) -> DataFrame:
    """Add ``features`` to the output of `prepare_loans`, using the values as saved."""
    one_hots = {name: col(f"{name}_onehot") for name in ONE_HOT_COLUMNS}
    features = _assemble_features(col("work_year"), col("issue_date"), one_hots)
    return prepared.withColumn("features", features)


def get_slot_source_columns(dictionary: CategoryDictionary) -> list[str]:
    """Return the source column name for each element of ``features``."""
    return [
        name
        for name in INPUT_COLUMNS
        for _ in range(dictionary.sizes[name] if name in ONE_HOT_COLUMNS else 1)
    ]
