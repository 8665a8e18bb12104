"""Tests for category encoding, scaling, train/test splitting and feature screening."""

import hashlib
import math
import statistics
from contextlib import nullcontext

import pytest
from pyspark.sql.functions import udf

from lendlens.features import encoding, screening
from lendlens.features.dictionary import CategoryDictionary, count_categories
from lendlens.features.scaling import standardize
from lendlens.features.split import ClassWeights, TrainTestSplit, assign_subsets
from lendlens.operators.materialize import create_local_dataframe
from lendlens.plans import features_sql
from lendlens.schema import LOAN_SCHEMA, NUMERIC_INPUTS
from lendlens.sources.headered import parse_loans
from lendlens.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_rows
from tests.samples import make_df, make_loan_line, make_lines_df, loan


def test_grades_are_indexed_by_frequency_and_null_shares_sentinel_index(spark):
    grades = ["B", "A", "C", "C", "C", None, "-1"]
    loans = make_df(spark, [loan(1, grade=grade) for grade in grades])
    indexed = CategoryDictionary.fit(loans).encode(loans).select("class", "class_index")
    assert_rows(indexed, zip(grades, [3, 2, 0, 0, 0, 1, 1], strict=True))


@pytest.mark.usefixtures("as_if_large")
def test_dictionary_over_inline_limit_encodes_before_and_after_reload(
    spark, odd_tables, tmp_path
):
    counts = count_categories(read_table(spark, odd_tables, "loans"))
    large_dictionary = CategoryDictionary(counts, max_inline=3)
    large_dictionary.save(str(tmp_path / "saved"))
    for dictionary in (
        large_dictionary,
        CategoryDictionary.load(spark, str(tmp_path / "saved")),
    ):
        encoded = encoding.encode_unseen(
            read_table(spark, odd_tables, "new_loans"), dictionary
        )
        assert_matches_sql(encoded, features_sql.ENCODED_NEW_LOANS, odd_tables)


def test_declared_schema_matches_loans_table(spark, small_tables):
    loans = read_table(spark, small_tables, "loans")
    assert loans.schema == LOAN_SCHEMA
    assert list(NUMERIC_INPUTS) == [
        name for name, dtype in loans.dtypes[2:-1] if dtype != "string"
    ]


def test_feature_vector_matches_hand_computed_values(spark):
    # One line of a loan file. Each numeric input has a distinct value to catch ordering errors.
    line = (
        "900,901,100,101,102,103,C,C4,Cook,Mill,Salt,7 years,104,105,106,107,108,2008-07-01,109,"
        "110,111,112,113,114,115,116,117,118,119,120,121,122,Mar-1999,123,124,125,126,127,128,129,"
        "130,1"
    )
    other_lines = [
        make_loan_line(
            1,
            grade="A",
            sub_class="A1",
            work_type="Baker",
            employer_type="Yard",
            industry="Ale",
        ),
        make_loan_line(
            2,
            grade="B",
            sub_class="A2",
            work_type="Baker",
            employer_type="Mill",
            industry="Tin",
        ),
        make_loan_line(
            3,
            grade="B",
            sub_class="A3",
            work_type="Baker",
            employer_type="Mill",
            industry="Ale",
        ),
    ]
    amounts_and_grades = [100, 101, 102, 103, 2, 3]
    tenure = 7
    period = 12
    work_type = [0, 1]
    employer_type = [1, 0]
    industry = [0, 1, 0]
    expected = [
        *amounts_and_grades,
        *work_type,
        tenure,
        *employer_type,
        *industry,
        period,
        *range(104, 131),
    ]

    loans = parse_loans(make_lines_df(spark, [line, *other_lines]))
    from_raw = encoding.with_features(loans, CategoryDictionary.fit(loans))
    for encoded in (
        from_raw,
        encoding.with_saved_features(encoding.prepare_loans(loans)),
    ):
        assert encoded.filter("loan_id = 900").first().features == expected


def test_unseen_category_is_one_hot_encoded_as_all_zeros(spark):
    dictionary = CategoryDictionary.fit(
        make_df(spark, [loan(1), loan(2, industry="Other")])
    )
    unseen = make_df(spark, [loan(3, industry="Unseen", grade="Z")])
    features = encoding.with_features(unseen, dictionary).first().features
    slots = list(
        zip(encoding.get_slot_source_columns(dictionary), features, strict=True)
    )
    assert [value for name, value in slots if name == "industry"] == [0, 0]
    assert dict(slots)["class"] == 1


def test_standardize_uses_sample_stddev_and_zeroes_constant_features(spark):
    vectors = create_local_dataframe(
        spark, [([x, 0.1],) for x in (1.0, 2.0, 3.0)], "features array<double>"
    )
    assert_rows(standardize(vectors), [([-1.0, 0.0],), ([0.0, 0.0],), ([1.0, 0.0],)])
    assert_rows(standardize(vectors.limit(1)), [([0.0, 0.0],)])


def test_split_respects_seed_train_percent_and_class_weights(spark):
    def expected_row(loan_id):
        digest = hashlib.md5(f"7:{loan_id}".encode()).hexdigest()
        if int(digest[:8], 16) % 100 < 50:
            return loan_id, "train", 4.0 if loan_id % 2 else 1.0
        return loan_id, "test", None

    loans = make_df(spark, [loan(i, is_default=i % 2) for i in range(-20, 20)])
    subsets = assign_subsets(
        loans.repartition(3), TrainTestSplit(7, 50), ClassWeights(4, 1)
    )
    assert_rows(
        subsets.select("loan_id", "subset", "weight"), map(expected_row, range(-20, 20))
    )


def test_split_excludes_loans_without_id_or_label(spark):
    loans = make_df(
        spark, [loan(None), loan(1, is_default=None), loan(2, is_default=-1)]
    )
    assert all(subset.isEmpty() for subset in TrainTestSplit().apply(loans))


def test_integer_class_weights_preserve_ratio():
    assert ClassWeights(0.7, 0.3).whole() == ClassWeights(7, 3)
    assert [ClassWeights(1, 1).name, ClassWeights(0.8, 0.2).name] == ["none", "0.8/0.2"]


def test_rejects_invalid_class_weights_and_train_percent():
    with pytest.raises(ValueError):
        ClassWeights(0, 1)
    with pytest.raises(ValueError):
        TrainTestSplit(train_percent=101)


def test_best_split_breaks_ties_by_lowest_threshold(spark):
    loans = make_df(
        spark, [loan(1, f0=x, is_default=y) for x, y in [(1.0, 1), (2.0, 0), (3.0, 1)]]
    )
    impurity = 2 * (14 / 17) * (3 / 17)
    gain = impurity - 10 / 17 * 2 * 0.7 * 0.3
    assert_rows(
        screening.find_best_splits(loans, ["f0", "f1"]), [("f0", 1.0, gain, 1, 1)]
    )


def test_correlations_handle_near_zero_variance(spark):
    loans = make_df(spark, [loan(1, f0=x * 1e-9, f1=-x) for x in (1.0, 2.0, 4.0)])
    expected = [("f0", "f1", -1.0), ("f0", "f2", None), ("f1", "f2", None)]
    assert_rows(screening.compute_correlations(loans, ["f0", "f1", "f2"]), expected)


def test_correlations_handle_values_one_ulp_apart(spark):
    values = [(0.3, 0.0), (0.3, 0.0), (0.1 + 0.2, 1.0)]
    loans = make_df(spark, [loan(1, f0=x, f1=y) for x, y in values])
    assert_rows(
        screening.compute_correlations(loans, ["f0", "f1"]), [("f0", "f1", 1.0)]
    )


def test_correlations_scan_vectors_twice(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read():
        rows_read.add(1)
        return True

    monkeypatch.setattr(
        screening, "cached", lambda df: nullcontext(df.filter(count_read()))
    )
    loans = spark.range(800, numPartitions=8).selectExpr(
        "id f0", "-id f1", "id % 2 is_default"
    )
    assert_rows(
        screening.compute_correlations(loans, ["f0", "f1"]), [("f0", "f1", -1.0)]
    )
    assert rows_read.value // 800 == 2


def test_correlations_fill_missing_values_keep_duplicates_and_skip_unlabelled_loans(
    spark,
):
    non_finite = [loan(1, f0=x, is_default=1) for x in (None, math.nan, math.inf)]
    unlabelled = [loan(3, f0=9.0, is_default=label) for label in (None, -1)]
    loans = make_df(
        spark, [*non_finite, *[loan(2, f0=4.0)] * 2, loan(None, f0=-3.0), *unlabelled]
    )
    expected = statistics.correlation([-1, -1, -1, 4, 4, -3], [1, 1, 1, 0, 0, 0])
    actual = screening.compute_correlations(loans, ["f0", "is_default"])
    assert_rows(actual, [("f0", "is_default", expected)])


@pytest.mark.parametrize("labels", [[], [None], [1, None]])
def test_correlation_is_null_with_fewer_than_two_labelled_loans(spark, labels):
    loans = make_df(
        spark, [loan(i, f0=float(i), is_default=y) for i, y in enumerate(labels)]
    )
    assert_rows(
        screening.compute_correlations(loans, ["f0", "is_default"]),
        [("f0", "is_default", None)],
    )
