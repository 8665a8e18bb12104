"""Edge-case tests for column expressions. The malformed strings are synthetic."""

import csv
import datetime
import io
import math
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from lendlens.functions import buckets, dates, lending, numbers, text, vectors
from lendlens.functions.wide import unfused
from lendlens.operators.materialize import create_local_dataframe


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, values, data_type="string"):
        df = create_local_dataframe(spark, zip(values), f"x {data_type}")
        return [row[0] for row in df.select(column_fn(col("x"))).collect()]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(column_fn, cases, data_type="string"):
        assert (
            dict(zip(cases, evaluate(column_fn, cases, data_type), strict=True))
            == cases
        )

    return assert_cases


def test_parse_decimal_accepts_sign_exponent_and_spaces(check):
    check(
        numbers.parse_decimal,
        {"12": 12, " -1.5 ": -1.5, "1.25e4": 12500, "+.5": 0.5, "5.": 5},
    )


def test_parse_decimal_is_stricter_than_cast(check):
    invalid = [
        "",
        None,
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "\t3",
        "3\u2028",
        "٣",
        ".",
    ]
    check(numbers.parse_decimal, dict.fromkeys(invalid))


def test_parse_decimal_allow_nan_is_case_sensitive(evaluate):
    actual = evaluate(
        lambda x: numbers.parse_decimal(x, allow_nan=True), [" NaN ", "nan"]
    )
    assert math.isnan(actual[0]) and actual[1] is None


def test_parse_integer_accepts_only_int32_values(check):
    cases = {
        " +7 ": 7,
        "007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "3.0": None,
    }
    check(numbers.parse_integer, cases)


def test_fill_non_finite_replaces_null_nan_and_infinity(evaluate):
    values = [2.5, None, math.nan, math.inf, -math.inf]
    assert evaluate(lambda _: numbers.fill_non_finite("x"), values, "double") == [
        2.5,
        -1,
        -1,
        -1,
        -1,
    ]


def test_parse_tenure_uses_first_token(check):
    zero_years = dict.fromkeys([None, "", "< 1 year", "<1 years"], 0)
    invalid = dict.fromkeys(["n/a", "10+years", "11+ years", "2.5 years", " 8 years"])
    years = {"1 year": 1, "6 YEARS": 6, "10+ years": 10, "12 years": 12, "-1": -1}
    check(lending.parse_tenure, zero_years | invalid | years)


def test_issue_periods_are_thirty_days_not_calendar_months(check):
    first_period = dict.fromkeys([None, "-1", "2007-07-01", "2007-07-30"], 0)
    other_periods = {
        "2007-07-31": 1,
        "2007-06-30": -1,
        "2008-7-1": 12,
        "2018-12-01": 139,
    }
    invalid = ["2016/7/1", "2015-02-30", "0000-01-01", " 2016-07-01", "2016-07", ""]
    check(dates.issue_period, first_period | other_periods | dict.fromkeys(invalid))


def test_issue_period_accepts_date_columns(check):
    check(dates.issue_period, {datetime.date(2018, 12, 1): 139, None: 0}, "date")


def test_parse_month_number_requires_english_month_and_four_digit_year(check):
    cases = {"Mar-1999": 1999 * 12 + 3, "dEC-2000": 2000 * 12 + 12}
    invalid = dict.fromkeys(["Mar-99", "Mrz-1999", "Mar-1999 ", None])
    check(dates.parse_month_number, cases | invalid)


def test_bucket_start_rounds_half_to_even_then_floors(check):
    cases = {0.0: 0, 999.4: 0, 999.5: 1000, 4e4: 40000, -0.5: 0, -1.0: -1000}
    invalid = dict.fromkeys([1e15, -math.inf, math.nan, None])
    check(lambda x: buckets.bucket_start(x, 1000), cases | invalid, "double")


def test_bands_are_half_open_and_exact(check):
    just_below_bound = math.nextafter(6000, 0)
    cases = {
        0.0: "0-2000",
        1999.5: "0-2000",
        2000.0: "2000-4000",
        just_below_bound: "4000-6000",
    }
    out_of_range = dict.fromkeys([4e4, -5e-324, math.nan, math.inf, None])
    check(buckets.AMOUNT_BANDS.label_of, cases | out_of_range, "double")


def test_bands_support_nonzero_start(check):
    bands = buckets.Bands(start=-5, width=10, count=2)
    check(bands.start_of, {-5.0: -5, 4.9: -5, 5.0: 5, 15.0: None}, "double")


def test_validates_csv_quoting(check):
    valid = [
        "",
        "a,b",
        '"a,b",""',
        '"say ""hi""",',
        '"' + 'x""' * 50_000 + '"',
        '"",' * 50_000,
    ]
    invalid = ['"open', 'mid"dle', '"a"b', ' "a"', '"a" ,b', '"""']
    check(
        text.has_sound_quoting,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trip_with_csv_writer(evaluate, quoting):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices('a ,"\\$金', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert evaluate(text.csv_fields, buffer.getvalue().splitlines()) == records


def distance_from_origin(vector):
    return vectors.euclidean_distance(vector, lit([0.0, 0.0]), dimensions=2)


def test_distance_is_null_for_null_vector_or_element(evaluate):
    points = [[3.0, 4.0], [0.0, 0.0], [3.0, None], None]
    assert evaluate(distance_from_origin, points, "array<double>") == [5, 0, None, None]


@pytest.mark.parametrize("vector", [[1.0], [1.0, 2.0, 3.0]])
def test_distance_raises_on_dimension_mismatch(evaluate, vector):
    with pytest.raises(SparkRuntimeException, match="must have 2 values"):
        evaluate(distance_from_origin, [vector], "array<double>")


def test_one_hot_is_all_zeros_when_index_equals_size(check):
    cases = {0: [1, 0, 0], 2: [0, 0, 1], 3: [0, 0, 0]}
    check(lambda index: vectors.one_hot(index, 3), cases, "int")


def test_unfused_preserves_values(check):
    check(unfused, {"a": "a", None: None})
