"""Individual pipeline steps, each run in isolation on a full table.

Use them to inspect the output of a single transformation when debugging a report or model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendlens.features.dictionary import CategoryDictionary
from lendlens.features.encoding import with_one_hots
from lendlens.features.split import assign_subsets
from lendlens.functions import buckets, dates, lending, text
from lendlens.operators import counting, ordering, rows
from lendlens.reports.text_reports import AMOUNT_BUCKET_WIDTH, TENURE_THRESHOLD_YEARS
from lendlens.schema import CATEGORY_COLUMNS, GRADES, LABEL, ONE_HOT_COLUMNS
from lendlens.sources.positional import REPORT_LAYOUT, project_fields
from lendlens.sources.tables import read_table


def _read_loans(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "loans")


def report_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Extract typed report fields by position from each headerless line."""
    return project_fields(read_table(spark, tables, "loan_lines"), REPORT_LAYOUT)


def interest_per_loan(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each loan's interest as total instalments minus principal."""
    return _read_loans(spark, tables).select(
        "loan_id", lending.total_interest().alias("total_money")
    )


def folded_industries(spark: SparkSession, tables: str) -> DataFrame:
    """Lowercase each loan's industry."""
    industry = text.fold_case(col("industry")).alias("industry")
    return _read_loans(spark, tables).select("loan_id", industry)


def amount_buckets(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the bounds of each loan's 1,000-wide amount bucket."""
    lo = buckets.bucket_start(col("total_loan"), AMOUNT_BUCKET_WIDTH)
    bucketed = _read_loans(spark, tables).select("loan_id", lo.alias("lo"))
    return bucketed.withColumn("hi", col("lo") + AMOUNT_BUCKET_WIDTH)


def amount_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Format each loan's amount bucket as a pair label and a range label."""
    lo, hi = col("lo"), col("hi")
    return amount_buckets(spark, tables).select(
        "loan_id",
        buckets.interval_label(lo, hi, buckets.PAIR_LABEL).alias("pair_label"),
        buckets.interval_label(lo, hi, buckets.RANGE_LABEL).alias("range_label"),
    )


def tenures(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each loan's employment tenure into whole years."""
    tenure = lending.parse_tenure(col("work_year")).alias("tenure")
    return _read_loans(spark, tables).select("loan_id", "work_year", tenure)


def issue_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Map each loan's issue date to a 30-day period."""
    period = dates.issue_period(col("issue_date")).alias("period")
    return _read_loans(spark, tables).select("loan_id", "issue_date", period)


def long_tenures(spark: SparkSession, tables: str) -> DataFrame:
    """Return the loans of borrowers employed for more than five years."""
    return rows.where_above(tenures(spark, tables), "tenure", TENURE_THRESHOLD_YEARS)


def top_grade_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Return defaulted loans in the top grade."""
    filtered = rows.where_equal(
        _read_loans(spark, tables), {"class": GRADES[0], LABEL: 1}
    )
    return filtered.select("loan_id", "user_id", "total_loan")


def lowest_band_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Return the loans in the lowest amount band."""
    lo, hi = buckets.AMOUNT_BANDS.starts[:2]
    filtered = rows.where_in_range(_read_loans(spark, tables), "total_loan", lo, hi)
    return filtered.select("loan_id", "user_id", "total_loan")


def filled_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Fill missing numeric and string values in the loans table with -1."""
    return rows.fill_missing_values(_read_loans(spark, tables))


def occupation_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count loans per occupation."""
    return counting.count_by(_read_loans(spark, tables), "work_type")


def occupation_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Count loans per occupation and add a grand total column."""
    counts = occupation_counts(spark, tables)
    return counts.withColumn("total", counting.grand_total(counts))


def occupation_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each occupation's share of the loans."""
    return counting.with_share(occupation_counts(spark, tables)).drop("n")


def occupation_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank occupations by loan count, descending."""
    return ordering.rank_by_count(
        occupation_counts(spark, tables), "work_type"
    ).orderBy("position")


def label_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count all loans and those with a non-null label."""
    return counting.count_values(_read_loans(spark, tables), LABEL)


def grade_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the loan count and percentage for each grade from A to G."""
    return counting.with_percentage(
        counting.count_listed_values(_read_loans(spark, tables), "class", GRADES)
    )


def bucket_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count loans per 1,000-wide amount bucket, omitting empty buckets."""
    return counting.sparse_histogram(
        _read_loans(spark, tables), "total_loan", AMOUNT_BUCKET_WIDTH
    )


def band_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count loans in each of the twenty amount bands."""
    return counting.dense_histogram(
        _read_loans(spark, tables), "total_loan", buckets.AMOUNT_BANDS
    )


def indexed_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Encode the five categorical columns as numeric indexes."""
    loans = _read_loans(spark, tables)
    indexed = CategoryDictionary.fit(loans).encode(loans)
    return indexed.select("loan_id", *[f"{name}_index" for name in CATEGORY_COLUMNS])


def one_hot_loans(spark: SparkSession, tables: str) -> DataFrame:
    """One-hot encode each loan's occupation, employer type and industry."""
    loans = _read_loans(spark, tables)
    encoded = with_one_hots(loans, CategoryDictionary.fit(loans))
    return encoded.select("loan_id", *[f"{name}_onehot" for name in ONE_HOT_COLUMNS])


def split_sides(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each labelled loan to the training or test set."""
    return assign_subsets(_read_loans(spark, tables)).select("loan_id", "subset")


def training_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Return the class weight of each loan in the training set."""
    return (
        assign_subsets(_read_loans(spark, tables))
        .select("loan_id", LABEL, "weight")
        .dropna()
    )
