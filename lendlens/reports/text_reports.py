"""Reports over headerless loan lines. Each takes the output of `parse_report_records`.

They reflect the raw files: duplicate lines and embedded headers are kept, and a malformed line
yields nulls instead of failing the job. Reports without ranks or shares also support streaming.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lendlens.functions.buckets import interval_label
from lendlens.functions.lending import parse_tenure, total_interest
from lendlens.functions.numbers import parse_decimal
from lendlens.functions.text import fold_case
from lendlens.operators.counting import count_by, sparse_histogram, with_share
from lendlens.operators.ordering import rank_by_count
from lendlens.operators.rows import with_pushdown_barrier, where_above
from lendlens.sources.positional import with_loan_fields

AMOUNT_BUCKET_WIDTH = 1000
TENURE_THRESHOLD_YEARS = 5

_INTEREST_FIELDS = ("year_of_loan", "monthly_payment", "total_loan")
_OTHER_FIELDS = ("user_id", "employer_type", "industry", "work_year", "censor_status")


def parse_report_records(lines: DataFrame, *keep: str) -> DataFrame:
    """Extract the fields that the reports use as raw strings: '' if empty, null if absent."""
    field_names = (*_INTEREST_FIELDS, *_OTHER_FIELDS)
    return with_loan_fields(lines, *field_names).select(*keep, *field_names)


def count_industries(records: DataFrame) -> DataFrame:
    """Count lines per lower-cased industry. Lines too short to have one form the null group."""
    return count_by(records, fold_case(col("industry")).alias("industry"))


def rank_industries(records: DataFrame) -> DataFrame:
    """Return `count_industries` with each industry's ``position`` by descending count."""
    return rank_by_count(count_industries(records), "industry")


def count_amounts(records: DataFrame, width: int = AMOUNT_BUCKET_WIDTH) -> DataFrame:
    """Count lines per amount bucket, skipping those without a parseable amount."""
    amounts = with_pushdown_barrier(
        records, {"amount": parse_decimal(col("total_loan"))}
    )
    return sparse_histogram(amounts, "amount", width)


def compute_amount_histogram(
    records: DataFrame, width: int = AMOUNT_BUCKET_WIDTH
) -> DataFrame:
    """Return `count_amounts` with a ``(lo,hi)`` label for each bucket."""
    label = interval_label(col("lo"), col("hi")).alias("label")
    return count_amounts(records, width).select("lo", "hi", label, "n")


def compute_employer_shares(records: DataFrame) -> DataFrame:
    """Compute each employer type's share of all lines, without normalizing the values."""
    return with_share(count_by(records, "employer_type")).drop("n")


def compute_interest_per_line(records: DataFrame) -> DataFrame:
    """Return each line's borrower and total interest, which is null if an input fails to parse."""
    parsed = records.withColumns(
        {name: parse_decimal(col(name)) for name in _INTEREST_FIELDS}
    )
    return with_pushdown_barrier(parsed, {"total_money": total_interest()}).select(
        "user_id", "total_money"
    )


def compute_interest_per_borrower(records: DataFrame) -> DataFrame:
    """Count lines and sum interest per borrower, skipping missing ids and null interest."""
    return (
        compute_interest_per_line(records)
        .filter((col("user_id") != "") & col("total_money").isNotNull())
        .groupBy("user_id")
        .agg(count("*").alias("n"), F.sum("total_money").alias("total_money"))
    )


def filter_by_tenure(
    records: DataFrame,
    threshold: int = TENURE_THRESHOLD_YEARS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return borrower, status code and tenure for lines with tenure above ``threshold`` years."""
    tenure = parse_tenure(col("work_year")).alias("work_year")
    parsed = records.select(*keep, "user_id", "censor_status", tenure)
    return where_above(parsed, "work_year", threshold)


def compute_tenured_status_shares(
    records: DataFrame, threshold: int = TENURE_THRESHOLD_YEARS
) -> DataFrame:
    """Compute line count, share and distinct borrowers per status code after `filter_by_tenure`."""
    user_counts = count_by(
        filter_by_tenure(records, threshold), "censor_status", "user_id"
    )
    status_counts = user_counts.groupBy("censor_status").agg(
        F.sum("n").alias("n"), count_if(col("user_id") != "").alias("n_users")
    )
    return with_share(status_counts).select("censor_status", "n", "share", "n_users")
