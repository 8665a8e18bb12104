"""Borrower-level interest totals and loan history.

The data can be heavily skewed towards one account, such as a broker's. Every job here partially
aggregates such a borrower's rows within each task before any sort or join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    lit,
    rint,
    unix_date,
    when,
    zeroifnull,
)

from lendlens.functions.dates import parse_date
from lendlens.functions.lending import total_interest
from lendlens.functions.numbers import finite_or_null, is_finite
from lendlens.functions.text import fold_case
from lendlens.operators.counting import find_frequent_values
from lendlens.operators.lookup import salted_join
from lendlens.operators.materialize import checkpoint
from lendlens.operators.ordering import top_per_group
from lendlens.operators.rows import with_pushdown_barrier
from lendlens.session import get_shuffle_partitions

# Interest of this magnitude or more can only be a data error.
_INTEREST_OUTLIER_THRESHOLD = 1e9

# The minimum support that Spark's frequent-items sketch accepts.
_MIN_SKETCH_SHARE = 1e-4


def compute_interest_totals(loans: DataFrame) -> DataFrame:
    """Count total and valid rows per borrower, and sum the valid rows' principal and interest."""
    has_valid_pricing = (
        col("year_of_loan").isNotNull()
        & is_finite(col("monthly_payment"))
        & is_finite(col("total_loan"))
    )
    return loans.groupBy("user_id").agg(
        count("*").alias("n"),
        count_if(has_valid_pricing).alias("n_priced"),
        F.sum(when(has_valid_pricing, col("total_loan"))).alias("principal"),
        F.sum(when(has_valid_pricing, total_interest())).alias("total_money"),
    )


def get_top_borrowers_by_interest(loans: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` borrowers by total interest in each lower-cased industry.

    Interest is summed in integer cents, so the ranking doesn't depend on summation order.
    """
    cents = rint(total_interest() * 100).cast("bigint")
    is_plausible = F.abs(total_interest()) < _INTEREST_OUTLIER_THRESHOLD
    totals = (
        loans.filter(col("user_id").isNotNull() & is_plausible)
        .groupBy(fold_case(col("industry")).alias("industry"), "user_id")
        .agg(count("*").alias("n"), F.sum(cents).alias("interest_cents"))
    )
    top_borrowers = top_per_group(
        totals, ["industry"], [desc("interest_cents"), "user_id"], k
    )
    return top_borrowers.select(
        "industry", "position", "user_id", "n", "interest_cents"
    )


def compute_loan_history(loans: DataFrame, recent_days: int = 360) -> DataFrame:
    """For each loan, aggregate the borrower's loans issued on earlier days.

    For most borrowers, the windows run directly over their loans. Skewed borrowers are first
    aggregated to one row per day, which bounds the window size regardless of their loan count.
    The daily history is then joined back to their loans.
    """
    daily_keys = ["user_id", "issue_day"]
    dated_loans = with_pushdown_barrier(
        loans, {"issue_day": parse_date(col("issue_date"))}
    )
    deduped_loans = checkpoint(
        dated_loans.dropna(subset=daily_keys)
        .groupBy("user_id", "loan_id")
        .agg(
            F.min("issue_day").alias("issue_day"),
            zeroifnull(F.max(finite_or_null(col("total_loan")))).alias("amount"),
        )
    )
    skew_threshold = max(
        0.5 / get_shuffle_partitions(loans.sparkSession), _MIN_SKETCH_SHARE
    )
    is_skewed = col("user_id").isin(
        find_frequent_values(deduped_loans, col("user_id"), skew_threshold)
    )

    non_skewed_loans = deduped_loans.filter(~is_skewed)
    non_skewed_history = _aggregate_prior_loans(
        non_skewed_loans, ["user_id", "loan_id"], lit(1), recent_days
    )

    skewed_loans = checkpoint(deduped_loans.filter(is_skewed))
    daily_totals = skewed_loans.groupBy(daily_keys).agg(
        count("*").alias("n"), F.sum("amount").alias("amount")
    )
    # There are at most twice as many skewed borrowers as partitions, so each task's daily history
    # is small enough for a shuffle hash join, which avoids sorting their loans.
    daily_history = _aggregate_prior_loans(
        daily_totals, ["user_id"], col("n"), recent_days
    ).hint("shuffle_hash")
    skewed_history = salted_join(
        skewed_loans.drop("amount"), daily_history, daily_keys, spread_by=["loan_id"]
    )
    return non_skewed_history.unionByName(skewed_history)


def _aggregate_prior_loans(
    df: DataFrame, keys: list[str], loan_count: Column, recent_days: int
) -> DataFrame:
    """Compute prior-loan metrics for rows that each hold ``loan_count`` loans totalling ``amount``."""
    borrower_window = Window.partitionBy("user_id").orderBy("day_number")
    prior_window = borrower_window.rangeBetween(Window.unboundedPreceding, -1)
    # Spark recomputes a sliding frame's sum at every step, so subtract two cumulative sums instead.
    before_cutoff_window = borrower_window.rangeBetween(
        Window.unboundedPreceding, -recent_days - 1
    )
    prior_loans = zeroifnull(F.sum(loan_count).over(prior_window))
    metrics = {
        "prior_loans": prior_loans,
        "prior_principal": zeroifnull(F.sum("amount").over(prior_window)),
        "recent_loans": prior_loans
        - zeroifnull(F.sum(loan_count).over(before_cutoff_window)),
        "days_since_previous": col("day_number")
        - F.max("day_number").over(prior_window),
    }
    history = df.withColumn("day_number", unix_date("issue_day")).withColumns(metrics)
    # Rebuild the date after the windows, so that only the day number is shuffled.
    return history.select(
        *keys, date_from_unix_date("day_number").alias("issue_day"), *metrics
    )
