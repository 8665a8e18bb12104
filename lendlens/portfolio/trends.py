"""Portfolio trends over time, and distribution drift in new loans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    ln,
    try_divide,
    when,
    zeroifnull,
)

from lendlens.functions.buckets import AMOUNT_BANDS
from lendlens.functions.dates import (
    month_number,
    parse_date,
    parse_month_number,
    period_index,
)
from lendlens.functions.lending import outcome_counts
from lendlens.functions.numbers import finite_or_null
from lendlens.functions.text import category
from lendlens.operators.counting import grand_total
from lendlens.operators.materialize import checkpoint
from lendlens.operators.rows import with_pushdown_barrier, unpivot_values
from lendlens.schema import CATEGORY_COLUMNS

# Lower bound on shares, so that the PSI stays finite when a label is missing from one side.
_PSI_SHARE_FLOOR = 0.0001


def compute_period_trend(loans: DataFrame, trailing_periods: int = 12) -> DataFrame:
    """Compute volume and default rate per 30-day issue period, with running and trailing metrics.

    The unpartitioned windows process one row per period: fewer than 122,000 for four-digit years.
    """
    period_totals = (
        with_pushdown_barrier(
            loans, {"period": period_index(parse_date(col("issue_date")))}
        )
        .dropna(subset="period")
        .groupBy("period")
        .agg(
            *outcome_counts(),
            zeroifnull(F.sum(finite_or_null(col("total_loan")))).alias("principal")
        )
    )
    running_window = Window.orderBy("period")
    trailing_window = running_window.rangeBetween(
        1 - trailing_periods, Window.currentRow
    )
    trailing_rate = try_divide(
        F.sum("defaults").over(trailing_window), F.sum("labelled").over(trailing_window)
    )
    return period_totals.select(
        "period",
        "n",
        "principal",
        F.sum("principal").over(running_window).alias("running_principal"),
        try_divide("defaults", "labelled").alias("default_rate"),
        trailing_rate.alias("trailing_default_rate"),
    )


def compute_month_offsets(loans: DataFrame) -> DataFrame:
    """Compute issue and first-credit month offsets from the earliest of each, and history length."""
    issue_month = col("issued")
    first_credit_month = col("first_credit")
    loan_months = loans.select(
        "loan_id",
        month_number(parse_date(col("issue_date"))).alias("issued"),
        parse_month_number(col("earlies_credit_mon")).alias("first_credit"),
    )
    min_issue_month, min_credit_month = loan_months.agg(
        F.min(issue_month), F.min(first_credit_month)
    ).first()
    return loan_months.select(
        "loan_id",
        (issue_month - min_issue_month).alias("issue_months"),
        (first_credit_month - min_credit_month).alias("credit_months"),
        (issue_month - first_credit_month).alias("history_months"),
    )


def compute_psi(baseline_loans: DataFrame, new_loans: DataFrame) -> DataFrame:
    """Compute the population stability index of each category column and the amount, by label."""
    series = {name: category(col(name)) for name in CATEGORY_COLUMNS}
    series["amount"] = coalesce(AMOUNT_BANDS.label_of(col("total_loan")), lit("other"))
    all_loans = baseline_loans.withColumn("is_new", lit(False)).unionByName(
        new_loans.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    counts = checkpoint(
        unpivot_values(all_loans, series, "series", "label", keep=["is_new"])
        .groupBy("series", "label")
        .agg(
            count_if(~col("is_new")).alias("n_book"), count_if("is_new").alias("n_new")
        )
    )
    amount_counts = counts.filter(col("series") == "amount")
    shares = [
        try_divide(name, grand_total(amount_counts, name))
        for name in ("n_book", "n_new")
    ]
    p, q = (
        when(share < _PSI_SHARE_FLOOR, _PSI_SHARE_FLOOR).otherwise(share)
        for share in shares
    )
    psi_per_label = counts.withColumn("drift", (q - p) * ln(q / p))
    psi_per_series = psi_per_label.groupBy("series").agg(
        F.sum("drift").alias("series_drift")
    )
    return psi_per_label.join(broadcast(psi_per_series), "series")
