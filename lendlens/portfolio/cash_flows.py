"""Projected monthly portfolio cash flows, assuming every loan follows its amortization schedule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
    sequence,
    when,
)

from lendlens.functions.dates import month_number, parse_date

# Loans with values outside these ranges have no meaningful amortization schedule.
_VALID_RANGES = {
    "total_loan": (1, 1e9),
    "monthly_payment": (1, 1e9),
    "year_of_loan": (1, 100),
    "interest": (0, 100),
}


def _balance_after(months: Column) -> Column:
    """Return the outstanding balance after ``months`` regular instalments, or 0 once paid off.

    The monthly balance changes form a geometric series with ratio ``1 + rate``, so the balance
    has a closed form and each month can be computed independently.
    """
    rate = col("interest") / 1200
    first_change = col("total_loan") * col("interest") / 1200 - col("monthly_payment")
    series_sum = when(rate > 0, expm1(months * log1p(rate)) / rate).otherwise(months)
    return greatest(col("total_loan") + first_change * series_sum, lit(0.0))


def compute_monthly_cash_flows(loans: DataFrame) -> DataFrame:
    """Compute each month's in-term loan count ``n``, interest and principal due, and balance.

    Payments start in the month after issue and are capped at the amount owed. The final payment
    clears the balance. Principal is negative where an instalment doesn't cover the interest.
    Defaults and early repayments are ignored. Only partial monthly aggregates are shuffled.
    """
    for name, (lower, upper) in _VALID_RANGES.items():
        loans = loans.filter(col(name).between(lower, upper))
    issue_month = month_number(parse_date(col("issue_date"))).alias("issued")
    term_months = 12 * col("year_of_loan")
    month = col("month")
    dated_loans = loans.select(*_VALID_RANGES, issue_month).dropna(subset="issued")
    schedule = dated_loans.withColumn(
        "month", explode(sequence(lit(1), term_months))
    ).select(
        "interest",
        (col("issued") + month - 1).alias("due"),
        _balance_after(month - 1).alias("opening"),
        when(month < term_months, _balance_after(month))
        .otherwise(0.0)
        .alias("closing"),
    )
    return schedule.groupBy(
        expr("int(due div 12) AS due_year"), expr("due % 12 + 1 AS due_month")
    ).agg(
        count("*").alias("n"),
        F.sum(col("opening") * col("interest") / 1200).alias("interest_due"),
        F.sum(col("opening") - col("closing")).alias("principal_due"),
        F.sum("closing").alias("outstanding"),
    )
