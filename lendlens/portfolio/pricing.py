"""Implied interest rates derived from loan instalments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1, least, log1p, try_divide, when

from lendlens.functions.lending import total_interest

# From the initial guess below, six iterations converge to full precision for every solvable loan.
_NEWTON_STEPS = 7


def with_implied_rate(loans: DataFrame) -> DataFrame:
    """Add ``implied_rate``, the annual rate in percent at which the instalments amortize the loan.

    The rate is null unless principal and instalment are between 1 and 1e9, the term is between
    1 and 100 years, and the total interest is at least 1.

    The instalment per unit of principal, ``r / (1 - (1 + r)^-months)``, is convex and increasing in
    the monthly rate ``r``. Both its tangent at zero and its asymptote therefore overestimate the
    rate, and Newton's method converges from the lower of the two without overshooting.
    """
    is_solvable = (
        col("total_loan").between(1, 1e9)
        & col("monthly_payment").between(1, 1e9)
        & col("year_of_loan").between(1, 100)
        & (total_interest() >= 1)
    )
    months, target, rate, discount = map(
        col, ("_months", "_target", "_rate", "_repaid")
    )
    estimates = loans.withColumns(
        {
            "_months": col("year_of_loan") * 12.0,
            "_target": when(is_solvable, try_divide("monthly_payment", "total_loan")),
        }
    ).withColumn("_rate", least(target, 2 * (target * months - 1) / (months + 1)))

    discount_expr = -expm1(-months * log1p(rate))
    slope = discount - rate * months * (1 - discount) / (1 + rate)
    next_rate = rate - try_divide((rate - target * discount) * discount, slope)
    for _ in range(_NEWTON_STEPS):
        estimates = estimates.withColumn("_repaid", discount_expr).withColumn(
            "_rate", next_rate
        )
    return estimates.select(*loans.columns, (1200 * rate).alias("implied_rate"))
