"""Portfolio queries on the typed loan tables: segments, borrowers, trends, pricing and sketches."""

from pyspark.sql import DataFrame, SparkSession

from lendlens.operators.ordering import first_rows
from lendlens.portfolio import (
    borrowers,
    cash_flows,
    pricing,
    segments,
    sketches,
    trends,
)
from lendlens.schema import ONE_HOT_COLUMNS
from lendlens.sources.tables import read_table


def preview_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the categorical columns and issue date of the first ten loans."""
    columns = ["loan_id", *ONE_HOT_COLUMNS, "issue_date", "class", "sub_class"]
    return first_rows(read_table(spark, tables, "loans"), columns, n=10)


def segment_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Return defaulted grade C loans with an amount in [10000, 20000)."""
    loans = read_table(spark, tables, "loans")
    return segments.extract_segment(
        loans, {"class": "C", "is_default": 1}, 10_000, 20_000
    )


def default_rate_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Compute count and default rate per grade, occupation, employer type, industry and tenure."""
    return segments.compute_default_rates(read_table(spark, tables, "loans"))


def weight_of_evidence(spark: SparkSession, tables: str) -> DataFrame:
    """Compute weight of evidence for repayment per category and information value per factor."""
    return segments.compute_weight_of_evidence(read_table(spark, tables, "loans"))


def grade_amount_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Compute loan count and default rate for every combination of grade and amount band."""
    return segments.aggregate_by_grade_and_amount(read_table(spark, tables, "loans"))


def industry_employer_subtotals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute loan count, share and interest over a cube of industry and employer type."""
    return segments.compute_subtotals(read_table(spark, tables, "loans"))


def borrower_interest_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum principal and interest per borrower."""
    return borrowers.compute_interest_totals(read_table(spark, tables, "loans"))


def top_borrowers_by_industry(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten borrowers by total interest in each industry."""
    return borrowers.get_top_borrowers_by_interest(
        read_table(spark, tables, "loans"), k=10
    )


def borrower_loan_history(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the borrower's loan history as of each loan's issue date."""
    return borrowers.compute_loan_history(read_table(spark, tables, "loans"))


def issue_period_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Compute volume and default rate per 30-day period, with cumulative and rolling metrics."""
    return trends.compute_period_trend(read_table(spark, tables, "loans"))


def calendar_month_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each loan's issue and first-credit month offsets and credit history length."""
    return trends.compute_month_offsets(read_table(spark, tables, "loans"))


def portfolio_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the population stability index (PSI) of new loans against the loan book."""
    return trends.compute_psi(
        read_table(spark, tables, "loans"), read_table(spark, tables, "new_loans")
    )


def implied_interest_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Return each loan's stated annual rate and the rate implied by its instalment."""
    loans_with_rate = pricing.with_implied_rate(read_table(spark, tables, "loans"))
    return loans_with_rate.select("loan_id", "interest", "implied_rate")


def portfolio_cash_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate scheduled interest, principal and outstanding balance by calendar month."""
    return cash_flows.compute_monthly_cash_flows(read_table(spark, tables, "loans"))


def approx_amount_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate loan amount percentiles per grade and overall."""
    return sketches.estimate_amount_quantiles(read_table(spark, tables, "loans"))


def approx_distinct_borrowers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct borrowers per industry."""
    return sketches.estimate_distinct_borrowers(read_table(spark, tables, "loans"))


def frequent_borrowers(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy hitters: borrowers that account for a large share of all loan records."""
    return sketches.find_heavy_hitters(read_table(spark, tables, "loans"))
