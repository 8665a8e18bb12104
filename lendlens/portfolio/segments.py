"""Volume, risk and earnings by portfolio segment."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    char,
    col,
    count,
    get,
    grouping_id,
    lit,
    ln,
    try_divide,
)

from lendlens.functions.buckets import AMOUNT_BANDS, Bands
from lendlens.functions.lending import (
    filled_tenure,
    parse_grade,
    default_indicator,
    outcome_counts,
    total_interest,
)
from lendlens.functions.numbers import finite_or_null
from lendlens.functions.text import category, fold_case
from lendlens.operators.counting import grand_total, reindex_to_domain
from lendlens.operators.materialize import checkpoint, create_local_dataframe
from lendlens.operators.rows import unpivot_values, where_equal, where_in_range
from lendlens.schema import CATEGORY_COLUMNS, GRADES, LABEL


def extract_segment(
    loans: DataFrame, filters: Mapping[str, object], lo: float, hi: float
) -> DataFrame:
    """Return the loans that match all equality filters and have ``lo <= total_loan < hi``."""
    return where_in_range(where_equal(loans, filters), "total_loan", lo, hi)


def get_best_grade_per_loan(loans: DataFrame) -> DataFrame:
    """Return the best ``grade`` for each loan id that has a valid one.

    Takes the minimum of the character code, which Spark can aggregate without sorting.
    """
    graded_loans = loans.filter(col("class").isin(*GRADES))
    return graded_loans.groupBy("loan_id").agg(
        char(F.min(F.ascii("class"))).alias("grade")
    )


def _count_outcomes_by_category(loans: DataFrame) -> DataFrame:
    """Count rows, labelled rows and defaults per ``factor`` and ``category`` in a single pass."""
    factors = {name: category(col(name)) for name in CATEGORY_COLUMNS}
    factors["tenure"] = filled_tenure(col("work_year")).cast("string")
    unpivoted = unpivot_values(loans, factors, "factor", "category", keep=[LABEL])
    return unpivoted.groupBy("factor", "category").agg(*outcome_counts())


def _filter_to_single_factor(counts: DataFrame) -> DataFrame:
    """Filter to one factor for portfolio totals, since every factor counts each loan once."""
    return counts.filter(col("factor") == "tenure")


def compute_default_rates(loans: DataFrame) -> DataFrame:
    """Compute each category's portfolio share, default rate and lift over the portfolio rate."""
    counts = checkpoint(_count_outcomes_by_category(loans))
    portfolio_counts = _filter_to_single_factor(counts)
    portfolio_rate = portfolio_counts.agg(
        try_divide(F.sum("defaults"), F.sum("labelled"))
    ).scalar()
    default_rate = try_divide("defaults", "labelled")
    return counts.select(
        "factor",
        "category",
        "n",
        (col("n") / grand_total(portfolio_counts)).alias("share"),
        default_rate.alias("default_rate"),
        try_divide(default_rate, portfolio_rate).alias("lift"),
    )


def compute_weight_of_evidence(loans: DataFrame) -> DataFrame:
    """Compute each category's weight of evidence (WoE) and each factor's information value.

    WoE is the logarithm of the category's share of repaid loans over its share of defaults, so it
    is negative for risky categories. To keep it finite, each category is smoothed with one extra
    loan that defaults at the portfolio rate. A category without labelled loans therefore has a
    WoE of 0. WoE is null unless the portfolio contains both outcomes.
    """
    counts = checkpoint(_count_outcomes_by_category(loans)).select(
        "factor",
        "category",
        (col("labelled") - col("defaults")).alias("repaid"),
        "defaults",
    )
    portfolio_counts = _filter_to_single_factor(counts)
    totals = {
        name: grand_total(portfolio_counts, name) for name in ("repaid", "defaults")
    }
    smoothing = try_divide(lit(1), totals["repaid"] + totals["defaults"])
    good_share, bad_share = (
        try_divide(name, total) + smoothing for name, total in totals.items()
    )
    woe = counts.withColumns(
        {"weight": ln(good_share / bad_share), "gap": good_share - bad_share}
    )
    information_value = F.sum(col("gap") * col("weight")).alias("information_value")
    iv_per_factor = woe.groupBy("factor").agg(information_value)
    return woe.drop("gap").join(broadcast(iv_per_factor), "factor")


def aggregate_by_grade_and_amount(
    loans: DataFrame, bands: Bands = AMOUNT_BANDS
) -> DataFrame:
    """Compute count, share of the grade and default rate for every grade and amount band pair."""
    segment_stats = loans.groupBy(
        parse_grade(col("class")).alias("grade"),
        bands.start_of(col("total_loan")).alias("lo"),
    ).agg(count("*").alias("n"), avg(default_indicator()).alias("default_rate"))
    all_segments = [(grade, lo) for grade in GRADES for lo in bands.starts]
    domain = create_local_dataframe(
        loans.sparkSession, all_segments, "grade string, lo bigint"
    )
    return reindex_to_domain(segment_stats, domain).select(
        "grade",
        "lo",
        (col("lo") + bands.width).alias("hi"),
        "n",
        try_divide("n", F.sum("n").over(Window.partitionBy("grade"))).alias(
            "grade_share"
        ),
        "default_rate",
    )


def compute_subtotals(loans: DataFrame) -> DataFrame:
    """Compute loan count, share and interest over a cube of industry and employer type.

    The cube runs over pre-aggregated pairs to avoid expanding every input row four times.
    """
    pair_totals = checkpoint(
        loans.groupBy(
            fold_case(col("industry")).alias("industry"), "employer_type"
        ).agg(
            count("*").alias("n"),
            F.sum(finite_or_null(total_interest())).alias("total_money"),
        )
    )
    breakdown_by_grouping_id = lit(["both", "industry", "employer_type", "total"])
    cube = pair_totals.cube("industry", "employer_type").agg(
        get(breakdown_by_grouping_id, grouping_id().cast("int")).alias("breakdown"),
        F.sum("n").alias("n"),
        F.sum("total_money").alias("total_money"),
    )
    share = (col("n") / grand_total(pair_totals)).alias("share")
    return cube.select(
        "breakdown", "industry", "employer_type", "n", share, "total_money"
    )
