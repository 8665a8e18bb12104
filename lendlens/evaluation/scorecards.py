"""Clean the log of risk estimates from external scorecards and compare their performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
)

from lendlens.evaluation.curves import assess
from lendlens.functions.lending import is_labelled
from lendlens.operators.counting import count_by
from lendlens.operators.lookup import salted_join
from lendlens.operators.ordering import first_per_group
from lendlens.portfolio.segments import get_best_grade_per_loan
from lendlens.schema import LABEL

SCORECARD_KEYS = ("scorecard",)
CUTOFF = 0.5


def filter_valid_entries(score_log: DataFrame) -> DataFrame:
    """Keep entries with a score in [0, 1] and a known outcome, and add ``prediction``."""
    valid_entries = score_log.filter(col("score").between(0, 1) & is_labelled())
    return valid_entries.withColumn("prediction", (col("score") > CUTOFF).cast("int"))


def deduplicate_estimates(score_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid entries with duplicate deliveries of an estimate removed."""
    columns = ("score_id", "scorecard", "score", "prediction", LABEL, *extra_columns)
    return filter_valid_entries(score_log).select(*columns).distinct()


def compute_metrics_by_grade(score_log: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute precision, recall and AUC per scorecard and grade. Ungraded loans form one group."""
    graded = salted_join(
        filter_valid_entries(score_log),
        get_best_grade_per_loan(loans),
        ["loan_id"],
        spread_by=["score_id"],
    )
    return assess(
        deduplicate_estimates(graded, "grade"), ["scorecard", "grade"]
    ).select(
        "scorecard",
        "grade",
        (col("positives") + col("negatives")).alias("n"),
        col("positives").alias("defaults"),
        "precision",
        "recall",
        "auc",
    )


def compute_disagreement(score_log: DataFrame) -> DataFrame:
    """For each scorecard pair, count shared loans that both, one or neither predicted correctly.

    Only the latest estimate per loan and scorecard is used, so rescored loans count once. Loans
    are pre-aggregated by their pattern of correct and incorrect predictions, so scorecard pairs
    are generated once per pattern instead of once per loan.
    """
    is_correct = (col("prediction") == col(LABEL)).alias("is_right")
    predictions = filter_valid_entries(score_log).select(
        "loan_id", "scorecard", "scored_at", "score_id", is_correct
    )
    latest = first_per_group(
        predictions, ["loan_id", "scorecard"], [desc("scored_at"), desc("score_id")]
    )
    pattern = sort_array(collect_list(struct("scorecard", "is_right"))).alias("pattern")
    pattern_counts = count_by(latest.groupBy("loan_id").agg(pattern), "pattern")
    remaining_scorecards = F.slice("pattern", col("index") + 2, size("pattern"))
    pairs = pattern_counts.select(
        "*", posexplode("pattern").alias("index", "a")
    ).select("a", explode(remaining_scorecards).alias("b"), "n")
    a_correct = col("a.is_right")
    b_correct = col("b.is_right")
    conditions = {
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    return pairs.groupBy(
        col("a.scorecard").alias("scorecard_a"), col("b.scorecard").alias("scorecard_b")
    ).agg(
        F.sum("n").alias("n"),
        *[
            F.sum(col("n") * cond.cast("int")).alias(name)
            for name, cond in conditions.items()
        ],
    )
