"""Queries that evaluate how well external scorecards predict default."""

from pyspark.sql import DataFrame, SparkSession

from lendlens.evaluation import bands, confusion, curves, isotonic, scorecards
from lendlens.evaluation.scorecards import SCORECARD_KEYS
from lendlens.sources.tables import read_table


def _read_distinct_scores(spark: SparkSession, tables: str) -> DataFrame:
    return scorecards.deduplicate_estimates(read_table(spark, tables, "risk_scores"))


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scorecard's confusion matrix at a threshold of 0.5."""
    return confusion.confusion_counts(
        _read_distinct_scores(spark, tables), SCORECARD_KEYS
    )


def classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scorecard's confusion matrix with precision, recall, F1 and accuracy."""
    return confusion.with_ratios(confusion_matrix(spark, tables))


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scorecard's exact area under the ROC curve."""
    return curves.exact_auc(_read_distinct_scores(spark, tables), SCORECARD_KEYS)


def approx_roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate each scorecard's ROC AUC to within 0.001, without sorting the scores."""
    return curves.estimated_auc(
        _read_distinct_scores(spark, tables), SCORECARD_KEYS, max_error=0.001
    )


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute every point of each scorecard's ROC and precision-recall curves."""
    return curves.curve_points(_read_distinct_scores(spark, tables), SCORECARD_KEYS)


def scorecard_separation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scorecard's Kolmogorov-Smirnov statistic and the threshold where it occurs."""
    return curves.widest_separation(
        _read_distinct_scores(spark, tables), SCORECARD_KEYS
    )


def cost_optimal_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Find each scorecard's minimum-cost threshold for FN:FP cost ratios of 1, 2 and 4."""
    return curves.cheapest_cutoffs(
        _read_distinct_scores(spark, tables), SCORECARD_KEYS, miss_costs=(1, 2, 4)
    )


def score_decile_lift(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scorecard's lift and cumulative gains by score decile, highest risk first."""
    return bands.compute_decile_lift(
        _read_distinct_scores(spark, tables), SCORECARD_KEYS, tie_break="score_id"
    )


def score_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scorecard's predicted and observed default rate per score band."""
    return bands.compute_calibration(
        _read_distinct_scores(spark, tables), SCORECARD_KEYS
    )


def recalibrate_scorecards(spark: SparkSession, tables: str) -> DataFrame:
    """Recalibrate each scorecard to observed default rates using isotonic regression."""
    return isotonic.recalibrate(_read_distinct_scores(spark, tables), SCORECARD_KEYS)


def metrics_by_grade(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scorecard's precision, recall and AUC per loan grade."""
    scores_df = read_table(spark, tables, "risk_scores")
    return scorecards.compute_metrics_by_grade(
        scores_df, read_table(spark, tables, "loans")
    )


def scorecard_disagreement(spark: SparkSession, tables: str) -> DataFrame:
    """Count, per scorecard pair, the shared loans that both, one or neither classify correctly."""
    return scorecards.compute_disagreement(read_table(spark, tables, "risk_scores"))
