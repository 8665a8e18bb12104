"""Queries that train, compare, explain and apply the loan default models.

The ``compare-models``, ``train``, ``train-from-prepared`` and ``score`` commands take paths, seed
and weights as arguments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendlens.features.encoding import write_prepared
from lendlens.models import experiments, explain, holdout, reasons, serving
from lendlens.models.classifiers import build_classifier
from lendlens.models.training import TrainingSet
from lendlens.schema import LABEL
from lendlens.session import new_scratch_path
from lendlens.sources.headered import parse_loans
from lendlens.sources.tables import read_table


def _score_test_set(
    spark: SparkSession, tables: str, kind: str, score_column: str
) -> DataFrame:
    scored_df = holdout.score_held_out(read_table(spark, tables, "loans"), kind)
    return scored_df.select(
        "loan_id", LABEL, col("score").alias(score_column), "prediction"
    )


def logistic_default_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score held-out loans with a class-weighted elastic-net logistic regression."""
    return _score_test_set(spark, tables, "logistic", "probability")


def svm_default_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score held-out loans with a class-weighted linear support vector classifier."""
    return _score_test_set(spark, tables, "svm", "margin")


def tree_default_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score held-out loans with a class-weighted decision tree."""
    return _score_test_set(spark, tables, "tree", "probability")


def forest_default_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score held-out loans with a class-weighted random forest."""
    return _score_test_set(spark, tables, "forest", "probability")


def per_grade_models(spark: SparkSession, tables: str) -> DataFrame:
    """Score held-out loans with a separate logistic regression for each grade."""
    scored_df = holdout.score_per_grade(read_table(spark, tables, "loans"))
    probability = col("score").alias("probability")
    return scored_df.select("loan_id", "class", LABEL, probability, "prediction")


def train_from_prepared(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare and save the CSV loans, then train and score the test set from that table alone."""
    prepared_path = new_scratch_path(spark, "prepared")
    loans_df = parse_loans(read_table(spark, tables, "loan_csv_lines"))
    write_prepared(loans_df.dropna(subset="loan_id"), prepared_path)
    scored_df = holdout.score_prepared(spark.read.parquet(prepared_path))
    prepared_columns = ("loan_id", LABEL, "work_year", "issue_date", "industry_index")
    return scored_df.select(
        *prepared_columns, col("score").alias("probability"), "prediction"
    )


def default_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Train the four classifiers on the CSV files and compare them on held-out loans."""
    return experiments.compare_on_csv(read_table(spark, tables, "loan_csv_lines"))


def class_weighting_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each classifier's precision-recall trade-off under three class weightings."""
    return experiments.compare_models(read_table(spark, tables, "loans"))


def logistic_grid_search(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-validate six logistic regression penalties and report the best model's test AUC."""
    return experiments.search_penalties(read_table(spark, tables, "loans"))


def out_of_time_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest the model on each of the three latest years, training on earlier years."""
    return experiments.backtest(read_table(spark, tables, "loans"))


def score_new_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a model on the loan book, then predict each new loan's default probability."""
    model_path = new_scratch_path(spark, "model")
    scores_path = new_scratch_path(spark, "scores")
    serving.train_and_save(read_table(spark, tables, "loans"), model_path)
    serving.write_scores(
        read_table(spark, tables, "new_loans"), model_path, scores_path
    )
    return spark.read.parquet(scores_path)


def default_risk_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three features that most increase each new loan's default probability."""
    model = TrainingSet(read_table(spark, tables, "loans")).fit(
        build_classifier("logistic")
    )
    return reasons.compute_risk_reasons(
        model, read_table(spark, tables, "new_loans"), n_reasons=3
    )


def forest_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the 38 features by random forest feature importance."""
    return explain.forest_importances(read_table(spark, tables, "loans"))


def decision_tree_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the decision tree's rules, with loan and default counts per node."""
    return explain.tree_rules(read_table(spark, tables, "loans"))


def logistic_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Return logistic regression coefficients for the numeric features, fitted to convergence."""
    return explain.converged_coefficients(read_table(spark, tables, "loans"))


def fitted_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """Return the logistic regression coefficient for each standardized feature vector dimension."""
    return explain.slot_effects(read_table(spark, tables, "loans"), "logistic")


def fitted_svm(spark: SparkSession, tables: str) -> DataFrame:
    """Return the linear SVM coefficient for each standardized feature vector dimension."""
    return explain.slot_effects(read_table(spark, tables, "loans"), "svm")


def fitted_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Return the decision tree's feature importance for each feature vector dimension."""
    return explain.slot_effects(read_table(spark, tables, "loans"), "tree")


def fitted_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Return the random forest's feature importance for each feature vector dimension."""
    return explain.slot_effects(read_table(spark, tables, "loans"), "forest")
