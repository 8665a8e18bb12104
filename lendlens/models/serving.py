"""Train and save a model once, then load it to score new loans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendlens.features.split import DEFAULT_WEIGHTS, ClassWeights
from lendlens.models.classifiers import build_classifier
from lendlens.models.scoring import DefaultModel
from lendlens.models.training import PreparedTrainingSet, TrainingSet
from lendlens.sources.folders import validate_output_path
from lendlens.sources.tables import write_table


def train_and_save(
    loans: DataFrame,
    path: str,
    kind: str = "logistic",
    weights: ClassWeights = DEFAULT_WEIGHTS,
    prepared: bool = False,
) -> None:
    """Train on all labelled loans and save the encodings, scaler and classifier.

    ``loans`` holds raw loans, or a complete prepared table if ``prepared`` is true. In both cases
    the saved model scores raw loans.
    """
    validate_output_path(loans.sparkSession, path)
    training_set = PreparedTrainingSet(loans) if prepared else TrainingSet(loans)
    training_set.fit(build_classifier(kind), weights).save(loans.sparkSession, path)


def predict_default_risk(model: DefaultModel, new_loans: DataFrame) -> DataFrame:
    """Return each loan's ids, default ``probability`` (SVM: ``margin``) and ``prediction``."""
    score = col("score").alias(model.score_name)
    return model.score(new_loans).select("loan_id", "user_id", score, "prediction")


def write_scores(new_loans: DataFrame, model_path: str, output_path: str) -> None:
    """Score loans with a saved model and write the result as a table."""
    model = DefaultModel.load(new_loans.sparkSession, model_path)
    write_table(predict_default_risk(model, new_loans), output_path)
