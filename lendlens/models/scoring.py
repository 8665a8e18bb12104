"""Save and load a trained loan default model, and use it to score raw loans."""

from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from lendlens.features.dictionary import CategoryDictionary
from lendlens.features.encoding import get_slot_source_columns, with_features
from lendlens.features.scaling import FEATURES_COL, SCALED_COL, as_vectors
from lendlens.sources.folders import Folder, publishing

_CLASSIFIER_OUTPUTS = ("rawPrediction", "probability", "prediction")
_SLOTS_FILE = "slots.txt"


def _has_probability_col(model: Model) -> bool:
    return model.hasParam("probabilityCol")


def with_prediction(scaled_df: DataFrame, model: Model, output_col: str) -> DataFrame:
    """Add a struct column with ``score`` and ``prediction`` fields.

    The score is the probability of default, or the margin for a non-probabilistic model.
    A tree's raw prediction is never used: it holds leaf counts, which don't rank risk.
    """
    score_col, threshold = (
        ("probability", 0.5) if _has_probability_col(model) else ("rawPrediction", 0)
    )
    score = vector_to_array(col(score_col))[1]
    result = struct(
        score.alias("score"), (score > threshold).cast("int").alias("prediction")
    )
    return (
        model.transform(scaled_df)
        .withColumn(output_col, result)
        .drop(*_CLASSIFIER_OUTPUTS)
    )


def with_null_scores(loans: DataFrame) -> DataFrame:
    """Add null ``score`` and ``prediction`` columns, for use when no model could be trained."""
    return loans.withColumns(
        {"score": lit(None).cast("double"), "prediction": lit(None).cast("int")}
    )


@dataclass(frozen=True)
class DefaultModel:
    """The category dictionary, scaler and fitted classifier needed to score raw loans."""

    dictionary: CategoryDictionary
    scaler: StandardScalerModel
    fitted: Model

    @property
    def score_name(self) -> str:
        """The type of ``score`` this model produces: probability or margin."""
        return "probability" if _has_probability_col(self.fitted) else "margin"

    def with_inputs(self, loans: DataFrame) -> DataFrame:
        """Add the standardized feature vector, centred even if the classifier centres it itself."""
        params = {self.scaler.withMean: True, self.scaler.outputCol: SCALED_COL}
        return self.scaler.transform(
            as_vectors(with_features(loans, self.dictionary)), params
        )

    def score(self, loans: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction`` to every row, even with missing or unseen values."""
        scored = self.score_encoded(with_features(loans, self.dictionary))
        return scored.select(*loans.columns, "score", "prediction")

    def score_encoded(self, df: DataFrame) -> DataFrame:
        """Like `score`, for rows whose ``features`` were encoded with this model's dictionary."""
        scored = with_prediction(
            self.scaler.transform(as_vectors(df)), self.fitted, "verdict"
        )
        return scored.select(*df.drop(FEATURES_COL).columns, "verdict.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model to a new directory, along with each feature slot's source column."""
        with publishing(spark, path) as staging:
            self.dictionary.save(f"{staging}/categories")
            PipelineModel([self.scaler, self.fitted]).save(f"{staging}/pipeline")
            slots_text = "\n".join(get_slot_source_columns(self.dictionary))
            Folder(spark, staging).child(_SLOTS_FILE).write_bytes(slots_text.encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DefaultModel":
        """Load a saved model. Raise ValueError if it was trained with a different feature order."""
        dictionary = CategoryDictionary.load(spark, f"{path}/categories")
        slots_file = Folder(spark, path).child(_SLOTS_FILE)
        if (
            not slots_file.exists()
            or slots_file.read_text().split() != get_slot_source_columns(dictionary)
        ):
            raise ValueError(
                f"the model at {path} expects other feature slots; train it again"
            )
        return cls(dictionary, *PipelineModel.load(f"{path}/pipeline").stages)
