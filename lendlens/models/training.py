"""Encode training data once and reuse it to fit multiple classifiers."""

import math
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    xxhash64,
)

from lendlens.features.dictionary import CategoryDictionary
from lendlens.features.encoding import (
    get_slot_source_columns,
    with_features,
    with_saved_features,
)
from lendlens.features.scaling import (
    FEATURES_COL,
    SCALED_COL,
    as_sparse_vectors,
    fit_scaler,
    without_centring,
)
from lendlens.features.split import DEFAULT_WEIGHTS, ClassWeights
from lendlens.functions.lending import is_labelled
from lendlens.models.classifiers import centres_its_inputs
from lendlens.models.scoring import DefaultModel, with_null_scores, with_prediction
from lendlens.operators.materialize import checkpoint
from lendlens.schema import LABEL
from lendlens.session import run_in_parallel

Candidate = tuple[Estimator, ClassWeights]

# Larger partitions may not fit in an executor's cache.
_MAX_ROWS_PER_PARTITION = 500_000
_MAX_SINGLE_PARTITION_ROWS = 5_000
_DUPLICATES_PER_BATCH = 1_000

_MAX_CONCURRENT_FITS = 8

# Declares two classes even if the data has only one. Not used for logistic regression, which
# handles single-class data itself and would treat that class as a loan default given this metadata.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def fit_weighted(
    estimator: Estimator, vectors: DataFrame, features_col: str, weights: ClassWeights
) -> Model:
    """Fit a classifier on the vector column ``features_col``, weighting each row by its class."""
    label_metadata = (
        {} if isinstance(estimator, LogisticRegression) else _BINARY_LABEL_METADATA
    )
    df = vectors.select(
        features_col,
        col(LABEL).cast("double").alias("label", metadata=label_metadata),
        weights.whole().column().alias("weight"),
    )
    return estimator.fit(
        df, {estimator.featuresCol: features_col, estimator.weightCol: "weight"}
    )


def get_training_partition_count(n_rows: int) -> int:
    """Return a partition count suited to iterative training.

    Partition count and size both grow with the square root of ``n_rows``, up to the size limit.
    """
    sqrt_partitions = math.sqrt(n_rows / _MAX_SINGLE_PARTITION_ROWS)
    return math.ceil(max(sqrt_partitions, n_rows / _MAX_ROWS_PER_PARTITION, 1))


def _dealt_by_value(df: DataFrame, partitions: int) -> DataFrame:
    """Repartition and sort rows deterministically by a hash of their values.

    Random forests sample per partition, so this makes them reproducible across clusters.
    Duplicate rows are counted and distributed in batches to avoid partition skew.
    """
    counts = df.groupBy(df.columns).agg(count("*").alias("_copies"))
    batches = counts.withColumn(
        "_lot", expr(f"explode(sequence(1L, _copies, {_DUPLICATES_PER_BATCH}))")
    )
    hashed = batches.withColumn("_order", xxhash64(*df.columns, "_lot"))
    partitioned = hashed.repartition(partitions, "_order").sortWithinPartitions(
        "_order"
    )
    copy_index = expr(
        f"explode(sequence(_lot, least(_lot + {_DUPLICATES_PER_BATCH - 1}, _copies)))"
    )
    return partitioned.withColumn("_copy", copy_index).select(df.columns)


def _configure_scaler(
    estimator: Estimator, scaler: StandardScalerModel
) -> StandardScalerModel:
    """Disable centring if the estimator handles it, since centring makes sparse vectors dense."""
    return without_centring(scaler) if centres_its_inputs(estimator) else scaler


class TrainingSet:
    """Labelled loans, lazily encoded for training.

    The scaler and, unless provided, the category ``dictionary`` are fitted on these rows only, to
    prevent leakage from held-out loans. The vectors are checkpointed because training makes many
    passes over them; after an executor failure they are re-read instead of re-encoded.

    A model depends on the rows, its seed and the number of ``partitions``, which defaults to
    `get_training_partition_count`. Apart from rounding, it is independent of the cluster and the
    storage layout. Pass the number of labelled rows and of loan defaults as ``row_counts`` to
    skip the counting pass.
    """

    def __init__(
        self,
        loans: DataFrame,
        dictionary: CategoryDictionary | None = None,
        partitions: int | None = None,
        row_counts: tuple[int, int] | None = None,
    ):
        self.rows = loans.filter(is_labelled())
        self._given_dictionary = dictionary
        count_exprs = count("*"), count_if(col(LABEL) == 1)
        self.n_rows, self.n_defaults = row_counts or self.rows.agg(*count_exprs).first()
        self._partitions = partitions or get_training_partition_count(self.n_rows)

    @property
    def has_both_outcomes(self) -> bool:
        """Whether the training data contains both classes."""
        return 0 < self.n_defaults < self.n_rows

    @cached_property
    def dictionary(self) -> CategoryDictionary:
        """The category dictionary, either provided or fitted on the training rows."""
        return self._given_dictionary or CategoryDictionary.fit(self.rows)

    def encode(self, loans: DataFrame) -> DataFrame:
        """Add ``features`` to loans with the same schema as the training rows."""
        return with_features(loans, self.dictionary)

    def _as_vectors(self, encoded: DataFrame) -> DataFrame:
        return as_sparse_vectors(encoded, len(get_slot_source_columns(self.dictionary)))

    def _encoded_rows(self) -> DataFrame:
        if not self.n_rows:
            raise ValueError("there are no loans with a known outcome to train on")
        return self.encode(self.rows).select(LABEL, FEATURES_COL)

    @cached_property
    def vectors(self) -> DataFrame:
        """The label and unscaled ``features`` of every training row."""
        return checkpoint(
            self._as_vectors(_dealt_by_value(self._encoded_rows(), self._partitions))
        )

    @cached_property
    def scaler(self) -> StandardScalerModel:
        """The scaler fitted on the training vectors."""
        return fit_scaler(self.vectors)

    @cached_property
    def _in_any_order(self) -> tuple[DataFrame, StandardScalerModel]:
        vectors = checkpoint(
            self._as_vectors(self._encoded_rows()).repartition(self._partitions)
        )
        return vectors, fit_scaler(vectors)

    def _inputs(self, *estimators: Estimator) -> tuple[DataFrame, StandardScalerModel]:
        """Return vectors and their scaler. Logistic fits only sum over rows, so need no sorting."""
        if all(map(centres_its_inputs, estimators)):
            return self._in_any_order
        return self.vectors, self.scaler

    def fit(
        self, estimator: Estimator, weights: ClassWeights = DEFAULT_WEIGHTS
    ) -> DefaultModel:
        """Train one classifier on the standardized vectors."""
        if centres_its_inputs(estimator):
            (scaler,), (model,) = self._fit_all([(estimator, weights)])
        else:
            scaler = self.scaler
            model = fit_weighted(
                estimator, scaler.transform(self.vectors), SCALED_COL, weights
            )
        return DefaultModel(self.dictionary, scaler, model)

    def _fit_all(
        self, candidates: Sequence[Candidate]
    ) -> tuple[list[StandardScalerModel], list[Model]]:
        """Fit all candidates and return their distinct scalers and fitted models.

        Each fit caches its own copy of the data, so fits run concurrently only to use idle cores.
        """
        spark = self.rows.sparkSession
        vectors, base_scaler = self._inputs(*(estimator for estimator, _ in candidates))
        scalers = [
            _configure_scaler(estimator, base_scaler) for estimator, _ in candidates
        ]
        scalers_by_col = {scaler.getOutputCol(): scaler for scaler in scalers}
        scaled_by_col = {
            features_col: checkpoint(scaler.transform(vectors).drop(FEATURES_COL))
            for features_col, scaler in scalers_by_col.items()
        }
        fit_capacity = 4 * spark.sparkContext.defaultParallelism // self._partitions

        def fit_candidate(index: int) -> Model:
            (estimator, weights), features_col = (
                candidates[index],
                scalers[index].getOutputCol(),
            )
            return fit_weighted(
                estimator, scaled_by_col[features_col], features_col, weights
            )

        concurrency = min(max(fit_capacity, 1), _MAX_CONCURRENT_FITS)
        return list(scalers_by_col.values()), run_in_parallel(
            spark, fit_candidate, range(len(candidates)), concurrency
        )

    def try_candidates(
        self, candidates: Mapping[str, Candidate], held_out: DataFrame
    ) -> DataFrame:
        """Train all candidates and score the held-out loans, encoding them once.

        Returns ``candidate``, the label, ``score`` and ``prediction`` per candidate and loan.
        """
        names = lit(list(candidates))
        if not self.n_rows:
            return with_null_scores(
                held_out.select(explode(names).alias("candidate"), LABEL)
            )
        scalers, models = self._fit_all(list(candidates.values()))
        scored = self._as_vectors(self.encode(held_out).select(LABEL, FEATURES_COL))
        for scaler in scalers:
            scored = scaler.transform(scored)
        prediction_columns = [f"verdict_{index}" for index in range(len(candidates))]
        for column, model in zip(prediction_columns, models, strict=True):
            scored = with_prediction(scored, model, column)
        predictions = explode(map_from_arrays(names, array(prediction_columns)))
        unpivoted = scored.select(LABEL, predictions.alias("candidate", "verdict"))
        return unpivoted.select("candidate", LABEL, "verdict.*")


class PreparedTrainingSet(TrainingSet):
    """Training set that reuses the saved encodings in a table produced by `prepare_loans`.

    The table retains the raw category values, so fitting on all of its rows reconstructs the
    dictionary used for those encodings. This lets the trained model score raw loans too.
    """

    def __init__(self, prepared: DataFrame, row_filter: Column | None = None):
        df = prepared if row_filter is None else prepared.filter(row_filter)
        super().__init__(df, CategoryDictionary.fit(prepared))

    def encode(self, loans: DataFrame) -> DataFrame:
        """Add ``features`` to rows from the same prepared table."""
        return with_saved_features(loans)
