"""Screen numeric features for redundancy and predictive power before training."""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.stat import Correlation
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, try_divide

from lendlens.features.scaling import FEATURES_COL, SCALED_COL, as_vectors, fit_scaler
from lendlens.features.split import DEFAULT_WEIGHTS, ClassWeights
from lendlens.functions.lending import is_labelled
from lendlens.functions.numbers import fill_non_finite
from lendlens.operators.materialize import cached, create_local_dataframe
from lendlens.operators.ordering import first_per_group, with_running_totals
from lendlens.operators.rows import unpivot_values
from lendlens.schema import LABEL, NUMERIC_INPUTS

# Below this ratio of standard deviation to mean, rounding error in the mean can affect z-scores.
_LOW_SPREAD_THRESHOLD = 1e-6


def build_numeric_vectors(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each labelled loan's label and a ``features`` vector with missing values filled."""
    features = array(*[fill_non_finite(name) for name in columns]).alias(FEATURES_COL)
    return as_vectors(loans.filter(is_labelled()).select(LABEL, features))


def _correlation_matrix(vectors: DataFrame) -> np.ndarray:
    """Compute the correlation matrix of a non-empty DataFrame, with NaN for constant features.

    Z-scores are already centred, so a single pass to compute the Gramian is enough. An extra
    pass to re-centre them is only needed when a feature is nearly constant relative to its mean.
    """
    scaler = fit_scaler(vectors)
    scaled = scaler.transform(vectors).select(SCALED_COL)
    means = scaler.mean.toArray()
    stddevs = scaler.std.toArray()
    if np.any((stddevs > 0) & (stddevs < _LOW_SPREAD_THRESHOLD * np.abs(means))):
        return Correlation.corr(scaled, SCALED_COL).first()[0].toArray()
    z_scores = RowMatrix(MLUtils.convertVectorColumnsFromML(scaled), numCols=len(means))
    gramian = z_scores.computeGramianMatrix().toArray()
    norms = np.sqrt(gramian.diagonal())
    with np.errstate(invalid="ignore"):
        return gramian / np.outer(norms, norms)


def compute_correlations(
    loans: DataFrame, columns: Sequence[str] = (*NUMERIC_INPUTS, LABEL)
) -> DataFrame:
    """Compute pairwise Pearson correlations of the filled columns; null if either is constant.

    The columns are standardized first because Spark treats a very small variance as zero.
    """
    matrix = np.full((len(columns), len(columns)), math.nan)
    with cached(build_numeric_vectors(loans, columns)) as vectors:
        if not vectors.isEmpty():
            matrix = _correlation_matrix(vectors)
    pairs = [
        (columns[i], columns[j], None if math.isnan(matrix[i, j]) else matrix[i, j])
        for i, j in combinations(range(len(columns)), 2)
    ]
    schema = "column_a string, column_b string, correlation double"
    return create_local_dataframe(loans.sparkSession, pairs, schema)


def _gini_gain(weights: ClassWeights) -> Column:
    """Compute the decrease in weighted Gini impurity for the split ``value <= threshold``.

    Uses a single quotient instead of a difference of impurities, so that equally good splits get
    exactly equal gains and are resolved by the tie-breaker.
    """
    bad_weight = weights.whole().defaulted
    good_weight = weights.whole().repaid
    left_bad = bad_weight * col("running_defaults")
    left_good = good_weight * col("running_repaid")
    total_bad = bad_weight * col("total_defaults")
    total_good = good_weight * col("total_repaid")
    left_weight = left_bad + left_good
    total_weight = total_bad + total_good
    imbalance = left_bad * total_good - left_good * total_bad
    return (
        try_divide(imbalance**2, left_weight * (total_weight - left_weight))
        * 2
        / total_weight**2
    )


def find_best_splits(
    loans: DataFrame,
    columns: Sequence[str] = NUMERIC_INPUTS,
    weights: ClassWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Find each column's exact best split by Gini gain, breaking ties by lowest threshold."""
    values = {name: fill_non_finite(name) for name in columns}
    threshold_counts = (
        unpivot_values(
            loans.filter(is_labelled()),
            values,
            "column_name",
            "threshold",
            keep=[LABEL],
        )
        .groupBy("column_name", "threshold")
        .agg(F.sum(LABEL).alias("defaults"), F.sum(1 - col(LABEL)).alias("repaid"))
    )
    splits = with_running_totals(
        threshold_counts, ["column_name"], ["threshold"], ["defaults", "repaid"]
    ).select(
        "column_name",
        "threshold",
        _gini_gain(weights).alias("gain"),
        (col("running_defaults") + col("running_repaid")).alias("n_left"),
        col("running_defaults").alias("defaults_left"),
    )
    valid_splits = splits.dropna(subset="gain")
    return first_per_group(valid_splits, ["column_name"], [desc("gain"), "threshold"])
