"""Document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives, and the corpus is the unlabelled set. Its feature rows are
hashed into partitions of bounded size, a task fits each partition against the same positives, and
the fits are averaged. Every document therefore contributes to both the class prior and the risk.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    tanh,
    when,
    xxhash64,
)

from lendlens.llm import pu_learning
from lendlens.llm.learning import random_order
from lendlens.llm.rows import ROW_KEY_COLUMNS, annotate, row_key
from lendlens.llm.text_features import FEATURES, extract_text_features
from lendlens.operators.materialize import materialize_as_parquet

# Floor on the standard deviation, so scaling does not amplify noise in near-constant features.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over `FEATURES`, with the estimated positive class prior of its corpus."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    intercept: float = 0.0
    prior: float | None = None

    def score(self) -> Column:
        """Return the score expression over the feature columns. A text without words scores 0."""
        terms = (
            col(name) * weight
            for name, weight in zip(FEATURES, self.weights, strict=True)
        )
        probability = 0.5 + 0.5 * tanh(0.5 * sum(terms, lit(self.intercept)))
        return when(col("wordless") == 1, 0.0).otherwise(probability)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Score new documents without a shuffle, returning ``doc_id`` and ``score``."""
        return _extract_features(docs).select("doc_id", self.score().alias("score"))


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    max_positives: int = 20_000,
    part_rows: int = 50_000,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``score`` from 0 to 1, and the estimated class ``prior``.

    ``trusted_ids`` holds the ``doc_id`` of known good documents, of which a random sample of up to
    ``max_positives`` is collected. The score depends only on the full text, so identical texts get
    the same score. A null, empty or wordless text scores 0. Null ids are never trusted, and rows
    are deduplicated for training. Without trusted documents no model can be trained: texts with
    words score 0.5, and the prior is null.
    """
    features_df = materialize_as_parquet(_extract_features(docs))
    model = _fit(features_df, trusted_ids, max_positives, part_rows)
    prior = lit(model.prior).cast("double")
    return features_df.select(
        "doc_id", model.score().alias("score"), prior.alias("prior")
    )


def fit_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    max_positives: int = 20_000,
    part_rows: int = 50_000,
) -> QualityModel:
    """Fit the model that `score_quality` uses, so it can be applied to new documents."""
    return _fit(
        materialize_as_parquet(_extract_features(docs)),
        trusted_ids,
        max_positives,
        part_rows,
    )


def _extract_features(docs: DataFrame) -> DataFrame:
    schema = ", ".join(f"{name} double" for name in FEATURES)
    features_df = annotate(docs.select("doc_id", "text"), _feature_rows, schema)
    return features_df.select(*row_key(), "doc_id", *FEATURES)


def _feature_rows(texts: list[bytes]) -> list[tuple]:
    return list(map(tuple, extract_text_features(texts).tolist()))


def _fit(
    rows: DataFrame, trusted_ids: DataFrame, max_positives: int, part_rows: int
) -> QualityModel:
    positives_df = rows.join(
        trusted_ids.select("doc_id").distinct(), "doc_id", "left_semi"
    ).distinct()
    sample = positives_df.orderBy(random_order()).limit(max_positives).toArrow()
    if not sample.num_rows:
        return QualityModel()
    moments = [array(*map(moment, FEATURES)) for moment in (avg, stddev_pop)]
    n_rows, means, stddevs = rows.agg(count("*"), *moments).first()
    means = np.round(means, 6)
    stddevs = np.maximum(np.round(stddevs, 6), _MIN_STDDEV)
    build_matrix = partial(_build_design_matrix, means=means, spreads=stddevs)
    positives = rows.sparkSession.sparkContext.broadcast(build_matrix(sample))
    partitioned = rows.withColumn(
        "part", pmod(xxhash64(*ROW_KEY_COLUMNS), lit(math.ceil(n_rows / part_rows)))
    )

    (prior,) = _weighted_mean_over_partitions(
        partitioned,
        lambda partition: [
            pu_learning.estimate_prior(positives.value, build_matrix(partition))
        ],
    )
    *weights, intercept = _weighted_mean_over_partitions(
        partitioned,
        lambda partition: pu_learning.fit(
            positives.value, build_matrix(partition), prior
        ).tolist(),
    )
    weights = np.array(weights) / stddevs
    return QualityModel(
        tuple(weights.tolist()), float(intercept - weights @ means), prior
    )


def _build_design_matrix(
    rows: pa.Table, means: np.ndarray, spreads: np.ndarray
) -> np.ndarray:
    """Return standardized features plus an intercept column, in a deterministic row order."""
    rows = rows.sort_by([(name, "ascending") for name in ROW_KEY_COLUMNS])
    features = np.column_stack([rows[name].to_numpy() for name in FEATURES])
    return np.column_stack([(features - means) / spreads, np.ones(len(features))])


def _weighted_mean_over_partitions(
    rows: DataFrame, estimator: Callable[[pa.Table], list[float]]
) -> list[float]:
    """Run ``estimator`` on each partition's distinct rows and return the size-weighted means."""

    def estimate_partition(partition: pa.Table) -> pa.Table:
        return pa.table({"n": [partition.num_rows], "values": [estimator(partition)]})

    partitions = rows.distinct().groupBy("part")
    estimates = partitions.applyInArrow(
        estimate_partition, "n long, values array<double>"
    )
    weighted_mean = F.round(F.sum(col("n") * col("col")) / F.sum("n"), 9)
    means = (
        estimates.select("n", posexplode("values")).groupBy("pos").agg(weighted_mean)
    )
    return [value for _, value in sorted(means.collect())]
