"""Shared text classifier utilities: bounded sampling of labelled rows, and an optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, xxhash64

from lendlens.llm.rows import ROW_KEY_COLUMNS


def get_consistent_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``(doc_id, label)`` for each id whose 0/1 labels agree, ignoring other values."""
    label = col(label_column).try_cast("double")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    means = valid_labels.groupBy("doc_id").agg(avg(label).alias("mean"))
    return means.filter("mean IN (0, 1)").select(
        "doc_id", col("mean").cast("int").alias("label")
    )


def random_order() -> list[Column | str]:
    """Return sort keys for a pseudorandom order that depends on the row key, not storage order."""
    return [xxhash64(*ROW_KEY_COLUMNS), *ROW_KEY_COLUMNS]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, ICLR 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray], lr_scale: float = 1.0) -> None:
        """Apply one update, with the learning rate multiplied by ``lr_scale``."""
        self._steps += 1
        step_size = (
            lr_scale
            * self._rate
            * (1 - 0.999**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        state = zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        )
        for parameter, gradient, first_moment, second_moment in state:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
