"""A deterministic train/test split and class weights for training."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, conv, lit, md5, substring, when

from lendlens.functions.lending import is_labelled
from lendlens.schema import LABEL


@dataclass(frozen=True)
class TrainTestSplit:
    """Assigns loans to the training or test set by hashing the seed and the loan id.

    Unlike a random split, it keeps duplicates of a loan in the same subset and is deterministic
    across runs, partitionings and recomputation of lost partitions.
    """

    seed: int = 42
    train_percent: int = 80

    def __post_init__(self) -> None:
        if not 0 <= self.train_percent <= 100:
            raise ValueError("the training share must be from 0 to 100 percent")

    def _hash(self) -> Column:
        digest = md5(concat(lit(f"{self.seed}:"), col("loan_id").cast("string")))
        return conv(substring(digest, 1, 8), 16, 10).cast("bigint")

    def is_train(self) -> Column:
        """Return whether the row is in the training set, or null if the loan id is null."""
        return self._hash() % 100 < self.train_percent

    def fold(self, num_folds: int) -> Column:
        """Return the row's zero-based cross-validation fold."""
        return self._hash() % num_folds

    def apply(self, loans: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the training and test sets, excluding loans without an id or a label."""
        labelled = loans.filter(is_labelled())
        return labelled.filter(self.is_train()), labelled.filter(~self.is_train())


@dataclass(frozen=True)
class ClassWeights:
    """Training weights for defaulted and repaid loans. Only their ratio matters."""

    defaulted: float = 0.7
    repaid: float = 0.3

    def __post_init__(self) -> None:
        if not (0 < self.defaulted < math.inf and 0 < self.repaid < math.inf):
            raise ValueError("class weights must be positive and finite")

    @property
    def name(self) -> str:
        """A display name such as ``0.7/0.3``, or ``none`` for equal weights."""
        return (
            "none"
            if self.defaulted == self.repaid
            else f"{self.defaulted}/{self.repaid}"
        )

    def column(self) -> Column:
        """Return the class weight expression for labelled rows."""
        return when(col(LABEL) == 1, float(self.defaulted)).otherwise(
            float(self.repaid)
        )

    def whole(self) -> "ClassWeights":
        """Return integer-valued weights with the same ratio, so sums are exact in any order."""
        ratio = Fraction(str(self.defaulted)) / Fraction(str(self.repaid))
        return ClassWeights(float(ratio.numerator), float(ratio.denominator))


DEFAULT_SPLIT = TrainTestSplit()
DEFAULT_WEIGHTS = ClassWeights()


def assign_subsets(
    loans: DataFrame,
    split: TrainTestSplit = DEFAULT_SPLIT,
    weights: ClassWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return labelled loans with their ``subset`` and, for training rows, a ``weight``."""
    subset = when(split.is_train(), "train").otherwise("test")
    weight = when(col("subset") == "train", weights.column())
    return (
        loans.filter(is_labelled())
        .withColumn("subset", subset)
        .withColumn("weight", weight)
    )
