"""The four loan default classifier types and their hyperparameters."""

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)

# Estimator class and default hyperparameters for each classifier type.
_KINDS = {
    "logistic": (
        LogisticRegression,
        {"maxIter": 10, "regParam": 0.01, "elasticNetParam": 0.8},
    ),
    "svm": (LinearSVC, {"maxIter": 100}),
    "tree": (DecisionTreeClassifier, {"maxDepth": 5, "maxBins": 32, "seed": 42}),
    "forest": (
        RandomForestClassifier,
        {"numTrees": 50, "maxDepth": 5, "maxBins": 700, "seed": 42},
    ),
}
KINDS = tuple(_KINDS)


def build_classifier(kind: str, **params: object) -> Estimator:
    """Build an untrained classifier of the given kind; ``params`` override its Spark ML params."""
    if kind not in _KINDS:
        raise ValueError(f"unknown classifier {kind!r}; choose from {', '.join(KINDS)}")
    estimator_cls, default_params = _KINDS[kind]
    return estimator_cls(**{**default_params, **params})


def centres_its_inputs(estimator: Estimator) -> bool:
    """Return whether this is a logistic regression that centres features via its intercept.

    An SVM could do the same, but with hinge loss, rounding differences can change predictions.
    """
    return isinstance(estimator, LogisticRegression) and estimator.getFitIntercept()
