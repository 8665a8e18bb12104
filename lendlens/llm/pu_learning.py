"""Train a linear classifier from positive and unlabelled (PU) examples.

Each example is a row of standardized features followed by a constant 1 for the intercept.
"""

import numpy as np

from lendlens.llm.learning import Adam, sigmoid

_STEPS = 400
_LEARNING_RATE = 0.1
_PENALTY = 1e-4

# Failure probability of the confidence bound on the class prior.
_CONFIDENCE_DELTA = 0.001


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the unlabelled set's positive fraction by best-bin estimation (Garg et al., 2021).

    A classifier is trained to separate the two sets. Assuming only positives get its top scores,
    the prior is the fraction of unlabelled examples that reach a threshold divided by the fraction
    of positives that do. The threshold is chosen to minimise the estimate's upper confidence bound.
    """
    weights = np.zeros(positives.shape[1])
    optimiser = Adam([weights], _LEARNING_RATE)
    for step in range(_STEPS):
        positive_term = sigmoid(-positives @ weights) @ positives / len(positives)
        unlabelled_term = sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
        optimiser.step(
            [unlabelled_term - positive_term + 0.1 * weights], 1 - step / _STEPS
        )

    thresholds = np.sort(positives @ weights)
    positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_tail = 1 - np.searchsorted(
        np.sort(unlabelled @ weights), thresholds
    ) / len(unlabelled)
    margin = np.sqrt(np.log(4 / _CONFIDENCE_DELTA) / 2) * (
        len(positives) ** -0.5 + len(unlabelled) ** -0.5
    )
    best_index = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(min(unlabelled_tail[best_index] / positive_tail[best_index], 1))


def compute_pu_risks(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[tuple[float, np.ndarray], tuple[float, np.ndarray]]:
    """Return the sigmoid-loss ``(risk, gradient)`` for the positive and negative classes.

    There are no labelled negatives. An unbiased estimate of their risk is the risk of treating all
    unlabelled examples as negative, minus the contribution of the positives among them.
    """

    def compute_mean_score_and_grad(features: np.ndarray) -> tuple[float, np.ndarray]:
        scores = sigmoid(features @ weights)
        return scores.mean(), (scores * (1 - scores)) @ features / len(features)

    (pos_score, pos_grad), (unl_score, unl_grad) = compute_mean_score_and_grad(
        positives
    ), compute_mean_score_and_grad(unlabelled)
    pos_risk_and_grad = prior * (1 - pos_score), -prior * pos_grad
    return pos_risk_and_grad, (
        unl_score - prior * pos_score,
        unl_grad - prior * pos_grad,
    )


def fit(positives: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Fit weights that minimise the non-negative PU risk (Kiryo et al., NeurIPS 2017).

    The true risk cannot be negative, so a negative-class risk estimate below zero indicates
    overfitting. In that case, run gradient ascent on the estimate instead of descent on the total.
    """
    weights = np.zeros(positives.shape[1])
    optimiser = Adam([weights], _LEARNING_RATE)
    for step in range(_STEPS):
        (_, pos_grad), (neg_risk, neg_grad) = compute_pu_risks(
            weights, positives, unlabelled, prior
        )
        gradient = pos_grad + neg_grad if neg_risk >= 0 else -neg_grad
        optimiser.step([gradient + _PENALTY * weights], 1 - step / _STEPS)
    return weights
