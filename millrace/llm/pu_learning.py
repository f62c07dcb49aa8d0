"""Train a linear classifier on positive and unlabelled (PU) data, using the non-negative risk of Kiryo et al. (2017).

Examples are weighted rows: each row of ``features`` has an entry in ``positive_counts`` and ``unlabelled_counts``.
"""

import math
from collections.abc import Callable

import numpy as np

_STEPS = 1500
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3
_PRIOR_RISK = 0.1


def estimate_prior(
    features: np.ndarray, positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the fraction of positives in the unlabelled data, using best-bin estimation (Garg et al., 2021).

    An initial model ranks the rows. The fraction of unlabelled examples above any threshold is at least the prior times
    the fraction of positives above it, so the threshold with the lowest ratio, allowing for noise, gives the prior.
    """
    positive_weights = positive_counts / positive_counts.sum()
    unlabelled_weights = unlabelled_counts / unlabelled_counts.sum()
    weights = _optimise_adam(
        features,
        lambda logits: (positive_weights + unlabelled_weights) * _sigmoid(logits)
        - positive_weights,
    )
    order = np.argsort(-(features @ weights), kind="stable")
    top_positive = np.cumsum(positive_weights[order])
    top_unlabelled = np.cumsum(unlabelled_weights[order])
    error_bound = sum(
        math.sqrt(math.log(4 / _PRIOR_RISK) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    best_bin = np.argmax(top_positive / (top_unlabelled + error_bound))
    return float(min(1.0, top_unlabelled[best_bin] / top_positive[best_bin]))


def minimise_risk(
    features: np.ndarray,
    positive_counts: np.ndarray,
    unlabelled_counts: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the model weights that minimise the logistic risk.

    The negative-class risk is the risk on the unlabelled data minus the positives' contribution. When this estimate falls
    below zero the model is overfitting, so the step performs gradient ascent on it instead.
    """
    positive_weights = prior * positive_counts / positive_counts.sum()
    negative_weights = unlabelled_counts / unlabelled_counts.sum() - positive_weights

    def risk_gradient(logits: np.ndarray) -> np.ndarray:
        scores = _sigmoid(logits)
        if negative_weights @ np.logaddexp(0, logits) < 0:
            return -negative_weights * scores
        return positive_weights * (scores - 1) + negative_weights * scores

    return _optimise_adam(features, risk_gradient)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _optimise_adam(
    features: np.ndarray, risk_gradient: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run Adam with learning rate decay, given the gradient of the risk with respect to each row's logit."""
    weights, first_moment, second_moment = np.zeros((3, features.shape[1]))
    for step in range(1, _STEPS + 1):
        gradient = (
            risk_gradient(features @ weights) @ features + _WEIGHT_DECAY * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        weights = weights - step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
