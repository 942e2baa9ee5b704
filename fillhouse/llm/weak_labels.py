"""Weak supervision: estimate labeler accuracies and train a classifier on their combined votes.

The label model follows Dawid and Skene (1979), with one accuracy per labeler. As in data programming (Ratner et
al., 2016), its probabilistic labels then train a classifier that also uses features the labelers do not.
"""

import numpy as np

# Prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20
_ACCURACY_RANGE = 0.55, 0.99
_TOLERANCE = 1e-7
_EM_STEPS = 1000

# L2 regularization strength: a feature needs about this many examples before its weight changes much.
_SHRINKAGE = 5.0
_GRADIENT_STEPS = 200


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximization.

    `votes` has one row of 1, -1 and 0 (abstain) per distinct pattern, and `counts` holds the pattern frequencies. The
    class prior is uniform, so agreement raises an accuracy, conflict lowers it and a single vote is uninformative.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_EM_STEPS):
        positive_probs = _logistic(votes @ _log_odds(accuracies))[:, None]
        expected_correct = counts @ np.where(
            votes > 0, positive_probs, (1 - positive_probs) * (votes < 0)
        )
        estimate = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        accuracies, prev_accuracies = np.clip(estimate, *_ACCURACY_RANGE), accuracies
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            break
    return accuracies


def fit_classifier(
    votes: np.ndarray, features: np.ndarray, accuracies: np.ndarray, buckets: int
) -> np.ndarray:
    """Fit a logistic regression on `votes` and hashed `features`, using the label model's probabilities as targets.

    Returns one weight per hash bucket, followed by each labeler's weights for votes -1, 0 and 1. Weights are
    initialized from the label model and regularized toward it, so small training sets are safe. Each example is
    duplicated with its votes masked, so the features learn to predict the label when all labelers abstain.
    """
    prior = np.concatenate(
        [np.zeros(buckets), np.outer(_log_odds(accuracies), [-1, 0, 1]).ravel()]
    )
    abstain_idx = buckets + 3 * np.arange(len(accuracies)) + 1
    active_idx = np.block(
        [[features, abstain_idx + votes], [features, abstain_idx + 0 * votes]]
    )
    targets = np.tile(_logistic(votes @ _log_odds(accuracies)), 2)
    step_sizes = 1 / (
        np.bincount(active_idx.ravel(), minlength=len(prior)) * active_idx.shape[1] / 4
        + _SHRINKAGE
    )
    step_sizes[abstain_idx] = 0
    weights = prior.copy()
    for _ in range(_GRADIENT_STEPS):
        errors = np.repeat(
            _logistic(weights[active_idx].sum(axis=1)) - targets, active_idx.shape[1]
        )
        weights -= step_sizes * (
            np.bincount(active_idx.ravel(), errors, len(prior))
            + _SHRINKAGE * (weights - prior)
        )
    return weights


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
