"""Weak supervision models that learn from labeler votes without ground truth labels.

Both models are fitted on distinct vote patterns and their counts, so the input size is independent of corpus size.
"""

from typing import NamedTuple

import numpy as np

# Prior probabilities of a labeler voting -1, 0 and 1 (columns) on a false and a true candidate (rows).
EXPECTED_VOTES = np.array([[0.30, 0.67, 0.03], [0.03, 0.52, 0.45]])
# Pseudo-count for the priors, which dominate when the corpus has few candidates.
PRIOR_STRENGTH = 50

_MAX_STEPS = 500
_TOLERANCE = 1e-7
_PENALTY = 0.05


class LabelModel(NamedTuple):
    """The share of true candidates, each labeler's vote probabilities by class, and each pattern's posterior."""

    true_share: float
    reliabilities: np.ndarray
    posteriors: np.ndarray


def _clip_to_chance_level(reliabilities: np.ndarray) -> np.ndarray:
    """Clip each vote's wrong-class probability to its correct-class probability, moving the excess to abstention."""
    (true_neg, _, false_pos), (false_neg, _, true_pos) = reliabilities.transpose(
        1, 2, 0
    )
    clipped = reliabilities.copy()
    clipped[:, 0, 2], clipped[:, 1, 0] = np.minimum(false_pos, true_pos), np.minimum(
        false_neg, true_neg
    )
    clipped[:, :, 1] += 1 - clipped.sum(axis=2)
    return clipped


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: float
) -> LabelModel:
    """Fit a label model by expectation-maximisation, assuming independent labeler errors (Dawid and Skene, 1979).

    ``votes`` has one row of -1, 0 and 1 values per pattern, and ``counts`` holds each pattern's candidate count.

    Without constraints, the classes could converge to any two clusters, such as two kinds of false candidates. To
    prevent this, no vote may be evidence for the opposite class, and candidates with no positive vote get posterior 0.
    """
    one_hot = np.eye(3)[votes + 1]
    true_share = prior
    reliabilities = np.tile(EXPECTED_VOTES, (votes.shape[1], 1, 1))
    posteriors = np.zeros(len(votes))
    for _ in range(_MAX_STEPS):
        joint_probs = np.exp(
            np.einsum("plv,lcv->pc", one_hot, np.log(reliabilities))
        ) * [1 - true_share, true_share]
        class_probs = joint_probs / joint_probs.sum(axis=1, keepdims=True)
        max_change = np.abs(class_probs[:, 1] - posteriors).max(initial=0)
        posteriors = class_probs[:, 1]
        if max_change < _TOLERANCE:
            break
        smoothed_counts = (
            np.einsum("p,pc,plv->lcv", counts, class_probs, one_hot)
            + PRIOR_STRENGTH * EXPECTED_VOTES
        )
        reliabilities = _clip_to_chance_level(
            smoothed_counts / smoothed_counts.sum(axis=2, keepdims=True)
        )
        true_share = (counts @ posteriors + PRIOR_STRENGTH * prior) / (
            counts.sum() + PRIOR_STRENGTH
        )
    return LabelModel(
        float(true_share), reliabilities, np.where(votes.max(axis=1) > 0, posteriors, 0)
    )


def fit_to_soft_labels(
    features: np.ndarray, posteriors: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using Newton's method with light L2 regularisation."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (counts * (predicted - posteriors)) + _PENALTY * weights
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + _PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        weights -= step / max(1.0, step_norm)
        if step_norm < _TOLERANCE:
            break
    return weights
