"""Weak supervision training: estimate labeler reliabilities from votes, then fit a span classifier.

Both steps use corpus-wide candidate counts grouped by signature (a candidate's votes followed by its
features). The number of distinct signatures is bounded regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np

from filinglens.llm.pii_labelers import LABELER_PRIORS

# Each element of a signature is -1, 0 or 1.
N_VOTE_VALUES = 3

# Strength of each labeler's prior, expressed as a number of votes.
PRIOR_PSEUDO_COUNT = 20
# Soft label used when all labelers abstain, since such a candidate is most likely ordinary text.
ALL_ABSTAIN_LABEL = 0.1
# Sample weight of an extra training copy of each voted candidate, with its votes masked. This lets the
# classifier generalize to spans that the labelers miss but that resemble the ones they accept.
MASKED_VOTES_WEIGHT = 0.1
L2_PENALTY = 0.25

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpanModel:
    """Per-labeler `reliabilities` and classifier `weights`.

    A span's log-odds are the sum of `weights[position][value + 1]` over the positions of its signature.
    """

    reliabilities: dict[str, float]
    weights: list[list[float]]


def fit_span_model(signatures: np.ndarray, counts: np.ndarray) -> SpanModel:
    """Fit a model to one finder's distinct signatures and their counts. Empty input falls back to the priors."""
    votes = signatures[:, : len(LABELER_PRIORS)]
    reliabilities = estimate_reliabilities(votes, counts)
    has_votes = votes.any(axis=1)
    labels = np.where(
        has_votes, _sigmoid(votes @ _logit(reliabilities)), ALL_ABSTAIN_LABEL
    )

    masked_signatures = signatures.copy()
    masked_signatures[:, : len(LABELER_PRIORS)] = 0
    # L2 regularization shrinks towards the weighted vote, so a small corpus falls back to it.
    prior_weights = np.zeros((signatures.shape[1], N_VOTE_VALUES))
    prior_weights[: len(LABELER_PRIORS)] = np.outer(
        _logit(reliabilities), [-1, 0, 1]
    ) + [0, 0, 1]
    prior_weights[-1] -= 1
    weights = _fit_logistic_regression(
        np.eye(N_VOTE_VALUES)[
            np.concatenate([signatures, masked_signatures]) + 1
        ].reshape(-1, prior_weights.size),
        np.tile(labels, 2),
        np.concatenate([counts, counts * has_votes * MASKED_VOTES_WEIGHT]),
        prior_weights.ravel(),
    )
    return SpanModel(
        dict(zip(LABELER_PRIORS, reliabilities.tolist())),
        weights.reshape(-1, N_VOTE_VALUES).tolist(),
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's probability of voting correctly by expectation-maximisation (Dawid and Skene, 1979).

    Assumes that labeler errors are independent and that no labeler is worse than chance.
    """
    priors = reliabilities = np.array(list(LABELER_PRIORS.values()))
    for _ in range(_MAX_ITERATIONS):
        pii_probability = _sigmoid(votes @ _logit(reliabilities))[:, None]
        expected_correct = counts @ (
            (votes > 0) * pii_probability + (votes < 0) * (1 - pii_probability)
        )
        updated = np.clip(
            (expected_correct + PRIOR_PSEUDO_COUNT * priors)
            / (counts @ (votes != 0) + PRIOR_PSEUDO_COUNT),
            0.55,
            0.9999,
        )
        reliabilities, max_change = updated, np.abs(updated - reliabilities).max()
        if max_change < _TOLERANCE:
            break
    return reliabilities


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to soft labels with Newton's method, damping the steps to avoid overshooting."""
    weights = prior_weights.copy()
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (predicted - labels)) + L2_PENALTY * (
            weights - prior_weights
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        max_change = np.abs(features @ step).max(initial=0)
        weights -= step / max(1, max_change)
        if max_change < _TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
