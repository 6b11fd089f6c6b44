"""Calibrate votes into probabilities with Platt scaling (Platt, 1999).

Cosine similarity ignores the amount of evidence: one ambiguous word in a long text gets the same
vote as ten in a short one. The model therefore includes regularized interaction terms between the
vote and the logarithms of the matched word count and the text length.
"""

import numpy as np

_REFERENCE_TEXT_LENGTH = 1000
_PENALTIES = np.array([0.0, 0.0, 1.0, 1.0])
_MAX_ITERATIONS = 200


def build_vote_features(
    votes: np.ndarray, match_counts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build one feature row per text from its vote, matched word count and length in characters."""
    log_features = np.log(match_counts.clip(min=1)), np.log(
        lengths.clip(min=1) / _REFERENCE_TEXT_LENGTH
    )
    return np.column_stack(
        [np.ones(len(votes)), votes, *(votes * x for x in log_features)]
    )


def predict_probabilities(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return the logistic regression probability for each feature row."""
    return (1 + np.tanh(features @ coefficients / 2)) / 2


def fit_coefficients(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to Platt's smoothed labels by Newton's method with step halving."""
    num_positive = labels.sum()
    num_negative = (labels == 0).sum()
    if not num_positive:
        return np.array([-np.inf, 0, 0, 0])
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            np.logaddexp(0, logits).sum()
            - targets @ logits
            + _PENALTIES @ coefficients**2 / 2
        )

    coefs = np.zeros(len(_PENALTIES))
    for _ in range(_MAX_ITERATIONS):
        probs = predict_probabilities(features, coefs)
        neg_gradient = features.T @ (targets - probs) - _PENALTIES * coefs
        hessian = features.T * (probs * (1 - probs)) @ features + np.diag(_PENALTIES)
        step = np.linalg.lstsq(hessian, neg_gradient)[0]
        if neg_gradient @ step < 1e-8:
            return coefs
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
    raise ArithmeticError("the calibration of the votes did not converge")
