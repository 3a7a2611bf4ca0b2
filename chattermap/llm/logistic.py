"""Logistic regression on a bounded sample, calibrated on out-of-fold predictions."""

from dataclasses import dataclass

import numpy as np

FOLDS = 3
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class LinearModel:
    """A binary classifier whose log odds are linear in the features."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 for each row."""
        return features @ self.weights + self.bias


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Apply the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit(features: np.ndarray, targets: np.ndarray, penalty: float) -> LinearModel:
    """Minimize L2-regularized log loss with Newton's method. Targets must be between 0 and 1."""
    nonzero_columns = features.any(axis=0)
    design = np.column_stack((features[:, nonzero_columns], np.ones(len(features))))
    ridge = penalty * np.eye(design.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = probability(design @ coefficients)
        gradient = design.T @ (predicted - targets) + penalty * coefficients
        weighted = design * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(weighted.T @ weighted + ridge, gradient)
        coefficients -= step
        if gradient @ step < 0.01:
            break
    weights = np.zeros(len(nonzero_columns))
    weights[nonzero_columns] = coefficients[:-1]
    return LinearModel(weights, coefficients[-1])


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, num_trusted: int, penalty: float
) -> LinearModel:
    """Fit on all rows and calibrate on the first ``num_trusted`` with Platt scaling (Platt, 1999).

    Calibration uses out-of-fold scores, so a model with uninformative features predicts the base
    rate.
    """
    true_labels = labels[:num_trusted]
    fold_ids = np.full(len(labels), -1)
    fold_ids[np.argsort(true_labels, kind="stable")] = np.arange(num_trusted) % FOLDS
    out_of_fold_scores = np.zeros(len(labels))
    for held_out in (fold_ids == fold for fold in range(FOLDS)):
        model = fit(features[~held_out], labels[~held_out], penalty)
        out_of_fold_scores[held_out] = model.log_odds(features[held_out])
    num_positive = true_labels.sum()
    targets = np.where(
        true_labels,
        (num_positive + 1) / (num_positive + 2),
        1 / (num_trusted - num_positive + 2),
    )
    calibrator = fit(out_of_fold_scores[:num_trusted, None], targets, penalty)
    if calibrator.weights[0] <= 0:
        return LinearModel(np.zeros(features.shape[1]), base_log_odds(true_labels))
    model = fit(features, labels, penalty)
    return LinearModel(
        model.weights * calibrator.weights[0],
        model.bias * calibrator.weights[0] + calibrator.bias,
    )


def base_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed prior log odds of class 1, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
