"""Logistic regression on a sample that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-8
_INTERCEPT_PENALTY = 1e-3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LogisticModel:
    """A binary logistic regression model."""

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, penalty: float
    ) -> LogisticModel:
        """Fit targets in [0, 1] by minimising log loss plus an L2 ``penalty`` with damped Newton steps.

        With no training rows, the model predicts log-odds of 0.
        """
        feature_means = (
            features.mean(axis=0, dtype=np.float64)
            if len(features)
            else np.zeros(features.shape[1])
        )
        design_matrix = np.column_stack(
            [features - feature_means, np.ones(len(features))]
        )
        l2_penalties = np.append(
            np.full(features.shape[1], penalty), _INTERCEPT_PENALTY
        )

        def loss(weights: np.ndarray) -> float:
            log_odds = design_matrix @ weights
            return (
                np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
                + l2_penalties @ weights**2 / 2
            )

        weights = np.zeros(design_matrix.shape[1])
        for _ in range(_MAX_STEPS):
            probabilities = sigmoid(design_matrix @ weights)
            gradient = (
                design_matrix.T @ (probabilities - targets) + l2_penalties * weights
            )
            weighted_design = (
                design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
            )
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(l2_penalties), gradient
            )
            if gradient @ step < _TOLERANCE:
                break
            current_loss = loss(weights)
            while loss(weights - step) > current_loss:
                step /= 2
            weights -= step
        return cls(
            tuple(weights[:-1].tolist()),
            float(weights[-1] - feature_means @ weights[:-1]),
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return features @ np.array(self.weights) + self.intercept

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> LogisticModel:
        """Return a copy of this model calibrated on held-out data with Platt scaling (Platt, 1999)."""
        platt = LogisticModel.fit(
            self.log_odds(features)[:, None], smooth_labels(labels), _INTERCEPT_PENALTY
        )
        (slope,) = platt.weights
        return LogisticModel(
            tuple(slope * weight for weight in self.weights),
            slope * self.intercept + platt.intercept,
        )


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Smooth labels towards 0.5 with Laplace's rule of succession to avoid overconfidence on small samples."""
    n_positive = labels.sum()
    return np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
