"""Logistic regression on a bounded table of features, fitted on the driver."""

from __future__ import annotations

import numpy as np


class Logistic:
    """Probability of label 1 from standardised features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, ridge: float = 1.0):
        """Fit by Newton's steps. Without rows of both labels every text gets the same probability."""
        width = features.shape[1]
        self.mean, self.scale, self.weights = np.zeros(width), np.ones(width), np.zeros(width + 1)
        if not len(labels) or labels.min() == labels.max():
            self.weights[-1] = 0.0 if not len(labels) else (4.0 if labels[0] else -4.0)
            return
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-9
        x = self._inputs(features)
        penalty = ridge * np.eye(width + 1)
        penalty[-1, -1] = 1e-6
        for _ in range(30):
            p = self._sigmoid(x @ self.weights)
            slope = x.T @ (labels - p) - penalty @ self.weights
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
            self.weights += step
            if np.abs(step).max() < 1e-8:
                break

    @staticmethod
    def _sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -35, 35)))

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.mean) / self.scale, -10, 10)
        return np.column_stack([scaled, np.ones(len(scaled))])

    def probability(self, features: np.ndarray) -> np.ndarray:
        return self._sigmoid(self._inputs(features) @ self.weights)
