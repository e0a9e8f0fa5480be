"""Small logistic regressions, fitted on the bounded samples that the text classifiers collect."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Logistic:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        x = np.column_stack([(features - self.center) / self.scale, np.ones(len(features))]) @ self.weights
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, target: np.ndarray, penalty: float = 1.0) -> Logistic:
    """Fit targets from 0 to 1; without rows the model always says 0.5."""
    n = features.shape[1]
    if not len(features):
        return Logistic(np.zeros(n), np.ones(n), np.zeros(n + 1))
    center, scale = features.mean(axis=0), features.std(axis=0)
    scale = np.where(scale > 1e-9, scale, 1.0)
    x = np.column_stack([(features - center) / scale, np.ones(len(features))])
    model = Logistic(center, scale, np.zeros(n + 1))
    ridge = penalty * np.eye(n + 1)
    ridge[-1, -1] = 1e-3
    for _ in range(100):
        p = model(features)
        slope = x.T @ (p - target) + ridge @ model.weights
        step = np.linalg.solve((x.T * np.maximum(p * (1 - p), 1e-6)) @ x + ridge, slope)
        step *= min(1.0, 2.0 / max(float(np.abs(step).max()), 1e-12))
        model.weights = model.weights - step
        if np.abs(step).max() < 1e-6:
            break
    return model
