"""A linear support vector machine, fitted by dual coordinate descent.

Implements Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008),
with the squared hinge loss.
"""

from collections.abc import Sequence

import numpy as np

SparseVector = tuple[np.ndarray, np.ndarray]
TOLERANCE = 0.05
MAX_EPOCHS = 1000


def fit_svm(
    vectors: Sequence[SparseVector],
    labels: np.ndarray,
    num_features: int,
    cost: float = 1.0,
) -> np.ndarray:
    """Fit a linear SVM to sparse vectors labelled +1 or -1 and return its weights.

    Class weights are balanced regardless of class size, and there is no intercept, so a vector
    that resembles neither class scores zero.
    """
    class_sizes = np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    ridge_terms = class_sizes / (cost * len(labels))
    hessian_diag = ridge_terms + [values @ values for _, values in vectors]
    weights = np.zeros(num_features)
    alphas = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(labels)):
            indices, values = vectors[i]
            gradient = (
                labels[i] * (weights[indices] @ values) - 1 + ridge_terms[i] * alphas[i]
            )
            step = max(-gradient / hessian_diag[i], -alphas[i])
            if step:
                alphas[i] += step
                weights[indices] += step * labels[i] * values
                max_violation = max(max_violation, abs(gradient))
        if max_violation < TOLERANCE:
            return weights
    raise ArithmeticError(f"No convergence in {MAX_EPOCHS} epochs; try a lower cost")
