"""Logistic regression on a bounded sample, with support for custom penalty terms."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @property
    def T(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    labels: np.ndarray,
    ridge: float,
    sample_weight: np.ndarray | float = 1.0,
    penalty: Objective | None = None,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept minimising weighted log loss + ridge term + ``penalty``.

    A pseudo-observation per class, with weight 0.5 and all-zero features, keeps the intercept
    finite even if a class is absent.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = params[:-1], params[-1]
        logits = features @ weights + intercept
        errors = sample_weight * (sigmoid(logits) - labels)
        reg_loss, reg_grad = penalty(weights) if penalty else (0.0, 0.0)
        loss = np.sum(sample_weight * (np.logaddexp(0, logits) - labels * logits))
        loss += (
            ridge / 2 * weights @ weights
            + reg_loss
            + np.logaddexp(0, intercept)
            - intercept / 2
        )
        grad = features.T @ errors + ridge * weights + reg_grad
        return loss, np.append(grad, errors.sum() + sigmoid(intercept) - 0.5)

    solution = _minimise(objective, np.zeros(features.shape[1] + 1))
    return solution[:-1], float(solution[-1])


def _minimise(
    objective: Objective, params: np.ndarray, max_iter: int = 500
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history = deque(maxlen=20)
    for _ in range(max_iter):
        direction = -_newton_step(grad, history)
        step_size = 1.0
        while True:
            next_loss, next_grad = objective(params + step_size * direction)
            if (
                next_loss <= loss + 1e-4 * step_size * (grad @ direction)
                or step_size < 1e-12
            ):
                break
            step_size /= 4
        if loss - next_loss <= 1e-7 * loss:
            break
        history.append((step_size * direction, next_grad - grad))
        params = params + step_size * direction
        loss = next_loss
        grad = next_grad
    return params


def _newton_step(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    step, alphas = grad.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    if history:
        param_delta, grad_delta = history[-1]
        step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        step += (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
    return step
