"""Linear models: least squares, and logistic regression by full-batch gradient descent."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop

from foresift.functions.numeric import LOGIT_LIMIT, sigmoid, weighted_sum
from foresift.operators.arrays import sum_over_batches
from foresift.operators.tiles import iter_strips
from foresift.sources.storage import materialize, ensure_parallelism

INTERCEPT = "intercept"
LOG_LOSS_FLOOR = 1e-9

# Correlation matrix eigenvalues below this are rounding noise and indicate collinear features.
_COLLINEARITY_TOLERANCE = 1e-11
_COARSE_STRIDE = 10
_COARSE_TOLERANCE = 0.05
# The error after a Newton step is roughly the square of the step size, so this reaches double precision.
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LinearModel:
    features: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...]

    def output(self) -> Column:
        """Return the intercept plus the weighted feature columns: the prediction, or log-odds for a logistic model."""
        return weighted_sum(self.intercept, self.weights, self.features)

    def probability(self) -> Column:
        return sigmoid(self.output())

    def coefficients(self) -> list[tuple[str, float]]:
        return [(INTERCEPT, self.intercept), *zip(self.features, self.weights)]


def _model_from_coefficients(
    features: Sequence[str], coefficients: np.ndarray
) -> LinearModel:
    return LinearModel(
        tuple(features), float(coefficients[0]), tuple(coefficients[1:].tolist())
    )


def fit_least_squares(
    train: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Fit ordinary least squares with an intercept, using means and covariances computed in a single scan.

    Rows must have no missing values. If features are constant or collinear, the result is the minimum-norm solution,
    with the intercept included in the norm.
    """
    columns = [*features, target]
    pairs = combinations_with_replacement(columns, 2)
    moments = train.agg(
        array(*map(avg, columns)), array(*(covar_pop(a, b) for a, b in pairs))
    )
    means, upper_triangle = (
        np.array(values, dtype=float) for values in moments.collect()[0]
    )
    if np.isnan(means).any():
        raise ValueError("least squares needs complete training rows")
    covariance = np.zeros((len(columns), len(columns)))
    upper_indices = np.triu_indices(len(columns))
    covariance[upper_indices] = covariance.T[upper_indices] = upper_triangle

    stddev = np.sqrt(np.diag(covariance)[:-1])
    stddev[stddev <= 1e-14 * np.abs(means[:-1])] = 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance[:-1, :-1] / np.outer(stddev, stddev)
    )
    eigenvectors /= stddev[:, None]
    is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
    slopes = eigenvectors[:, is_nonzero] @ (
        covariance[-1, :-1] @ eigenvectors[:, is_nonzero] / eigenvalues[is_nonzero]
    )
    solution = np.concatenate([[means[-1] - means[:-1] @ slopes], slopes])

    null_vectors = eigenvectors[:, ~is_nonzero]
    null_basis = np.vstack([-means[:-1] @ null_vectors, null_vectors])
    return _model_from_coefficients(
        features, solution - null_basis @ np.linalg.lstsq(null_basis, solution)[0]
    )


@dataclass(frozen=True)
class GradientDescentResult:
    """A model fitted by gradient descent, with the pre-update training loss at regularly sampled epochs."""

    model: LinearModel
    losses: dict[int, float]


def fit_logistic_descent(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    learning_rate: float = 0.1,
    epochs: int = 500,
    loss_every: int = 10,
) -> GradientDescentResult:
    """Fit logistic regression with exactly ``epochs`` full-batch gradient steps from zero weights.

    No regularisation or early stopping is applied.

    Running the steps sequentially would scan the table once per epoch. Instead, the whole weight trajectory is solved
    by Newton's method (Lim et al., 2024): one scan computes gradients and Hessians along the estimated trajectory,
    and replaying the steps on those local approximations gives the next estimate. The fixed point is the exact
    trajectory. Standardised features need about six scans. Each full scan makes at least one more step exact, so
    convergence is guaranteed.
    """
    df = materialize(
        ensure_parallelism(train.select(*features, col(label).cast("double")))
    )
    trajectory = np.zeros((epochs + 1, len(features) + 1))
    for stride, tolerance, max_scans in (
        (_COARSE_STRIDE, _COARSE_TOLERANCE, 5),
        (1, _CONVERGENCE_TOLERANCE, epochs + 1),
    ):
        for _ in range(max_scans):
            anchors = trajectory[:-1:stride]
            losses, gradients, hessians = _evaluate_anchors(df, anchors, loss_every)
            previous = trajectory
            trajectory = np.zeros_like(trajectory)
            for epoch in range(epochs):
                anchor_idx = epoch // stride
                gradient = gradients[anchor_idx] + hessians[anchor_idx] @ (
                    trajectory[epoch] - anchors[anchor_idx]
                )
                trajectory[epoch + 1] = trajectory[epoch] - learning_rate * gradient
            if np.abs(trajectory - previous).max() <= tolerance:
                break
    losses += ((trajectory - previous)[:-1] * gradients).sum(axis=1)
    return GradientDescentResult(
        _model_from_coefficients(features, trajectory[-1]),
        {e: float(losses[e]) for e in range(0, epochs, loss_every)},
    )


def _evaluate_anchors(
    df: DataFrame, anchors: np.ndarray, loss_every: int
) -> tuple[np.ndarray, ...]:
    """Compute the mean log loss, gradient and Hessian at the weight vectors in ``anchors``."""
    num_anchors, dim = anchors.shape
    sums = sum_over_batches(
        df,
        partial(_compute_anchor_sums, anchors, loss_every),
        (num_anchors, 2 + dim + dim * dim),
    )
    if not sums[0, 0]:
        raise ValueError("gradient descent needs training rows")
    means = sums[:, 1:] / sums[0, 0]
    return (
        means[:, 0],
        means[:, 1 : 1 + dim],
        means[:, 1 + dim :].reshape(num_anchors, dim, dim),
    )


def _compute_anchor_sums(
    anchors: np.ndarray, loss_every: int, batch: pa.RecordBatch
) -> np.ndarray:
    *feature_values, labels = (column.to_numpy() for column in batch.columns)
    design_matrix, (num_anchors, dim) = (
        np.column_stack([np.ones(len(labels)), *feature_values]),
        anchors.shape,
    )
    sums = np.zeros((num_anchors, 2 + dim + dim * dim))
    sums[:, 0] = len(labels)
    for strip in iter_strips(len(labels), 8 * num_anchors):
        x, y = design_matrix[strip], labels[strip]
        p = 1 / (1 + np.exp(np.clip(-anchors @ x.T, -LOGIT_LIMIT, LOGIT_LIMIT)))
        likelihood = np.where(y == 1, p[::loss_every], 1 - p[::loss_every])
        sums[::loss_every, 1] -= np.log(likelihood + LOG_LOSS_FLOOR).sum(axis=1)
        sums[:, 2 : 2 + dim] += (p - y) @ x
        sums[:, 2 + dim :] += (p - p * p) @ (x[:, :, None] * x[:, None, :]).reshape(
            len(x), -1
        )
    return sums
