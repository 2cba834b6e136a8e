"""Logistic regression on a bounded sample with sparse features."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

TOLERANCE = 1e-4
ENTRIES_AT_ONCE = 2**20


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def fit_logistic(
    feature_indices: Sequence[np.ndarray],
    feature_values: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize log loss + `l2_penalty` / 2 * ||weights||^2.

    Row i has the features `feature_indices[i]`, and feature j equals `feature_values[j]` wherever
    it occurs. Uses Newton's method with step halving until the loss converges. Rows are processed
    in batches of about `ENTRIES_AT_ONCE` entries to avoid copying the whole dataset.
    """
    num_features = len(feature_values)
    row_lengths = np.array([len(row) for row in feature_indices])
    nonempty_rows = np.flatnonzero(row_lengths)
    batch_boundaries = (
        np.flatnonzero(
            np.diff(np.cumsum(row_lengths[nonempty_rows]) // ENTRIES_AT_ONCE)
        )
        + 1
    )
    scale = np.append(feature_values, 1.0)
    ridge = np.append(np.full(num_features, l2_penalty), 1e-6)

    def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in filter(len, np.split(nonempty_rows, batch_boundaries)):
            yield rows, np.concatenate(
                [feature_indices[row] for row in rows.tolist()], dtype=np.intp
            )

    def matvec(weights: np.ndarray) -> np.ndarray:
        scaled_weights = weights * scale
        margins = np.full(len(feature_indices), weights[num_features])
        for rows, columns in iter_batches():
            row_starts = np.cumsum(row_lengths[rows]) - row_lengths[rows]
            margins[rows] += np.add.reduceat(scaled_weights.take(columns), row_starts)
        return margins

    def rmatvec(row_values: np.ndarray) -> np.ndarray:
        column_sums = np.append(np.zeros(num_features), row_values.sum())
        for rows, columns in iter_batches():
            column_sums += np.bincount(
                columns, row_values[rows].repeat(row_lengths[rows]), num_features + 1
            )
        return column_sums * scale

    def compute_loss(weights: np.ndarray) -> float:
        margins = matvec(weights)
        return (
            sample_weights @ (np.logaddexp(0, margins) - labels * margins)
            + ridge @ weights**2 / 2
        )

    weights = np.zeros(num_features + 1)
    while True:
        probabilities = sigmoid(matvec(weights))
        gradient = rmatvec(sample_weights * (probabilities - labels)) + ridge * weights
        curvature = sample_weights * probabilities * (1 - probabilities)
        step = _conjugate_gradients(
            lambda direction: rmatvec(curvature * matvec(direction))
            + ridge * direction,
            gradient,
            rmatvec(curvature) * scale + ridge,
        )
        previous_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights - step)) > previous_loss:
            step /= 2
        weights -= step
        if previous_loss - new_loss <= TOLERANCE * previous_loss:
            return weights[:num_features], float(weights[num_features])


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = target` to a loose tolerance that is sufficient for a Newton step."""
    solution = np.zeros_like(target)
    residual = target.copy()
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > 0.01 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
