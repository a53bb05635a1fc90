"""NumPy kernels that run on executors, over a single Arrow batch or small group."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NEWTON_ITERATIONS = 100
_NEWTON_TOLERANCE = 1e-9


def to_coordinate_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per coordinate and one column per point."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(vectors), size).T)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances, with one row per centre.

    Coordinates are subtracted directly: the faster dot product expansion would lose exact ties.
    """
    return np.stack(
        [np.square(points - centre[:, None]).sum(axis=0) for centre in centres]
    )


def nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index (the lowest on ties) and squared distance."""
    sq_distances = squared_distances(points, centres)
    return sq_distances.argmin(axis=0), sq_distances.min(axis=0)


def cluster_sums(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each cluster's count and its sums of distances, squared distances and coordinates."""
    cluster_ids, sq_distances = nearest_centres(points, centres)
    addends = [None, np.sqrt(sq_distances), sq_distances, *points]
    return np.column_stack(
        [np.bincount(cluster_ids, values, len(centres)) for values in addends]
    )


def weighted_cluster_sums(
    weighted_points: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return each cluster's count, total weight and weighted coordinate sums.

    Row 0 of ``weighted_points`` holds the weights.
    """
    weights = weighted_points[0]
    points = weighted_points[1:]
    cluster_ids, _ = nearest_centres(points, centres)
    addends = [None, weights, *(points * weights)]
    return np.column_stack(
        [np.bincount(cluster_ids, values, len(centres)) for values in addends]
    )


def silhouettes(
    points: np.ndarray,
    cluster_ids: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> np.ndarray:
    """Compute squared-distance silhouette coefficients from cluster sizes, means and variances.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus
    the cluster's variance, so no pairwise distances are needed.
    """
    mean_distances = squared_distances(points, means) + variances[:, None]
    mean_distances[sizes == 0] = np.inf
    assigned_idx = (cluster_ids, np.arange(len(cluster_ids)))
    assigned_size = sizes[cluster_ids]
    within = (
        mean_distances[assigned_idx] * assigned_size / np.maximum(assigned_size - 1, 1)
    )
    mean_distances[assigned_idx] = np.inf
    between = mean_distances.min(axis=0)
    is_valid = (assigned_size > 1) & (within != between) & np.isfinite(between)
    denominator = np.maximum(within, between)
    return np.divide(
        between - within, denominator, out=np.zeros(len(cluster_ids)), where=is_valid
    )


class SignedExamples:
    """A batch of dense or sparse feature vectors, negated where the label is 0.

    Methods sum the loss and its derivatives over the batch. The loss is either log loss or hinge
    loss smoothed over ``width``.
    """

    def __init__(self, labels: pa.Array, indices: pa.Array, entries: pa.Array):
        sizes = entries.value_lengths().to_numpy()
        self._n_rows = len(sizes)
        self._rows = np.repeat(np.arange(len(sizes)), sizes)
        self._positions = (
            np.arange(len(self._rows)) - (np.cumsum(sizes) - sizes)[self._rows]
        )
        self._positions[np.array(indices.is_valid())[self._rows]] = indices.flatten()
        self._entries = (
            np.array(entries.flatten()) * (2 * np.array(labels) - 1)[self._rows]
        )

    def moments(self, weights: np.ndarray, hinge: bool, width: float) -> np.ndarray:
        """Return the unsmoothed loss, duality slack, gradient and Hessian diagonal in one array."""
        violation = hinge - self._dot(weights)
        duals, curvature = _sigmoid_and_derivative(violation / width)
        loss = np.maximum(violation, 0) if hinge else np.logaddexp(0, violation)
        slack = (loss - duals * violation).sum() if hinge else 0.0
        terms = (
            -duals[self._rows] * self._entries,
            curvature[self._rows] / width * self._entries**2,
        )
        derivatives = [
            np.bincount(self._positions, term, len(weights)) for term in terms
        ]
        return np.concatenate([[loss.sum(), slack], *derivatives])

    def curvature(
        self,
        weights: np.ndarray,
        hinge: bool,
        width: float,
        free: np.ndarray,
        basis: np.ndarray,
    ) -> np.ndarray:
        """Return the Hessian projected onto the ``free`` coordinates and ``basis`` directions."""
        index_map = np.full(len(weights), len(free))
        index_map[free] = np.arange(len(free))
        columns = np.zeros((len(free) + 1, self._n_rows))
        columns[index_map[self._positions], self._rows] = self._entries
        projected = np.vstack([columns[:-1], *map(self._dot, basis)])
        _, curvature = _sigmoid_and_derivative((hinge - self._dot(weights)) / width)
        return (projected * curvature / width) @ projected.T

    def losses_along(
        self,
        weights: np.ndarray,
        hinge: bool,
        width: float,
        step: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the smoothed loss at each candidate step length of a line search."""
        violations = hinge - self._dot(weights) - np.outer(lengths, self._dot(step))
        return width * np.logaddexp(0, violations / width).sum(axis=1)

    def _dot(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._entries * vector[self._positions], self._n_rows
        )


def token_logistic_probabilities(
    tokens: np.ndarray, n_rows: np.ndarray, n_positive: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2 logistic regression to pre-aggregated token rows and return each row's probability.

    The intercept is not penalised. Newton's method converges to the exact optimum in a few steps.
    Each step is solved by conjugate gradient, so time and memory are linear in the row count.
    """
    row_frac = n_rows / n_rows.sum()
    pos_frac = n_positive / n_rows.sum()
    base_rate = n_positive.sum() / n_rows.sum()
    if base_rate in (0, 1):
        return np.full(len(tokens), float(base_rate))
    vocabulary, token_ids = np.unique(tokens, return_inverse=True)
    intercept_idx = len(vocabulary)
    terms = np.vstack(
        [token_ids.reshape(tokens.shape).T, np.full(len(tokens), intercept_idx)]
    )
    penalties = np.append(np.full(intercept_idx, penalty), 0.0)
    weights = np.append(np.zeros(intercept_idx), np.log(base_rate / (1 - base_rate)))
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probability, curvature = _sigmoid_and_derivative(weights[terms].sum(axis=0))
        gradient = penalties * weights + _sum_by_term(
            terms, row_frac * probability - pos_frac
        )
        step = _solve_conjugate_gradient(
            terms, row_frac * curvature, penalties, gradient
        )
        max_logit_change = np.abs(step[terms].sum(axis=0)).max()
        if max_logit_change < _NEWTON_TOLERANCE:
            break
        # Cap the change in log odds at 1; within that range a Newton step always lowers the loss.
        weights -= step / max(max_logit_change, 1.0)
    return probability


def pool_adjacent_violators(counts: pa.Table) -> pa.Table:
    """Merge adjacent blocks until the positive rate strictly increases within each group.

    Expects sorted rows of ``group, low, high, n_rows, n_positive``.
    """
    blocks = []
    for group, low, high, n_rows, n_positive in zip(
        *counts.to_pydict().values(), strict=True
    ):
        while blocks and blocks[-1][0] == group:
            _, prev_low, _, prev_rows, prev_positive = blocks[-1]
            if prev_positive * n_rows < n_positive * prev_rows:
                break
            blocks.pop()
            low = prev_low
            n_rows = n_rows + prev_rows
            n_positive = n_positive + prev_positive
        blocks.append((group, low, high, n_rows, n_positive))
    return pa.table(list(zip(*blocks, strict=True)), schema=counts.schema)


def _solve_conjugate_gradient(
    terms: np.ndarray,
    curvature: np.ndarray,
    penalties: np.ndarray,
    residual: np.ndarray,
) -> np.ndarray:
    """Solve ``H x = residual`` using Hessian-vector products, without materialising ``H``."""
    diagonal = penalties + _sum_by_term(terms, curvature)
    solution = np.zeros_like(residual)
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > _NEWTON_TOLERANCE * initial_error:
        hvp = penalties * direction + _sum_by_term(
            terms, curvature * direction[terms].sum(axis=0)
        )
        step_length = error / (direction @ hvp)
        solution = solution + step_length * direction
        residual = residual - step_length * hvp
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return solution


def _sum_by_term(terms: np.ndarray, row_values: np.ndarray) -> np.ndarray:
    return np.bincount(terms.ravel(), np.tile(row_values, len(terms)))


def _sigmoid_and_derivative(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sigmoid = np.exp(-np.logaddexp(0, -values))
    return sigmoid, sigmoid * np.exp(-np.logaddexp(0, values))
