"""Reference NumPy solvers for measuring a fitted model's optimality gap."""

import numpy as np


def objective(
    loss_type: str, x: np.ndarray, y: np.ndarray, weights: np.ndarray, penalty: float
) -> float:
    """Return the mean log loss or hinge loss plus the L2 penalty."""
    margins = (2 * y - 1) * (x @ weights)
    loss = (
        np.logaddexp(0, -margins)
        if loss_type == "logistic"
        else np.maximum(0, 1 - margins)
    )
    return loss.mean() + penalty * np.dot(weights, weights) / 2


def fit_logistic_weights(
    x: np.ndarray, y: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise mean log loss with per-weight L2 penalties by iteratively reweighted least squares."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = np.exp(-np.logaddexp(0, -x @ weights))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) / len(x) + np.diag(penalties)
        weights -= np.linalg.solve(
            hessian, x.T @ (p - y) / len(x) + penalties * weights
        )
    return weights


def compute_min_objective(
    loss_type: str, x: np.ndarray, y: np.ndarray, penalty: float
) -> float:
    """Return the minimum objective for log loss, or a dual lower bound for hinge loss."""
    if loss_type == "logistic":
        return objective(
            loss_type,
            x,
            y,
            fit_logistic_weights(x, y, np.full(x.shape[1], penalty)),
            penalty,
        )
    signed_x = x * (2 * y - 1)[:, None]
    scale = penalty * len(x)
    dual = np.zeros(len(x))
    weights = np.zeros(x.shape[1])
    for i in np.random.default_rng(0).integers(len(x), size=100 * len(x)):
        step = (
            scale * (1 - signed_x[i] @ weights) / max(signed_x[i] @ signed_x[i], 1e-12)
        )
        delta = min(max(dual[i] + step, 0), 1) - dual[i]
        dual[i] += delta
        weights += delta * signed_x[i] / scale
    return dual.mean() - penalty * np.dot(weights, weights) / 2


def compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape (n_points, n_centroids)."""
    return np.square(points[:, None, :] - np.asarray(centroids)[None]).sum(axis=2)


def compute_min_two_means_cost(points: np.ndarray, n_init: int = 50) -> float:
    """Return the lowest sum of squared distances over ``n_init`` randomly initialised 2-means runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(np.unique(points, axis=0), 2, replace=False)
        for _ in range(30):
            assignments = compute_squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[assignments == cluster_id].mean(axis=0) for cluster_id in (0, 1)
            ]
        costs.append(compute_squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)
