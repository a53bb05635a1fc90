"""L1-regularised cumulative-link (proportional odds) regression on sparse features.

All grades share one score ``w @ x``, and ``P(grade > k) = sigmoid(w @ x - threshold[k])``. To keep
the thresholds ordered, they are parameterised as ``cuts``: the first threshold followed by the log
differences between consecutive thresholds.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_MAX_ROUNDS = 12
_STEPS_PER_ROUND = 80
_MIN_NEW_FEATURES = 256

_Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SparseMatrix(NamedTuple):
    """A sparse example-by-feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    matrix: SparseMatrix, ranks: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features with a non-zero weight, their weights, and the ascending thresholds.

    ``ranks`` holds each example's zero-based grade index, and every index up to the maximum must
    occur. The fit minimises the mean negative log-likelihood plus ``penalty`` times the L1 norm of
    the weights. Each round extends the active set with the features whose gradient most exceeds the
    penalty, so most features are never optimised.
    """
    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    thresholds = np.log(cdf / (1 - cdf))
    cuts = np.concatenate([thresholds[:1], np.log(np.diff(thresholds))])
    features = np.empty(0, np.int64)
    weights = np.empty(0)
    scores = np.zeros(len(ranks))
    for _ in range(_MAX_ROUNDS):
        _, grad_scores, _ = negative_log_likelihood(scores, cuts, ranks)
        abs_grad = np.abs(
            np.bincount(matrix.columns, matrix.values * grad_scores[matrix.rows])
        )
        abs_grad[features] = 0
        candidates = np.flatnonzero(abs_grad > 1.05 * penalty)
        if not len(candidates):
            break
        new_features = candidates[
            np.argsort(-abs_grad[candidates])[: max(_MIN_NEW_FEATURES, len(features))]
        ]
        features = np.append(features, new_features)
        weights = np.pad(weights, (0, len(new_features)))
        cuts, weights, scores = _refit(
            _select_features(matrix, features), ranks, cuts, weights, penalty
        )
        features = features[weights != 0]
        weights = weights[weights != 0]
    order = np.argsort(features)
    return features[order], weights[order], _cuts_to_thresholds(cuts)


def negative_log_likelihood(
    scores: np.ndarray, cuts: np.ndarray, ranks: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean loss and its gradients with respect to ``scores`` and ``cuts``."""
    edges = np.concatenate([[-np.inf], _cuts_to_thresholds(cuts), [np.inf]])
    lower = edges[ranks] - scores
    upper = edges[ranks + 1] - scores
    width = np.diff(edges)[ranks]
    # Express sigmoid(upper) - sigmoid(lower) as a product for numerical stability in both tails.
    losses = (
        np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(-np.expm1(-width))
    )
    width_term = np.exp(-width) / -np.expm1(-width)
    grad_lower = sigmoid(lower) + width_term
    grad_upper = -sigmoid(-upper) - width_term
    grad_thresholds = (
        np.bincount(ranks, grad_lower)[1:] + np.bincount(ranks, grad_upper)[:-1]
    )
    grad_cuts = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(1, np.exp(cuts[1:]))
    return (
        losses.mean(),
        -(grad_lower + grad_upper) / len(ranks),
        grad_cuts / len(ranks),
    )


def _cuts_to_thresholds(cuts: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(cuts[0], np.exp(cuts[1:])))


def _select_features(matrix: SparseMatrix, features: np.ndarray) -> SparseMatrix:
    column_map = np.full(matrix.columns.max() + 1, -1, np.int32)
    column_map[features] = np.arange(len(features))
    columns = column_map[matrix.columns]
    selected = np.flatnonzero(columns >= 0)
    return SparseMatrix(
        matrix.rows[selected].astype(np.intp),
        columns[selected].astype(np.intp),
        matrix.values[selected],
    )


def _refit(
    matrix: SparseMatrix,
    ranks: np.ndarray,
    cuts: np.ndarray,
    weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Optimise the cuts and active weights, and return them with the per-example scores."""
    n_cuts = len(cuts)
    # Scale each feature by its RMS so that rare and common features converge at similar rates.
    scales = np.sqrt(np.bincount(matrix.columns, matrix.values**2) / len(ranks))
    scaled_values = matrix.values / scales[matrix.columns]

    def compute_scores(params: np.ndarray) -> np.ndarray:
        return np.bincount(
            matrix.rows, scaled_values * params[n_cuts:][matrix.columns], len(ranks)
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grad_scores, grad_cuts = negative_log_likelihood(
            compute_scores(params), params[:n_cuts], ranks
        )
        grad_weights = np.bincount(
            matrix.columns, scaled_values * grad_scores[matrix.rows]
        )
        return loss, np.append(grad_cuts, grad_weights)

    penalties = np.append(np.zeros(n_cuts), penalty / scales)
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        params = _minimise_owlqn(
            objective, np.append(cuts, weights * scales), penalties
        )
    return params[:n_cuts], params[n_cuts:] / scales, compute_scores(params)


def _minimise_owlqn(
    objective: _Objective, params: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise with orthant-wise limited-memory quasi-Newton (OWL-QN; Andrew and Gao, 2007)."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, grad = objective(params)
    for _ in range(_STEPS_PER_ROUND):
        soft_thresholded = grad - np.clip(grad, -penalties, penalties)
        pseudo_grad = np.where(
            params == 0, soft_thresholded, grad + penalties * np.sign(params)
        )
        orthant = np.where(params == 0, -np.sign(pseudo_grad), np.sign(params))
        direction = -_apply_inverse_hessian(pseudo_grad, history)
        penalised_loss = loss + penalties @ np.abs(params)
        for step_size in 0.5 ** np.arange(30):
            trial_params = params + step_size * direction
            trial_params[(np.sign(trial_params) != orthant) & (penalties > 0)] = 0
            loss, trial_grad = objective(trial_params)
            improvement = penalised_loss - loss - penalties @ np.abs(trial_params)
            if improvement > 1e-4 * abs(pseudo_grad @ (trial_params - params)):
                break
        else:
            break
        if (trial_params - params) @ (trial_grad - grad) > 0:
            history.append((trial_params - params, trial_grad - grad))
        params, grad = trial_params, trial_grad
        if improvement < 1e-7 * penalised_loss:
            break
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    """Multiply by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    alphas = []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ vector / (param_delta @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    if history:
        param_delta, grad_delta = history[-1]
        vector = vector * (param_delta @ grad_delta / (grad_delta @ grad_delta))
    for param_delta, grad_delta in history:
        vector = (
            vector
            + (alphas.pop() - grad_delta @ vector / (param_delta @ grad_delta))
            * param_delta
        )
    return vector
