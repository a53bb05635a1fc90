"""Convergence checks for linear models, and Newton refinement of unconverged fits.

Spark's optimisers can silently stop far from the optimum when features are constant or rare, or
have a large common offset or a few outliers. A single gradient scan gives the duality gap for any
number of models, which bounds how far each is from its optimum.

Models that fail the check are refined with Newton steps, which are insensitive to feature scale.
Each step is restricted to a subspace of bounded size, so vectors may be dense or sparse and of any
dimension. Both the check and the refinement smooth the hinge loss over a ``width`` that is reduced
as needed.
"""

import logging
from collections import deque
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt

from scorekit.models.batch_sums import sum_batch_summaries
from scorekit.models.kernels import SignedExamples

MAX_RELATIVE_GAP = 0.005

# Weights updated independently per step. The rest move along the gradient and recent steps.
_FREE_WEIGHTS = 160
_HISTORY_SIZE = 20
_HINGE_WIDTH = 0.05
# Line search candidates, all evaluated in one scan. An outlier can make the best step very small.
_STEP_LENGTHS = np.append(0, 2 ** np.arange(6, -64, -0.5))

# Averages a SignedExamples method over all examples, once per argument tuple.
MeanAggregator = Callable[[Callable, Sequence[tuple]], np.ndarray]

_log = logging.getLogger(__name__)


class OptimizerState:
    """Solver state for one model. ``best`` holds the weights with the lowest objective so far."""

    def __init__(self, weights: np.ndarray, penalty: float, hinge: bool):
        self.weights = self.best = weights
        self.penalty, self.hinge = penalty, hinge
        self.upper_bound, self.lower_bound = np.inf, 0.0
        self.is_stuck = self._just_narrowed = False
        self._width = _HINGE_WIDTH if hinge else 1.0
        self._gradient = self._diagonal = np.zeros_like(weights)
        self._steps = deque(maxlen=_HISTORY_SIZE)

    @property
    def is_done(self) -> bool:
        """Whether the relative duality gap of ``best`` is within ``MAX_RELATIVE_GAP``."""
        return self.upper_bound <= (1 + MAX_RELATIVE_GAP) * self.lower_bound

    @property
    def position(self) -> tuple[np.ndarray, bool, float]:
        """The current weights, hinge loss flag and smoothing width."""
        return self.weights, self.hinge, self._width

    def assess(self, moments: np.ndarray) -> None:
        """Update the derivatives and objective bounds from the mean moments at ``weights``."""
        (loss, slack), loss_gradient, curvature = np.split(
            moments, [2, 2 + len(self.weights)]
        )
        objective = loss + self.penalty * self.weights @ self.weights / 2
        self._gradient = loss_gradient + self.penalty * self.weights
        self._diagonal = curvature + self.penalty
        gradient_gap = self._gradient @ self._gradient / (2 * self.penalty)
        if objective < self.upper_bound:
            self.upper_bound, self.best = objective, self.weights
        self.lower_bound = max(self.lower_bound, objective - slack - gradient_gap)
        self.is_stuck |= not np.isfinite(moments).all()
        self._just_narrowed = slack > gradient_gap

    def subspace(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices with the largest predicted decrease, and directions for the rest."""
        scaled_gradient = self._gradient / self._diagonal
        free = np.argsort(-self._gradient * scaled_gradient)[:_FREE_WEIGHTS]
        directions = np.array([scaled_gradient, self.weights, *self._steps])
        directions[:, free] = 0
        return free, directions

    def newton_step(self, curvature: np.ndarray) -> np.ndarray:
        """Compute the subspace Newton step from the projected Hessian of the mean loss."""
        free, directions = self.subspace()
        gram_matrix = np.eye(len(curvature))
        gram_matrix[len(free) :, len(free) :] = directions @ directions.T
        hessian = curvature + self.penalty * gram_matrix
        scale = np.where(np.diag(hessian) > 0, np.sqrt(np.diag(hessian)), 1)
        grad = np.append(self._gradient[free], directions @ self._gradient)
        coeffs = (
            -np.linalg.lstsq(hessian / scale / scale[:, None], grad / scale, None)[0]
            / scale
        )
        step = coeffs[len(free) :] @ directions
        step[free] = coeffs[: len(free)]
        return step

    def advance(self, step: np.ndarray, losses: np.ndarray) -> None:
        """Update the weights by line search along ``step``, given the mean loss per step length."""
        norm_deltas = _STEP_LENGTHS * (
            2 * self.weights @ step + _STEP_LENGTHS * (step @ step)
        )
        step_length = _STEP_LENGTHS[np.argmin(losses + self.penalty * norm_deltas / 2)]
        self.weights = self.weights + step_length * step
        self._steps.append(step)
        self.is_stuck = step_length == 0 and not self._just_narrowed
        if self._just_narrowed:
            self._width /= 2


def run_optimizers(
    average: MeanAggregator, states: Sequence[OptimizerState], max_steps: int
) -> None:
    """Run the optimisers in shared scans until each converges, stalls or reaches ``max_steps``."""
    active = list(states)
    for steps_left in range(max_steps, -1, -1):
        moments = average(SignedExamples.moments, [state.position for state in active])
        for state, model_moments in zip(active, moments, strict=True):
            state.assess(model_moments)
        active = [state for state in active if not (state.is_done or state.is_stuck)]
        if not active or not steps_left:
            break
        subspaces = [(*state.position, *state.subspace()) for state in active]
        steps = list(
            map(
                OptimizerState.newton_step,
                active,
                average(SignedExamples.curvature, subspaces),
            )
        )
        args = [
            (*s.position, step, _STEP_LENGTHS)
            for s, step in zip(active, steps, strict=True)
        ]
        losses = average(SignedExamples.losses_along, args)
        for state, step, model_losses in zip(active, steps, losses, strict=True):
            state.advance(step, model_losses)
    for state in states:
        if not state.is_done:
            bounds = state.upper_bound, state.lower_bound
            _log.warning(
                "A linear fit ended at %g; its optimum may be as low as %g", *bounds
            )


def make_mean_aggregator(vectors: DataFrame, n_rows: int) -> MeanAggregator:
    """Build a mean aggregator over ``n_rows`` of 0/1 ``label`` and ``pyspark.ml`` ``features``."""
    df = vectors.select("label", unwrap_udt("features").alias("parts"))
    return partial(
        _compute_means, df.select("label", "parts.indices", "parts.values"), n_rows
    )


def _compute_means(
    rows: DataFrame, n_rows: int, method: Callable, cases: Sequence[tuple]
) -> np.ndarray:
    def summarise_batch(batch: pa.RecordBatch) -> np.ndarray:
        examples = SignedExamples(*batch.columns)
        return np.array([method(examples, *args) for args in cases])

    return sum_batch_summaries(rows, summarise_batch) / n_rows
