"""Limited-memory BFGS (Nocedal, 1980), batched so that several problems share each data pass."""

from collections import deque
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np

Evaluation = tuple[float, np.ndarray]
Preconditioner = Callable[[np.ndarray], np.ndarray]

HISTORY_SIZE = 20
SUFFICIENT_DECREASE = 1e-4
MIN_STEP_SIZE = 1e-10

# Stop when the next step's predicted decrease falls below this. With an L2 penalty of half the
# squared coefficients, its square root estimates the coefficients' distance from the optimum.
TOLERANCE = 1e-3
# The tolerance is clipped to these fractions of the loss: on very large datasets a smaller decrease
# is not measurable, and on a few dozen rows a larger one would still change the probabilities.
RELATIVE_TOLERANCES = (1e-10, 2e-6)


class OptimizationResult(NamedTuple):
    """The final point, and whether the optimizer stopped because it hit the iteration limit."""

    point: np.ndarray
    is_exhausted: bool


class LbfgsOptimizer:
    """L-BFGS state for minimizing one convex function. It can be pickled between evaluations."""

    def __init__(self, start: np.ndarray, max_iterations: int):
        self.point = start
        self.is_finished = False
        self.is_exhausted = False
        self._iterations_left = max_iterations
        self._history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=HISTORY_SIZE
        )
        self._gradient = self._direction = None
        self._value = self._gain = self._step = 0.0

    @property
    def trial(self) -> np.ndarray:
        """The next point to evaluate."""
        return (
            self.point
            if self._direction is None
            else self.point + self._step * self._direction
        )

    def advance(self, evaluation: Evaluation, precondition: Preconditioner) -> None:
        """Given the evaluation at ``trial``, accept the step or backtrack to a shorter one."""
        value, gradient = evaluation
        if self._direction is not None:
            step, decrease = self._step, self._gain
            if value > self._value - SUFFICIENT_DECREASE * step * decrease:
                self._step *= max(
                    0.1, step * decrease / (2 * (value - self._value + step * decrease))
                )
                self.is_finished = self._step < MIN_STEP_SIZE
                return
            delta_x = step * self._direction
            delta_grad = gradient - self._gradient
            if (curvature := _dot(delta_x, delta_grad)) > 0:
                self._history.append((delta_x, delta_grad, curvature))
            self.point = self.point + delta_x
            self._iterations_left -= 1
        if self._iterations_left <= 0:
            self.is_finished = self.is_exhausted = True
            return
        self._value, self._gradient = value, gradient
        self._direction = -_solve(gradient, self._history, precondition)
        self._gain = -_dot(gradient, self._direction)
        if self._gain <= np.clip(
            TOLERANCE, *(rtol * value for rtol in RELATIVE_TOLERANCES)
        ):
            self.is_finished = True
        else:
            self._step = min(1.0, value / self._gain)

    def outcome(self) -> OptimizationResult:
        return OptimizationResult(self.point, self.is_exhausted)


def minimize_batch(
    initial_points: Sequence[np.ndarray],
    evaluate: Callable[[dict[int, np.ndarray]], Sequence[Evaluation]],
    precondition: Preconditioner,
    max_iterations: int,
) -> list[OptimizationResult]:
    """Minimize one convex function per initial point.

    ``evaluate`` receives the trial points of all unfinished problems, keyed by their index in
    ``initial_points``, and returns their values and gradients, so they share one data pass.
    """
    optimizers = [LbfgsOptimizer(start, max_iterations) for start in initial_points]

    def advance(index: int, evaluation: Evaluation) -> None:
        optimizers[index].advance(evaluation, precondition)

    # Compute the next points concurrently, because the cluster is idle in the meantime.
    with ThreadPoolExecutor() as pool:
        while points := {
            i: opt.trial for i, opt in enumerate(optimizers) if not opt.is_finished
        }:
            list(pool.map(advance, points, evaluate(points)))
    return [opt.outcome() for opt in optimizers]


def _solve(
    gradient: np.ndarray, history: Sequence, precondition: Preconditioner
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    result, alphas = gradient.copy(), []
    for delta_x, delta_grad, curvature in reversed(history):
        alphas.append(_dot(delta_x, result) / curvature)
        result -= alphas[-1] * delta_grad
    result = precondition(result)
    if history:
        _, delta_grad, curvature = history[-1]
        result *= curvature / _dot(delta_grad, precondition(delta_grad))
    for delta_x, delta_grad, curvature in history:
        result += (alphas.pop() - _dot(delta_grad, result) / curvature) * delta_x
    return result


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float(np.einsum("i,i", left.ravel(), right.ravel()))
