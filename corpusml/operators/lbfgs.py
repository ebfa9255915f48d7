"""L-BFGS optimisation of model weights, where each loss evaluation runs a Spark job."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_ITERATIONS = 20
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9
_STEP_GROWTH = 1.5
_GRADIENT_TOLERANCE = 1e-8


class _LineSearchPoint(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimize(
    objective: Objective, weights: np.ndarray, max_iterations: int, tolerance: float
) -> np.ndarray:
    """Minimise the loss, starting from ``weights``. ``objective`` returns the loss and its gradient."""
    loss, gradient = objective(weights)
    loss_tolerance = tolerance * abs(loss)
    history = deque(maxlen=_HISTORY_SIZE)
    recent_losses = deque([loss], maxlen=_LOSS_HISTORY_SIZE)
    for _ in range(max_iterations):
        if np.linalg.norm(gradient) <= max(tolerance * abs(loss), _GRADIENT_TOLERANCE):
            break
        direction = _compute_search_direction(gradient, history)
        origin = _LineSearchPoint(0.0, loss, gradient @ direction, gradient)
        next_point = _line_search(
            objective,
            weights,
            direction,
            origin,
            1.0 if history else 1 / np.linalg.norm(direction),
        )
        if next_point is None:
            if not history:
                break
            history.clear()
            continue
        history.append((next_point.step * direction, next_point.gradient - gradient))
        weights = weights + next_point.step * direction
        loss = next_point.loss
        gradient = next_point.gradient
        recent_losses.append(loss)
        if (
            max(recent_losses) - loss <= loss_tolerance
            and len(recent_losses) == recent_losses.maxlen
        ):
            break
    return weights


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over recent weight and gradient deltas."""
    direction, alphas = -gradient, []
    for weight_delta, gradient_delta in reversed(history):
        alphas.append(weight_delta @ direction / (weight_delta @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    if history:
        weight_delta, gradient_delta = history[-1]
        direction *= weight_delta @ gradient_delta / (gradient_delta @ gradient_delta)
    for (weight_delta, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (weight_delta @ gradient_delta)
        ) * weight_delta
    return direction


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    origin: _LineSearchPoint,
    step: float,
) -> _LineSearchPoint | None:
    """Return a point that satisfies the strong Wolfe conditions, or ``None`` if the search fails."""
    best, bracket_end = origin, None
    for _ in range(_MAX_LINE_SEARCH_ITERATIONS):
        loss, gradient = objective(weights + step * direction)
        trial = _LineSearchPoint(step, loss, gradient @ direction, gradient)
        if (
            not loss <= origin.loss + _WOLFE_C1 * step * origin.slope
            or loss >= best.loss
        ):
            bracket_end = trial
        elif abs(trial.slope) <= _WOLFE_C2 * abs(origin.slope):
            return trial
        else:
            if trial.slope * (step - best.step) >= 0:
                bracket_end = best
            best = trial
        step = (
            step * _STEP_GROWTH
            if bracket_end is None
            else _interpolate_cubic(best, bracket_end)
        )
    return None


def _interpolate_cubic(*endpoints: _LineSearchPoint) -> float:
    """Return the step that minimises the cubic interpolant, clipped away from both endpoints."""
    left, right = sorted(endpoints, key=lambda point: point.step)
    width = right.step - left.step
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * np.divide(right.loss - left.loss, width)
        d2 = np.sqrt(d1**2 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * (
        np.clip(fraction, 0.1, 0.9) if np.isfinite(fraction) else 0.5
    )
