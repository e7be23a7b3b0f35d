"""L-BFGS with MLlib's settings. MLlib's own optimizer cannot take a Python loss function."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_CONVERGENCE_WINDOW = 20
_MAX_LINE_SEARCH_STEPS = 10
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9


class _LineSearchPoint(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimize(
    objective: Objective, initial_weights: np.ndarray, max_iter: int, tol: float
) -> np.ndarray:
    """Minimize ``objective``, which returns (loss, gradient), until either of them converges."""
    weights = initial_weights
    loss, gradient = objective(weights)
    min_improvement = tol * abs(loss)
    history = deque(maxlen=_HISTORY_SIZE)
    losses = deque([np.inf], _CONVERGENCE_WINDOW)
    iteration = 0
    while iteration < max_iter and max(losses) - loss > min_improvement:
        if np.linalg.norm(gradient) <= max(tol * abs(loss), 1e-8):
            break
        direction = _lbfgs_direction(gradient, history)
        step = 1.0 if iteration else 1 / np.linalg.norm(direction)
        current = _LineSearchPoint(0.0, loss, gradient @ direction, gradient)
        accepted = _line_search(objective, weights, direction, current, step)
        if accepted is None:
            if not history:
                break
            history.clear()
            continue
        history.append((accepted.step * direction, accepted.gradient - gradient))
        weights = weights + accepted.step * direction
        loss = accepted.loss
        gradient = accepted.gradient
        losses.append(loss)
        iteration += 1
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over past weight and gradient deltas."""
    direction, alphas = -gradient, []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(weight_delta @ direction / (weight_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        weight_delta, grad_delta = history[-1]
        direction *= weight_delta @ grad_delta / (grad_delta @ grad_delta)
    for weight_delta, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (weight_delta @ grad_delta)
        ) * weight_delta
    return direction


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    current: _LineSearchPoint,
    step: float,
) -> _LineSearchPoint | None:
    """Find a step that satisfies the strong Wolfe conditions by bracketing, then zooming."""
    low, high, attempts = current, None, 0
    while attempts < _MAX_LINE_SEARCH_STEPS:
        loss, gradient = objective(weights + step * direction)
        trial = _LineSearchPoint(step, loss, gradient @ direction, gradient)
        was_bracketing = high is None
        if not (
            loss <= current.loss + _WOLFE_C1 * step * current.slope and loss < low.loss
        ):
            high = trial
        elif abs(trial.slope) <= _WOLFE_C2 * abs(current.slope):
            return trial
        else:
            if trial.slope * (1 if was_bracketing else high.step - low.step) >= 0:
                high = low
            low = trial
        attempts = 0 if was_bracketing and high is not None else attempts + 1
        step = 1.5 * step if high is None else _cubic_interpolate(low, high)
    return None


def _cubic_interpolate(*endpoints: _LineSearchPoint) -> float:
    """Return the minimizer of the cubic through two endpoints, clamped away from both."""
    left, right = sorted(endpoints, key=lambda point: point.step)
    width = right.step - left.step
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
        d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)
