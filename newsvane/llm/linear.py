"""Shared NumPy utilities for the linear models: a sparse matrix and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from newsvane.llm.ragged import sizes_to_offsets, chunk_slices

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


class SparseRows(NamedTuple):
    """Row-major sparse matrix; row i consists of the next ``sizes[i]`` entries of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def where(self, row_mask: np.ndarray) -> "SparseRows":
        if row_mask.all():
            return self
        entry_mask = np.repeat(row_mask, self.sizes)
        return SparseRows(
            self.columns[entry_mask], self.values[entry_mask], self.sizes[row_mask]
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        result = np.zeros(len(self.sizes))
        offsets = sizes_to_offsets(self.sizes)
        for rows in chunk_slices(self.sizes):
            entries = slice(offsets[rows.start], offsets[rows.stop])
            is_nonempty = self.sizes[rows] > 0
            products = weights.take(self.columns[entries]) * self.values[entries]
            result[rows][is_nonempty] = np.add.reduceat(
                products, offsets[rows][is_nonempty] - entries.start
            )
        return result

    def weighted_sum(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the sum of the rows, weighted by ``row_weights``."""
        result = np.zeros(num_columns)
        offsets = sizes_to_offsets(self.sizes)
        for rows in chunk_slices(self.sizes):
            entries = slice(offsets[rows.start], offsets[rows.stop])
            terms = self.values[entries] * np.repeat(
                row_weights[rows], self.sizes[rows]
            )
            np.add.at(result, self.columns[entries], terms)
        return result


def inner(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product; on a busy machine, waking the BLAS threads takes far longer."""
    return np.einsum("i,i", left, right)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize(
    objective: Objective,
    start: np.ndarray,
    l1: np.ndarray | float = 0.0,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Return the point that minimises a smooth ``objective`` plus an L1 penalty weighted by ``l1``.

    Uses orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007). ``objective`` returns its value, which is
    infinite outside its domain, and its gradient. Iteration stops when the relative improvement over
    the last ten steps falls below ``tolerance``.
    """

    def evaluate(candidate: np.ndarray) -> tuple[float, np.ndarray]:
        smooth_loss, gradient = objective(candidate)
        return smooth_loss + np.sum(l1 * np.abs(candidate)), gradient

    point, (loss, gradient) = start, evaluate(start)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf], maxlen=_LBFGS_HISTORY_SIZE)
    while recent_losses[0] - loss > tolerance * abs(loss):
        pseudo_gradient = np.where(
            point == 0,
            gradient - np.clip(gradient, -l1, l1),
            gradient + l1 * np.sign(point),
        )
        direction = _descent_direction(pseudo_gradient, history)
        direction[(l1 > 0) & (direction * pseudo_gradient >= 0)] = 0
        orthant = np.where(point == 0, -np.sign(pseudo_gradient), np.sign(point))
        for step_size in 0.5 ** np.arange(40):
            new_point = point + step_size * direction
            new_point[(l1 > 0) & (new_point * orthant < 0)] = 0
            new_loss, new_gradient = evaluate(new_point)
            if new_loss < loss + _SUFFICIENT_DECREASE * inner(
                pseudo_gradient, new_point - point
            ):
                break
        else:
            return point
        if inner(new_point - point, new_gradient - gradient) > 0:
            history.append((new_point - point, new_gradient - gradient))
        recent_losses.append(loss)
        point, loss, gradient = new_point, new_loss, new_gradient
    return point


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the negative gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return -gradient / max(inner(gradient, gradient) ** 0.5, 1.0)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(inner(step, direction) / inner(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= inner(step, grad_delta) / inner(grad_delta, grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - inner(grad_delta, direction) / inner(step, grad_delta)
        ) * step
    return direction
