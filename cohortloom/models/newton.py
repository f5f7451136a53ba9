"""Newton's method for concave objectives, with a test for whether a maximum exists."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_EVALUATIONS = 100
_STEP_TOLERANCE = 1e-7
# Treat a matrix as singular when the ratio of its smallest to largest eigenvalue is below this.
_SINGULARITY_TOLERANCE = 1e-12


class ConvergenceError(ArithmeticError):
    """Raised when a solver reaches its iteration limit. A solution may or may not exist."""


class ObjectiveEvaluation(NamedTuple):
    """An objective's value, gradient and negative Hessian (``information``) at one point."""

    value: float
    gradient: np.ndarray
    information: np.ndarray


class Maximum(NamedTuple):
    """The point that maximizes an objective, and the ``information`` matrix at that point."""

    point: np.ndarray
    information: np.ndarray


def is_singular(matrix: np.ndarray) -> bool:
    """Return whether a symmetric positive semi-definite matrix is numerically singular."""
    eigenvalues = np.linalg.eigvalsh(matrix)
    return not eigenvalues[0] > _SINGULARITY_TOLERANCE * eigenvalues[-1]


def maximize(
    evaluate: Callable[[np.ndarray], ObjectiveEvaluation], start: np.ndarray
) -> Maximum | None:
    """Maximize a concave objective, returning None if it has no unique finite maximum.

    Convergence is quadratic near a maximum. If the objective only approaches its supremum at
    infinity, the steps do not shrink that way and the information matrix becomes singular.
    Raises ``ConvergenceError`` if neither happens within ``_MAX_EVALUATIONS`` evaluations.
    """
    point = start
    current = evaluate(start)
    damping = 1.0
    singularity_threshold = _SINGULARITY_TOLERANCE * np.trace(current.information)
    for _ in range(_MAX_EVALUATIONS):
        eigenvalues, eigenvectors = np.linalg.eigh(current.information)
        if not eigenvalues[0] > singularity_threshold:
            return None
        step = eigenvectors @ (current.gradient @ eigenvectors / eigenvalues)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return Maximum(point + step, current.information)
        candidate = evaluate(point + damping * step)
        if candidate.value >= current.value - 1e-10 * abs(current.value):
            point = point + damping * step
            current = candidate
            damping = 1.0
        else:
            damping /= 2
    raise ConvergenceError(
        f"Newton's method has not settled after {_MAX_EVALUATIONS} evaluations"
    )
