"""Linear regression with a random intercept per subject, fitted by maximum likelihood.

The sufficient statistics are cross-product sums aggregated by group size (rows per subject).
They are computed in one pass, so optimizing the variance ratio needs no further scans of the
data. N rows can have at most sqrt(2 N) distinct group sizes.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from cohortloom.functions.names import quoted
from cohortloom.models.newton import ConvergenceError, is_singular

# Search grid for the ratio of subject variance to residual variance.
_VARIANCE_RATIO_GRID = (0.0, *np.logspace(-9, 9, 145))
# Relative tolerance for rounding error in a sum of squares.
_ROUNDING_TOLERANCE = 1e-14


class RandomInterceptFit(NamedTuple):
    """Fit result. ``coefficients`` holds the intercept, then each term; None if no unique fit exists."""

    n_rows: int
    n_groups: int
    coefficients: np.ndarray | None = None
    group_variance: float | None = None
    residual_variance: float | None = None


class _SufficientStats(NamedTuple):
    """Cross-products of (1, terms, response): within groups, and between groups per group size."""

    sizes: np.ndarray
    groups: np.ndarray
    within: np.ndarray
    between: np.ndarray

    def products(self, ratio: float) -> np.ndarray:
        return self.within + np.tensordot(
            1 / (1 + self.sizes * ratio), self.between, axes=1
        )

    def residual(self, ratio: float) -> tuple[np.ndarray, float]:
        """Return the weights that map a row to its residual, and the residual sum of squares."""
        products = self.products(ratio)
        weights = np.append(
            -np.linalg.solve(products[:-1, :-1], products[:-1, -1]), 1.0
        )
        return weights, weights @ products @ weights

    def deviance(self, ratio: float) -> float:
        _, rss = self.residual(ratio)
        n_rows = self.sizes @ self.groups
        return n_rows * np.log(rss) + self.groups @ np.log1p(self.sizes * ratio)

    def exact_within_groups(self) -> bool:
        """Return whether the terms explain all within-group variance, up to rounding error."""
        terms = self.within[1:-1, 1:-1]
        response = self.within[1:-1, -1]
        explained = response @ np.linalg.lstsq(terms, response, rcond=None)[0]
        return (
            self.within[-1, -1] - explained
            <= _ROUNDING_TOLERANCE * self.products(0.0)[-1, -1]
        )

    def deviance_rises(self, ratio: float) -> bool:
        weights, rss = self.residual(ratio)
        shrinkage = 1 / (1 + self.sizes * ratio)
        rss_decrease = (self.sizes * shrinkage**2) @ (self.between @ weights @ weights)
        return (
            self.groups @ (self.sizes * shrinkage) * rss
            >= self.sizes @ self.groups * rss_decrease
        )


def _collect_sufficient_stats(
    df: DataFrame, group: str, columns: Sequence[str]
) -> _SufficientStats:
    values = ["1D", *(f"double({quoted(name)})" for name in columns)]
    upper = np.triu_indices(len(values))
    pairs = list(zip(*upper))
    per_group = df.groupBy(group).agg(
        *(expr(f"sum({value}) AS s{i}") for i, value in enumerate(values)),
        *(expr(f"sum({values[a]} * {values[b]}) AS p{a}_{b}") for a, b in pairs),
    )
    within = ", ".join(f"sum(p{a}_{b} - s{a} * s{b} / s0)" for a, b in pairs)
    between = ", ".join(f"sum(s{a} * s{b} / s0)" for a, b in pairs)
    per_size = per_group.groupBy("s0").agg(
        count("*"), expr(f"array({within})"), expr(f"array({between})")
    )
    rows = sorted(per_size.collect())
    matrices = np.zeros((2, len(rows), len(values), len(values)))
    for i, (_, _, *triangles) in enumerate(rows):
        for matrix, triangle in zip(matrices[:, i], triangles):
            matrix[upper] = matrix.T[upper] = triangle
    sizes, group_counts = (
        np.array([row[i] for row in rows], dtype=float) for i in (0, 1)
    )
    return _SufficientStats(sizes, group_counts, matrices[0].sum(axis=0), matrices[1])


def _optimize_variance_ratio(stats: _SufficientStats) -> float | None:
    """Return the variance ratio that minimizes deviance, or None if deviance is unbounded below."""
    increasing = [stats.deviance_rises(ratio) for ratio in _VARIANCE_RATIO_GRID]
    if not increasing[-1]:
        if stats.exact_within_groups():
            return None
        raise ConvergenceError(
            f"the variances differ by a factor of over {_VARIANCE_RATIO_GRID[-1]:g}"
        )
    minima = [0.0] if increasing[0] else []
    for (low, high), increasing_at_bounds in zip(
        pairwise(_VARIANCE_RATIO_GRID), pairwise(increasing)
    ):
        if increasing_at_bounds == (False, True):
            for _ in range(50):
                middle = (low + high) / 2
                low, high = (
                    (low, middle) if stats.deviance_rises(middle) else (middle, high)
                )
            minima.append(high)
    return min(minima, key=stats.deviance)


def fit_random_intercept(
    df: DataFrame, response: str, terms: Sequence[str], group: str
) -> RandomInterceptFit:
    """Fit ``response = intercept + terms + group effect + noise`` on the complete rows."""
    columns = [*terms, response]
    stats = _collect_sufficient_stats(
        df.dropna(subset=[group, *columns]), group, columns
    )
    n_rows = int(stats.sizes @ stats.groups)
    n_groups = int(stats.groups.sum())
    unfitted = RandomInterceptFit(n_rows, n_groups)
    # The two variances are not identifiable if every group has only one row.
    if n_rows == n_groups:
        return unfitted
    products = stats.products(0.0)
    norms = np.sqrt(np.diag(products))
    if not norms.all() or is_singular(products / np.outer(norms, norms)):
        return unfitted
    ratio = _optimize_variance_ratio(stats)
    if ratio is None:
        return unfitted
    weights, rss = stats.residual(ratio)
    residual_var = float(rss / n_rows)
    return RandomInterceptFit(
        n_rows, n_groups, -weights[:-1], float(ratio) * residual_var, residual_var
    )
