"""Raking: weighting respondents so that they match the margins of a sampling frame."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit

from cohortloom.functions.recode import first_match
from cohortloom.models.newton import ObjectiveEvaluation, maximize

# Factors should have low cardinality. More combinations than this suggest one is not categorical.
MAX_CELLS = 100_000


def _fit_level_effects(
    design: np.ndarray, frame_counts: np.ndarray, response_counts: np.ndarray
) -> np.ndarray | None:
    """Fit the log multiplier of each factor level from a cell-by-level design matrix.

    Iterative proportional fitting maximizes the same objective one factor at a time. Newton's
    method reaches the same solution in a few steps and detects when no positive solution exists.
    """
    targets = design.T @ frame_counts
    design, response_counts = (
        design[response_counts > 0],
        response_counts[response_counts > 0],
    )
    # Multipliers are unique only up to rescaling between factors, so use a full-rank basis.
    basis = np.linalg.svd(design, full_matrices=False)[2][
        : np.linalg.matrix_rank(design)
    ].T
    reduced = design @ basis

    def evaluate(point: np.ndarray) -> ObjectiveEvaluation:
        with np.errstate(over="ignore", invalid="ignore"):
            totals = response_counts * np.exp(reduced @ point)
            return ObjectiveEvaluation(
                targets @ basis @ point - totals.sum(),
                targets @ basis - totals @ reduced,
                (reduced.T * totals) @ reduced,
            )

    initial_log_weights = np.full(
        len(reduced), np.log(frame_counts.sum() / response_counts.sum())
    )
    optimum = maximize(
        evaluate, np.linalg.lstsq(reduced, initial_log_weights, rcond=None)[0]
    )
    if optimum is None:
        return None
    margins = design.T @ (response_counts * np.exp(reduced @ optimum.point))
    return (
        basis @ optimum.point
        if np.allclose(margins, targets, rtol=1e-9, atol=0)
        else None
    )


def rake(frame: DataFrame, factors: Sequence[str], responded_col: str) -> DataFrame:
    """Return the respondents in the sampling ``frame`` with a raking ``weight`` column.

    Each weight is the product of one positive multiplier per factor, chosen so that the weights
    sum to the frame's count at every factor level. If no solution exists, for example when a
    level has no respondents, all weights are null.
    """
    counts_df = frame.groupBy(*factors).agg(count("*"), count_if(responded_col))
    cells = sorted(counts_df.take(MAX_CELLS + 1), key=repr)
    if len(cells) > MAX_CELLS:
        raise ValueError(
            f"the factors have over {MAX_CELLS} combinations; band them first"
        )
    levels = list(
        dict.fromkeys((name, cell[name]) for cell in cells for name in factors)
    )
    effects = None
    if any(cell[-1] for cell in cells):
        design = [[cell[name] == level for name, level in levels] for cell in cells]
        counts = np.array([cell[-2:] for cell in cells], float)
        effects = _fit_level_effects(np.array(design, float), *counts.T)

    weight = lit(None).cast("double")
    if effects is not None:
        cases = {name: [] for name in factors}
        for (name, level), effect in zip(levels, effects):
            cases[name].append((col(name).eqNullSafe(level), float(effect)))
        weight = exp(sum(map(first_match, cases.values())))
    return frame.filter(responded_col).withColumn("weight", weight)
