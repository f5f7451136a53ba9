"""Unpenalized Cox proportional hazards regression, using Breslow's method for ties.

The partial likelihood needs only sums per day of follow-up. Spark computes these, so the data
collected to the driver scales with the length of follow-up rather than the cohort size.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortloom.functions.names import quoted
from cohortloom.models.newton import ObjectiveEvaluation, maximize
from cohortloom.models.scaling import Scale, number
from cohortloom.sources.workspace import cached, materialize

# Aggregate separately per log-hazard bucket of this width to avoid overflow in exp().
_SCORE_BUCKET_WIDTH = 256


class CoxFit(NamedTuple):
    """Estimates for each term, which are None if no unique finite fit exists."""

    n_subjects: int
    n_events: int
    coefficients: np.ndarray | None = None
    std_errors: np.ndarray | None = None


def _risk_set_sums(
    sums: np.ndarray, shifts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return cumulative sums of ``sums * exp(shifts)`` as scaled rows and log-scale shifts."""
    max_shifts = np.maximum.accumulate(shifts)
    totals = np.empty_like(sums)
    for shift in np.unique(max_shifts):
        stop = np.searchsorted(max_shifts, shift, side="right")
        cumulative = (sums[:stop] * np.exp(shifts[:stop, None] - shift)).cumsum(axis=0)
        totals[max_shifts == shift] = cumulative[max_shifts[:stop] == shift]
    return totals, max_shifts


def _partial_log_likelihood(
    scores: DataFrame, axes: Sequence[str], weights: np.ndarray
) -> ObjectiveEvaluation:
    """Compute the partial log-likelihood and its derivatives in a single aggregation."""
    terms = ["1D", *axes]
    upper = np.triu_indices(len(axes))
    products = [*terms, *(f"{axes[a]} * {axes[b]}" for a, b in zip(*upper))]
    linear = " + ".join(
        f"{number(weight)} * {axis}" for weight, axis in zip(weights, axes)
    )
    daily_sums = (
        scores.selectExpr(
            "*",
            f"{linear} AS eta",
            f"{_SCORE_BUCKET_WIDTH} * rint(({linear}) / {_SCORE_BUCKET_WIDTH}) AS shift",
        )
        .groupBy("days", "shift")
        .agg(
            *(expr(f"sum(if(event, {term}, 0))") for term in terms),
            *(expr(f"sum(exp(eta - shift) * {product})") for product in products),
        )
        .toArrow()
        .sort_by([("days", "descending"), ("shift", "ascending")])
    )
    days, shifts, *columns = (values.to_numpy() for values in daily_sums.columns)
    event_sums, risk_sums = np.split(np.column_stack(columns), [len(terms)], axis=1)
    totals, shifts = _risk_set_sums(risk_sums, shifts)
    day_end_idx = np.searchsorted(-days, -days, side="right") - 1
    hazard, means, cross_products = np.split(
        totals[day_end_idx], [1, len(terms)], axis=1
    )

    counts = event_sums[:, 0]
    observed = event_sums[:, 1:].sum(axis=0)
    means = means / hazard
    information = np.zeros((len(axes), len(axes)))
    covariances = cross_products / hazard - means[:, upper[0]] * means[:, upper[1]]
    information[upper] = information.T[upper] = counts @ covariances
    value = observed @ weights - counts @ (np.log(hazard[:, 0]) + shifts[day_end_idx])
    return ObjectiveEvaluation(value, observed - counts @ means, information)


def fit_cox(df: DataFrame, days: str, event: str, terms: Sequence[str]) -> CoxFit:
    """Fit a Cox model on complete rows, with integer duration ``days`` and boolean ``event``."""
    with cached(materialize(df.select(days, event, *terms).dropna())) as complete_df:
        scale = Scale.of(complete_df, terms)
        n_events = complete_df.filter(quoted(event)).count()
        outcome = f"{quoted(days)} AS days", f"{quoted(event)} AS event"
        evaluate = partial(
            _partial_log_likelihood,
            complete_df.selectExpr(*outcome, *scale.scores()),
            scale.axes(),
        )
        optimum = maximize(evaluate, np.zeros(len(terms))) if n_events else None
    if optimum is None:
        return CoxFit(scale.n, n_events)
    std_errors = np.sqrt(np.diag(np.linalg.inv(optimum.information)))
    return CoxFit(
        scale.n,
        n_events,
        optimum.point / scale.deviations,
        std_errors / scale.deviations,
    )
