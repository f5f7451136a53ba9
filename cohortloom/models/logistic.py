"""Unpenalized logistic regression with standard errors.

Spark ML returns coefficients even when the outcomes are separable or the terms collinear. Odds
ratios from such a fit would be artefacts, so this module returns no estimates in those cases.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.functions.names import quoted
from cohortloom.models.newton import ObjectiveEvaluation, maximize
from cohortloom.models.scaling import Scale, number
from cohortloom.sources.workspace import cached, materialize


class LogisticFit(NamedTuple):
    """Estimates for the intercept and then each term; None if no unique finite fit exists."""

    n: int
    coefficients: np.ndarray | None
    std_errors: np.ndarray | None


def _log_likelihood(
    scores: DataFrame, axes: Sequence[str], weights: np.ndarray
) -> ObjectiveEvaluation:
    """Compute the log-likelihood and its derivatives in a single aggregation."""
    terms = ["1D", *axes]
    linear = " + ".join(
        f"{number(weight)} * {term}" for weight, term in zip(weights, terms)
    )
    upper = np.triu_indices(len(terms))
    gradient_exprs = (f"sum(side * miss * {term})" for term in terms)
    information_exprs = (
        f"sum(hit * miss * {terms[a]} * {terms[b]})" for a, b in zip(*upper)
    )
    value, gradient, triangle = (
        scores.selectExpr("*", f"side * ({linear}) AS margin")
        .selectExpr(
            "*", "1 / (1 + exp(-margin)) AS hit", "1 / (1 + exp(margin)) AS miss"
        )
        .selectExpr(
            "sum(least(margin, 0) - log1p(exp(-abs(margin))))",
            f"array({', '.join(gradient_exprs)})",
            f"array({', '.join(information_exprs)})",
        )
        .first()
    )
    information = np.zeros((len(terms), len(terms)))
    information[upper] = information.T[upper] = triangle
    return ObjectiveEvaluation(value, np.array(gradient), information)


def fit_logistic(df: DataFrame, outcome: str, terms: Sequence[str]) -> LogisticFit:
    """Fit the boolean ``outcome`` by maximum likelihood, dropping rows with missing values."""
    with cached(materialize(df.select(outcome, *terms).dropna())) as complete_df:
        scale = Scale.of(complete_df, terms)
        if scale.n == 0:
            return LogisticFit(0, None, None)
        scaled_df = complete_df.selectExpr(
            f"if({quoted(outcome)}, 1D, -1D) AS side", *scale.scores()
        )
        optimum = maximize(
            partial(_log_likelihood, scaled_df, scale.axes()), np.zeros(len(terms) + 1)
        )
    if optimum is None:
        return LogisticFit(scale.n, None, None)
    to_original_scale = np.diag([1.0, *(1 / scale.deviations)])
    to_original_scale[0, 1:] = -scale.means / scale.deviations
    covariance = (
        to_original_scale @ np.linalg.inv(optimum.information) @ to_original_scale.T
    )
    return LogisticFit(
        scale.n, to_original_scale @ optimum.point, np.sqrt(np.diag(covariance))
    )
