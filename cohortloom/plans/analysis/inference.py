"""Inferential models of the cohort: apnea-related risks, apnea progression and sleep phenotypes."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from cohortloom.concurrency import run_concurrently
from cohortloom.models.cox import fit_cox
from cohortloom.models.kmeans import cluster_rows
from cohortloom.models.logistic import fit_logistic
from cohortloom.models.random_intercept import fit_random_intercept
from cohortloom.operators.dedup import dedup_first
from cohortloom.plans.followup.outcomes import build_time_to_event
from cohortloom.sources.tables import create_literal_table
from cohortloom.sources.workspace import materialize
from cohortloom.study import (
    DIAGNOSES,
    MILD_AHI,
    MODERATE_AHI,
    SUBJECT,
    VISIT,
    VISIT_KEY,
    read_identified_visits,
    top_code_age,
)

# Per-night sleep duration, continuity and stage percentages.
PHENOTYPE_MEASURES = (
    "tst",
    "sleep_latency",
    "waso",
    "pcttststagen1",
    "pcttststage34",
    "pcttstrem",
)


def _adjustment_covariates() -> dict[str, Column]:
    return {
        "age": top_code_age(col("age")),
        "bmi": col("bmi"),
        "male": (col("sex") == "M").cast("double"),
    }


def _apnea_bands() -> dict[str, Column]:
    ahi = col("ahi")
    return {
        "ahi_5_to_15": ((ahi >= MILD_AHI) & (ahi < MODERATE_AHI)).cast("double"),
        "ahi_15_up": (ahi >= MODERATE_AHI).cast("double"),
    }


def _read_complete_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = read_identified_visits(spark, data_dir).dropna(
        subset=["ahi", "age", "bmi"]
    )
    return visits.filter(col("sex").isin("M", "F"))


def apnea_hypertension_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hypertension odds ratios by apnea severity, adjusted for age, BMI and sex.

    Uses each subject's first complete visit. Estimates are null if the model cannot be fitted to
    the data.
    """
    outcome = col("hypertension_ynd")
    terms = _apnea_bands() | _adjustment_covariates()
    visits = _read_complete_visits(spark, data_dir).filter(outcome.isin("Y", "N"))
    subjects = dedup_first(visits, [SUBJECT], VISIT).withColumns(
        {**terms, "case": outcome == "Y"}
    )
    fit = fit_logistic(subjects, "case", list(terms))

    names = ["intercept", *terms]
    estimates = [(None, None, None)] * len(names)
    if fit.coefficients is not None:
        estimates = zip(fit.coefficients, fit.std_errors, np.exp(fit.coefficients))
    return create_literal_table(
        spark,
        [(name, *values, fit.n) for name, values in zip(names, estimates)],
        "term string, coefficient double, std_error double, odds_ratio double, n bigint",
    )


def incident_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hazard ratios of baseline apnea for each incident diagnosis by Cox regression.

    Unlike cross-sectional odds, this ensures that apnea precedes the diagnosis, and includes
    subjects lost to follow-up until they are censored. Adjusts for baseline age, BMI and sex.
    Estimates are null if the model cannot be fitted to the data.
    """
    terms = _adjustment_covariates() | _apnea_bands()
    baseline_cols = ["ahi", "age", "bmi", "sex"]
    follow_up = build_time_to_event(
        read_identified_visits(spark, data_dir), DIAGNOSES, baseline_cols
    )
    subjects = materialize(
        follow_up.filter("follow_up_days > 0 AND sex IN ('M', 'F')").withColumns(
            {**terms, "event": col("outcome") == "incident"}
        )
    )
    cohorts = (
        subjects.filter(col("diagnosis") == diagnosis) for diagnosis in DIAGNOSES
    )
    tasks = (
        partial(fit_cox, cohort, "follow_up_days", "event", list(terms))
        for cohort in cohorts
    )

    rows = []
    for diagnosis, fit in zip(DIAGNOSES, run_concurrently(spark, *tasks)):
        estimates = [(None, None, None)] * len(terms)
        if fit.coefficients is not None:
            estimates = zip(fit.coefficients, fit.std_errors, np.exp(fit.coefficients))
        for term, values in zip(terms, estimates):
            rows.append((diagnosis, term, *values, fit.n_subjects, fit.n_events))
    return create_literal_table(
        spark,
        rows,
        "diagnosis string, term string, coefficient double, std_error double, "
        "hazard_ratio double, n_subjects bigint, n_events bigint",
    )


def apnea_progression_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixed model of ln(1 + AHI) that separates between- and within-subject variance.

    Estimates are null if the model cannot be fitted to the data.
    """
    terms = _adjustment_covariates()
    visits = _read_complete_visits(spark, data_dir).filter("ahi >= 0")
    visits = visits.withColumns({**terms, "severity": log1p("ahi")})
    fit = fit_random_intercept(visits, "severity", list(terms), SUBJECT)

    names = ["intercept", *terms, "subject_variance", "residual_variance"]
    estimates = [None] * len(names)
    if fit.coefficients is not None:
        estimates = [*fit.coefficients, fit.group_variance, fit.residual_variance]
    return create_literal_table(
        spark,
        [
            (name, value, fit.n_rows, fit.n_groups)
            for name, value in zip(names, estimates)
        ],
        "term string, estimate double, n_visits bigint, n_subjects bigint",
    )


def sleep_phenotype_clusters(
    spark: SparkSession, data_dir: str, k: int = 4
) -> DataFrame:
    """Cluster nights with complete measures into phenotypes, numbered by ascending sleep duration.

    Clusters are based on sleep duration, continuity and stage percentages. ``distance`` measures
    how atypical a night is within its cluster.
    """
    return cluster_rows(
        read_identified_visits(spark, data_dir), VISIT_KEY, PHENOTYPE_MEASURES, k
    )
