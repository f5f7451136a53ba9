"""Prevalence, incidence and time-to-event analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    max_by,
    min_by,
    product,
    when,
)

from cohortloom.functions.numbers import percent
from cohortloom.functions.recode import bucketize, first_match, recode_values
from cohortloom.operators.dedup import dedup_first
from cohortloom.operators.reshape import stack_groups
from cohortloom.study import (
    DIAGNOSES,
    MILD_AHI,
    MODERATE_AHI,
    SEVERE_AHI,
    SUBJECT,
    VISIT,
    VISIT_KEY,
    read_identified_visits,
)


def build_time_to_event(
    visits: DataFrame, diagnoses: Sequence[str], at_entry: Sequence[str] = ()
) -> DataFrame:
    """Compute time to event per subject and ``diagnosis`` from dated visits with a Y or N answer.

    Follow-up runs from the first such visit to the first Y, or to the last N. The ``outcome`` is
    ``prevalent`` if the first answer is Y, ``incident`` if a later one is, and otherwise ``free``.
    The ``at_entry`` columns are taken from the first visit.
    """
    answer_cols = {name: {"answer": f"{name}_ynd"} for name in diagnoses}
    answers = stack_groups(
        visits, [*VISIT_KEY, "study_date", *at_entry], "diagnosis", answer_cols
    )
    answers = answers.filter("answer IN ('Y', 'N') AND study_date IS NOT NULL")

    diagnosis_visit = when(col("answer") == "Y", col(VISIT))
    start = F.min(VISIT)
    onset = F.min(diagnosis_visit)
    outcome = first_match(
        [(onset == start, "prevalent"), (onset > start, "incident")], "free"
    )
    end_date = coalesce(
        min_by("study_date", diagnosis_visit), max_by("study_date", VISIT)
    )
    return answers.groupBy(SUBJECT, "diagnosis").agg(
        outcome.alias("outcome"),
        start.alias("start_visit"),
        coalesce(onset, F.max(VISIT)).alias("end_visit"),
        datediff(end_date, min_by("study_date", VISIT))
        .cast("bigint")
        .alias("follow_up_days"),
        *(min_by(name, VISIT).alias(name) for name in at_entry),
    )


def kaplan_meier(
    subjects: DataFrame, stratum_col: str, duration_col: str, event_col: str
) -> DataFrame:
    """Estimate the survival curve for each stratum, with one row per day that has an event.

    Aggregating by day first bounds the window size by the number of days, not the cohort size.
    """
    daily_counts = subjects.groupBy(stratum_col, duration_col).agg(
        count("*").alias("n_leaving"), count_if(event_col).alias("n_events")
    )
    window = Window.partitionBy(stratum_col)
    at_risk = F.sum("n_leaving").over(window.orderBy(desc(duration_col)))
    survival = product(1 - col("n_events") / col("n_at_risk")).over(
        window.orderBy(duration_col)
    )
    return (
        daily_counts.select(
            stratum_col, duration_col, at_risk.alias("n_at_risk"), "n_events"
        )
        .filter("n_events > 0")
        .withColumn("survival", survival)
    )


def incident_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each condition per subject as prevalent, incident or never reported.

    Returns the outcome table for incidence studies, including days of follow-up. A later N does
    not override an earlier Y.
    """
    return build_time_to_event(read_identified_visits(spark, data_dir), DIAGNOSES)


def hypertension_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hypertension-free survival, stratified by baseline apnea severity.

    The curves are Kaplan-Meier estimates. Subjects who leave the study are censored at the end of
    their follow-up.
    """
    thresholds = {MILD_AHI: "none", MODERATE_AHI: "mild", SEVERE_AHI: "moderate"}
    outcomes = build_time_to_event(
        read_identified_visits(spark, data_dir), ["hypertension"], at_entry=["ahi"]
    )
    subjects = outcomes.filter("ahi IS NOT NULL AND follow_up_days > 0").withColumns(
        {
            "severity": bucketize(col("ahi"), thresholds, "severe"),
            "event": col("outcome") == "incident",
        }
    )
    return kaplan_meier(subjects, "severity", "follow_up_days", "event")


def apnea_prevalence_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sleep apnea prevalence by sex, age and BMI, with totals.

    Each subject is counted once, at their first visit with an AHI score. ``all`` marks a subtotal.
    """
    ahi = col("ahi")
    scored_visits = read_identified_visits(spark, data_dir).filter(ahi.isNotNull())
    unknown = "unknown"
    dimensions = {
        "sex_group": recode_values(
            col("sex"), {"M": "male", "F": "female"}, unknown, unknown
        ),
        "age_group": bucketize(
            col("age"), {50: "under_50", 70: "50_to_69"}, "70_up", unknown
        ),
        "bmi_group": bucketize(
            col("bmi"), {25: "under_25", 30: "25_to_29"}, "30_up", unknown
        ),
    }
    return (
        dedup_first(scored_visits, [SUBJECT], VISIT)
        .withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            count("*").alias("n_subjects"),
            *(
                percent(count_if(ahi >= threshold), count("*")).alias(
                    f"pct_ahi_{threshold}"
                )
                for threshold in (MILD_AHI, MODERATE_AHI)
            ),
            avg(ahi).alias("mean_ahi"),
        )
        .fillna("all", list(dimensions))
    )
