"""Changes in each subject's answers and measures across visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, min_by, try_divide, when

from cohortloom.functions.measures import years_between
from cohortloom.functions.numbers import percent
from cohortloom.operators.joins import join_on
from cohortloom.operators.sequences import OrderedGroups, cumulative_count
from cohortloom.sources.workspace import materialize
from cohortloom.study import SUBJECT, VISIT, VISIT_KEY, read_identified_visits


def visit_to_visit_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute BMI and AHI changes and the years elapsed since each subject's previous visit.

    A change is null if either visit lacks the value; earlier values are not forward-filled.
    """
    lag_cols = [VISIT, "study_date", "bmi", "ahi"]
    visits = read_identified_visits(spark, data_dir).select(SUBJECT, *lag_cols)
    years = years_between(col("previous.study_date"), col("study_date"))
    ahi_change = col("ahi") - col("previous.ahi")
    return (
        OrderedGroups.by_value(visits, [SUBJECT], VISIT)
        .with_previous(lag_cols)
        .filter("previous IS NOT NULL")
        .select(
            *VISIT_KEY,
            col("previous")[VISIT].alias("previous_visit"),
            years.alias("years_between"),
            (col("bmi") - col("previous.bmi")).alias("bmi_change"),
            ahi_change.alias("ahi_change"),
            when(years > 0, try_divide(ahi_change, years)).alias("ahi_per_year"),
        )
    )


def cumulative_pregnancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running pregnancy total at each visit: the initial count plus later additions.

    Later visits ask only for new pregnancies, so the total has to be carried forward.
    """
    reports = read_identified_visits(spark, data_dir).select(
        *VISIT_KEY, "preg_initial", "preg_added"
    )
    totals = cumulative_count(
        reports, *VISIT_KEY, "preg_initial", "preg_added", "num_pregnancies"
    )
    return totals.select(*VISIT_KEY, "num_pregnancies")


def subject_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects whose sex or race changes, age decreases, or ever-smoked answer reverts to N.

    Row-level checks cannot detect these inconsistencies. They indicate data entry errors or visits
    assigned to the wrong subject.
    """
    visits = read_identified_visits(spark, data_dir).select(
        *VISIT_KEY,
        "age",
        "sex",
        "race",
        "smoke",
        col("age").isNull().alias("lacks_age"),
    )
    # Comparing consecutive non-null ages is enough to detect any decrease.
    lagged = OrderedGroups.by_value(
        visits, [SUBJECT, "lacks_age"], VISIT
    ).with_previous(["age"])
    first_smoker_visit = F.min(when(col("smoke") == "Y", col(VISIT)))
    last_nonsmoker_visit = F.max(when(col("smoke") == "N", col(VISIT)))
    checks = {
        "sex_changes": bool_or(col("sex") == "M") & bool_or(col("sex") == "F"),
        "race_changes": F.min("race") != F.max("race"),
        "age_falls": bool_or(col("age") < col("previous.age")),
        "smoking_reverts": first_smoker_visit < last_nonsmoker_visit,
    }
    flags = [
        condition.eqNullSafe(True).alias(name) for name, condition in checks.items()
    ]
    audited = lagged.groupBy(SUBJECT).agg(count("*").alias("n_visits"), *flags)
    return audited.filter(" OR ".join(checks))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subject retention by entry year and visit.

    Shows where loss to follow-up is high, since it can bias any longitudinal result.
    """
    visits = read_identified_visits(spark, data_dir)
    entry_years = materialize(
        visits.groupBy(SUBJECT).agg(min_by("vst_year", VISIT).alias("entry_year"))
    )
    cohort_sizes = entry_years.groupBy("entry_year").agg(count("*").alias("n_entered"))
    visit_counts = (
        join_on(visits.select(*VISIT_KEY), entry_years, [SUBJECT], "inner")
        .groupBy("entry_year", VISIT)
        .agg(count("*").alias("n_seen"))
    )
    retention_pct = percent(col("n_seen"), col("n_entered"))
    return join_on(visit_counts, cohort_sizes, ["entry_year"], "inner").select(
        "entry_year", VISIT, "n_entered", "n_seen", retention_pct.alias("pct_seen")
    )
