"""Reshaping of the mailed questionnaire, with nonresponse and self-report accuracy analyses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    explode,
    expr,
    min_by,
    when,
)

from cohortloom.functions.numbers import percent
from cohortloom.functions.recode import bucketize, extract_wave, question_to_measure
from cohortloom.models.raking import rake
from cohortloom.operators.columns import all_null, filter_all_null, matching_columns
from cohortloom.operators.dedup import dedup_first
from cohortloom.operators.reshape import collapse_rows, to_long, to_wide
from cohortloom.plans.harmonize.layouts import self_reported_bmi
from cohortloom.sources.tables import create_literal_table, read_table
from cohortloom.study import (
    CORE_QUESTIONS,
    MAILING_YEARS,
    SLEEP_QUESTIONS,
    SOURCE_ORDER,
    SUBJECT,
    VISIT,
    WAVES,
    unpivot_waves,
    deduplicate_non_null_keys,
    read_identified_visits,
    group_questions_by_wave,
)


def _read_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_non_null_keys(
        read_table(spark, data_dir, "mailed_surveys"), [SUBJECT]
    )


def _is_wave_answered(wave: str) -> Column:
    return ~all_null(group_questions_by_wave(CORE_QUESTIONS)[wave].values())


def survey_answers_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per questionnaire row and question, with its wave and standard measure.

    Question numbers change between waves, so this format lets answers be selected by measure.
    Null responses are retained.
    """
    surveys = read_table(spark, data_dir, "mailed_surveys")
    id_columns = [SOURCE_ORDER, SUBJECT]
    question_columns = matching_columns(surveys, r"\Aq")
    question = col("question")
    # Wave and measure depend only on the column name, so compute them once per column.
    question_lookup = create_literal_table(
        spark, [(name,) for name in question_columns], "question string"
    ).withColumns(
        {
            "wave": extract_wave(question),
            "measure": question_to_measure(question, CORE_QUESTIONS),
        }
    )
    return (
        to_long(surveys, id_columns, "question", "response", question_columns)
        .join(broadcast(question_lookup), "question")
        .select(*id_columns, "question", "wave", "measure", "response")
    )


def survey_waves_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answers to the sleep questions per subject and wave, with a conflict count.

    All of a subject's rows are used. Questions with conflicting answers are set to null.
    """
    surveys = read_table(spark, data_dir, "mailed_surveys").filter(
        col(SUBJECT).isNotNull()
    )
    answers = unpivot_waves(surveys, SLEEP_QUESTIONS)
    return collapse_rows(
        answers, [SUBJECT, "wave"], list(SLEEP_QUESTIONS), "n_conflicts"
    )


def survey_nonresponse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects by agency and response pattern; ``110`` means only wave 3 was unanswered.

    If attrition differs between agencies, later waves are no longer representative of the first.
    """
    response_pattern = concat(
        *(when(_is_wave_answered(wave), "1").otherwise("0") for wave in WAVES)
    )
    # Each window partition has at most eight rows, one per response pattern.
    agency_size = F.sum("n_subjects").over(Window.partitionBy("agency"))
    return (
        _read_subjects(spark, data_dir)
        .groupBy("agency", response_pattern.alias("waves_answered"))
        .agg(count("*").alias("n_subjects"))
        .withColumn("pct", percent(col("n_subjects"), agency_size))
    )


def survey_unanswered_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (subject, wave) pairs with no answer to any core question.

    These subjects need a follow-up mailing. Unlike the release, which reads only a subject's
    first questionnaire row, this checks all of their rows.
    """
    answers = survey_answers_long(spark, data_dir).dropna(subset=[SUBJECT, "measure"])
    flagged_answers = answers.withColumn(
        "given", when(col("response").isNotNull(), True)
    )
    waves = to_wide(
        flagged_answers, [SUBJECT, "wave"], "measure", "given", list(CORE_QUESTIONS)
    )
    return filter_all_null(waves, CORE_QUESTIONS).select(SUBJECT, "wave")


def survey_clinic_agreement(
    spark: SparkSession, data_dir: str, max_gap: int = 2
) -> DataFrame:
    """Match each self-reported BMI to the subject's nearest clinic BMI within ``max_gap`` years.

    Only the lowest-numbered visit of a year can match, and there are few candidate years. This
    allows an equi-join on subject and year, with at most one match per row regardless of the
    number of visits.
    """
    reported = (
        unpivot_waves(_read_subjects(spark, data_dir), CORE_QUESTIONS | MAILING_YEARS)
        .select(SUBJECT, "wave", "survey_year", self_reported_bmi().alias("survey_bmi"))
        .dropna()
        .withColumn("year_gap", explode(expr(f"sequence(-{max_gap:d}L, {max_gap:d}L)")))
        .withColumn("vst_year", col("survey_year") + col("year_gap"))
    )
    measured = (
        read_identified_visits(spark, data_dir)
        .filter("bmi IS NOT NULL")
        .groupBy(SUBJECT, col("vst_year").cast("bigint").alias("vst_year"))
        .agg(F.min(VISIT).alias(VISIT), min_by("bmi", VISIT).alias("clinic_bmi"))
    )
    candidates = reported.join(measured, [SUBJECT, "vst_year"])
    return dedup_first(candidates, [SUBJECT, "wave"], F.abs("year_gap"), VISIT).select(
        SUBJECT, "wave", VISIT, "year_gap", "survey_bmi", "clinic_bmi"
    )


def survey_raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that rake last-wave respondents to first-wave sex, age and smoking margins.

    The weights adjust last-wave estimates for attrition. If no positive weights can match all
    margins, all weights are null.
    """
    first_wave = group_questions_by_wave(CORE_QUESTIONS)[WAVES[0]]
    age, sex, smoker = (
        col(first_wave[name]) for name in ("age", "sex", "current_smoker")
    )
    baseline_sample = (
        _read_subjects(spark, data_dir)
        .filter(age.isNotNull() & sex.isin(1, 2))
        .select(
            SUBJECT,
            sex.alias("sex"),
            bucketize(age, {45: "under_45", 60: "45_to_59"}, "60_up").alias(
                "age_group"
            ),
            smoker.eqNullSafe(1).alias("smokes"),
            _is_wave_answered(WAVES[-1]).alias("responded"),
        )
    )
    return rake(baseline_sample, ["sex", "age_group", "smokes"], "responded").select(
        SUBJECT, "weight"
    )
