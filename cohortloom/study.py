"""Schemas of the study's extracts and conventions shared by all jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc

from cohortloom.functions.recode import top_code
from cohortloom.operators.columns import matching_columns
from cohortloom.operators.dedup import dedup_first
from cohortloom.operators.reshape import stack_groups
from cohortloom.sources.tables import read_repartitioned, read_table

SUBJECT = "subj_id"
VISIT = "visit_no"
VISIT_KEY = (SUBJECT, VISIT)
# Row position in the source extract. Deduplication keeps the lowest value per key.
SOURCE_ORDER = "src_row"
# Ingestion metadata columns, which are not part of a row's content.
INGESTION_COLUMNS = (SOURCE_ORDER, "received_at", "delivered_at")
# Columns that identify the data dictionary a file belongs to.
DICTIONARY_KEY = ("study", "dict_version")

# Schema of the clinic_visits table.
CLINIC_SCHEMA = """
    src_row BIGINT, subj_id BIGINT, visit_no BIGINT, received_at TIMESTAMP_NTZ, study_date DATE,
    vst_year INT, age DOUBLE, sex STRING, race INT, heightcm DOUBLE, weightkg DOUBLE, bmi DOUBLE,
    hip_girth1 DOUBLE, hip_girth2 DOUBLE, neck_girth1 DOUBLE, neck_girth2 DOUBLE,
    waist_girth1 DOUBLE, waist_girth2 DOUBLE, sbp_mean DOUBLE, dbp_mean DOUBLE,
    smoke STRING, smoke_curr STRING, packs_week DOUBLE, smoke_years DOUBLE, nondrinker STRING,
    beer_week DOUBLE, hard_week DOUBLE, wine_week DOUBLE, cups_coffee DOUBLE, cans_cola DOUBLE,
    depression_score DOUBLE, eval_health INT, snore_freq INT, type_shift INT, sleepiness STRING,
    periods STRING, last_period_date DATE, reproductive_surg STRING,
    preg_initial INT, preg_added INT,
    hypertension_ynd STRING, hypertension_year INT, hypertension_years_ago INT,
    diabetes_ynd STRING, diabetes_year INT, diabetes_years_ago INT,
    coronary_ynd STRING, coronary_year INT, coronary_years_ago INT,
    stroke_ynd STRING, stroke_year INT, stroke_years_ago INT,
    apnea STRING, apnea_year STRING, apnea_treatment_year STRING, reproductive_surg_year STRING,
    apnea_treatment1 STRING, ahi DOUBLE, ahi3 DOUBLE, tst DOUBLE, se DOUBLE,
    sleep_latency DOUBLE, rem_latency DOUBLE, waso DOUBLE,
    pcttststagen1 DOUBLE, pcttststagen2 DOUBLE, pcttststage34 DOUBLE, pcttstrem DOUBLE,
    mean_desat_dur DOUBLE, ptstl90 DOUBLE, avgo2sattst DOUBLE, minsao2tst DOUBLE
"""

# Ages above MAX_EXACT_AGE could identify a subject, so they are released as TOP_CODED_AGE.
MAX_EXACT_AGE = 89
TOP_CODED_AGE = 90

# Continuous measures validated before every release.
BODY_MEASURES = ("bmi", "sbp_mean", "dbp_mean")
SLEEP_MEASURES = (
    "ahi",
    "ahi3",
    "tst",
    "se",
    "sleep_latency",
    "rem_latency",
    "waso",
    "pcttststagen1",
    "pcttststagen2",
    "pcttststage34",
    "pcttstrem",
)
CONTINUOUS_MEASURES = ("age", *BODY_MEASURES, *SLEEP_MEASURES)
# Overnight summary measures included only in the current release profile.
OXYGEN_MEASURES = ("mean_desat_dur", "ptstl90", "avgo2sattst", "minsao2tst")

# Year columns that the clinic records as free text.
TEXT_YEARS = ("apnea_year", "apnea_treatment_year", "reproductive_surg_year")
# Conditions that each have the columns <name>_ynd, <name>_year and <name>_years_ago.
DIAGNOSES = ("hypertension", "diabetes", "coronary", "stroke")
# Minimum AHI (events per hour of sleep) for mild, moderate and severe sleep apnea.
MILD_AHI, MODERATE_AHI, SEVERE_AHI = 5, 15, 30

DIARY_DAYS = range(1, 8)

# The mailed questionnaire was renumbered for each wave. A crosswalk maps each measure to its
# source column in waves 1, 2 and 3.
WAVES = ("S1", "S2", "S3")
CORE_QUESTIONS = {
    "age": ("q23_s1", "q25_s2", "q37a_s3"),
    "sex": ("q23a_s1", "q25a_s2", "q37b_s3"),
    "current_smoker": ("q21_s1", "q22_s2", "q18_s3"),
    "height_feet": ("q24a_s1", "q26a_s2", "q38a_s3"),
    "height_inches": ("q24b_s1", "q26b_s2", "q38b_s3"),
    "weight_lbs": ("q25_s1", "q27_s2", "q39_s3"),
}
SLEEP_QUESTIONS = {
    "snores": ("q1_s1", "q1_s2", "q1_s3"),
    "minutes_to_sleep": ("q14_s1", "q13_s2", "q11_s3"),
    "work_night_hours": ("q15a_s1", "q14a_s2", "q12a_s3"),
    "free_night_hours": ("q15b_s1", "q14b_s2", "q12b_s3"),
    "hypertension": ("q16j_s1", "q16j_s2", "q14i_s3"),
}
MAILING_YEARS = {"survey_year": ("survey_year_s1", "survey_year_s2", "survey_year_s3")}


def top_code_age(age: Column) -> Column:
    """Top-code ``age`` for publication."""
    return top_code(age, MAX_EXACT_AGE, TOP_CODED_AGE)


def content_columns(df: DataFrame) -> list[str]:
    """Return an extract's column names, excluding ingestion metadata."""
    return [name for name in df.columns if name not in INGESTION_COLUMNS]


def drug_columns(df: DataFrame) -> list[str]:
    """Return an extract's drug flag columns (``dr001`` etc.), sorted by name."""
    return sorted(matching_columns(df, r"\Adr[0-9]+\Z"))


def deduplicate_keep_first(df: DataFrame, keys: Sequence[str] = VISIT_KEY) -> DataFrame:
    """Keep the first row per key, treating null as a regular key value. Used for releases."""
    return dedup_first(df, keys, SOURCE_ORDER)


def deduplicate_non_null_keys(
    df: DataFrame, keys: Sequence[str] = VISIT_KEY
) -> DataFrame:
    """Drop rows with any null key and keep the first row per key, for longitudinal analyses."""
    return deduplicate_keep_first(
        df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys)), keys
    )


def get_latest_records(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest delivered row per non-null visit key, breaking ties by source order."""
    valid_df = deliveries_df.dropna(subset=list(VISIT_KEY))
    return dedup_first(valid_df, VISIT_KEY, desc("delivered_at"), SOURCE_ORDER)


def read_release_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated clinic visits for a release."""
    return deduplicate_keep_first(read_table(spark, data_dir, "clinic_visits"))


def read_identified_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated clinic visits with a non-null subject and visit number."""
    return deduplicate_non_null_keys(read_table(spark, data_dir, "clinic_visits"))


def dictionary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON files of all data dictionaries."""
    files_df = read_repartitioned(spark, data_dir, "dictionary_files", "file_id")
    return files_df.select("file_id", *DICTIONARY_KEY, "file_path", "body")


def delivered_files(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the delivered files as binary content, along with any ``extra_columns``."""
    files_df = read_repartitioned(spark, data_dir, "delivered_files", "file_id")
    return files_df.select("file_id", "file_path", *extra_columns, "body")


def group_questions_by_wave(
    crosswalk: Mapping[str, Sequence[str]],
) -> dict[str, dict[str, str]]:
    """Regroup a crosswalk as ``{wave: {measure: question}}``."""
    return {
        wave: {measure: questions[index] for measure, questions in crosswalk.items()}
        for index, wave in enumerate(WAVES)
    }


def unpivot_waves(
    surveys_df: DataFrame,
    crosswalk: Mapping[str, Sequence[str]],
    id_columns: Sequence[str] = (SUBJECT,),
) -> DataFrame:
    """Unpivot to one row per survey row and ``wave``, with a column per ``crosswalk`` measure."""
    return stack_groups(
        surveys_df, id_columns, "wave", group_questions_by_wave(crosswalk)
    )
