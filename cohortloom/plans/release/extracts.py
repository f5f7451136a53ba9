"""Supplementary subsets and views of the visit extract, and a diff against the earlier release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from cohortloom.operators.codebook import collect_declarations, decode_choices
from cohortloom.operators.columns import alias_columns, blank_to_null, filter_visit
from cohortloom.operators.compare import diff_releases
from cohortloom.operators.joins import left_merge
from cohortloom.operators.medications import drugs_taken
from cohortloom.operators.ordering import number_rows, stable_sort
from cohortloom.plans.intake.files import EARLIER_RELEASE_SCHEMA
from cohortloom.plans.release.datasets import visits_with_drugs
from cohortloom.sources.csv_records import parse_records
from cohortloom.sources.tables import read_table
from cohortloom.sources.workspace import materialize
from cohortloom.study import (
    SOURCE_ORDER,
    SUBJECT,
    VISIT_KEY,
    delivered_files,
    drug_columns,
    read_release_visits,
)

# Columns present in both the visits and the late covariates.
OVERLAPPING_COLUMNS = ("weightkg", "sleepiness")


def baseline_visit_extract(
    spark: SparkSession, data_dir: str, visit: int = 1
) -> DataFrame:
    """Return one row per subject for the given visit (default: the first), with the drugs taken.

    This subset is the starting point for cross-sectional studies. ``drugs`` is a ``;``-delimited
    list of names: empty if no drug was taken, and null if there is no matching drug row.
    """
    visits, flags = (
        filter_visit(read_table(spark, data_dir, table), visit)
        for table in ("clinic_visits", "drug_flags")
    )
    drugs = flags.select(
        SOURCE_ORDER, *VISIT_KEY, drugs_taken(drug_columns(flags)).alias("taken")
    )
    drug_names = array_join("taken", ";").alias("drugs")
    return visits_with_drugs(visits, drugs).select(
        SUBJECT, "study_date", "age", "sex", "race", "bmi", "ahi", "tst", drug_names
    )


def release_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit row's position in a stable sort by key, with nulls last and nulls first.

    The current profile sorts null keys last and the legacy profile sorts them first, so these
    positions map rows between the two.
    """
    df = read_table(spark, data_dir, "clinic_visits").select(SOURCE_ORDER, *VISIT_KEY)
    for name, null_order in (("place_current", "last"), ("place_legacy", "first")):
        df = number_rows(stable_sort(df, VISIT_KEY, [SOURCE_ORDER], null_order), name)
    return df


def decode_choice_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every coded value in the visit rows with its codebook label.

    Labels are looked up by variable and code, since a code's meaning differs between variables.
    Unlisted codes get a null label.
    """
    visits = read_table(spark, data_dir, "clinic_visits")
    declarations = collect_declarations(
        read_table(spark, data_dir, "codebook"), visits.columns
    )
    return decode_choices(visits, [SOURCE_ORDER, *VISIT_KEY], declarations).drop(
        "listed"
    )


def merge_overlapping_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and resolved values of the columns shared by visits and covariates.

    This shows what each merge strategy would publish. ``_x`` is the visit value and ``_y`` is the
    covariate value, which takes precedence whenever a row matches, even if the value is null.
    """
    visits = read_release_visits(spark, data_dir).select(
        *VISIT_KEY, *OVERLAPPING_COLUMNS
    )
    covariates = read_table(spark, data_dir, "late_covariates")
    covariates = covariates.select(*VISIT_KEY, SOURCE_ORDER, *OVERLAPPING_COLUMNS)
    merged = left_merge(
        blank_to_null(visits),
        blank_to_null(alias_columns(covariates, {SOURCE_ORDER: "covariate_row"})),
        VISIT_KEY,
        overlap=("suffix", "right"),
        spread_by="covariate_row",
    )
    value_columns = (
        name + suffix for name in OVERLAPPING_COLUMNS for suffix in ("_x", "_y", "")
    )
    return merged.select(*VISIT_KEY, "covariate_row", *value_columns)


def diff_against_earlier_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visits added or removed and values changed since the earlier release.

    Review this before publishing to confirm that every change is intended. Numeric values are
    compared with a small tolerance.
    """
    records = parse_records(delivered_files(spark, data_dir), EARLIER_RELEASE_SCHEMA)
    old = materialize(
        records.filter("malformed IS NULL").select(*EARLIER_RELEASE_SCHEMA.names)
    )
    new = blank_to_null(
        read_release_visits(spark, data_dir).select(*EARLIER_RELEASE_SCHEMA.names)
    )
    return diff_releases(old, materialize(new), VISIT_KEY)
