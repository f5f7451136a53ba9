"""Audit the extracts for rule violations, data loss and disclosure risk."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    length,
    lit,
    pmod,
    size,
    year,
)

from cohortloom.concurrency import run_concurrently
from cohortloom.functions import rules
from cohortloom.functions.clock import hhmm_to_text, parse_clock_time
from cohortloom.functions.numbers import parse_number
from cohortloom.functions.recode import null_if_empty
from cohortloom.operators import codebook
from cohortloom.operators.checks import failed_checks
from cohortloom.operators.columns import blank_to_null
from cohortloom.operators.coverage import key_coverage
from cohortloom.operators.dedup import content_digest, find_duplicate_keys
from cohortloom.operators.joins import anti_join_natural, broadcast_if_small
from cohortloom.operators.profile import value_counts
from cohortloom.operators.reshape import union_with_source_label
from cohortloom.plans.harmonize.layouts import MAILED_VISIT
from cohortloom.sources.tables import read_table, store_table
from cohortloom.sources.workspace import materialize, resolve_output_dir
from cohortloom.study import (
    INGESTION_COLUMNS,
    DIARY_DAYS,
    SOURCE_ORDER,
    SUBJECT,
    TEXT_YEARS,
    VISIT,
    VISIT_KEY,
    content_columns,
    deduplicate_keep_first,
    read_identified_visits,
    top_code_age,
    read_release_visits,
)

VISIT_EXTRACTS = ("clinic_visits", "drug_flags", "late_covariates", "mslt_diaries")
MAX_NOTE_LENGTH = 255


def _read_extracts_and_declarations(
    spark: SparkSession, data_dir: str
) -> tuple[dict[str, DataFrame], codebook.Declarations]:
    extracts = {
        table: read_table(spark, data_dir, table).drop(*INGESTION_COLUMNS)
        for table in VISIT_EXTRACTS
    }
    names = [name for extract in extracts.values() for name in extract.columns]
    return extracts, codebook.collect_declarations(
        read_table(spark, data_dir, "codebook"), names
    )


def check_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each visit extract column is in the codebook, and count its invalid values.

    This verifies that the release data conforms to its data dictionary.
    """
    extracts, declarations = _read_extracts_and_declarations(spark, data_dir)
    reports = {
        table: codebook.check_conformance(df, declarations)
        for table, df in extracts.items()
    }
    return union_with_source_label("table_name", reports)


def code_list_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each code in the visit extracts, including unused and unlisted codes.

    This identifies the invalid values that ``check_conformance`` only counts.
    """
    extracts, declarations = _read_extracts_and_declarations(spark, data_dir)
    usage = {
        table: codebook.code_usage(df, declarations) for table, df in extracts.items()
    }
    return union_with_source_label("table_name", usage)


def visit_quarantine_rules() -> dict[str, Column]:
    """Return the conditions that quarantine a visit row, keyed by check name."""
    apnea_year = null_if_empty(col("apnea_year"))
    return {
        "null_key": col(SUBJECT).isNull() | col(VISIT).isNull(),
        "sex_allowed": rules.is_not_allowed(col("sex"), ["M", "F"]),
        "year_required": rules.is_missing_when(col("apnea") == "Y", apnea_year),
        "year_pattern": rules.violates_pattern(apnea_year, "[0-9]{4}"),
        "year_match": rules.is_mismatch(col("vst_year"), year("study_date")),
        "note_size": rules.is_out_of_bounds(
            length("apnea_treatment1"), high=MAX_NOTE_LENGTH
        ),
        "smoking_conflict": (col("smoke") == "N") & (col("smoke_curr") == "Y"),
    }


def quarantine_invalid_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split visit rows into the ``passed`` and ``quarantine`` tables and return the failed checks.

    Each row is written to exactly one table. Quarantined rows include a ``failed_checks`` column.
    """
    output_dir = resolve_output_dir(spark, output, "visit-quarantine")
    visits = read_table(spark, data_dir, "clinic_visits")
    checked = visits.withColumn(
        "failed_checks", failed_checks(visit_quarantine_rules())
    )
    is_valid = size("failed_checks") == 0
    _, quarantine = run_concurrently(
        spark,
        partial(
            store_table,
            checked.filter(is_valid).drop("failed_checks"),
            output_dir,
            "passed",
        ),
        partial(store_table, checked.filter(~is_valid), output_dir, "quarantine"),
    )
    check_name = explode("failed_checks").alias("check_name")
    return quarantine.select(SOURCE_ORDER, *VISIT_KEY, check_name)


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in each extract and whether their rows conflict or are identical.

    A release keeps the first row per key, which loses information unless ``n_versions`` is 1.
    """
    extracts = {table: read_table(spark, data_dir, table) for table in VISIT_EXTRACTS}
    surveys = read_table(spark, data_dir, "mailed_surveys")
    extracts["mailed_surveys"] = surveys.withColumn(VISIT, lit(MAILED_VISIT))
    duplicates = {
        table: find_duplicate_keys(
            extract, VISIT_KEY, SOURCE_ORDER, content_columns(extract)
        )
        for table, extract in extracts.items()
    }
    return union_with_source_label("table_name", duplicates)


def discarded_visit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit rows dropped by deduplication that differ from the retained row.

    These may be late corrections from the clinic and should be reviewed. Rows are compared by
    content hash, and only those that differ are fetched in full.
    """
    visits = blank_to_null(read_table(spark, data_dir, "clinic_visits"))
    content_hash = content_digest(visits, content_columns(visits)).alias("content")
    digests = materialize(visits.select(SOURCE_ORDER, *VISIT_KEY, content_hash))
    conflicts = anti_join_natural(
        digests, deduplicate_keep_first(digests).select("content")
    ).select(SOURCE_ORDER)
    return visits.join(broadcast_if_small(conflicts), SOURCE_ORDER, "semi").select(
        visits.columns
    )


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan rows, unmatched visits and fan-out for each table joined to the visits.

    A left join silently drops rows with no matching visit and duplicates visits with multiple
    matches. This measures both effects before the join.
    """
    related_tables = (
        "drug_flags",
        "late_covariates",
        "mslt_diaries",
        "sleep_epochs",
        "breathing_events",
    )
    tables = {table: read_table(spark, data_dir, table) for table in related_tables}
    return key_coverage(
        read_table(spark, data_dir, "clinic_visits"), tables, SUBJECT, VISIT
    )


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each year and bedtime string that a release coerces to null.

    Many of these, such as ``1994?`` or ``23:30``, can be fixed at the source.
    """
    diaries = deduplicate_keep_first(read_table(spark, data_dir, "mslt_diaries"))
    years = value_counts(read_release_visits(spark, data_dir), TEXT_YEARS)
    bedtimes = value_counts(diaries, [f"bedtime{day}" for day in DIARY_DAYS])
    value = col("value")
    return (
        years.filter(parse_number(value).isNull())
        .union(bedtimes.filter(parse_clock_time(hhmm_to_text(value)).isNull()))
        .filter(value != "")
        .withColumnRenamed("value", "raw_value")
    )


def small_cell_risk(
    spark: SparkSession, data_dir: str, min_subjects: int = 5
) -> DataFrame:
    """Find combinations of released demographics that are rare enough to risk re-identification.

    Visits are grouped by five-year age band, sex, race and decade. Groups with fewer than
    ``min_subjects`` subjects are returned for disclosure review.
    """
    quasi_identifiers = [
        (5 * floor(top_code_age(col("age")) / 5)).alias("age_band"),
        null_if_empty(col("sex")).alias("sex"),
        "race",
        (col("vst_year") - pmod("vst_year", lit(10))).alias("decade"),
    ]
    return (
        read_identified_visits(spark, data_dir)
        .groupBy(*quasi_identifiers)
        .agg(count_distinct(SUBJECT).alias("n_subjects"), count("*").alias("n_visits"))
        .filter(col("n_subjects") < min_subjects)
    )
