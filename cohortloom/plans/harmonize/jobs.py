"""Standalone harmonization jobs and a comparison of the legacy and current profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, inline, struct
from pyspark.sql.types import DoubleType

from cohortloom.functions.numbers import to_plain_string
from cohortloom.operators.columns import relocate_column
from cohortloom.operators.compare import differing_cells
from cohortloom.operators.reshape import to_long
from cohortloom.plans.harmonize.layouts import (
    CURRENT_PROFILE,
    LEGACY_PROFILE,
    harmonize_survey,
    harmonize_visits,
)
from cohortloom.sources.tables import read_table, store_table
from cohortloom.sources.workspace import resolve_output_dir
from cohortloom.study import (
    SUBJECT,
    VISIT_KEY,
    deduplicate_keep_first,
    top_code_age,
    read_release_visits,
)


def harmonize_clinic_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per subject and clinic visit in the 28-column standard schema.

    Builds the clinic part of the harmonized release without publishing it. Codes must match
    exactly; missing or unknown codes map to null.
    """
    return harmonize_visits(read_release_visits(spark, data_dir))


def harmonize_survey_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one harmonized row per subject and answered wave, with exact and top-coded ages.

    Builds the mailed survey part of the harmonized release. A wave counts as answered if it has
    any of age, sex, smoking, height or weight.
    """
    waves = harmonize_survey(
        deduplicate_keep_first(read_table(spark, data_dir, "mailed_surveys"), [SUBJECT])
    )
    capped = waves.withColumn("age_capped", top_code_age(col("std_age")))
    return relocate_column(capped, "age_capped", after="std_age")


def compare_legacy_with_current(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the cells that differ between the legacy and current profiles.

    Writes them to ``differing_cells`` and the count for each shared column to
    ``cells_per_column``. Both profiles are computed from the same row, so no join is needed.
    """
    output_dir = resolve_output_dir(spark, output, "profile-comparison")
    profiles = read_release_visits(spark, data_dir).select(
        *VISIT_KEY,
        struct(*LEGACY_PROFILE.standard_columns().values()).alias("old"),
        struct(*CURRENT_PROFILE.standard_columns().values()).alias("new"),
    )
    shared_fields = {
        field.name: field.dataType for field in profiles.schema["old"].dataType
    }
    value_cols = [
        coalesce(
            f"{side}_text", to_plain_string(col(f"{side}_number"), DoubleType())
        ).alias(name)
        for side, name in (("old", "legacy_value"), ("new", "current_value"))
    ]
    diffs = inline(differing_cells(col("old"), col("new"), shared_fields))
    cells = profiles.select(*VISIT_KEY, diffs).select(
        *VISIT_KEY, "variable", *value_cols
    )
    cells = store_table(cells, output_dir, "differing_cells")

    counts = cells.agg(
        *(count_if(col("variable") == name).alias(name) for name in shared_fields)
    )
    store_table(
        to_long(counts, [], "variable", "n_differing"), output_dir, "cells_per_column"
    )
    return cells
