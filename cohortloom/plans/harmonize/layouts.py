"""Harmonized schemas: current (28 columns) and legacy (22 columns)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cohortloom.functions.measures import bmi_imperial, height_in_inches
from cohortloom.functions.numbers import format_fixed
from cohortloom.functions.recode import (
    current_smoker,
    file_prefix,
    recode_values,
    threshold_flag,
)
from cohortloom.operators.columns import all_null
from cohortloom.study import (
    BODY_MEASURES,
    CONTINUOUS_MEASURES,
    CORE_QUESTIONS,
    MAX_EXACT_AGE,
    OXYGEN_MEASURES,
    SLEEP_MEASURES,
    SUBJECT,
    VISIT,
    unpivot_waves,
    top_code_age,
)

STUDY_NAME = "cohort"
# Visit number assigned to mailed questionnaires.
MAILED_VISIT = 0

# Mappings from clinic and mailed questionnaire codes to standard labels.
NOT_REPORTED = "not reported"
CLINIC_SEX = {"M": "male", "F": "female", ".": NOT_REPORTED}
CLINIC_RACE = {
    0: "asian",
    1: "black or african american",
    2: "hispanic",
    3: "american indian or alaska native",
    5: "white",
}
CLINIC_YES_NO = {"Y": "yes", "N": "no"}
MAILED_SEX = {1: "male", 2: "female"}
MAILED_YES_NO = {1: "yes", 2: "no"}

CONTINUOUS_COLUMNS = tuple(f"std_{name}" for name in CONTINUOUS_MEASURES)
CATEGORICAL_COLUMNS = (
    "std_age_gt89",
    "std_sex",
    "std_race",
    "std_current_smoker",
    "std_ever_smoker",
)
# Decimal places for each measure in the legacy export.
LEGACY_DECIMALS = {**dict.fromkeys(CONTINUOUS_COLUMNS, 2), "std_bmi": 7}


@dataclass(frozen=True)
class ReleaseProfile:
    """Profile-specific release settings: overnight measures and labels for missing values."""

    night_measures: tuple[str, ...]
    flag_without_age: str | None = None
    unanswered: str | None = None

    def standard_columns(self) -> dict[str, Column]:
        """Return the ``std_`` column expressions for a clinic visit, in output order."""
        age, smoke = col("age"), col("smoke")
        columns = {
            "age": top_code_age(age),
            "age_gt89": threshold_flag(age, MAX_EXACT_AGE, self.flag_without_age),
            "sex": recode_values(col("sex"), CLINIC_SEX),
            "race": recode_values(col("race"), CLINIC_RACE, self.unanswered),
            **{name: col(name) for name in BODY_MEASURES},
            "current_smoker": current_smoker(smoke, col("smoke_curr"), self.unanswered),
            "ever_smoker": recode_values(
                smoke, CLINIC_YES_NO, self.unanswered, self.unanswered
            ),
            **{name: col(name) for name in self.night_measures},
        }
        return {
            f"std_{name}": value.alias(f"std_{name}") for name, value in columns.items()
        }

    def source_columns(self) -> tuple[str, ...]:
        """Return the clinic visit columns needed to derive the standard columns."""
        return (
            "age",
            "sex",
            "race",
            "smoke",
            "smoke_curr",
            *BODY_MEASURES,
            *self.night_measures,
        )


CURRENT_PROFILE = ReleaseProfile(night_measures=(*SLEEP_MEASURES, *OXYGEN_MEASURES))
LEGACY_PROFILE = ReleaseProfile(
    night_measures=SLEEP_MEASURES, flag_without_age="no", unanswered=NOT_REPORTED
)


def harmonize_visits(visits: DataFrame, study: str = STUDY_NAME) -> DataFrame:
    """Map deduplicated clinic visits to the 28-column standard schema."""
    return visits.select(
        SUBJECT,
        col(VISIT).cast("string").alias("std_visit"),
        VISIT,
        *CURRENT_PROFILE.standard_columns().values(),
        file_prefix(study, col(VISIT), col(SUBJECT)).alias("std_file_prefix"),
    )


def harmonize_legacy(visits: DataFrame) -> DataFrame:
    """Map deduplicated clinic visits to the 22-column legacy schema without formatting numbers."""
    return visits.select(SUBJECT, VISIT, *LEGACY_PROFILE.standard_columns().values())


def format_legacy(harmonized: DataFrame) -> DataFrame:
    """Format the legacy schema's measures as fixed-decimal strings."""
    return harmonized.withColumns(
        {
            name: format_fixed(col(name), decimals)
            for name, decimals in LEGACY_DECIMALS.items()
        }
    )


def self_reported_bmi() -> Column:
    """Compute BMI from the height and weight reported in a wave's core questions."""
    height = height_in_inches(col("height_feet"), col("height_inches"))
    return bmi_imperial(col("weight_lbs"), height)


def harmonize_survey(surveys: DataFrame, cap_age: bool = False) -> DataFrame:
    """Return one harmonized row per survey row and wave with any core question answered.

    By release convention, survey ages over 89 are flagged but published uncapped. Set ``cap_age``
    to top-code them like clinic ages.
    """
    age = col("age")
    answered_waves = unpivot_waves(surveys, CORE_QUESTIONS).filter(
        ~all_null(CORE_QUESTIONS)
    )
    smoker = recode_values(col("current_smoker"), MAILED_YES_NO, NOT_REPORTED)
    return answered_waves.select(
        SUBJECT,
        col("wave").alias("std_visit"),
        lit(MAILED_VISIT).cast("bigint").alias(VISIT),
        (top_code_age(age) if cap_age else age).alias("std_age"),
        threshold_flag(age, MAX_EXACT_AGE, NOT_REPORTED).alias("std_age_gt89"),
        recode_values(col("sex"), MAILED_SEX, NOT_REPORTED).alias("std_sex"),
        lit(NOT_REPORTED).alias("std_race"),
        smoker.alias("std_current_smoker"),
        self_reported_bmi().alias("std_bmi"),
    )
