"""Clinical measures derived from the responses and readings of a single visit."""

import operator
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    datediff,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from cohortloom.functions.numbers import percent, sum_non_null
from cohortloom.functions.recode import first_match

DAYS_PER_YEAR = 365.25
# Converts pounds per square inch to kilograms per square metre.
IMPERIAL_BMI_FACTOR = 703
# Twenty items of up to four points each.
MAX_DEPRESSION_SCORE = 80

# Codes for the derived smoking and menopause variables.
NEVER_SMOKER = 0
PAST_SMOKER = 1
CURRENT_SMOKER = 2
REGULAR_PERIODS = 0
IRREGULAR_PERIODS = 1
NATURAL_MENOPAUSE = 2
SURGICAL_MENOPAUSE = 4


def height_in_inches(feet: Column, inches: Column) -> Column:
    """Convert feet and inches to total inches; null if either part is missing."""
    return 12 * feet + inches


def bmi_imperial(pounds: Column, inches: Column) -> Column:
    """Compute body mass index from pounds and inches; null if height is 0."""
    return try_divide(IMPERIAL_BMI_FACTOR * pounds, inches * inches)


def bmi_metric(kilograms: Column, centimetres: Column) -> Column:
    """Compute body mass index from kilograms and centimetres; null if height is 0."""
    metres = centimetres / 100
    return try_divide(kilograms, metres * metres)


def depression_index(score: Column) -> Column:
    """Return a self-rated depression score as a percentage of the maximum score."""
    return percent(score, lit(MAX_DEPRESSION_SCORE))


def alcohol_per_week(
    beer: Column, hard: Column, wine: Column, nondrinker: Column
) -> Column:
    """Sum the reported alcoholic drinks per week; 0 for a self-reported non-drinker."""
    return when(nondrinker == "Y", 0.0).otherwise(sum_non_null(beer, hard, wine))


def caffeine_per_day(coffee: Column, cola: Column) -> Column:
    """Sum the reported caffeinated drinks per day."""
    return sum_non_null(coffee, cola)


def smoking_status(smoke: Column, smoke_curr: Column) -> Column:
    """Classify as never, past or current smoker from the Y/N ever- and current-smoking flags."""
    return first_match(
        [
            (smoke == "N", NEVER_SMOKER),
            (smoke_curr == "N", PAST_SMOKER),
            (smoke_curr == "Y", CURRENT_SMOKER),
        ]
    )


def pack_years(status: Column, packs_week: Column, years: Column) -> Column:
    """Compute lifetime smoking exposure; 0 for never-smokers.

    The study counts packs per week, so this is seven times the usual per-day figure.
    """
    return when(status == NEVER_SMOKER, 0.0).otherwise(packs_week * years)


def learning_score(*trials: Column) -> Column:
    """Sum the words recalled across all learning trials; null if any trial is missing."""
    return reduce(operator.add, trials)


def retention_percent(delayed: Column, *trials: Column) -> Column:
    """Return delayed recall as a percentage of the best recorded learning trial."""
    return percent(delayed, array_max(array(*trials)))


def pegboard_total(dominant: Column, other: Column) -> Column:
    """Sum the pegboard times for both hands, in seconds; null if either is missing."""
    return dominant + other


def closest_pair_mean(*readings: Column) -> Column:
    """Return the mean of the two closest non-null readings; null if there are fewer than two.

    Ties are broken by choosing the lower pair.
    """
    if len(readings) < 2:
        raise ValueError("a pair needs at least two reading columns")
    sorted_readings = sort_array(array(*readings))
    adjacent_pairs = pairwise(sorted_readings[i] for i in range(len(readings)))
    # Nulls sort first, so only the lower reading of each pair needs a null check.
    pairs = [
        when(
            low.isNotNull(),
            struct((high - low).alias("gap"), (low + high).alias("total")),
        )
        for low, high in adjacent_pairs
    ]
    return array_min(array(*pairs))["total"] / 2


def ankle_brachial_category(index: Column) -> Column:
    """Classify an ankle-brachial index (Aboyans et al., Circulation 2012)."""
    rounded = F.round(index, 2)
    return first_match(
        [
            (rounded <= 0.90, "abnormal"),
            (rounded < 1.00, "borderline"),
            (rounded <= 1.40, "normal"),
            (rounded > 1.40, "noncompressible"),
        ]
    )


def years_between(start: Column, end: Column) -> Column:
    """Return the years between two dates; negative if ``end`` is before ``start``."""
    return datediff(end, start) / DAYS_PER_YEAR


def menopausal_status(periods: Column, surgery: Column) -> Column:
    """Derive menopausal status from ``regular``/``irregular``/``none`` and a Y/N surgery flag."""
    return first_match(
        [
            (periods == "regular", REGULAR_PERIODS),
            (periods == "irregular", IRREGULAR_PERIODS),
            ((periods == "none") & (surgery == "Y"), SURGICAL_MENOPAUSE),
            (periods == "none", NATURAL_MENOPAUSE),
        ]
    )


def diagnosis_year(
    flag: Column, year: Column, years_ago: Column, visit_year: Column
) -> Column:
    """Return a reported condition's diagnosis year, falling back to ``visit_year - years_ago``."""
    return when(flag == "Y", coalesce(year, visit_year.cast("bigint") - years_ago))
