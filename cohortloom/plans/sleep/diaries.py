"""Summaries of the sleep diaries that subjects keep in the week before a nap test (MSLT)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom.functions.clock import (
    clock_time_to_seconds,
    hhmm_to_text,
    minutes_until,
)
from cohortloom.functions.numbers import count_non_null, mean_non_null, sum_non_null
from cohortloom.operators.columns import (
    coerce_types,
    map_matching_columns,
    matching_columns,
)
from cohortloom.plans.release.datasets import STRICT_CLOCK_COLUMN_PATTERN
from cohortloom.sources.tables import read_table
from cohortloom.study import DIARY_DAYS, VISIT_KEY, deduplicate_keep_first


def _diary_day_columns(prefix: str) -> list[Column]:
    return [col(f"{prefix}{day}") for day in DIARY_DAYS]


def diary_sleep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each diary: night count, mean minutes in bed and asleep, and total nap minutes.

    A nap test can only be interpreted alongside the previous week's sleep. ``n_nights`` counts
    nights with both a bedtime and a wake time. Time in bed can span midnight.
    """
    diaries = deduplicate_keep_first(read_table(spark, data_dir, "mslt_diaries"))
    clock_columns = matching_columns(diaries, STRICT_CLOCK_COLUMN_PATTERN)
    parsed_diaries = map_matching_columns(
        coerce_types(diaries, dict.fromkeys(clock_columns, "string")),
        STRICT_CLOCK_COLUMN_PATTERN,
        lambda hhmm: clock_time_to_seconds(hhmm_to_text(hhmm)),
    )
    minutes_in_bed = {
        f"in_bed{day}": minutes_until(col(f"bedtime{day}"), col(f"waketime{day}"))
        for day in DIARY_DAYS
    }
    return parsed_diaries.withColumns(minutes_in_bed).select(
        *VISIT_KEY,
        count_non_null(*_diary_day_columns("in_bed")).alias("n_nights"),
        mean_non_null(*_diary_day_columns("in_bed")).alias("mean_in_bed"),
        mean_non_null(*_diary_day_columns("min_n")).alias("mean_slept"),
        sum_non_null(*_diary_day_columns("naptime")).alias("nap_minutes"),
    )
