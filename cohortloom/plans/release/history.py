"""Type 2 slowly changing dimension (SCD2) history of visits, for reproducing past analyses."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from cohortloom.operators.checksums import BitmapFilter
from cohortloom.operators.joins import join_on, left_merge, disable_broadcast
from cohortloom.operators.reshape import union_by_name
from cohortloom.operators.sequences import OrderedGroups
from cohortloom.plans.release.datasets import (
    ORDER_AND_KEY_COLUMNS,
    build_drug_flag_packer,
    read_extracts,
)
from cohortloom.sources.history import (
    VALID_FROM,
    VALID_TO,
    HistoryTable,
    as_timestamp_ntz,
)
from cohortloom.sources.workspace import resolve_output_dir
from cohortloom.study import SOURCE_ORDER, VISIT_KEY

# Default cutoff dates for the incremental runs that precede the final, unfiltered run.
EARLIER_RUN_DATES = (date(2025, 7, 1),)
# A record version is identified by its ``src_row`` in each extract.
STATE_COLUMNS = ("visit_row", "covariate_row", "drug_row")

_REQUIRED_COLUMNS = {
    "clinic_visits": (*ORDER_AND_KEY_COLUMNS, "received_at"),
    "late_covariates": (*ORDER_AND_KEY_COLUMNS, "delivered_at"),
    "drug_flags": ORDER_AND_KEY_COLUMNS,
}


def _build_validity_periods(
    extracts: Sequence[DataFrame], arrival_filter: Column
) -> DataFrame:
    """Build each visit's validity periods and ``STATE_COLUMNS`` from keys and arrival times only."""
    visits, covariates, drugs = extracts
    arrivals = union_by_name(
        visits.selectExpr(
            *VISIT_KEY, f"received_at {VALID_FROM}", f"{SOURCE_ORDER} sent"
        ),
        covariates.selectExpr(
            *VISIT_KEY, f"delivered_at {VALID_FROM}", f"{SOURCE_ORDER} late"
        ),
    )
    events = arrivals.filter(arrival_filter).groupBy(*VISIT_KEY, VALID_FROM)
    events = events.agg(F.min("sent").alias("sent"), F.min("late").alias("late"))
    delivery = when(col("late").isNotNull(), struct(VALID_FROM, "late"))
    changes = (
        OrderedGroups.by_value(events, VISIT_KEY, VALID_FROM)
        .with_earlier_extremes(lowest=(F.min, col("sent")), latest=(F.max, delivery))
        .withColumn("visit_row", least("sent", "lowest"))
        .filter(
            "visit_row IS NOT NULL AND (late IS NOT NULL OR NOT visit_row <=> lowest)"
        )
        .selectExpr(
            *(*VISIT_KEY, VALID_FROM, "visit_row"),
            "coalesce(late, latest.late) AS covariate_row",
            f"timestampdiff(MICROSECOND, {VALID_FROM}, TIMESTAMP_NTZ '1970-01-01') AS newest_first",
        )
    )
    periods = OrderedGroups.by_value(changes, VISIT_KEY, "newest_first")
    periods = periods.with_previous([VALID_FROM], "next")
    drug_rows = drugs.groupBy(*VISIT_KEY).agg(F.min(SOURCE_ORDER).alias("drug_row"))
    return join_on(periods, disable_broadcast(drug_rows), VISIT_KEY, "left").select(
        *VISIT_KEY, VALID_FROM, col("next")[VALID_FROM].alias(VALID_TO), *STATE_COLUMNS
    )


def _join_state_columns(periods: DataFrame, extracts: Sequence[DataFrame]) -> DataFrame:
    """Join each period to its source rows, filtering out unreferenced rows before the shuffle."""
    visits, covariates, drugs = extracts
    flag_packer = build_drug_flag_packer(drugs, visits, covariates)
    joined = periods
    for row_id_column, extract in zip(
        STATE_COLUMNS, (visits, covariates, flag_packer.fold(drugs))
    ):
        source_rows = extract.drop(*VISIT_KEY).withColumnRenamed(
            SOURCE_ORDER, row_id_column
        )
        referenced_rows = BitmapFilter(periods, col(row_id_column)).filter(
            source_rows, col(row_id_column)
        )
        joined = left_merge(joined, disable_broadcast(referenced_rows), [row_id_column])
    return flag_packer.unfold(joined)


def record_visit_history(
    spark: SparkSession, data_dir: str, history: str, before: date | None = None
) -> DataFrame:
    """Load all arrivals, or only those ``before`` a date, into the table at ``history``.

    A visit's record combines all columns of its first row among those received so far, its latest
    covariates and its first drug row. Superseded periods are closed and only new record versions
    are written, so the load is idempotent. Returns all stored validity periods.
    """
    history_table = HistoryTable(spark, history, VISIT_KEY)
    arrival_filter = lit(True)
    if before:
        arrival_filter = col(VALID_FROM) < as_timestamp_ntz(before)
        if high_watermark := history_table.latest_change():
            arrival_filter |= col(VALID_FROM) <= as_timestamp_ntz(high_watermark)
    extracts = list(read_extracts(spark, data_dir, _REQUIRED_COLUMNS).values())
    history_table.record(
        _build_validity_periods(extracts, arrival_filter),
        partial(_join_state_columns, extracts=extracts),
    )
    return history_table.periods()


def visits_as_of(spark: SparkSession, history: str, time: datetime) -> DataFrame:
    """Return each visit's full record as of ``time`` from the table at ``history``."""
    return HistoryTable(spark, history, VISIT_KEY).as_of(time)


def visit_record_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    earlier_runs: Sequence[date] = EARLIER_RUN_DATES,
) -> DataFrame:
    """Archive every version of each visit's record and return the stored validity periods.

    Runs one incremental load per cutoff date in ``earlier_runs``, then one for the remaining
    arrivals. Unlike dated snapshots, the history stores an unchanged record only once and can be
    queried at any point in time.
    """
    history_dir = resolve_output_dir(spark, output, "history")
    for cutoff_date in (*earlier_runs, None):
        periods = record_visit_history(spark, data_dir, history_dir, cutoff_date)
    return periods.select(
        *VISIT_KEY, VALID_FROM, VALID_TO, *STATE_COLUMNS, "age", "bmi", "crp"
    )
