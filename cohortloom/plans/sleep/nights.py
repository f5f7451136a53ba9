"""Per-night sleep lab summaries and their backfill into the visit table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by

from cohortloom.functions.numbers import count_true
from cohortloom.operators import sleep
from cohortloom.operators.joins import join_on
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.sources.storage import join_path
from cohortloom.sources.tables import read_table
from cohortloom.sources.workspace import resolve_output_dir
from cohortloom.study import (
    SOURCE_ORDER,
    SUBJECT,
    VISIT,
    VISIT_KEY,
    read_release_visits,
)


def _read_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sleep_epochs")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "breathing_events")


def _scored_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = sleep.sleep_totals(_read_epochs(spark, data_dir), VISIT_KEY)
    return sleep.respiratory_index(_read_events(spark, data_dir), totals, VISIT_KEY)


def sleep_architecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each night's total, REM and non-REM sleep time and the share of each stage.

    These are the sleep stage metrics in a visit's night summary, derived from the scored epochs.
    """
    return sleep.sleep_architecture(_read_epochs(spark, data_dir), VISIT_KEY)


def sleep_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each night's time in bed, latencies, wake after sleep onset and sleep efficiency.

    These distinguish trouble falling asleep from trouble staying asleep. Durations are in minutes.
    """
    return sleep.sleep_timing(_read_epochs(spark, data_dir), VISIT_KEY)


def sleep_fragmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each night's sleep fragmentation: sleep bouts, awakenings and stage shifts.

    Nights with the same total sleep time can differ widely in fragmentation and sleep quality.
    """
    return sleep.sleep_fragmentation(_read_epochs(spark, data_dir), VISIT_KEY)


def oxygen_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each night's mean and minimum SpO2 during sleep and the share of sleep below 90%.

    These measure the desaturation caused by sleep-disordered breathing. Artifacts from a loose
    probe are excluded.
    """
    return sleep.oxygen_summary(_read_epochs(spark, data_dir), VISIT_KEY)


def approx_subject_oxygen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subject's low and typical SpO2 as percentiles over all their sleep.

    The fifth percentile is a more robust indicator of low oxygen than a night's minimum reading.
    """
    return sleep.oxygen_percentiles(_read_epochs(spark, data_dir), SUBJECT, VISIT)


def recording_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each night's duplicate, missing and unscored epochs and its SpO2 dropouts.

    The night summaries use whichever epochs are available, so this indicates their reliability.
    """
    return sleep.recording_quality(_read_epochs(spark, data_dir), VISIT_KEY)


def respiratory_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each night's apnea-hypopnea index (AHI) under the 3% and 4% desaturation rules.

    AHI is the number of events per hour of sleep, and defines sleep apnea and its severity. Every
    apnea counts; a hypopnea counts only if saturation fell by at least the rule's threshold.
    """
    return _scored_nights(spark, data_dir).drop("tst", "min_spo2")


def respiratory_index_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each night's apnea-hypopnea index for REM, non-REM, supine and non-supine sleep.

    The whole-night index masks apnea that is confined to REM sleep or to one body position.
    """
    events = _read_events(spark, data_dir)
    epochs = _read_epochs(spark, data_dir)
    return sleep.respiratory_index_by_state(events, epochs, VISIT_KEY)


def stage_transition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sleep stage transition counts and probabilities by sex (M, F or unknown).

    This models the night as a Markov chain. Only consecutive scored epochs count, and a subject's
    sex is the first M or F on record.
    """
    subject_sex = (
        read_table(spark, data_dir, "clinic_visits")
        .filter(col("sex").isin("M", "F"))
        .groupBy(SUBJECT)
        .agg(min_by("sex", SOURCE_ORDER).alias("sex"))
    )
    # Pre-aggregate to at most 36 rows per subject before the join, regardless of night count.
    transitions = sleep.stage_transitions(
        _read_epochs(spark, data_dir), VISIT_KEY, by=[SUBJECT]
    )
    from_stage_total = F.sum("n").over(Window.partitionBy("sex", "from_stage"))
    return (
        transitions.join(subject_sex, SUBJECT, "left")
        .fillna("unknown", ["sex"])
        .groupBy("sex", "from_stage", "to_stage")
        .agg(F.sum("n").alias("n"))
        .withColumn("probability", col("n") / from_stage_total)
    )


def fill_gaps(table: KeyedTable, computed: DataFrame) -> None:
    """Backfill nulls in ``table`` from ``computed``, adding the number filled to ``n_filled``.

    Only rows with a newly filled value are upserted, so the operation is idempotent.
    """
    existing = table.read()
    computed_aliases = {
        name: f"_computed_{name}" for name in computed.columns if name not in table.keys
    }
    fill_count = count_true(
        *(
            col(name).isNull() & col(alias).isNotNull()
            for name, alias in computed_aliases.items()
        )
    )
    filled_columns = {
        name: coalesce(name, alias) for name, alias in computed_aliases.items()
    }
    table.upsert(
        existing.join(computed.withColumnsRenamed(computed_aliases), table.keys)
        .filter(fill_count > 0)
        .withColumns({**filled_columns, "n_filled": col("n_filled") + fill_count})
        .select(*existing.columns)
    )


def fill_sleep_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing night summaries in the visit table, preserving values entered by the lab.

    Visits that are not yet in the table under ``output`` are inserted first.
    """
    table = KeyedTable(
        spark,
        join_path(resolve_output_dir(spark, output, "visits"), "visits"),
        VISIT_KEY,
    )
    visits = read_release_visits(spark, data_dir).withColumn(
        "n_filled", lit(0).cast("bigint")
    )
    if table.exists():
        visits = join_on(visits, table.read(), VISIT_KEY, "left_anti")
    table.upsert(visits)

    nights = _scored_nights(spark, data_dir)
    fill_gaps(
        table,
        nights.selectExpr(*VISIT_KEY, "tst", "ahi4 AS ahi", "min_spo2 AS minsao2tst"),
    )
    return table.read().select(*VISIT_KEY, "tst", "ahi", "minsao2tst", "n_filled")
