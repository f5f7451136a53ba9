"""Streaming jobs for sleep lab data: scored epochs and breathing events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_set,
    get,
    hour,
    inline,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    timestamp_add,
    try_divide,
    when,
    xxhash64,
)

from cohortloom.functions.scoring import (
    EPOCH_SECONDS,
    LOW_OXYGEN,
    epoch_at,
    is_asleep,
    minutes,
    oxygen_reading,
)
from cohortloom.operators.checksums import BitmapFilter
from cohortloom.operators.joins import disable_broadcast
from cohortloom.operators.reshape import union_by_name
from cohortloom.operators.sequences import merge_adjacent_runs
from cohortloom.operators.sleep import EPOCH
from cohortloom.sources.workspace import materialize, resolve_output_dir
from cohortloom.streaming.runtime import (
    process_available,
    process_available_from_log,
    stream_table,
)
from cohortloom.study import VISIT_KEY

_EPOCH_KEY_SCHEMA = "subj_id BIGINT, visit_no BIGINT, epoch_no BIGINT"
VITALS_SCHEMA = f"{_EPOCH_KEY_SCHEMA}, lights_out TIMESTAMP_NTZ, stage STRING, spo2 DOUBLE, pulse DOUBLE"
OXYGEN_SCHEMA = f"{_EPOCH_KEY_SCHEMA}, spo2 DOUBLE"
STAGE_SCHEMA = f"{_EPOCH_KEY_SCHEMA}, stage STRING, body_position STRING, spo2 DOUBLE"
EVENT_SCHEMA = """
    event_id BIGINT, subj_id BIGINT, visit_no BIGINT,
    start_sec DOUBLE, kind STRING, desat_pct DOUBLE
"""

# Minimum number of consecutive low-oxygen epochs that counts as an episode.
MIN_EPISODE_EPOCHS = 2
# Low-oxygen epochs are grouped into blocks of 2^10 epoch numbers to bound the state size per key.
_BLOCK_BITS = 10


def hourly_vitals(epochs: DataFrame) -> DataFrame:
    """Aggregate epoch count, sleep minutes, oxygen saturation and pulse per night and clock hour.

    The state for each hour is a set of at most 120 epochs. The set removes duplicates no matter how
    late they arrive and, unlike a streaming ``distinct``, does so before the shuffle.
    """
    epoch_start = timestamp_add("second", col(EPOCH) * EPOCH_SECONDS, "lights_out")
    # Avoid date_trunc: it converts through the session time zone and shifts hours in a DST gap.
    midnight = epoch_start.cast("date").cast("timestamp_ntz")
    hour_start = timestamp_add("hour", hour(epoch_start), midnight).alias("hour_start")
    reading = struct(
        EPOCH,
        when(is_asleep(col("stage")), True).alias("asleep"),
        oxygen_reading(col("spo2")).alias("spo2"),
        "pulse",
    )
    hourly_df = epochs.groupBy(*VISIT_KEY, hour_start).agg(
        collect_set(reading).alias("readings")
    )
    non_null_readings = {
        name: array_compact(f"readings.{name}") for name in ("asleep", "spo2", "pulse")
    }
    return hourly_df.withColumns(non_null_readings).select(
        *VISIT_KEY,
        "hour_start",
        size("readings").cast("bigint").alias("n_epochs"),
        minutes(size("asleep")).alias("sleep_minutes"),
        _array_mean("spo2").alias("mean_spo2"),
        array_min("spo2").alias("min_spo2"),
        _array_mean("pulse").alias("mean_pulse"),
    )


def _array_mean(array_col: str) -> Column:
    """Average an array, summing in ascending order so rounding does not depend on batching."""
    total = aggregate(sort_array(array_col), lit(0.0), lambda acc, x: acc + x)
    return try_divide(total, size(array_col))


def find_low_oxygen_intervals(epochs: DataFrame) -> DataFrame:
    """Collect intervals of consecutive low readings into ``spells``, per night and ``block``.

    A late epoch can merge two intervals, so all intervals in a block are replaced together.
    """

    def add_reading(intervals: Column, reading: Column) -> Column:
        """Extend the latest interval (stored at index 0) with ``reading``, or start a new one."""
        latest = get(intervals, 0)
        is_consecutive = latest["last_epoch"].eqNullSafe(reading[EPOCH] - 1)
        adjacent_interval = when(is_consecutive, latest)
        interval = struct(
            coalesce(adjacent_interval["first_epoch"], reading[EPOCH]).alias(
                "first_epoch"
            ),
            reading[EPOCH].alias("last_epoch"),
            least(adjacent_interval["min_spo2"], reading["spo2"]).alias("min_spo2"),
        )
        return array_prepend(
            F.slice(intervals, is_consecutive.cast("int") + 1, size(intervals)),
            interval,
        )

    empty_intervals = array().cast(
        "array<struct<first_epoch:long, last_epoch:long, min_spo2:double>>"
    )
    low_readings = sort_array(collect_set(struct(EPOCH, "spo2")))
    return (
        epochs.filter((col("spo2") > 0) & (col("spo2") < LOW_OXYGEN))
        .groupBy(*VISIT_KEY, shiftright(EPOCH, _BLOCK_BITS).alias("block"))
        .agg(aggregate(low_readings, empty_intervals, add_reading).alias("spells"))
    )


def merge_into_episodes(blocks_df: DataFrame) -> DataFrame:
    """Merge intervals across block boundaries and keep those long enough to be episodes."""
    intervals_df = blocks_df.select(*VISIT_KEY, inline("spells"))
    min_spo2 = F.min("min_spo2").alias("min_spo2")
    merged_df = merge_adjacent_runs(
        intervals_df, VISIT_KEY, "first_epoch", "last_epoch", min_spo2
    )
    return merged_df.filter(
        col("last_epoch") - col("first_epoch") + 1 >= MIN_EPISODE_EPOCHS
    )


def events_with_stage(events: DataFrame, epochs: DataFrame) -> DataFrame:
    """Join each event to the sleep stage, body position and saturation of its starting epoch.

    Either input may be batch or streaming. Epochs are deduplicated on the join key, so the larger
    side is shuffled only once for both the deduplication and the join.
    """
    join_keys = [*VISIT_KEY, EPOCH]
    valid_events = events.filter("start_sec IS NOT NULL").dropDuplicates(["event_id"])
    return (
        epochs.dropDuplicates(join_keys)
        .join(valid_events.withColumn(EPOCH, epoch_at(col("start_sec"))), join_keys)
        .select(
            "event_id",
            *join_keys,
            "kind",
            "desat_pct",
            "stage",
            "body_position",
            "spo2",
        )
    )


def stream_hourly_vitals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly sleep, oxygen and pulse aggregates for each night as epochs arrive.

    This lets the lab monitor a night while it is being scored. Late epochs update their hour, and
    duplicates are counted once.
    """
    work_dir = resolve_output_dir(spark, output, "hourly-vitals")
    epochs = stream_table(spark, data_dir, "sleep_epochs", VITALS_SCHEMA, work_dir)
    return process_available(
        hourly_vitals(epochs), [*VISIT_KEY, "hour_start"], work_dir
    )


def stream_low_oxygen_episodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect episodes of at least one minute below 90% saturation, allowing out-of-order epochs.

    Sustained desaturation is clinically significant, whereas a single low reading is not. A late
    epoch that fills a gap merges the adjacent intervals.
    """
    work_dir = resolve_output_dir(spark, output, "low-oxygen")
    epochs = stream_table(spark, data_dir, "sleep_epochs", OXYGEN_SCHEMA, work_dir)
    return merge_into_episodes(
        process_available(
            find_low_oxygen_intervals(epochs), [*VISIT_KEY, "block"], work_dir
        )
    )


def stream_events_with_stage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich breathing events with sleep stage and body position, regardless of arrival order.

    Events and epochs are scored and delivered separately. Unmatched events stay pending
    indefinitely, and all epochs are retained for future events. Few epochs have an event, so each
    micro-batch prefilters the retained epochs by its pending events before the shuffle.
    """
    work_dir = resolve_output_dir(spark, output, "events-with-stage")
    events = stream_table(spark, data_dir, "breathing_events", EVENT_SCHEMA, work_dir)
    epochs = stream_table(spark, data_dir, "sleep_epochs", STAGE_SCHEMA, work_dir)
    combined_stream = union_by_name(events.withColumn("is_event", lit(True)), epochs)

    def join_pending_events(log_df: DataFrame, matched_df: DataFrame) -> DataFrame:
        logged_events = log_df.filter("is_event").select(events.columns)
        pending_events = materialize(
            logged_events.join(disable_broadcast(matched_df), "event_id", "anti")
        )
        key_filter = BitmapFilter(
            pending_events, xxhash64(*VISIT_KEY, epoch_at(col("start_sec")))
        )
        logged_epochs = log_df.filter("is_event IS NULL").select(epochs.columns)
        candidate_epochs = key_filter.filter(logged_epochs, xxhash64(*VISIT_KEY, EPOCH))
        return events_with_stage(disable_broadcast(pending_events), candidate_epochs)

    return process_available_from_log(
        combined_stream, join_pending_events, ["event_id"], work_dir
    )
