"""Tests for SCD Type 2 history tables: point-in-time reads and change-only storage."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortloom.jobs import sql_definitions
from cohortloom.operators.sequences import OrderedGroups
from cohortloom.plans.release.history import record_visit_history, visits_as_of
from cohortloom.plans.release.legacy import snapshot_with_archive
from cohortloom.sources import history
from cohortloom.sources.history import HistoryTable
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    force_multiple_partitions,
    get_file_mtimes,
)

DAYS = [date(2025, 1, day) for day in range(1, 6)]


def count_stored_states(folder: Path) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in folder.glob("run-*/opened/*.parquet")
    )


def test_snapshots_round_trip_and_only_changes_are_stored(spark, table, tmp_path):
    history_table = HistoryTable(spark, tmp_path, ["k"])
    unchanged = [(k, "same") for k in range(10, 1_000)]
    snapshots = [
        [*unchanged, (1, "a"), (2, ""), (None, "n")],
        [*unchanged, (1, "b"), (2, None), (3, "c")],
        [*unchanged, (1, "b"), (2, None), (3, "c")],
        [*unchanged, (1, "a"), (2, None), (None, "n")],
    ]
    for day, rows in zip(DAYS, snapshots):
        history_table.record_snapshot(table("k int, v string", *rows), day)
    assert count_stored_states(tmp_path) == len(unchanged) + 3 + 3 + 0 + 2

    snapshots[-1] = [*unchanged, (1, "again")]
    history_table.record_snapshot(table("k int, v string", *snapshots[-1]), DAYS[3])
    for day, rows in zip([date(2024, 1, 1), *DAYS], [[], *snapshots]):
        assert_rows_equal(history_table.as_of(day), rows)
    with pytest.raises(ValueError, match="has changes up to"):
        history_table.record_snapshot(table("k int, v string"), DAYS[2])
    with pytest.raises(ValueError, match="other types"):
        history_table.record_snapshot(table("k int, v int", (1, 1)), DAYS[4])
    history_table.record_snapshot(table("k int, v string, w int", (1, "x", 7)), DAYS[4])
    assert_rows_equal(history_table.as_of(DAYS[4]), [(1, "x", 7)])
    assert_rows_equal(history_table.as_of(DAYS[0]).filter("k = 1"), [(1, "a", None)])


def test_interrupted_run_preserves_existing_history(
    spark, table, tmp_path, monkeypatch
):
    history_table = HistoryTable(spark, tmp_path, ["k"])
    with pytest.raises(FileNotFoundError):
        history_table.periods()
    history_table.record_snapshot(table("k int, v int", (1, 1)), DAYS[0])
    with monkeypatch.context() as patch:
        patch.setattr(
            history, "write_note", lambda _, path, note: Path(path).write_text('{"run')
        )
        history_table.record_snapshot(table("k int, v int", (1, 2)), DAYS[1])
    assert_rows_equal(history_table.as_of(DAYS[4]), [(1, 1)])
    history_table.record_snapshot(table("k int, v int", (1, 3)), DAYS[2])
    jan_1 = datetime(2025, 1, 1)
    jan_3 = datetime(2025, 1, 3)
    periods = history_table.periods().select("v", "valid_from", "valid_to")
    assert_rows_equal(periods, [(1, jan_1, jan_3), (3, jan_3, None)])


def test_snapshots_from_validity_periods_match_dated_copies(spark, odd_dir):
    snapshots = snapshot_with_archive(spark, odd_dir, periods=True)
    assert_matches_sql(snapshots, odd_dir, sql_definitions()["snapshot_with_archive"])


def test_visit_history_matches_expected_periods(spark, table, tmp_path):
    def append_extract(name: str, columns: str, *rows: tuple) -> None:
        schema = f"subj_id long, visit_no long, src_row long, {columns}"
        extract = table(schema, *((1, None, *row) for row in rows))
        extract.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    def record_history(cutoff: date | None = None) -> list:
        periods = record_visit_history(spark, tmp_path, history_dir, cutoff)
        day_cols = (F.day("valid_from"), F.day("valid_to"))
        return periods.select(
            *day_cols, "visit_row", "covariate_row", "drug_row"
        ).collect()

    history_dir = tmp_path / "history"
    day = [None, *(datetime(2025, 1, n) for n in range(1, 10))]
    visit_schema = "received_at timestamp_ntz, kg int"
    covariate_schema = "delivered_at timestamp_ntz, kg int"
    append_extract(
        "clinic_visits", visit_schema, (5, day[2], 70), (6, day[3], 71), (4, day[6], 70)
    )
    append_extract(
        "late_covariates",
        covariate_schema,
        (9, day[1], 80),
        (8, day[4], 81),
        (7, day[4], 82),
    )
    append_extract("drug_flags", "dr001 int", (3, 0), (2, 1))
    assert_rows_equal(record_history(DAYS[3]), [(2, None, 5, 9, 2)])
    full_history = [(2, 4, 5, 9, 2), (4, 6, 5, 7, 2), (6, None, 4, 7, 2)]
    assert_rows_equal(record_history(), full_history)
    mtimes_before = get_file_mtimes(history_dir)
    assert_rows_equal(record_history(DAYS[3]), full_history)
    assert (
        get_file_mtimes(history_dir) == mtimes_before
        and count_stored_states(history_dir) == 3
    )

    (record,) = visits_as_of(spark, history_dir, day[4]).collect()
    assert (record.kg_x, record.kg_y, record.dr001, record.received_at) == (
        70,
        82,
        1,
        day[2],
    )
    # Append a late-arriving row with a backdated arrival timestamp.
    append_extract("clinic_visits", visit_schema, (1, day[5], 69))
    assert_rows_equal(
        record_history(), [(2, 4, 5, 9, 2), (4, 5, 5, 7, 2), (5, None, 1, 7, 2)]
    )


def test_preceding_min_max_on_skewed_group_matches_single_window(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 2 = 0, NULL, id % 11) AS k",
        "id",
        "if(id % 5 > 0, hash(id), NULL) AS v",
    )
    window = (
        Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    )
    with force_multiple_partitions(spark):
        groups = OrderedGroups.by_value(df, ["k"], "id")
        actual = groups.with_earlier_extremes(
            low=(F.min, col("v")), high=(F.max, col("v"))
        )
    expected = df.select("*", F.min("v").over(window), F.max("v").over(window))
    assert_rows_equal(actual, expected.collect())
