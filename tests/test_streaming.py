"""Test that streams match batch results regardless of row order, micro-batching and restarts."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortloom.jobs import discover_jobs, sql_definitions
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.streaming.intake import (
    FILE_SCHEMA,
    file_ledger,
    stream_file_ledger,
    stream_visit_intake,
)
from cohortloom.streaming.nights import EVENT_SCHEMA, STAGE_SCHEMA, events_with_stage
from cohortloom.streaming.runtime import SourceReplacedError, start_upserts
from tests.cohort import write_table
from tests.support import assert_matches_sql, assert_rows_equal, settings

# Streaming source tables for each job.
SOURCES = {
    "stream_visit_intake": ["clinic_visits"],
    "stream_file_ledger": ["delivered_files"],
    "stream_conformance_monitor": ["clinic_visits"],
    "stream_hourly_vitals": ["sleep_epochs"],
    "stream_low_oxygen_episodes": ["sleep_epochs"],
    "stream_events_with_stage": ["breathing_events", "sleep_epochs"],
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


def write_landing_batch(
    source_dir: str, landing: Path, table_names: list[str], offset: int
) -> None:
    """Write every second row, starting at ``offset``, to one landing file per table."""
    for name in table_names:
        rows = pq.read_table(Path(source_dir, f"{name}.parquet"))
        (landing / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows[offset::2], landing / f"{name}.parquet" / f"half-{offset}.parquet"
        )


@pytest.mark.parametrize("name", SOURCES)
def test_stream_recovers_after_failure(spark, odd_dir, tmp_path, monkeypatch, name):
    job = discover_jobs()[name]
    landing = tmp_path / "landing"
    work_dir = str(tmp_path / "work")
    write_landing_batch(odd_dir, landing, SOURCES[name], 1)
    shutil.copy(Path(odd_dir, "codebook.parquet"), landing)
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, batch_df):
        """Simulate the worst case: fail after the batch is written but before it is committed."""
        table_existed = table.exists()
        original_upsert(table, batch_df)
        if table_existed:
            raise OSError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job(spark, str(landing), work_dir)

    write_landing_batch(odd_dir, landing, SOURCES[name], 0)
    assert_matches_sql(
        job(spark, str(landing), work_dir), odd_dir, sql_definitions()[name]
    )


def test_single_file_is_processed_exactly_once_in_multiple_batches(
    spark, odd_dir, tmp_path
):
    def list_commits():
        return sorted(
            file.name for file in (tmp_path / "progress" / "commits").glob("[0-9]*")
        )

    ledger = stream_file_ledger(spark, odd_dir, tmp_path).collect()
    initial_commits = list_commits()
    assert len(initial_commits) >= 3
    assert_rows_equal(stream_file_ledger(spark, odd_dir, tmp_path), ledger)
    assert list_commits() == initial_commits
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_running_stream_upserts_rows_from_new_files(spark, odd_dir, tmp_path):
    write_landing_batch(odd_dir, tmp_path, ["delivered_files"], 0)
    files = spark.readStream.schema(FILE_SCHEMA).parquet(
        str(tmp_path / "delivered_files.parquet")
    )
    ledger = KeyedTable(spark, tmp_path / "ledger", ["sha256"])
    query = start_upserts(file_ledger(files), ledger, str(tmp_path / "progress"))
    try:
        query.processAllAvailable()
        assert sum(row.n_deliveries for row in ledger.read().collect()) == 20
        write_landing_batch(odd_dir, tmp_path / "outside", ["delivered_files"], 1)
        staged_file = (
            tmp_path / "outside" / "delivered_files.parquet" / "half-1.parquet"
        )
        staged_file.rename(tmp_path / "delivered_files.parquet" / staged_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(ledger.read(), odd_dir, sql_definitions()["stream_file_ledger"])


def test_modified_single_file_source_is_rejected(spark, tables, tmp_path):
    visits = [{"src_row": n, "subj_id": n, "visit_no": 1} for n in range(5)]
    assert (
        stream_visit_intake(
            spark, tables(clinic_visits=visits[:2]), tmp_path / "work"
        ).count()
        == 2
    )
    with pytest.raises(SourceReplacedError, match="new output folder"):
        stream_visit_intake(spark, tables(clinic_visits=visits), tmp_path / "work")
    assert (
        stream_visit_intake(
            spark, tables(clinic_visits=visits), tmp_path / "anew"
        ).count()
        == 5
    )


@pytest.mark.parametrize("name", SOURCES)
def test_stream_starts_with_empty_source_directory(spark, odd_dir, tmp_path, name):
    for table_name in SOURCES[name]:
        (tmp_path / f"{table_name}.parquet").mkdir()
    shutil.copy(Path(odd_dir, "codebook.parquet"), tmp_path)
    assert discover_jobs()[name](spark, str(tmp_path)).collect() == []


def test_events_join_on_epoch_key_without_python_udfs(spark, odd_dir, tmp_path):
    write_landing_batch(odd_dir, tmp_path, SOURCES["stream_events_with_stage"], 0)
    events, epochs = (
        spark.readStream.schema(schema).parquet(str(tmp_path / f"{name}.parquet"))
        for name, schema in (
            ("breathing_events", EVENT_SCHEMA),
            ("sleep_epochs", STAGE_SCHEMA),
        )
    )
    joined = events_with_stage(events, epochs)
    sink = KeyedTable(spark, tmp_path / "out", ["event_id"])
    query = start_upserts(
        joined, sink, str(tmp_path / "progress"), "append", availableNow=True
    )
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "Arrow" not in plan and "Python" not in plan
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(subj_id\S* visit_no\S* epoch_no", plan
            )
        )
        == 2
    )


def test_late_events_and_epochs_are_joined_without_state_store(
    spark, schemas, tmp_path
):
    key = {"subj_id": 1, "visit_no": 1}
    landing = tmp_path / "in"
    work_dir = tmp_path / "work"

    def ingest_and_get_matched_ids(
        part: str, events: list[int], epochs: list[int]
    ) -> list[int]:
        rows_by_table = {
            "breathing_events": [
                key | {"event_id": n, "start_sec": 30.0 * n} for n in events
            ],
            "sleep_epochs": [key | {"epoch_no": n, "stage": "R"} for n in epochs],
        }
        for name, rows in rows_by_table.items():
            write_table(landing / f"{name}.parquet", part, rows, schemas[name])
        joined = discover_jobs()["stream_events_with_stage"](
            spark, str(landing), str(work_dir)
        )
        return sorted(
            row.event_id for row in joined.filter("event_id = epoch_no").collect()
        )

    assert ingest_and_get_matched_ids(
        "early", events=[1, 1, 2, 4], epochs=[1, 1, 3]
    ) == [1]
    assert ingest_and_get_matched_ids("late", events=[1, 2, 3], epochs=[1, 2, 5]) == [
        1,
        2,
        3,
    ]
    assert not (work_dir / "progress" / "state").exists()
    output_files = (work_dir / "table").rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in output_files) == 3
