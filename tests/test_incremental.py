"""Tests for incremental processing: bucketed extracts, range checksums and partition refresh."""

import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from cohortloom.operators import checksums, compare
from cohortloom.operators.checksums import KeyRanges, BitmapFilter
from cohortloom.operators.compare import diff_releases
from cohortloom.plans.release.datasets import visits_with_drugs
from cohortloom.plans.release.refresh import refresh_main_dataset
from cohortloom.plans.release.staged import staged_extracts, staged_visit_records
from cohortloom.sources.buckets import read_bucketed
from cohortloom.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    count_shuffled_rows,
    get_file_mtimes,
)

KEY = ["subj_id", "visit_no"]


def test_only_changed_extracts_are_restaged(spark, table, tmp_path):
    def append_extract(name: str, column: str, *rows: tuple) -> None:
        extract = table(
            f"src_row long, subj_id long, visit_no long, {column} int", *rows
        )
        extract.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    def stage_and_join() -> list:
        extracts = {name: read_table(spark, tmp_path, name) for name in names}
        joined = visits_with_drugs(
            *staged_extracts(extracts, tmp_path, tmp_path / "s").values()
        )
        assert "Exchange" not in get_final_plan(joined)
        return joined.drop("src_row").collect()

    names = ("clinic_visits", "drug_flags")
    append_extract(
        names[0],
        "age",
        (2, 1, 1, 50),
        (1, 1, 1, 40),
        (3, None, 1, 60),
        (4, 1, None, 70),
    )
    append_extract(names[1], "dr001", (5, None, 1, 1), (6, 1, 1, 0))
    assert_rows_equal(
        stage_and_join(), [(1, 1, 40, 0), (None, 1, 60, 1), (1, None, 70, None)]
    )
    mtimes_before = get_file_mtimes(tmp_path / "s" / "clinic_visits")
    append_extract(names[1], "dr001", (1, 1, 1, 9))
    assert_rows_equal(
        stage_and_join(), [(1, 1, 40, 9), (None, 1, 60, 1), (1, None, 70, None)]
    )
    assert get_file_mtimes(tmp_path / "s" / "clinic_visits") == mtimes_before
    with pytest.raises(FileNotFoundError):
        read_bucketed(spark, tmp_path / "s", "mslt_diaries")


def test_diff_shuffle_scales_with_changes_not_table_size(spark):
    def measure_shuffle(n_rows: int, n_changes: int) -> int:
        # Skew the data so that one subject has a third of the rows.
        key_exprs = (
            "if(id % 3 = 0, -1, id) AS subj_id",
            "if(id % 3 = 0, id, 1) AS visit_no",
        )
        old = spark.range(n_rows).selectExpr(*key_exprs, "id AS value")
        delta = expr(f"value % 100 = 0 AND value < {100 * n_changes}").cast("int")
        diff = diff_releases(old, old.withColumn("value", col("value") + delta), KEY)
        assert len(diff.collect()) == n_changes
        return count_shuffled_rows(diff)

    baseline = measure_shuffle(20_000, 5)
    assert measure_shuffle(200_000, 5) == baseline < 300
    assert (
        measure_shuffle(20_000, 0) == 0
        and 5 * baseline < measure_shuffle(20_000, 50) < 15 * baseline
    )


def test_checksum_pruning_preserves_diff_results(table, monkeypatch):
    rng = random.Random(3)
    schema = "subj_id long, visit_no string, a double, b double, c string"
    numbers = (None, 0.0, 1.0, 1 + 1e-12, float("inf"))
    strings = (None, "", "x")

    def make_row(subject: int | None) -> tuple:
        return (
            subject,
            rng.choice(strings),
            *rng.choices(numbers, k=2),
            rng.choice(strings),
        )

    new = [make_row(subject) for subject in (None, 2**62, *range(-4_000, 4_000, 7))]
    old = [row if rng.random() < 0.9 else make_row(row[0]) for row in new[2:]]
    old += rng.sample(old, 30) + [(2**62 + 1, *new[1][1:])]
    # Cover values that are only swapped, within a row or between two keys in the same range.
    old += [
        (9_000, "x", 1.0, None, "x"),
        (9_104, "x", 1.0, 1.0, "x"),
        (9_105, "x", 2.0, 1.0, "x"),
    ]
    new += [
        (9_000, "x", None, 1.0, "x"),
        (9_104, "x", 2.0, 1.0, "x"),
        (9_105, "x", 1.0, 1.0, "x"),
    ]
    pruned = diff_releases(table(schema, *old), table(schema, *new), KEY).collect()
    monkeypatch.setattr(compare, "in_changed_ranges", lambda old, new, *_: (old, new))
    assert_rows_equal(
        pruned, diff_releases(table(schema, *old), table(schema, *new), KEY).collect()
    )
    assert {2**62, 9_000, 9_104, 9_105} <= {row.subj_id for row in pruned}


def test_undersized_bitmap_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(checksums, "_SIEVE_WORDS", 4)
    filtered = BitmapFilter(spark.range(-50, 50), col("id")).filter(
        spark.range(-500, 500), col("id")
    )
    assert (
        set(range(-50, 50))
        < {row.id for row in filtered.collect()}
        < set(range(-500, 500))
    )


def test_key_ranges_follow_key_order(table):
    values = (-(2**63), -5, 0, 3, 2**63 - 1, None)
    keys = [(subject, visit) for subject in values for visit in values]
    df = table("subj_id long, visit_no long", *keys)
    ranges = KeyRanges.of(df, KEY, 4)
    range_id_by_key = {
        row[:2]: row[2] for row in df.select("*", ranges.number()).collect()
    }
    range_ids = [range_id_by_key[key] for key in keys]
    labels = ranges.labels([df])
    assert range_ids == sorted(range_ids) and range_ids[-1] == len(labels) - 1 > 3
    assert labels == sorted(set(labels))


def parts(root: Path) -> dict[str, bytes]:
    """Return the headerless CSV records of each main dataset partition, in file name order."""
    records_by_partition = defaultdict(bytes)
    for file in sorted(root.glob("0.8.0/main-dataset-0.8.0/*.csv")):
        records_by_partition[
            file.name.rpartition("-")[0]
        ] += file.read_bytes().partition(b"\n")[2]
    return records_by_partition
