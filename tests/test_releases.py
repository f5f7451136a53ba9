"""Test release job outputs and behaviour on reruns or after an interruption."""

import csv
import math
import random
import re
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from cohortloom.plans.harmonize.jobs import compare_legacy_with_current
from cohortloom.plans.quality.audits import (
    discarded_visit_rows,
    quarantine_invalid_visits,
)
from cohortloom.plans.release import legacy
from cohortloom.sources.snapshots import read_snapshots
from cohortloom.study import TEXT_YEARS
from tests.cohort import read_rows
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
)

NUMERIC_YEARS = {
    "1994": 1994.0,
    "1994.0": 1994.0,
    " 2001 ": 2001.0,
    "1e3": 1000.0,
    "+.5": 0.5,
}


def records(folder: Path) -> list[dict[str, str]]:
    """Read a dataset's CSV part files in filename order, using a parser independent of Spark."""
    rows = []
    for part_file in sorted(folder.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as stream:
            rows += csv.DictReader(stream)
    return rows


def get_visit_key(row: dict) -> tuple:
    return row["subj_id"], row["visit_no"]


def read_cleaned_rows(data_dir: str, name: str) -> list[dict]:
    rows = sorted(read_rows(data_dir, name), key=lambda row: row["src_row"])
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]


def read_first_rows_by_key(data_dir: str, name: str) -> dict[tuple, dict]:
    return {
        get_visit_key(row): row for row in reversed(read_cleaned_rows(data_dir, name))
    }


def reference_main_dataset(data_dir: str) -> list[list]:
    manifest = {
        (entry["id"] or "").lower()
        for entry in read_rows(data_dir, "covariate_manifest")
    }
    covariates = read_cleaned_rows(data_dir, "late_covariates")
    drugs = read_first_rows_by_key(data_dir, "drug_flags")
    covariate_cols = [name for name in covariates[0] if name in manifest]
    rows = []
    for key, visit in read_first_rows_by_key(data_dir, "clinic_visits").items():
        visit |= {name: NUMERIC_YEARS.get(visit[name]) for name in TEXT_YEARS}
        del visit["src_row"], visit["received_at"]
        flags = [drugs.get(key, {}).get(f"dr{number:03}") for number in range(1, 323)]
        for covariate_row in [
            row for row in covariates if get_visit_key(row) == key
        ] or [{}]:
            rows.append(
                [*visit.values(), *flags, *map(covariate_row.get, covariate_cols)]
            )
    return rows


def expected_summary(dataset: str, subjects: list, n_columns: int) -> tuple:
    return dataset, len(subjects), n_columns, len(set(subjects) - {None})


def test_legacy_release_writes_datasets_archive_and_reports(
    spark, odd_dir, small_dir, tmp_path
):
    legacy.legacy_release_build(spark, small_dir, tmp_path, run_date=date(2024, 7, 1))
    summary_df = legacy.legacy_release_build(
        spark, odd_dir, tmp_path, run_date=date(2024, 7, 1)
    )

    visits = read_first_rows_by_key(odd_dir, "clinic_visits")
    diaries = read_first_rows_by_key(odd_dir, "mslt_diaries")
    female_keys = {key for key, visit in visits.items() if visit["sex"] == "F"}
    datasets = [
        ("main", visits, 392),
        ("mslt", diaries, 41),
        ("harmonized", visits, 22),
    ]
    expected = [
        (
            *expected_summary(name, [subj for subj, _ in keys], n_cols),
            len(female_keys & keys.keys()),
        )
        for name, keys, n_cols in datasets
    ]
    assert_rows_equal(summary_df, expected)

    reports_dir = tmp_path / "0.7.0" / "reports"
    labels = {
        entry["var_id"]: entry["display_name"]
        for entry in read_rows(odd_dir, "codebook")
    }
    for name, keys, n_cols in datasets[:2]:
        counts_df = (
            read_snapshots(spark, tmp_path / "tables", name).groupBy("snapshot").count()
        )
        assert_rows_equal(counts_df, [("current", len(keys)), ("20240701", len(keys))])
        contents = spark.read.parquet(str(reports_dir / f"{name}-contents")).collect()
        assert len(contents) == n_cols
        assert all(row.label == labels.get(row.column_name) for row in contents)
    assert spark.read.parquet(str(reports_dir / "numeric-summary")).count() == 15
    frequencies_df = spark.read.parquet(str(reports_dir / "frequency-tables"))
    assert frequencies_df.agg(F.sum("n")).first()[0] == 5 * len(visits)

    csv_rows = records(tmp_path / "0.7.0" / "harmonized-dataset-0.7.0")
    keys = [
        [float(part or -math.inf) for part in get_visit_key(record)]
        for record in csv_rows
    ]
    assert keys == sorted(keys)


def test_release_comparison_reports_changed_values(spark, tables):
    common = {"visit_no": 1, "race": 5, "smoke": "N"}
    visits = [
        {"src_row": 1, "subj_id": 1, "age": 50.125, **common},
        {"src_row": 2, **common},
    ]
    data_dir = tables(
        clinic_visits=visits, mailed_surveys=[{"src_row": 1, "q23_s1": 40}]
    )
    assert_rows_equal(
        legacy.compare_published_releases(spark, data_dir),
        [
            (1, 1, "changed", "std_age", 50.13, 50.125, None, None),
            (None, 1, "changed", "std_age_gt89", None, None, "no", None),
        ],
    )


def test_profile_comparison_reports_every_shared_column(spark, odd_dir, tmp_path):
    diffs = compare_legacy_with_current(spark, odd_dir, tmp_path)
    report = spark.read.parquet(str(tmp_path / "cells_per_column"))
    assert report.count() == 20
    assert_rows_equal(
        report.filter("n_differing > 0"), diffs.groupBy("variable").count().collect()
    )


def test_union_of_passed_and_quarantined_rows_equals_input(spark, small_dir, tmp_path):
    quarantine_invalid_visits(spark, small_dir, tmp_path)
    passed, failed = (
        spark.read.parquet(str(tmp_path / name)) for name in ("passed", "quarantine")
    )
    assert not passed.isEmpty() and not failed.isEmpty()
    input_rows = [row.values() for row in read_rows(small_dir, "clinic_visits")]
    assert_rows_equal(passed.union(failed.drop("failed_checks")), input_rows)


def test_discarded_rows_include_only_conflicting_duplicates(spark, odd_dir):
    deduped = read_first_rows_by_key(odd_dir, "clinic_visits")
    metadata_mask = {"src_row": None, "received_at": None}
    rows = read_cleaned_rows(odd_dir, "clinic_visits")
    expected = [
        row.values()
        for row in rows
        if row | metadata_mask != deduped[get_visit_key(row)] | metadata_mask
    ]
    assert 0 < len(expected) < len(rows) - len(deduped)
    assert_rows_equal(discarded_visit_rows(spark, odd_dir), expected)
