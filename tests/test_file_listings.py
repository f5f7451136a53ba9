"""Tests for distributed directory listing and SAS column metadata. All files are synthetic."""

import io
import os
from datetime import date, datetime

import pandas as pd
from pyspark.sql.functions import spark_partition_id

from cohortloom.plans.intake.files import sas_file_contents
from cohortloom.plans.intake.staging import stage_extract
from cohortloom.sources import folders, listing
from cohortloom.sources.folders import read_files
from cohortloom.sources.listing import Tree
from cohortloom.sources.tables import read_table
from tests.cohort import read_rows
from tests.file_formats import build_transport_file
from tests.support import assert_rows_equal


def test_directory_tree_is_listed_and_read_on_executors(spark, tmp_path, monkeypatch):
    names = [
        f"site {a}/{b}%20é/x.json" for a in range(12) for b in ("_old", ".tmp", "[a]=*")
    ]
    names += [
        "_top.JSON",
        "deep/" * 7 + "empty.json",
        "skipped.txt",
        "folder.json/a.gz.json",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("" if "empty" in name else name, encoding="utf-8")
        os.utime(tmp_path / name, (0, 86_400.5))
    monkeypatch.setattr(listing, "FOLDERS_PER_TURN", 4)
    monkeypatch.delattr(folders, "hidden_files")

    listed = (
        Tree.at(spark, tmp_path)
        .files(spark)
        .select("name", spark_partition_id())
        .collect()
    )
    assert sorted(name for name, _ in listed) == sorted(names)
    assert len({partition_id for _, partition_id in listed}) > 2
    modified_at = datetime(1970, 1, 2, 0, 0, 0, 500_000)
    assert_rows_equal(
        read_files(spark, tmp_path, ["json"]),
        [
            (f"file:{tmp_path}/{name}", modified_at, (tmp_path / name).read_bytes())
            for name in names
            if name != "skipped.txt"
        ],
    )


def test_single_file_or_glob_falls_back_to_spark_reader(spark, tmp_path):
    (tmp_path / "a.json").write_text("{}")
    for path in (tmp_path / "a.json", tmp_path / "*.json"):
        assert_rows_equal(read_files(spark, path, ["json"]).select("body"), [(b"{}",)])


def test_sas_contents_lists_columns_and_rejects_invalid_files(spark, tables, tmp_path):
    columns = [
        ("GLUCOSE", None, " Glucose, mmol/l"),
        ("note", 3),
        ("NOTE", 5, "Notiz für uns"),
    ]
    body = build_transport_file(
        columns, [(0.0, ".", ""), (None, " a", ""), ("A", "", ""), (1.0, "", "")]
    )
    bodies = {
        "a.xpt": body,
        "b.XPT": body,
        "cut.xpt": body[:-30],
        "none.xpt": b"",
        "a.csv": body,
    }
    data_dir = tables(
        delivered_files=[
            {"file_id": file_id, "file_path": path, "body": content}
            for file_id, (path, content) in enumerate(bodies.items())
        ],
        codebook=[{"var_id": "glucose", "display_name": "Glucose, mg/dl"}],
    )
    expected_columns = [
        (1, "GLUCOSE", "number", 8, " Glucose, mmol/l", "Glucose, mg/dl", 4, 2),
        (2, "note", "text", 3, None, None, 4, 2),
        (3, "NOTE", "text", 5, "Notiz für uns", None, 4, 0),
    ]
    contents = sas_file_contents(spark, data_dir, tmp_path / "out")
    assert_rows_equal(
        contents, [(file_id, *row) for file_id in (0, 1) for row in expected_columns]
    )
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected").select(
        "file_id", "problem"
    )
    truncation_error = "cannot be decoded: the observations are cut short"
    assert_rows_equal(rejected, [(2, truncation_error), (3, "the file is empty")])


def test_sas_column_metadata_matches_pandas(spark, sample_dir):
    contents = sas_file_contents(spark, sample_dir).collect()
    file_ids = {row.file_id for row in contents}
    type_map = {"numeric": "number", "char": "text"}
    expected = [
        (file["file_id"], position, field["name"].decode(), type_map[field["ntype"]])
        + (field["field_length"], field["label"].decode() or None)
        for file in read_rows(sample_dir, "delivered_files")
        if file["file_id"] in file_ids
        for position, field in enumerate(
            pd.read_sas(io.BytesIO(file["body"]), format="xport", iterator=True).fields,
            start=1,
        )
    ]
    assert any(row.file_label for row in contents)
    assert_rows_equal([row[:6] for row in contents], expected)


def test_staging_preserves_labels_and_full_date_range(spark, tmp_path):
    max_day, min_day = ((day - date(1960, 1, 1)).days for day in (date.max, date.min))
    files = {
        "a": ("Day seen", [max_day, min_day]),
        "b": ("Day seen", [max_day + 1]),
        "c": ("Day", [1e30]),
    }
    (tmp_path / "source").mkdir()
    for name, (label, days) in files.items():
        columns = [("ID", None, "Person"), ("seen", None, label), ("x", None)]
        body = build_transport_file(columns, [(1, day, 1) for day in days])
        (tmp_path / "source" / f"{name}.xpt").write_bytes(body)
    schema = "id double, seen date, x int"
    rename_map = {"id": "subj_id"}
    stage_extract(spark, tmp_path / "source", tmp_path, "t", schema, rename_map)
    staged = read_table(spark, tmp_path, "t")
    labels = [field.metadata.get("label") for field in staged.schema]
    assert labels == ["Person", "Day seen", None, None]
    assert_rows_equal(
        staged.select("seen"), [(date.max,), (date.min,), (None,), (None,)]
    )
    invalid_dates = spark.read.parquet(f"{tmp_path}/staging/t/undated").select(
        "column_name", "value"
    )
    assert_rows_equal(invalid_dates, [("seen", f"{max_day + 1}.0"), ("seen", "1.0E30")])
