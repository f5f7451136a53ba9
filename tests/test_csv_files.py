"""Tests for parallel reading and validation of standalone CSV files written by external tools."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from cohortloom.plans.release.verification import check_release_files
from cohortloom.sources.csv_records import extract_fields, split_records
from tests.support import assert_rows_equal, force_multiple_partitions, get_file_mtimes

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
# Synthetic field values, including quoted text that looks like CSV records.
FIELDS = (
    "",
    "12",
    " x ",
    '"',
    '""',
    "a,b",
    "\n",
    "\r\n\r\n",
    "\\",
    "睡😴",
    "\x00",
    '1,"2"\n3,4\n',
)

CODEBOOK = [
    {"var_id": "id", "var_type": "identifier"},
    {
        "var_id": "race",
        "var_type": "choices",
        "choices": [{"code": "1"}, {"code": "2"}],
    },
    {
        "var_id": "site",
        "var_type": "choices",
        "choices": [{"code": "1"}, {"code": "x"}],
    },
    {"var_id": "bed", "var_type": "time"},
    {"var_id": "note", "var_type": "text"},
    {"var_id": "loose", "var_type": "choices"},
]


def generate_csv(seed: int, n_records: int, line_end: str) -> str:
    rng, lines = random.Random(seed), []
    for record_no in range(n_records):
        fields = [
            str(record_no),
            *rng.choices(FIELDS, k=rng.choice((2, 2, 2, 2, 1, 3))),
        ]
        if record_no % 500 == 250:
            fields[-1] = "one field,\nin many ranges\n" * 400
        buffer = io.StringIO()
        quoting = rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        csv.writer(buffer, quoting=quoting).writerow(fields)
        lines.append(
            buffer.getvalue().removesuffix("\r\n") + line_end * rng.choice((1, 1, 1, 2))
        )
    return "".join(lines)


def parse_reference_records(text: str) -> list[tuple]:
    return list(enumerate(filter(None, csv.reader(io.StringIO(text, newline="")))))


def test_split_records_distributes_large_file_across_partitions(spark, table):
    text = generate_csv(1, 6_000, "\r\n")
    with force_multiple_partitions(spark):
        records_df = split_records(
            table("file_path string, body binary", ("a.CSV", text.encode()))
        )
        rows = records_df.select(
            "record_no", extract_fields(col("record")), spark_partition_id()
        )
        rows = rows.collect()
    assert_rows_equal([row[:2] for row in rows], parse_reference_records(text))
    assert len({row[2] for row in rows}) > 2


def test_validates_release_folder_of_standalone_csv_files(spark, tables, tmp_path):
    folder = tmp_path / "release" / "1.2.0"
    data_dir = tables(codebook=CODEBOOK)
    folder.mkdir(parents=True)
    (folder / "visits-dataset-1.2.0.csv").write_text(
        "id,race,site,bed,note,loose,extra\n"
        '1.0,1.0,1.0,24:00:00,"a,""b""\né",,NA\n'
        "2,too,short\n"
        "2.5,NA,x,7:00,,,\n"
        ' 4 ,3,1,,"",,\n',
        encoding="utf-8",
    )
    (folder / "clean.CSV").write_text("id\n7\n")
    (folder / "torn.csv").write_text("id\n7,8\n")
    original_mtimes = get_file_mtimes(folder)
    findings_df = check_release_files(
        spark, folder.parent, data_dir, "1.2.0", "1.2.9", tmp_path / "r"
    )
    assert_rows_equal(
        findings_df,
        [
            ("visits", "id", True, "checked", 3, 1, 3, 9, 1, 3),
            ("visits", "race", True, "checked", 3, 1, 3, 6, 2, 3),
            ("visits", "site", False, "checked", 3, 1, 3, 5, 1, 1),
            ("visits", "bed", False, "checked", 3, 1, 2, 12, 1, 3),
            ("visits", "note", False, "checked", 3, 1, 1, 7, 0, None),
            ("visits", "loose", False, "no_domain", 3, 1, 0, 0, None, None),
            ("visits", "extra", False, "undefined", 3, 1, 1, 2, None, None),
            ("clean", "id", True, "checked", 1, 0, 1, 1, 0, None),
            ("torn", "id", False, "checked", 0, 1, 0, 0, 0, None),
        ],
    )
    expected_quarantine = [("visits", 2, 3, "2,too,short"), ("torn", 1, 2, "7,8")]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/r/quarantine"), expected_quarantine
    )
    expected_verdicts = [
        ("visits", "fail", 2, 4, 1),
        ("clean", "pass", 0, 0, 0),
        ("torn", "fail", 0, 0, 1),
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/r/verdicts"), expected_verdicts)
    assert get_file_mtimes(folder) == original_mtimes
    with pytest.raises(ValueError, match="does not describe"):
        check_release_files(spark, folder.parent, data_dir, "1.2.0", "1.3.0")
    with pytest.raises(FileNotFoundError):
        check_release_files(spark, folder.parent, data_dir, "1.2.1", "1.2.1")
