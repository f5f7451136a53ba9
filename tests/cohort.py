"""A small test cohort of edge cases. All subjects and values are synthetic.

It covers null and duplicate keys, a skewed subject with a third of all rows, negative and sparse
visit and epoch numbers, and strings that are hard to quote or cast.
"""

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "clinic_visits",
    "drug_flags",
    "late_covariates",
    "right_pressures",
    "covariate_manifest",
    "mslt_diaries",
    "mailed_surveys",
    "sleep_epochs",
    "breathing_events",
    "delivered_files",
    "dictionary_files",
    "codebook",
    "drug_classes",
)
SKEWED_SUBJECT = 100_000
SKEWED_VISITS = (*range(-2, 12), *range(8_185, 8_200), *range(16_383, 900_000, 40_960))

YES_NO = ("Y", "Y", "N", "N", "N", "", " ", ".", "y", "N ", "D")
YEARS = (
    "1994",
    "1994.0",
    " 2001 ",
    "1e3",
    "+.5",
    "94?",
    "NaN",
    "1e999",
    "1f",
    "",
    "٩٤",
    "1994\n",
)
NOTES = (
    "",
    "mask",
    'said "no"',
    "a,b",
    "a\\b",
    " two\nlines ",
    "cr\r\nlf",
    "睡眠😴" * 90,
    "NA",
)
BEDTIMES = (
    "2230",
    "5",
    "0",
    "130",
    "2400",
    "2401",
    "2575",
    "23:30",
    "22300",
    " 945",
    "",
    ".",
)
CLOCK_NUMBERS = (
    630.0,
    0.0,
    5.0,
    90.0,
    120.0,
    2400.0,
    2360.0,
    6.3,
    -1.0,
    12345.0,
    1230.5,
    1.2e7,
)
STAGES = ("W", "N1", "N2", "N2", "N3", "N4", "R", "?", "", "n2", None)
SATURATIONS = (96.5, 94.0, 90.0, 89.9, 88.0, 85.5, 100.0, 0.0, 127.0, None)
KINDS = (
    "apnea",
    "hypopnea",
    "hypopnea",
    "Apnea ",
    " HYPOPNEA",
    "arousal",
    "\tapnea",
    "",
    None,
)
# This night spans the DST transition (02:00 to 03:00) in the test session's time zone.
LIGHTS_OUT = datetime(2021, 3, 13, 23, 40, 10)

_VALUE_POOLS: list[tuple[Callable[[str], bool], tuple]] = [
    (lambda name: name == "age", (0.0, 44.5, 50.0, 69.9, 70.0, 89.0, 89.5, 999.0)),
    (lambda name: name == "sex", ("M", "F", "M", "F", ".", "", "m")),
    (lambda name: name == "periods", ("regular", "irregular", "none", "None", "")),
    (lambda name: name == "apnea_treatment1", NOTES),
    (lambda name: name == "ahi", (0.0, 2.5, 5.0, 14.9, 15.0, 30.0, 61.2, -1.0)),
    (lambda name: name == "q17b_s1", (1.0, 12.0, 21.0, 22.0, 23.0, 24.0)),
    (lambda name: name.startswith("bedtime"), BEDTIMES),
    (lambda name: name.startswith(("waketime", "naptime")), CLOCK_NUMBERS),
    (lambda name: name.startswith("dr0") and name < "dr020", (0, 0, 1, 1, 9)),
    (lambda name: name.startswith("dr"), (*[0] * 40, 1)),
    (lambda name: name.startswith("q"), (0.0, 1.0, 1.0, 2.0, 2.0, 5.0, 60.0, 95.0)),
]


def _generate_value(rng: random.Random, field: pa.Field) -> object:
    """Generate a random column value, null with probability 1/8 except for ingestion timestamps."""
    if field.name == "received_at":
        return datetime(
            rng.choice([2005, 2010, 2019, 2020, 2026]), rng.choice([1, 7]), 1
        )
    if field.name == "delivered_at":
        return datetime(2025, rng.choice([2, 6, 7, 11]), 1)
    if rng.random() < 1 / 8:
        return None
    for predicate, pool in _VALUE_POOLS:
        if predicate(field.name):
            return rng.choice(pool)
    if pa.types.is_string(field.type):
        return rng.choice(YEARS if field.name.endswith("year") else YES_NO)
    if pa.types.is_date(field.type):
        return date(2008, 1, 1) + timedelta(days=100 * rng.randrange(25))
    if pa.types.is_integer(field.type):
        return rng.randrange(2008, 2016) if "_year" in field.name else rng.randrange(7)
    return rng.choice(
        [0.0, 1.005, -0.001, 120.0, 130.0, round(rng.uniform(15, 150), 1)]
    )


def _key(rng: random.Random) -> dict:
    if rng.random() < 1 / 3:
        return {"subj_id": SKEWED_SUBJECT, "visit_no": rng.choice(SKEWED_VISITS)}
    return {
        "subj_id": rng.choice([None, None, *range(1, 40)]),
        "visit_no": rng.choice([None, 0, 1, 1, 2, 3, 10]),
    }


def _generate_extract(rng: random.Random, schema: pa.Schema, n_rows: int) -> list[dict]:
    rows = [
        {**{f.name: _generate_value(rng, f) for f in schema}, **_key(rng)}
        for _ in range(n_rows)
    ]
    for row in rows[::3]:
        missing_wave = rng.choice(["_s1", "_s2", "_s3"])
        row.update(
            {
                name: None
                for name in row
                if name[0] == "q" and name.endswith(missing_wave)
            }
        )
    rows += [dict(row) for row in rows[:10]]
    row_numbers = rng.sample(range(-5, 10 * n_rows), len(rows))
    return [
        {**row, "src_row": row_number} for row, row_number in zip(rows, row_numbers)
    ]


def _generate_night(
    rng: random.Random, subject: int, visit: int, start_epoch: int, n_runs: int
) -> list[dict]:
    """Generate runs of similar epochs, with gaps and with lengths near the packing boundaries."""
    rows, epoch = [], start_epoch
    for _ in range(n_runs):
        stage = rng.choice(STAGES)
        spo2 = rng.choice(SATURATIONS)
        for _ in range(rng.choice([1, 1, 2, 3, 7, 59, 60, 61, 130])):
            rows.append(
                {
                    "subj_id": subject,
                    "visit_no": visit,
                    "epoch_no": epoch,
                    "lights_out": LIGHTS_OUT,
                    "stage": stage,
                    "spo2": spo2 if rng.random() < 0.97 else rng.choice(SATURATIONS),
                    "pulse": rng.choice([None, 55.0, 61.5, 80.1]),
                    "body_position": rng.choice(
                        ["supine", "left", "prone", "Supine", None]
                    ),
                }
            )
            epoch += 1
        epoch += rng.choice([0, 0, 0, 0, 0, 1, 60, 125])
    return rows


def _generate_epochs(rng: random.Random) -> list[dict]:
    rows = _generate_night(rng, SKEWED_SUBJECT, 1, 0, 40) + _generate_night(
        rng, SKEWED_SUBJECT, 1, 130_500, 40
    )
    for subject in range(1, 25):
        start_epoch = rng.choice([0, 0, 3, 59, 60, -70])
        rows += _generate_night(
            rng, subject, rng.choice([1, 2]), start_epoch, rng.choice([1, 2, 9])
        )
    low_spo2_row = {**rows[0], "subj_id": 77, "stage": "N2", "spo2": 85.0}
    rows += [{**low_spo2_row, "epoch_no": epoch} for epoch in range(7_100, 9_300)]
    rows += rng.sample(rows, 300) + [rows[5]] * 200
    rng.shuffle(rows)
    return rows


def _generate_events(rng: random.Random, epochs: list[dict]) -> list[dict]:
    rows = [
        {
            **epoch,
            "event_id": event_id,
            "visit_no": epoch["visit_no"] if event_id % 20 else 99,
            "start_sec": 30.0 * epoch["epoch_no"]
            + rng.choice([0, 29.9, 30, -0.5, 4_000]),
            "duration_sec": rng.choice([None, 10.0, 22.5, 61.0]),
            "kind": rng.choice(KINDS),
            "desat_pct": rng.choice([None, 2.9, 3.0, 3.9, 4.0, 8.0]),
        }
        for event_id, epoch in enumerate(rng.choices(epochs, k=600))
    ]
    for row in rows[::30]:
        row["start_sec"] = None
    return rows + rng.sample(rows, 60)


def _generate_deliveries(rng: random.Random) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "file_path": f"drop ({file_id % 3})/file {file_id}.bin",
            "delivered_at": datetime(2025, rng.choice([1, 2]), 1),
            "body": rng.choice([b"", b"a", b"a", b"a ", b"\xff\x00", bytes([file_id])]),
        }
        for file_id in rng.sample(range(100), 40)
    ]


def read_sample_schemas(sample_dir: str) -> dict[str, pa.Schema]:
    """Read the schema of each study table."""
    return {
        name: pq.read_schema(Path(sample_dir, f"{name}.parquet")) for name in TABLES
    }


def write_table(folder: Path, name: str, rows: list[dict], schema: pa.Schema) -> None:
    """Write ``rows`` as a Parquet input table, filling missing columns with null."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def read_rows(folder: str | Path, name: str) -> list[dict]:
    """Read all rows of an input table."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def write_edge_case_cohort(folder: Path, sample_dir: str, seed: int = 7) -> None:
    """Write all tables. Reference tables are copied from the sample, with edge cases added."""
    rng = random.Random(seed)
    schemas = read_sample_schemas(sample_dir)
    row_counts = {
        "clinic_visits": 300,
        "drug_flags": 200,
        "late_covariates": 200,
        "mslt_diaries": 150,
        "mailed_surveys": 70,
    }
    tables = {
        name: _generate_extract(rng, schemas[name], n_rows)
        for name, n_rows in row_counts.items()
    }
    tables["sleep_epochs"] = _generate_epochs(rng)
    tables["breathing_events"] = _generate_events(rng, tables["sleep_epochs"])
    tables["delivered_files"] = _generate_deliveries(rng)
    tables["right_pressures"] = _generate_extract(rng, schemas["right_pressures"], 200)
    tables |= {
        name: read_rows(sample_dir, name) for name in TABLES if name not in tables
    }

    tables["covariate_manifest"] += [{"id": None}, {"id": "WeightKG"}]
    tables["drug_classes"] += [
        {"drug": " dr001", "drug_class": "thyroid_med"},
        {"drug": "DR002", "parent_class": "htn_med"},
        {"drug": "dr003", "drug_class": "HTN_MED"},
        {"drug_class": "htn_med"},
    ]
    codebook = {entry["var_id"]: entry for entry in tables["codebook"]}
    codebook["sex"]["choices"].append(
        {"code": "M", "label": "listed twice, it's ${odd}"}
    )
    codebook["type_shift"]["choices"] = []
    codebook["apnea_treatment_year"]["var_type"] = "numeric"
    codebook["naptime1"]["var_type"] = "time"
    for name, rows in tables.items():
        write_table(folder, name, rows, schemas[name])
