"""Job tests using small synthetic inputs and hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from cohortloom.jobs import discover_jobs
from tests.support import assert_rows_equal

KEY = ("subj_id", "visit_no")


@pytest.fixture
def run(spark, tables):
    """Return a function that runs a named job on row lists, assigning ``src_row`` in list order."""

    def run_job(name, **rows_by_table):
        indexed_rows = {
            table: [{"src_row": index, **row} for index, row in enumerate(rows)][::-1]
            for table, rows in rows_by_table.items()
        }
        return discover_jobs()[name](spark, tables(**indexed_rows))

    return run_job


def visit(subject, number=1, **values):
    return {"subj_id": subject, "visit_no": number, **values}


def day(number):
    return date(2010, 1, 1) + timedelta(number)


def make_night_epochs(subject, stages, **series):
    """Build epoch rows numbered from 0, duplicating the first row. "-" marks a missing epoch."""
    epochs = [
        visit(
            subject,
            epoch_no=n,
            stage=stage,
            **{name: values[n] for name, values in series.items()},
        )
        for n, stage in enumerate(stages.split())
        if stage != "-"
    ]
    return [epochs[0], *epochs]


def make_events(subject, fields, *rows):
    """Build breathing event rows, duplicating the first row."""
    events = [
        visit(subject, event_id=100 * subject + n, **dict(zip(fields.split(), row)))
        for n, row in enumerate(rows)
    ]
    return [events[0], *events]


CODED_VISITS = [
    visit(
        100_000,
        age=89.0,
        sex="M",
        race=0,
        smoke="Y",
        smoke_curr="Y",
        bmi=1.005,
        ahi=1.005,
    ),
    visit(100_000, age=20.0, sex="F"),
    visit(2, age=89.5, sex="F", race=1, smoke="N", smoke_curr="Y", ahi=-0.001),
    visit(3, age=0.5, sex=".", race=2, smoke="Y", smoke_curr="N", ahi=1234.0),
    visit(4, sex="m", race=3, smoke="N ", smoke_curr="y"),
    visit(5, sex="", race=4, smoke_curr="Y"),
    visit(6, None, race=5),
    visit(None),
]
LABELS = (
    "std_age",
    "std_age_gt89",
    "std_sex",
    "std_race",
    "std_current_smoker",
    "std_ever_smoker",
)


def test_harmonize_clinic_visits(run):
    result = run("harmonize_clinic_visits", clinic_visits=CODED_VISITS)
    assert_rows_equal(
        result.select("subj_id", *LABELS),
        [
            (100_000, 89.0, "no", "male", "asian", "yes", "yes"),
            (2, 90.0, "yes", "female", "black or african american", "no", "no"),
            (3, 0.5, "no", "not reported", "hispanic", "no", "yes"),
            (4, None, None, None, "american indian or alaska native", None, None),
            (5, None, None, None, None, "yes", None),
            (6, None, None, None, "white", None, None),
            (None,) * 7,
        ],
    )
    assert_rows_equal(
        result.filter("subj_id IN (6, 100000)").select(
            "std_visit", "std_file_prefix", "std_ahi"
        ),
        [("1", "cohort-visit1-100000", 1.005), (None, None, None)],
    )


def test_legacy_harmonized_dataset(run):
    result = run("legacy_harmonized_dataset", clinic_visits=CODED_VISITS)
    not_reported = "not reported"
    assert_rows_equal(
        result.select("subj_id", *LABELS, "std_ahi"),
        [
            (100_000, "89.00", "no", "male", "asian", "yes", "yes", "1.01"),
            (
                2,
                "90.00",
                "yes",
                "female",
                "black or african american",
                "no",
                "no",
                "0.00",
            ),
            (3, "0.50", "no", not_reported, "hispanic", "no", "yes", "1234.00"),
            (
                4,
                None,
                "no",
                None,
                "american indian or alaska native",
                not_reported,
                not_reported,
                None,
            ),
            (5, None, "no", None, None, "yes", not_reported, None),
            (6, None, "no", None, "white", not_reported, not_reported, None),
            (None, None, "no", None, not_reported, not_reported, not_reported, None),
        ],
    )
    assert result.filter("subj_id = 100000").first().std_bmi == "1.0050000"


def test_apnea_hypopnea_index(run):
    fields = "kind desat_pct duration_sec"
    events = [
        ("Apnea ", None, 10),
        ("hypopnea", 4, 30),
        ("hypopnea", 4.5, None),
        ("HYPOPNEA", 3, 99),
    ]
    events += [("hypopnea", 2.9, 99), ("hypopnea", None, 99), ("arousal", 9, 99)]
    result = run(
        "respiratory_index",
        sleep_epochs=[
            *make_night_epochs(1, "N2 N1 W ? N4 R"),
            *make_night_epochs(2, "W"),
            *make_night_epochs(3, "R"),
        ],
        breathing_events=[
            *make_events(1, fields, *events),
            *make_events(2, fields, events[0]),
            *make_events(9, fields, events[0]),
        ],
    )
    assert_rows_equal(
        result,
        [
            (1, 1, 4, 3, 120.0, 90.0, 20.0),
            (2, 1, 1, 1, None, None, 10.0),
            (3, 1, 0, 0, 0.0, 0.0, None),
        ],
    )


def test_respiratory_index_by_stage_and_position(run):
    events = [
        (0, "apnea", 0),
        (29.9, "hypopnea", 4),
        (10, "hypopnea", 3.9),
        (30, "apnea", 0),
    ]
    events += [(90, "apnea", 0), (-0.1, "apnea", 0), (None, "apnea", 0)]
    result = run(
        "respiratory_index_by_stage",
        sleep_epochs=make_night_epochs(
            1,
            "R N1 N3 W R",
            body_position=["supine", "left", "prone", "left", "Supine"],
        ),
        breathing_events=make_events(1, "start_sec kind desat_pct", *events),
    )
    assert_rows_equal(
        result.drop(*KEY),
        [
            ("rem", "supine", 0.5, 2, 240.0),
            ("nrem", "other", 1.0, 1, 60.0),
            ("rem", "unknown", 0.5, 0, 0.0),
        ],
    )


def test_oxygen_summary(run):
    epochs = make_night_epochs(
        1, "N2 N2 R N3 W N2 N2 N2", spo2=[80, 90, 100, 94, 70, 0, 127, None]
    )
    result = run(
        "oxygen_summary", sleep_epochs=epochs + make_night_epochs(2, "W", spo2=[95])
    )
    assert_rows_equal(
        result, [(1, 1, 4, 91.0, 80.0, 25.0), (2, 1, 0, None, None, None)]
    )


def test_sleep_bouts(run):
    result = run(
        "sleep_fragmentation",
        sleep_epochs=make_night_epochs(1, "N1 N2 N2 R W N2 ? N2 - W N3 N4")
        + make_night_epochs(2, "W"),
    )
    assert_rows_equal(result, [(1, 1, 4, 2.0, 1.0, 1, 3), (2, 1, 0, None, None, 0, 0)])


def test_stage_transitions(run):
    result = run(
        "stage_transition_rates",
        sleep_epochs=make_night_epochs(1, "W W N1 W W ? N1 - R")
        + make_night_epochs(2, "R R"),
        clinic_visits=[
            visit(1, 1, sex="."),
            visit(1, 7, sex="F"),
            visit(1, 2, sex="M"),
        ],
    )
    assert_rows_equal(
        result,
        [
            ("F", "W", "W", 2, 2 / 3),
            ("F", "W", "N1", 1, 1 / 3),
            ("F", "N1", "W", 1, 1.0),
            ("unknown", "R", "R", 1, 1.0),
        ],
    )


def test_recording_quality(run):
    epochs = make_night_epochs(
        1, "- - W ? - n2 R", spo2=[0, 0, 100, 127, 0, None, 95]
    ) + make_night_epochs(2, "W", spo2=[0])
    assert_rows_equal(
        run("recording_quality_audit", sleep_epochs=epochs),
        [(1, 1, 4, 1, 3, 2, 2, 2), (2, 1, 1, 1, 0, 0, 0, 1)],
    )


def make_hypertension_visits(subject, baseline_ahi, *responses):
    """Build a subject's visit rows from (day offset, hypertension answer) pairs."""
    return [
        visit(
            subject,
            n,
            study_date=None if day_offset is None else day(day_offset),
            hypertension_ynd=answer,
            ahi=baseline_ahi if n == 1 else 99,
        )
        for n, (day_offset, answer) in enumerate(responses, 1)
    ]


def test_incident_conditions(run):
    visits = make_hypertension_visits(
        1, 0, (0, "N"), (10, "y"), (20, "Y"), (30, "N")
    ) + make_hypertension_visits(2, 0, (None, "N"), (5, "Y"))
    visits += (
        make_hypertension_visits(3, 0, (9, "N"), (2, "N"))
        + make_hypertension_visits(3, 0, (0, "Y"))
        + make_hypertension_visits(None, 0, (0, "Y"))
    )
    assert_rows_equal(
        run("incident_conditions", clinic_visits=visits).drop("diagnosis"),
        [(1, "incident", 1, 3, 20), (2, "prevalent", 2, 2, 0), (3, "free", 1, 2, -7)],
    )


def test_survival_curve(run):
    outcomes = [(10, "Y"), (10, "N"), (20, "N"), (30, "Y"), (40, "Y"), (0, "Y")]
    visits = [
        row
        for subject, outcome in enumerate(outcomes)
        for row in make_hypertension_visits(subject, 4.9, (0, "N"), outcome)
    ]
    for subject, ahi in enumerate([5, 15, 30, None], 10):
        visits += make_hypertension_visits(subject, ahi, (0, "N"), (7, "Y"))
    assert_rows_equal(
        run(
            "hypertension_free_survival",
            clinic_visits=visits + make_hypertension_visits(20, 1, (0, "Y"), (9, "Y")),
        ),
        [
            ("none", 10, 5, 1, 0.8),
            ("none", 30, 2, 1, 0.4),
            ("none", 40, 1, 1, 0.0),
            *((severity, 7, 1, 1, 0.0) for severity in ("mild", "moderate", "severe")),
        ],
    )


def test_prevalence_with_subtotals(run):
    visits = [
        visit(1, 1),
        visit(1, 2, ahi=5, sex="M", age=50, bmi=30),
        visit(1, 3, ahi=80),
    ]
    visits += [
        visit(2, ahi=15, sex="M", age=70, bmi=30),
        visit(3, ahi=1, sex="m", bmi=24.9),
    ]
    result = run("apnea_prevalence_cube", clinic_visits=visits)
    assert result.count() == 19
    assert_rows_equal(
        result.filter("bmi_group = 'all'").drop("bmi_group"),
        [
            ("all", "all", 3, 200 / 3, 100 / 3, 7.0),
            ("male", "all", 2, 100.0, 50.0, 10.0),
            ("unknown", "all", 1, 0.0, 0.0, 1.0),
            *((sex, "50_to_69", 1, 100.0, 0.0, 5.0) for sex in ("male", "all")),
            *((sex, "70_up", 1, 100.0, 100.0, 15.0) for sex in ("male", "all")),
            *((sex, "unknown", 1, 0.0, 0.0, 1.0) for sex in ("unknown", "all")),
        ],
    )


def test_retention(run):
    visits = [
        visit(1, 1, vst_year=2000),
        visit(1, 3, vst_year=2008),
        visit(1, 1, vst_year=1990),
    ]
    visits += [
        visit(2, 3, vst_year=2000),
        visit(3, 1),
        visit(3, 2, vst_year=2004),
        visit(None),
    ]
    assert_rows_equal(
        run("cohort_retention", clinic_visits=visits),
        [
            (2000, 1, 2, 1, 50.0),
            (2000, 3, 2, 2, 100.0),
            (None, 1, 1, 1, 100.0),
            (None, 2, 1, 1, 100.0),
        ],
    )


def test_flags_inconsistencies_across_visits(run):
    histories = {
        1: ("sex", "MF"),
        2: ("race", [0, None, 5]),
        3: ("age", [50, None, 49.9]),
        4: ("smoke", "NYN"),
    }
    histories |= {5: ("sex", "Mf"), 6: ("age", [50, 50]), 7: ("smoke", "NY")}
    visits = [
        visit(subject, n, **{name: value})
        for subject, (name, values) in histories.items()
        for n, value in enumerate(values)
    ]
    assert_rows_equal(
        run("subject_consistency_audit", clinic_visits=[*visits, visit(6, 1, age=1)]),
        [
            (1, 2, True, False, False, False),
            (2, 3, False, True, False, False),
            (3, 3, False, False, True, False),
            (4, 3, False, False, False, True),
        ],
    )


def test_response_patterns(run):
    surveys = [
        visit(1, agency=7, q21_s1=0, q39_s3=150),
        visit(1, agency=7, q22_s2=1),
        visit(None, agency=7),
    ]
    surveys += [
        visit(2, agency=7, q1_s1=1),
        *(visit(n, agency=7, q25_s1=1, q18_s3=1) for n in (3, 4)),
    ]
    assert_rows_equal(
        run("survey_nonresponse", mailed_surveys=[*surveys, visit(5, q27_s2=1)]),
        [(7, "101", 3, 75.0), (7, "000", 1, 25.0), (None, "010", 1, 100.0)],
    )


def test_matches_survey_waves_to_nearest_clinic_visit(run):
    waves = {"survey_year_s1": 2000, "q24a_s1": 5, "q24b_s1": 10, "q25_s1": 196}
    waves |= {"survey_year_s2": 2005, "q26a_s2": 5, "q26b_s2": 10, "q27_s2": 196}
    waves |= {"survey_year_s3": 2002, "q38a_s3": 0, "q38b_s3": 0, "q39_s3": 196}
    visits = [
        visit(1, 1, vst_year=2000),
        visit(1, 3, vst_year=1998, bmi=27),
        visit(1, 2, vst_year=2002, bmi=29),
    ]
    result = run(
        "survey_clinic_agreement",
        mailed_surveys=[visit(1, **waves)],
        clinic_visits=visits,
    )
    assert_rows_equal(result, [(1, "S1", 2, 2, 28.12, 29.0)])


def test_flags_outliers_outside_iqr_bounds(run):
    visits = [
        visit(n, bmi=bmi)
        for n, bmi in enumerate([7.9, 8, 20, 21, 22, 23, 24, 36, 36.1, None])
    ]
    assert_rows_equal(
        run("extreme_value_flags", clinic_visits=[*visits, visit(3, bmi=999)]),
        [(0, 1, "bmi", 7.9, 8.0, 36.0), (8, 1, "bmi", 36.1, 8.0, 36.0)],
    )


def test_histograms(run):
    visits = [
        visit(n, 1, bmi=bmi, age=40) for n, bmi in enumerate([20, 21.9, 22, None])
    ] + [visit(0, 2, bmi=44)]
    codebook = [{"var_id": name, "var_type": "numeric"} for name in ("bmi", "age")]
    assert_rows_equal(
        run(
            "variable_histograms",
            clinic_visits=[*visits, visit(0, 1, bmi=0)],
            codebook=codebook,
        ),
        [
            ("bmi", 1, 1, 20.0, 22.0, 2),
            ("bmi", 1, 2, 22.0, 24.0, 1),
            ("bmi", 2, 12, 42.0, 44.0, 1),
            ("age", 1, 1, 40.0, 40.0, 4),
        ],
    )


def test_code_usage(run):
    choices = [{"code": "M", "label": "Male"}, {"code": "F", "label": "Female"}]
    result = run(
        "code_list_usage",
        clinic_visits=[visit(1, sex=sex) for sex in ("M", "M", "m", "", None)],
        codebook=[{"var_id": "sex", "var_type": "choices", "choices": choices}],
        **dict.fromkeys(["drug_flags", "late_covariates", "mslt_diaries"], []),
    )
    expected = [("M", "Male", True, 2), ("F", "Female", True, 0), ("m", None, False, 1)]
    assert_rows_equal(result, [("clinic_visits", "sex", *row) for row in expected])


def test_join_coverage(run):
    empty_tables = [
        "late_covariates",
        "mslt_diaries",
        "sleep_epochs",
        "breathing_events",
    ]
    result = run(
        "join_coverage_audit",
        clinic_visits=[visit(1), visit(1), visit(2), visit(None)],
        drug_flags=[visit(1), visit(1), visit(1, 2), visit(None), visit(9)],
        **dict.fromkeys(empty_tables, []),
    )
    assert_rows_equal(
        result,
        [
            ("drug_flags", 4, 2, 1, 1, 2, 3),
            *((name, 0, 0, 0, 3, 0, 0) for name in empty_tables),
        ],
    )


def test_small_cell_risk(run):
    visits = [
        visit(n, age=45 + n, sex="F", race=5, vst_year=2000 + n) for n in range(5)
    ]
    visits += [
        visit(10 + n % 4, n, age=89.5 + n, sex="" if n else None, vst_year=1999)
        for n in range(6)
    ]
    assert_rows_equal(
        run(
            "small_cell_risk",
            clinic_visits=[*visits, visit(20, age=89, sex="F"), visit(None)],
        ),
        [(90, None, None, 1990, 4, 6), (85, "F", None, None, 1, 1)],
    )


def test_diary_summary_handles_nights_spanning_midnight(run):
    week = {"bedtime1": "2230", "waketime1": 630.0, "bedtime2": "5", "waketime2": 705.0}
    week |= {"bedtime3": "23:30", "waketime3": 700.0, "min_n1": 400.0, "min_n3": 300.0}
    diaries = [
        visit(1, **week, naptime1=90.0, naptime7=120.0),
        visit(1, min_n1=1.0),
        visit(None),
    ]
    expected = [(1, 1, 2, 450.0, 350.0, 210.0), (None, 1, 0, None, None, None)]
    assert_rows_equal(run("diary_sleep_summary", mslt_diaries=diaries), expected)


def test_changes_are_relative_to_previous_visit(run):
    visits = [
        visit(1, 1, study_date=day(0), bmi=25.0, ahi=4.0),
        visit(1, 3, study_date=day(1_461), ahi=10.0),
        visit(1, 4, study_date=day(1_461), bmi=27.0, ahi=9.0),
        visit(1, None, ahi=1.0),
    ]
    expected = [(1, 3, 1, 4.0, None, 6.0, 1.5), (1, 4, 3, 0.0, None, -1.0, None)]
    assert_rows_equal(run("visit_to_visit_change", clinic_visits=visits), expected)


def test_coercion_failures_are_counted_after_deduplication(run):
    years = [(1, "unk"), (1, "94?"), (2, "unk"), (3, "1994.0"), (4, ""), (5, "NaN")]
    visits = [visit(subject, apnea_year=year) for subject, year in years]
    diaries = [visit(1, bedtime1="2400", bedtime2="2401", bedtime3="22300")]
    expected = [
        ("apnea_year", "unk", 2),
        ("apnea_year", "NaN", 1),
        ("bedtime2", "2401", 1),
    ]
    assert_rows_equal(
        run("coercion_loss_report", clinic_visits=visits, mslt_diaries=diaries),
        expected,
    )


def test_conflicting_answers_pivot_to_null(run):
    surveys = [
        {"subj_id": 1, "q1_s1": 1.0, "q14_s1": 20.0, "q13_s2": 30.0},
        {"subj_id": 1, "q1_s1": 2.0, "q14_s1": 20.0, "q14i_s3": 1.0},
        {"subj_id": None, "q1_s1": 1.0},
    ]
    expected = [
        (1, "S1", None, 20.0, None, None, None, 1),
        (1, "S2", None, 30.0, None, None, None, 0),
        (1, "S3", None, None, None, None, 1.0, 0),
    ]
    assert_rows_equal(run("survey_waves_wide", mailed_surveys=surveys), expected)


def test_statistics_by_visit_have_exact_medians(run):
    visits = [
        visit(subject, bmi=bmi)
        for subject, bmi in enumerate([20.0, 22.0, 26.0, 40.0, None])
    ]
    codebook = [
        {"var_id": name, "var_type": "numeric"} for name in ("bmi", "apnea_year")
    ]
    result = run(
        "variable_stats_by_visit",
        clinic_visits=[*visits, visit(1, 2)],
        codebook=codebook,
    )
    assert_rows_equal(
        result,
        [("bmi", 1, 4, 1, 27.0, 24.0, 20.0, 40.0), ("bmi", 2, 0, 1, *[None] * 4)],
    )


def test_baseline_extract_distinguishes_no_drugs_from_missing_drug_record(run):
    visits = [visit(1, sex=""), visit(2, sex="F"), visit(None, sex="M"), visit(3, 2)]
    drugs = [
        visit(1, dr210=1, dr001=1, dr002=9),
        visit(1, dr003=1),
        visit(None, dr001=0),
    ]
    result = run("baseline_visit_extract", clinic_visits=visits, drug_flags=drugs)
    expected = [(1, None, "dr001;dr210"), (2, "F", None), (None, "M", "")]
    assert_rows_equal(result.select("subj_id", "sex", "drugs"), expected)
