"""Tests for column functions on hand-picked values, with and without ANSI mode."""

import hashlib
from datetime import date

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from cohortloom.functions import clock, documents, measures, numbers, recode
from cohortloom.functions.names import string_array_literal
from cohortloom.sources.tables import create_literal_table
from cohortloom.study import CORE_QUESTIONS
from tests.support import assert_rows_equal, settings

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield an assertion helper, ``check(function, types, cases)``.

    Each case is a tuple of input values followed by the expected result.
    """

    def assert_cases(function, types, cases):
        schema = ", ".join(
            ["case_no int", *(f"x{i} {dtype}" for i, dtype in enumerate(types))]
        )
        df = create_literal_table(
            spark, [(i, *case[:-1]) for i, case in enumerate(cases)], schema
        )
        results = df.select("case_no", function(*map(col, df.columns[1:])))
        assert_rows_equal(results, [(i, case[-1]) for i, case in enumerate(cases)])

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_parse_number_accepts_only_numeric_strings(check):
    valid = [("1994.0", 1994.0), (" -1e2 ", -100.0), ("+.5", 0.5), ("7.", 7.0)]
    invalid = [
        "unk",
        "NaN",
        "Infinity",
        "1e999",
        "1f",
        "0x10",
        ".",
        "",
        "1 2",
        "1\n",
        "\t1",
        None,
    ]
    check(numbers.parse_number, ["string"], valid + [(text, None) for text in invalid])


def test_safe_cast_to_integer_requires_whole_number_in_range(check):
    check(
        lambda text: numbers.safe_cast(text, StringType(), LongType()),
        ["string"],
        [
            ("1994.0", 1994),
            ("1e3", 1000),
            ("9007199254740993", 2**53 + 1),
            ("1.5", None),
        ],
    )
    check(
        lambda number: numbers.safe_cast(number, DoubleType(), IntegerType()),
        ["double"],
        [(3.0, 3), (3.5, None), (1e12, None), (NAN, None), (INFINITY, None)],
    )


def test_to_plain_string_omits_exponent_and_trailing_zeros(check):
    check(
        lambda number: numbers.to_plain_string(number, DoubleType()),
        ["double"],
        [
            (930.0, "930"),
            (6.3, "6.3"),
            (-0.0, "0"),
            (1e7, "10000000"),
            (12345678.5, "12345678.5"),
        ],
    )


def test_fixed_decimal_formatting(check):
    check(
        lambda number: numbers.format_fixed(number, 2),
        ["double"],
        [
            (1.005, "1.01"),
            (-2.675, "-2.68"),
            (-0.001, "0.00"),
            (1234.5, "1234.50"),
            (None, None),
        ],
    )
    check(
        lambda number: numbers.format_fixed(number, 7), ["double"], [(0.0, "0.0000000")]
    )


def test_clock_times(check):
    check(
        clock.hhmm_to_text,
        ["string"],
        [
            ("5", "00:05"),
            ("930", "09:30"),
            ("2575", "25:75"),
            ("22300", "22:30"),
            ("", None),
        ],
    )
    times = [("09:30", "09:30:00", 34_200), ("24:00", "24:00:00", 86_400)]
    times += [(text, None, None) for text in ("25:75", "24:01", " 9:45", "23::3", None)]
    check(
        lambda text: clock.parse_clock_time(text).text,
        ["string"],
        [case[:2] for case in times],
    )
    check(
        lambda text: clock.parse_clock_time(text).seconds,
        ["string"],
        [case[::2] for case in times],
    )
    check(
        clock.minutes_until, ["int", "int"], [(82_800, 3_600, 120.0), (86_400, 0, 0.0)]
    )


def test_age_top_coding_and_threshold_flag(check):
    check(
        lambda age: recode.top_code(age, 89, 90),
        ["double"],
        [(89.0, 89.0), (89.5, 90.0), (95.0, 90.0), (None, None)],
    )
    for null_label in (None, "no", "not reported"):
        check(
            lambda age, label=null_label: recode.threshold_flag(age, 89, label),
            ["double"],
            [(89.0, "no"), (89.5, "yes"), (None, null_label)],
        )


def test_recoding(check):
    check(
        lambda code: recode.recode_values(
            code, {1: "male", 2: "female"}, "not reported"
        ),
        ["double"],
        [(1.0, "male"), (3.0, None), (None, "not reported")],
    )
    check(
        lambda code: recode.recode_partial(code, {21: 4, 22: 7}),
        ["int"],
        [(21, 4), (22, 7), (24, 24), (None, None)],
    )
    check(
        lambda value: recode.bucketize(
            value, {15: "mild", 5: "none"}, "worse", "unknown"
        ),
        ["double"],
        [(4.9, "none"), (5.0, "mild"), (15.0, "worse"), (None, "unknown")],
    )


def test_smoking_measures(check):
    answers = [("N", "Y"), (None, "Y"), ("N", None), ("Y", None), ("Y", "N")]
    for function, expected in [
        (recode.current_smoker, ["no", "yes", "no", None, "no"]),
        (measures.smoking_status, [0, 2, 0, None, 1]),
    ]:
        check(
            function,
            ["string"] * 2,
            [(*pair, value) for pair, value in zip(answers, expected)],
        )
    check(
        measures.pack_years,
        ["int", "double", "double"],
        [(0, 7.0, 10.0, 0.0), (None, 7.0, 10.0, 70.0), (2, None, 10.0, None)],
    )


def test_names_derived_from_keys_and_questions(check):
    check(
        lambda visit, subject: recode.file_prefix("cohort", visit, subject),
        ["double", "double"],
        [(1.0, 1e5, "cohort-visit1-100000"), (1.0, None, None)],
    )
    check(recode.extract_wave, ["string"], [("q23a_s1", "S1"), ("agency", None)])
    check(
        lambda question: recode.question_to_measure(question, CORE_QUESTIONS),
        ["string"],
        [("q25_s1", "weight_lbs"), ("q25_s2", "age"), ("q25_s3", None)],
    )


def test_bmi(check):
    def compute_imperial_bmi(feet, inches, pounds):
        return measures.bmi_imperial(pounds, measures.height_in_inches(feet, inches))

    cases = [
        (5.0, 10.0, 196.0, 28.12),
        (5.0, None, 196.0, None),
        (0.0, 0.0, 196.0, None),
    ]
    check(compute_imperial_bmi, ["double"] * 3, cases)
    check(measures.bmi_metric, ["double"] * 2, [(81.0, 180.0, 25.0), (81.0, 0.0, None)])


def test_questionnaire_formulas(check):
    check(
        measures.alcohol_per_week,
        ["double", "double", "double", "string"],
        [
            (2.0, None, 1.0, None, 3.0),
            (None, None, None, "N", None),
            (4.0, None, None, "Y", 0.0),
        ],
    )
    check(
        measures.caffeine_per_day,
        ["double"] * 2,
        [(2.0, None, 2.0), (None, None, None)],
    )
    check(measures.depression_index, ["double"], [(40.0, 50.0), (None, None)])


def test_cognitive_scores(check):
    check(
        measures.learning_score, ["double"] * 2, [(5.0, 7.0, 12.0), (5.0, None, None)]
    )
    check(
        measures.pegboard_total,
        ["double"] * 2,
        [(60.0, 70.0, 130.0), (60.0, None, None)],
    )
    check(
        measures.retention_percent,
        ["double"] * 3,
        [(12.0, None, 10.0, 120.0), (5.0, 0.0, None, None), (None, 4.0, 8.0, None)],
    )


def test_blood_pressure_measures(check):
    check(
        measures.closest_pair_mean,
        ["double"] * 4,
        [
            (120.0, 140.0, 138.0, None, 139.0),
            (140.0, None, 130.0, 120.0, 125.0),
            (150.0, 120.0, 121.0, 150.0, 150.0),
            (None, 120.0, None, None, None),
        ],
    )
    check(
        measures.ankle_brachial_category,
        ["double"],
        [
            (0.904, "abnormal"),
            (0.95, "borderline"),
            (1.4, "normal"),
            (1.5, "noncompressible"),
        ],
    )


def test_medical_history(check):
    check(
        measures.menopausal_status,
        ["string"] * 2,
        [
            ("regular", "Y", 0),
            ("irregular", "N", 1),
            ("none", None, 2),
            ("none", "Y", 4),
        ],
    )
    check(
        measures.years_between,
        ["date"] * 2,
        [(date(2004, 1, 1), date(2000, 1, 1), -4.0)],
    )
    check(
        measures.diagnosis_year,
        ["string", "int", "int", "int"],
        [
            ("Y", 1990, 3, 2000, 1990),
            ("Y", None, 3, 2000, 1997),
            ("N", 1990, 3, 2000, None),
        ],
    )


def test_json_parsing_rejects_malformed_documents(check):
    # The malformed JSON strings are synthetic test data.
    valid = [
        "{}",
        " [1]\n",
        "null",
        '"text"',
        '{"a": 1, "a": 2}',
        '[{"a": 1, "a": 2}, 3]',
    ]
    invalid = [
        "",
        "{} x",
        "{}{}",
        "1, 2",
        "{}]",
        "[1,]",
        "{'a': 1}",
        "NaN",
        '"a\tb"',
        '{"a": 01}',
    ]
    invalid.append(f'{{}},"{hashlib.md5(b"{}").hexdigest()}"')
    cases = [(text, text in valid) for text in valid + invalid]
    check(documents.is_json, ["string"], cases)
    check(
        lambda text: documents.parse_document(text, ["a"]).isNotNull(),
        ["string"],
        cases,
    )


def test_json_fields_preserve_source_type(check):
    check(
        lambda text: documents.as_string(
            documents.get_variant_field(documents.parse_document(text, ["a"]), "a")
        ),
        ["string"],
        [
            ('{"a": "3"}', "3"),
            ('{"a": 3}', None),
            ('{"a": ["3"]}', None),
            ('{"A": "3"}', None),
            ('[{"a": "3"}]', None),
            ('{"a": 1, "a": "\\u00e9"}', "é"),
        ],
    )


def test_string_array_literal_preserves_special_characters(check):
    values = ["it's", "back\\slash", "${spark.app.name}", "`", "é\n", None]
    check(lambda: string_array_literal(values), [], [(values,)])
