"""Tests for the cleaning, join, reshape, sort and profiling operators on small DataFrames."""

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lower

from cohortloom.operators import checks, columns, joins, profile, reshape
from cohortloom.operators.codebook import Variable, check_conformance, decode_choices
from cohortloom.operators.compare import diff_releases
from cohortloom.operators.dedup import dedup_first, find_duplicate_keys
from cohortloom.operators.ordering import number_rows, stable_sort
from cohortloom.operators.pairwise import co_occurrences, correlations
from tests.support import assert_rows_equal, force_multiple_partitions


def test_blank_to_null_does_not_trim_whitespace(table):
    df = table("`a.b` string, n int", ("", 1), (" ", 2), (".", 3))
    assert_rows_equal(columns.blank_to_null(df), [(None, 1), (" ", 2), (".", 3)])


def test_lowercase_columns_raises_on_name_collision(table):
    assert columns.lowercase_columns(table("Subj_ID int, age int")).columns == [
        "subj_id",
        "age",
    ]
    with pytest.raises(ValueError, match="age"):
        columns.lowercase_columns(table("a int, b int").toDF("Age", "AGE"))


def test_coerce_types_replaces_existing_columns(table):
    df = table("year string, visit double", ("1994.0", 2.0), ("unk", None))
    coerced = columns.coerce_types(df, {"year": "int", "visit": "string"})
    assert_rows_equal(coerced, [(1994, "2"), (None, None)])


def test_strip_labels_keeps_values_and_other_metadata(table):
    df = table("age int, bmi int", (50, 25))
    df = df.withMetadata("age", {"label": "Age", "units": "years"})
    stripped = columns.strip_labels(df.withMetadata("bmi", {"label": "Body mass"}))
    assert [field.metadata for field in stripped.schema] == [{"units": "years"}, {}]
    assert_rows_equal(stripped, [(50, 25)])


def test_column_projection_and_transform_helpers(table):
    df = table("a int, b int, c int", (1, 2, 3))
    assert columns.project_columns(df, ["c", "a", "b"], drop=["b"]).columns == [
        "c",
        "a",
    ]
    assert columns.relocate_column(df, "a", after="b").columns == ["b", "a", "c"]
    assert columns.alias_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a", "c"]
    assert_rows_equal(
        columns.alias_columns(df, {"a": "z"}, keep_source=True), [(1, 2, 3, 1)]
    )
    assert_rows_equal(columns.with_constants(df, {"d": "x"}), [(1, 2, 3, "x")])
    assert_rows_equal(
        columns.map_matching_columns(df, "[ac]", lambda value: -value), [(-1, 2, -3)]
    )
    with pytest.raises(ValueError, match="lacks the columns z"):
        columns.project_columns(df, ["z"])


def test_select_by_manifest(table):
    df = table("k int, crp int, extra int, hdl int")
    manifest = table("id string", ("HDL",), ("Crp",), ("crp",), ("K",), (None,), ("",))
    assert columns.select_by_manifest(df, manifest, ["k"]).columns == [
        "k",
        "crp",
        "hdl",
    ]
    with pytest.raises(ValueError, match="ldl"):
        columns.select_by_manifest(df, table("id string", ("LDL",)), ["k"])


def test_row_filters(table):
    df = table("visit_no int, a int, b int", (1, None, None), (2, None, 0))
    assert_rows_equal(columns.filter_all_null(df, ["a", "b"]), [(1, None, None)])
    assert_rows_equal(columns.filter_visit(df, 2), [(2, None, 0)])


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedup_keeps_entire_first_row_per_key(table, partitions):
    df = table(
        "k int, place int, age int",
        (1, 2, 50),
        (1, 1, None),
        (None, 4, 7),
        (None, 3, 8),
    )
    deduped = dedup_first(df.repartition(partitions), ["k"], "place")
    assert_rows_equal(deduped, [(1, 1, None), (None, 3, 8)])


def test_find_duplicate_keys_compares_by_value_not_representation(table):
    base_ts = datetime(2020, 1, 1)
    later_ts = datetime(2020, 1, 1, microsecond=1)
    df = table(
        "k int, place int, a double, b double, note string, at timestamp_ntz",
        (1, 1, 0.0, None, "", None),
        (1, 2, -0.0, None, None, None),
        (2, 3, 1.0, None, None, None),
        (2, 4, None, 1.0, None, None),
        (3, 5, None, None, None, base_ts),
        (3, 6, None, None, None, later_ts),
        (4, 7, None, None, None, None),
    )
    duplicates = find_duplicate_keys(df, ["k"], "place", ["a", "b", "note", "at"])
    assert_rows_equal(duplicates, [(1, 2, 1, 1), (2, 2, 2, 3), (3, 2, 2, 5)])


def test_left_merge_matches_null_keys_and_fans_out(table):
    left = table("k int, w int", (None, 1), (2, 2), (3, 3))
    right = table(
        "k int, w int, n int", (None, 10, 1), (2, None, 2), (2, 21, 3), (4, 40, 4)
    )
    suffixed = joins.left_merge(left, right, ["k"], spread_by="n")
    assert suffixed.columns == ["k", "w_x", "w_y", "n"]
    assert_rows_equal(
        suffixed, [(None, 1, 10, 1), (2, 2, None, 2), (2, 2, 21, 3), (3, 3, None, None)]
    )
    overwritten = joins.left_merge(left, right, ["k"], overlap="right")
    assert overwritten.columns == ["k", "w", "n"]
    assert_rows_equal(
        overwritten, [(None, 10, 1), (2, None, 2), (2, 21, 3), (3, 3, None)]
    )


@pytest.mark.parametrize("rows_per_task", [1, 7])
def test_salting_skewed_keys_preserves_join_result(table, rows_per_task):
    left_rows = [(None, "a"), (1, "b"), (1, "c"), (2, "d"), (3, "e")]
    right_rows = [
        (key, n) for n, key in enumerate([None] * 30 + [1] * 40 + [2] + [9] * 20)
    ]
    left = table("k int, name string", *left_rows)
    right = table("k int, n int", *right_rows)
    expected = [
        (key, name, n)
        for key, name in left_rows
        for n in [n for right_key, n in right_rows if right_key == key] or [None]
    ]
    assert_rows_equal(
        joins.salted_left_join(left, right, ["k"], "n", rows_per_task), expected
    )


def test_packed_keys_match_nulls_by_position_and_require_same_types(table):
    left = joins.pack_key(table("s int, v int", (1, None), (None, 1)), ["s", "v"])
    right = joins.pack_key(table("s int, v int", (None, 1)), ["s", "v"])
    matched = joins.join_on(left, right, joins.PACKED_KEY, "left_semi")
    assert_rows_equal(matched.select("s", "v"), [(None, 1)])
    right_bigint = joins.pack_key(table("s bigint, v int", (None, 1)), ["s", "v"])
    with pytest.raises(ValueError, match="different types"):
        joins.join_on(left, right_bigint, joins.PACKED_KEY, "left_semi")


def test_lookup_anti_and_full_joins(table):
    left = table("k int, v int", (1, None), (2, 3))
    right = table(
        "k int, v int, sex string, age int", (1, None, "F", 50), (2, 4, "M", 60)
    )
    enriched = joins.lookup_columns(left, right, ["k", "v"], ["sex"])
    assert_rows_equal(enriched, [(1, None, "F"), (2, 3, None)])
    assert_rows_equal(joins.anti_join_natural(left, right), [(2, 3)])
    keys = joins.join_on(left, right, ["k", "v"], "full").select("k", "v")
    assert_rows_equal(keys, [(1, None), (2, 3), (2, 4)])


def test_to_long_to_wide_round_trip(table):
    rows = [(1, 1.5, None), (2, None, None), (None, 3.0, 4.0)]
    long_df = reshape.to_long(
        table("k int, a double, b double", *rows), ["k"], "name", "value"
    )
    assert long_df.count() == 6
    assert_rows_equal(
        reshape.to_wide(long_df, ["k"], "name", "value", ["a", "b"]), rows
    )


def test_to_long_casts_mixed_types_to_string(table):
    long_df = reshape.to_long(
        table("a double, b string", (2.0, "x")), [], "name", "value"
    )
    assert_rows_equal(long_df, [("a", "2"), ("b", "x")])


def test_to_wide_counts_or_raises_on_conflicting_values(table):
    long_df = table(
        "k int, name string, v int", (1, "a", 1), (1, "a", 2), (1, "b", 3), (1, "b", 3)
    )
    assert_rows_equal(
        reshape.to_wide(long_df, ["k"], "name", "v", ["a", "b"], "n"), [(1, None, 3, 1)]
    )
    with pytest.raises(PySparkException, match="compete for one cell of a"):
        reshape.to_wide(long_df, ["k"], "name", "v", ["a", "b"]).collect()


def test_union_by_name_aligns_types_and_fills_missing_columns(table):
    clinic = table("visit double, a int", (1.0, 5))
    mailed = table("visit string", ("S1",))
    assert_rows_equal(reshape.union_by_name(clinic, mailed), [("1", 5), ("S1", None)])


def test_column_packer_round_trip(table):
    df = table("k int, a int, b int, c double, z string", (1, 0, None, 2.5, "x"))
    packer = reshape.ColumnPacker(df, ["a", "b", "c"])
    assert len(packer.fold(df).columns) == 4
    restored = packer.unfold(packer.fold(df))
    assert (restored.dtypes, restored.collect()) == (df.dtypes, df.collect())


@pytest.mark.parametrize("nulls", ["first", "last"])
def test_number_rows_follows_stable_sort_across_partitions(spark, table, nulls):
    rng = random.Random(1)
    rows = [(rng.choice([None, 2, 2, 2, 10, -1]), position) for position in range(200)]
    null_sort_key = -math.inf if nulls == "first" else math.inf
    sorted_rows = sorted(
        rows, key=lambda row: null_sort_key if row[0] is None else row[0]
    )
    with force_multiple_partitions(spark):
        sorted_df = stable_sort(
            table("k int, place int", *rows), ["k"], ["place"], nulls
        )
        numbered = number_rows(sorted_df, "n")
    assert numbered.rdd.getNumPartitions() > 1
    assert_rows_equal(
        numbered, [(*row, n) for n, row in enumerate(sorted_rows, start=1)]
    )


def test_numeric_summary_of_single_value_and_all_null_columns(table):
    summary = profile.numeric_summary(table("a int, b double", (4, None)), ["a", "b"])
    assert_rows_equal(
        summary, [("a", 1, 4.0, None, 4.0, 4.0), ("b", 0, None, None, None, None)]
    )


def test_frequency_table_orders_by_value_and_counts_nulls_separately(table):
    df = table("n int, s string", (10, "10"), (2, "2"), (2, "2"), (2, "2"), (None, "2"))
    assert_rows_equal(
        profile.frequency_table(df, ["n", "s"]),
        [
            ("n", "2", 3, 75.0, 3, 75.0),
            ("n", "10", 1, 25.0, 4, 100.0),
            ("n", None, 1, None, None, None),
            ("s", "10", 1, 20.0, 1, 20.0),
            ("s", "2", 4, 80.0, 5, 100.0),
        ],
    )


def test_describe_dataset(table):
    df = table("a int, s string", (1, ""), (None, " ")).withMetadata(
        "a", {"label": "Count"}
    )
    summary = profile.describe_dataset(df, {"s": "Note"})
    assert_rows_equal(
        summary, [("a", 1, "int", "Count", 2, 1), ("s", 2, "string", "Note", 2, 1)]
    )


def test_correlations_are_numerically_stable_with_large_offset_across_partitions(table):
    rng = np.random.default_rng(3)
    a = rng.normal(size=300)
    b = a + rng.normal(size=300)
    rows = [
        (1e6 + x, y if n % 3 else None, 0.1, None) for n, (x, y) in enumerate(zip(a, b))
    ]
    df = table("a double, b double, flat double, void double", *rows).repartition(7)
    pair_stats = {
        (x, y): (n, r) for x, y, n, r in correlations(df, df.columns).collect()
    }
    non_null = np.arange(300) % 3 > 0
    assert pair_stats["a", "b"] == (
        200,
        pytest.approx(np.corrcoef(a[non_null], b[non_null])[0, 1], abs=1e-9),
    )
    assert pair_stats["a", "flat"] == (300, None)
    assert pair_stats["b", "void"] == (0, None)


def test_co_occurrences_count_rows_without_any_item(table):
    baskets = [(["a", "b", "b"],), (["a", "other"],), ([],), (None,)]
    df = table("items array<string>", *baskets).repartition(3)
    assert_rows_equal(
        co_occurrences(df, "items", ["c", "b", "a"]), [("a", "b", 1, 2, 1, 2.0)]
    )


def test_diff_releases(table):
    schema = "k int, x double, note string"
    old = table(
        schema, (1, 100.0, "a"), (1, 100.0, "a"), (None, None, "b"), (3, 1.0, None)
    )
    new = table(schema, (1, 100.000001, "A"), (None, 0.0, "b"), (4, 1.0, None))
    assert_rows_equal(
        diff_releases(old, new, ["k"]),
        [
            (1, "changed", "note", None, None, "a", "A"),
            (None, "changed", "x", None, 0.0, None, None),
            (3, "removed", None, None, None, None, None),
            (4, "added", None, None, None, None, None),
        ],
    )


def test_conformance_of_undeclared_empty_and_non_finite_columns(table):
    df = table(
        "code double, year double, size double, blank string, other int",
        (1.0, 1994.0, float("nan"), "", 1),
        (2.5, -0.25, float("inf"), None, None),
    )
    variables = {
        "code": Variable("choices", labels={"1": "one", None: "unlisted"}),
        "year": Variable("integer"),
        "size": Variable("numeric"),
        "blank": Variable("time"),
    }
    assert_rows_equal(
        check_conformance(df, variables),
        [
            ("code", "checked", 2, 1),
            ("year", "checked", 2, 1),
            ("size", "checked", 2, 2),
            ("blank", "checked", 0, 0),
            ("other", "undefined", 1, None),
        ],
    )
    decoded = decode_choices(df, [], variables)
    assert_rows_equal(
        decoded, [("code", "1", "one", True), ("code", "2.5", None, False)]
    )
    assert decode_choices(df, [], {}).isEmpty()


def test_row_checks_return_failing_rows(table):
    # The malformed JSON is synthetic test data.
    df = table(
        "n int, name string, kind string, body string, tags array<string>",
        (1, "age", "choices", '[{"value": "1"}]', ["a", "b"]),
        (2, "Age\n", "text", '[{"value": 1}]', ["a"]),
        (3, "", "choices", '[{"value": ', None),
        (4, None, None, None, ["a", "b"]),
    )
    cases = [
        (checks.check_json(df, "body"), [3]),
        (checks.check_structure(df, "body", ["value"]), [2]),
        (checks.check_pattern(df, "name"), [2, 3]),
        (checks.check_required_when(df, col("kind") == "choices", "name"), [3]),
        (checks.check_columns_match(df, "name", lower("name")), [2]),
        (checks.check_allowed_values(df, "kind", ["choices"]), [2, 4]),
        (checks.check_allowed_values(df, "kind", ["text", None], col("n") > 1), [3]),
        (checks.check_size(df, "name", high=3), [2]),
        (checks.check_size(df, "tags", low=2), [2, 3]),
        (checks.check_unique(df, ["kind"]), [1, 3]),
    ]
    for violations, expected_ids in cases:
        assert sorted(row.n for row in violations.collect()) == expected_ids


def test_check_references(table):
    parent = table("study int, name string", (1, "Intake"), (2, "diary"))
    child = table(
        "study int, forms array<string>", (1, ["intake", "diary", None]), (1, None)
    )
    for options, expected_missing in [
        ({}, ["intake"]),
        ({"ignore_case": True}, []),
        ({"ignore_case": True, "within": ["study"]}, ["diary"]),
    ]:
        violations = checks.check_references(child, "forms", parent, "name", **options)
        assert [row.missing for row in violations.collect()] == expected_missing
