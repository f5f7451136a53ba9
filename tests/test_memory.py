"""Tests that driver and per-task memory usage stays low as tables grow."""

import json
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from cohortloom.operators.reshape import ColumnPacker
from cohortloom.plans.dictionary.gate import dictionary_release_gate
from cohortloom.plans.dictionary.history import dictionary_version_policy
from cohortloom.plans.dictionary.lint import dictionary_lint
from cohortloom.plans.release.history import visit_record_history
from cohortloom.plans.release.legacy import legacy_release_build
from tests.support import settings

N_ROWS = 300


@pytest.fixture
def exchanges(spark, monkeypatch):
    """Yield a helper that finds exchange nodes of a given type in a result's executed plan.

    The plans of intermediate checkpoints and writes are searched too.
    """
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def capture_plan(df: DataFrame) -> DataFrame:
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        plans.append(execution.executedPlan())
        return df

    def checkpoint_and_capture_plan(df: DataFrame) -> DataFrame:
        checkpointed = original_checkpoint(df)
        plans.append(df._jdf.queryExecution().executedPlan())
        return checkpointed

    def find_exchanges(result: DataFrame, node_name: str) -> list:
        capture_plan(result)
        matches = []
        while plans:
            node = plans.pop()
            if node.nodeName() == node_name:
                matches.append(node)
            if node.nodeName() == "AdaptiveSparkPlan":
                plans.append(node.executedPlan())
            if node.nodeName().endswith("QueryStage"):
                plans.append(node.plan())
            plans.extend(map(node.children().apply, range(node.children().size())))
        return matches

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_capture_plan)
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(capture_plan(df)))
    )
    # Exclude AQE broadcasts: they use runtime sizes and are safe, unlike estimate-based broadcasts.
    with settings(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": -1}):
        yield find_exchanges


@pytest.fixture
def most_rows_broadcast(exchanges):
    """Return a helper that counts the rows in a result's largest broadcast.

    Bitmap filters are excluded because their size is fixed.
    """

    def get_max_broadcast_rows(result: DataFrame) -> int:
        broadcasts = exchanges(result, "BroadcastExchange")
        unbounded = (
            node for node in broadcasts if "_sieve_word" not in node.schema().toDDL()
        )
        return max(
            (node.metrics().apply("numOutputRows").value() for node in unbounded),
            default=0,
        )

    return get_max_broadcast_rows


@pytest.fixture
def dictionaries(tables):
    """Create two dictionary versions whose variables all reference a missing code list."""
    files = [
        {
            "file_id": 2 * n + patch,
            "study": "s",
            "dict_version": f"1.0.{patch}",
            "file_path": f"variables/v{n}.json",
            "body": json.dumps(
                {"id": f"v{n}", "type": "text", "domain": "d", "units": f"u{n}"}
            ),
        }
        for n in range(N_ROWS)
        for patch in (0, 1)
    ]
    return tables(dictionary_files=files)


def test_lint_does_not_broadcast_file_list(spark, dictionaries, most_rows_broadcast):
    findings = dictionary_lint(spark, dictionaries)
    assert most_rows_broadcast(findings) == 0
    assert findings.groupBy("check_name").count().collect() == [
        ("domain_exists", 2 * N_ROWS)
    ]


def test_release_gate_broadcasts_only_studies_and_versions(
    spark, dictionaries, most_rows_broadcast
):
    findings = dictionary_release_gate(spark, dictionaries)
    assert most_rows_broadcast(findings) <= 2
    assert findings.groupBy("status").count().collect() == [("known", N_ROWS)]


def test_version_policy_does_not_broadcast_variables(
    spark, dictionaries, most_rows_broadcast
):
    transitions = dictionary_version_policy(spark, dictionaries)
    assert most_rows_broadcast(transitions) <= 2
    assert transitions.collect() == [
        ("s", "1.0.0", "1.0.1", "patch", 0, 0, 0, 0, False)
    ]


@pytest.fixture
def extracts(tables):
    """Create visits that each have a drug row, a diary and covariates delivered a year later."""
    keys = [{"src_row": n, "subj_id": n, "visit_no": 1} for n in range(N_ROWS)]
    return tables(
        clinic_visits=[key | {"received_at": datetime(2025, 1, 1)} for key in keys],
        late_covariates=[
            key | {"delivered_at": datetime(2026, 1, 1), "crp": 2.0} for key in keys
        ],
        drug_flags=[key | {"dr001": 1} for key in keys],
        drug_classes=[{"drug": "dr001", "drug_class": "thyroid_med"}],
        mslt_diaries=keys,
    )


def test_visit_history_does_not_broadcast_extracts(
    spark, extracts, most_rows_broadcast
):
    periods = visit_record_history(spark, extracts)
    assert most_rows_broadcast(periods) < N_ROWS / 10
    assert dict(periods.groupBy("crp").count().collect()) == {None: N_ROWS, 2.0: N_ROWS}


def test_legacy_release_packs_flags_before_sorting(spark, extracts, exchanges):
    shuffles = exchanges(legacy_release_build(spark, extracts), "Exchange")
    sorts = [node for node in shuffles if "rangepartitioning" in node.simpleString(5)]
    assert len(sorts) == 3 and max(node.output().size() for node in sorts) < 100


def test_packed_flag_uses_about_one_byte(spark, exchanges):
    names = [f"f{n}" for n in range(200)]
    flags = spark.range(N_ROWS).selectExpr(
        "id", *(f"int(id % 2) AS {name}" for name in names)
    )
    (shuffle,) = exchanges(
        ColumnPacker(flags, names).fold(flags).repartition("id"), "Exchange"
    )
    assert shuffle.metrics().apply("dataSize").value() < 2 * len(names) * N_ROWS


def test_packing_preserves_multibyte_integers(table):
    boundary_values = [None, 0, 9, -128, 127, -129, 128, -(2**31), 2**31 - 1]
    rows = [
        (a, b, c)
        for a in boundary_values
        for b in boundary_values
        for c in (None, 1, 2**63 - 1)
    ]
    df = table("a int, b int, c long", *rows)
    packer = ColumnPacker(df, df.columns)
    restored = packer.unfold(packer.fold(df).repartition(2))
    assert restored.dtypes == df.dtypes
    assert sorted(map(tuple, restored.collect()), key=repr) == sorted(rows, key=repr)
