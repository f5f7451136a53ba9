"""Test the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from cohortloom.operators import joins
from cohortloom.operators.checks import check_references, check_unique
from cohortloom.operators.graph import shortest_hops
from cohortloom.operators.joins import salted_left_join, find_hot_keys
from cohortloom.operators.sequences import OrderedGroups
from cohortloom.plans.dictionary.catalog import (
    equivalent_code_lists,
    load_dictionary_domains,
)
from cohortloom.plans.dictionary.history import dictionary_version_changes
from cohortloom.plans.followup.trajectories import (
    cohort_retention,
    cumulative_pregnancies,
)
from cohortloom.plans.harmonize.layouts import harmonize_survey
from cohortloom.plans.quality.audits import discarded_visit_rows
from cohortloom.plans.release.extracts import baseline_visit_extract
from cohortloom.sources import tables
from cohortloom.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    force_multiple_partitions,
    settings,
)

N_ROWS = 300_000
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on key 0 (32 shuffle partitions, no broadcast)."""
    df = spark.range(N_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id DIV 3000 + 1) AS k",
        "if(id % 3 = 0, id DIV 3, id) AS n",
        "id",
    )
    with force_multiple_partitions(spark), settings(
        spark, {"spark.sql.shuffle.partitions": 32}
    ):
        with settings(spark, NO_BROADCAST):
            yield df


@pytest.fixture
def steps(spark, monkeypatch):
    """Provide a function that executes ``df`` and returns checkpointed DataFrames, then ``df``."""
    df_cls, checkpointed = type(spark.range(0)), []
    checkpoint = df_cls.checkpoint
    monkeypatch.setattr(
        df_cls, "checkpoint", lambda df: checkpointed.append(df) or checkpoint(df)
    )

    def run(df: DataFrame) -> list[DataFrame]:
        df._jdf.queryExecution().toRdd().count()
        return [*checkpointed, df]

    return run


def get_shuffle_stages(dfs: list[DataFrame]) -> list:
    """Return the shuffle stages of ``dfs``, which must already have been executed."""
    stages = []
    stack = [df._jdf.queryExecution().executedPlan() for df in dfs]
    while stack:
        node = stack.pop()
        if node.nodeName() == "ShuffleQueryStage":
            stages.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return stages


def get_shuffle_row_counts(dfs: list[DataFrame]) -> list[int]:
    return [
        int(str(stage.getRuntimeStatistics().rowCount().get()))
        for stage in get_shuffle_stages(dfs)
    ]


def get_plan_text(dfs: list[DataFrame]) -> str:
    plans = (df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    return "".join(plan.split("== Initial Plan ==")[0] for plan in plans)


def max_task_shuffle_fraction(dfs: list[DataFrame]) -> float:
    """Return the largest shuffle partition's bytes as a fraction of the largest shuffle's bytes."""
    sizes = [
        list(stage.mapStats().get().bytesByPartitionId())
        for stage in get_shuffle_stages(dfs)
    ]
    return max(map(max, sizes)) / max(map(sum, sizes))


def expand_to_epochs(df: DataFrame) -> DataFrame:
    """Explode each row into 16 epochs so that the hot key spans about a dozen blocks."""
    stage_expr = "if(hash(id) % 4 = 0, 'W', 'N2') AS stage"
    return df.selectExpr(
        "k", "explode(sequence(16 * n, 16 * n + 15)) AS epoch_no", stage_expr
    )


def build_ordered_groups(df: DataFrame) -> OrderedGroups:
    """Build groups with a sparse, hashed sort key so that blocks can only be assigned by rank."""
    return OrderedGroups.by_value(df.withColumn("n", xxhash64("n")), ["k"], "n")


def test_plain_window_over_hot_key_produces_skewed_shuffle(skewed, steps):
    lagged_df = skewed.selectExpr("lag(id) OVER (PARTITION BY k ORDER BY n)")
    assert max_task_shuffle_fraction(steps(lagged_df)) > 0.3


def test_cumulative_pregnancies_uses_one_scan_and_three_full_shuffles(
    spark, sample_dir, steps
):
    with settings(spark, NO_BROADCAST), force_multiple_partitions(spark):
        executed_dfs = steps(cumulative_pregnancies(spark, sample_dir))
    assert get_plan_text(executed_dfs).count("FileScan") == 1
    n_visits = executed_dfs[-1].count()
    assert (
        sum(n_rows > n_visits / 2 for n_rows in get_shuffle_row_counts(executed_dfs))
        == 3
    )


def test_discarded_visit_rows_avoids_shuffling_wide_rows(spark, sample_dir, steps):
    with settings(spark, NO_BROADCAST):
        executed_dfs = steps(discarded_visit_rows(spark, sample_dir))
    assert max(stage.output().size() for stage in get_shuffle_stages(executed_dfs)) <= 4


def test_only_tables_below_size_threshold_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    plans = [
        get_final_plan(
            spark.range(9).join(joins.broadcast_if_small(spark.range(n)), "id", "left")
        )
        for n in (10, 1_000)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_finds_all_hot_keys(spark):
    df = spark.range(40_000).selectExpr("id DIV 2 AS k")
    assert find_hot_keys(df, ["k"], rows_per_task=1).count() == 20_000


def test_read_repartitioned_scales_partition_count_with_one_shuffle(
    spark, small_dir, monkeypatch
):
    plans = []
    for task_bytes in (1 << 30, 1_000):
        monkeypatch.setattr(tables, "_TASK_BYTES", task_bytes)
        plans.append(
            get_final_plan(
                tables.read_repartitioned(
                    spark, small_dir, "dictionary_files", "file_id"
                )
            )
        )
    (n_coarse,), (n_fine,) = (
        re.findall(r"hashpartitioning\(file_id\S* (\d+)", plan) for plan in plans
    )
    assert int(n_coarse) < int(n_fine)


def test_shortest_hops_uses_skew_join_for_hub_node(spark, skewed, steps):
    edges = skewed.filter("id < 90000").selectExpr(
        "id + 1000 AS source", "if(k = 0, 0, -id) AS target"
    )
    with settings(spark, LOW_SKEW_THRESHOLDS):
        executed_dfs = steps(
            shortest_hops(
                edges.union(spark.sql("VALUES (0, 1), (1, 2)")), [], "source", "target"
            )
        )
    assert "skew=true" in get_plan_text(executed_dfs)
    assert_rows_equal(
        executed_dfs[-1].groupBy("hops").count(),
        [(1, 90_002), (2, 30_001), (3, 30_000)],
    )


@pytest.mark.parametrize("job", [dictionary_version_changes, equivalent_code_lists])
def test_large_dictionary_and_duplicated_code_list_use_skew_join(
    spark, skewed, steps, tmp_path, job
):
    option_expr = "named_struct('value', string(k), 'display_name', 'Yes')"
    files_df = skewed.filter("id < 60000").selectExpr(
        "id AS file_id",
        "string(k) AS study",
        "concat('1.0.', id % 5) AS dict_version",
        "concat(if(id % 2 = 0, 'domains/', 'variables/'), id, '.json') AS file_path",
        f"if(id % 2 = 0, to_json(array({option_expr})), '{{}}') AS body",
    )
    files_df.write.parquet(str(tmp_path / "dictionary_files.parquet"))
    with settings(spark, LOW_SKEW_THRESHOLDS):
        assert "skew=true" in get_plan_text(steps(job(spark, str(tmp_path))))


def test_cohort_retention_uses_skew_join_for_hot_key(spark, skewed, steps, tmp_path):
    visits = skewed.selectExpr(
        "id AS src_row", "k AS subj_id", "n AS visit_no", "2000 AS vst_year"
    )
    visits.write.parquet(str(tmp_path / "clinic_visits.parquet"))
    with settings(spark, LOW_SKEW_THRESHOLDS):
        assert "skew=true" in get_plan_text(
            steps(cohort_retention(spark, str(tmp_path)))
        )


@pytest.mark.parametrize(
    "check",
    [
        lambda df: check_unique(df, ["k"]),
        lambda df: check_references(df, "k", df.filter("k > 5"), "k"),
    ],
    ids=["inner", "anti"],
)
def test_aqe_splits_skewed_join_with_aggregate(spark, skewed, check):
    with settings(spark, LOW_SKEW_THRESHOLDS):
        assert "skew=true" in get_final_plan(check(skewed))


def test_survey_waves_are_harmonized_without_shuffle(spark, small_dir):
    waves_df = harmonize_survey(read_table(spark, small_dir, "mailed_surveys"))
    assert "Exchange" not in get_final_plan(waves_df)
