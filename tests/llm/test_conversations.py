"""Test conversation repair against a brute-force reference. All chat turns are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from cohortloom.llm.conversations import (
    EditCosts,
    build_edit_script,
    build_repair_report,
    apply_edit_script,
)
from cohortloom.llm.jobs import conversation_repairs
from cohortloom.llm.lattice import Edge, find_shortest_path, contract_layers, trace_path
from cohortloom.sources.tables import read_table
from tests.llm.corpus import with_conflicting_columns
from tests.llm.dialogues import TURN_SCHEMA, generate_turns, reference_repair_report
from tests.support import (
    assert_rows_equal,
    force_multiple_partitions,
    collect_with_shuffle_loss,
)

LOW_INSERT_COSTS = EditCosts(rerole=2, delete=3, insert=1, truncated=1)


def random_lattice(seed: int) -> list[list[Edge]]:
    rng = random.Random(seed)
    return [
        [
            Edge(source, target, rng.choice((0, 0, 1, 2)), label)
            for source in range(3)
            for target, label in enumerate(rng.sample(("a", "ba", "bb", "c"), 3))
            if rng.random() < 0.6
        ]
        for _ in range(rng.randrange(1, 6))
    ]


def test_shortest_path_matches_brute_force():
    for layers in map(random_lattice, range(400)):
        paths = [
            (
                sum(edge.cost for edge in path),
                "".join(edge.label for edge in path),
                path,
            )
            for path in product(*layers)
            if [0, *(edge.target for edge in path)]
            == [*(edge.source for edge in path), 1]
        ]
        assert find_shortest_path(layers, 0, 1) == (min(paths)[:2] if paths else None)
        if paths and len(layers) > 2:
            cost, audit, edges = min(paths)
            assert tuple(trace_path(layers, 0, audit)) == edges
            halves = [contract_layers(layers[:2]), contract_layers(layers[2:])]
            first, second = trace_path(halves, 0, find_shortest_path(halves, 0, 1)[1])
            assert (first.target, first.cost + second.cost) == (edges[1].target, cost)


def test_repair_matches_hand_computed_example(table):
    turns = table(
        TURN_SCHEMA,
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 4, "user", "Because."),
        (1, 5, "assistant", " \n"),
        (1, 6, "user", "And"),
    )
    script = build_edit_script(turns)
    assert_rows_equal(build_repair_report(script), [(1, 2, 1, 1, 1, 2, 7, "KKDRDD")])
    expected = [
        (0, "system", "Be brief."),
        (1, "user", "Why?"),
        (3, "assistant", "Because."),
    ]
    assert_rows_equal(
        apply_edit_script(script).select("place", "role", "text"), expected
    )


@pytest.mark.parametrize(
    ("costs", "segment_turns"),
    [
        (EditCosts(), 1_024),
        (LOW_INSERT_COSTS, 1_024),
        (EditCosts(), 4),
        (LOW_INSERT_COSTS, 7),
    ],
)
def test_repairs_are_optimal_for_any_segment_size(table, costs, segment_turns):
    rows = [row for seed in range(300) for row in generate_turns(seed, seed % 9, seed)]
    rows += generate_turns(None, 40, 0) + [(-1, 3, "user", "Again.")] * 12
    rows += [(-2, 0, "user", "long " * 200_000 + "."), (-2, 1, "assistant", "Yes.")]
    turns = with_conflicting_columns(table(TURN_SCHEMA, *rows)).withColumns(
        {"place": lit(0), "cost": lit("")}
    )
    report = build_repair_report(
        build_edit_script(turns, costs, segment_turns), digest=True
    ).collect()
    assert_rows_equal(report, reference_repair_report(rows, costs))
    assert any("I" in row.audit for row in report) == (costs == LOW_INSERT_COSTS)


def test_skewed_conversation_is_split_across_partitions_and_survives_shuffle_loss(
    spark, table
):
    roles = ("user", "assistant")
    hot_key_rows = [
        (0, turn, roles[turn % 2], f"Line {turn}.")
        for turn in range(6_000)
        if turn != 4_001
    ]
    rows = hot_key_rows + [
        row for seed in range(1, 100) for row in generate_turns(seed, 4, seed)
    ]
    with force_multiple_partitions(spark):
        script = build_edit_script(table(TURN_SCHEMA, *rows), segment_turns=100)
        partition_counts = script.groupBy(spark_partition_id()).count().collect()
        report = {
            row[0]: row
            for row in collect_with_shuffle_loss(build_repair_report(script))
        }
    assert max(count for _, count in partition_counts) < len(hot_key_rows) / 3
    assert report.pop(0) == (0, 1, 0, 0, 0, 1, 2, "K" * 4_000 + "D" + "K" * 1_998)
    assert_rows_equal(
        report.values(),
        [row[:-1] for row in reference_repair_report(rows[len(hot_key_rows) :])],
    )


def test_empty_input_returns_empty_report(table):
    assert (
        build_repair_report(
            build_edit_script(table(TURN_SCHEMA)), digest=True
        ).collect()
        == []
    )


def test_rejects_zero_insert_cost(table):
    with pytest.raises(ValueError, match="inserting"):
        build_edit_script(table(TURN_SCHEMA), EditCosts(insert=0))


def test_job_writes_valid_conversations(spark, sample_dir, tmp_path):
    rows = read_table(spark, sample_dir, "conversations").collect()
    report = conversation_repairs(spark, sample_dir, str(tmp_path))
    assert_rows_equal(report, [row[:-1] for row in reference_repair_report(rows)])
    repaired = spark.read.parquet(str(tmp_path / "turns")).withColumnRenamed(
        "place", "turn"
    )
    assert build_edit_script(repaired).filter("illegal").isEmpty()
