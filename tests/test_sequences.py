"""Test operators that split large groups against pure Python references run on whole groups."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cohortloom.operators.graph import shortest_hops
from cohortloom.operators.quantiles import group_statistics
from cohortloom.operators.sequences import (
    OrderedGroups,
    cumulative_count,
    merge_adjacent_runs,
)
from tests.support import assert_rows_equal, bfs_distances, force_multiple_partitions


def _generate_groups() -> dict[int | None, list[tuple[int, int | None]]]:
    rng = random.Random(5)
    sizes = {1: 120, None: 25, 2: 1, 3: 2}
    return {
        group: [
            (ordinal, rng.choice([None, 1, 2, 30]))
            for ordinal in sorted(rng.sample(range(-60, 200), size))
        ]
        for group, size in sizes.items()
    }


@pytest.fixture(params=["by_ordinal", "by_value"])
def ordered(spark, table, request):
    rows = [
        (group, *row) for group, series in _generate_groups().items() for row in series
    ]
    df = table("g int, place int, x int", *rows)
    with force_multiple_partitions(spark):
        if request.param == "by_ordinal":
            yield OrderedGroups.by_ordinal(df, ["g"], "place", block_bits=3)
        else:
            yield OrderedGroups.by_value(df, ["g"], "place")


def test_previous_row_across_block_boundaries(ordered):
    expected = [
        (group, ordinal, *previous_row)
        for group, series in _generate_groups().items()
        for (ordinal, _), previous_row in zip(series, [(None, None), *series])
    ]
    assert_rows_equal(
        ordered.with_previous(["place", "x"]).select("g", "place", "previous.*"),
        expected,
    )


def test_running_sum_across_block_boundaries(ordered):
    expected = []
    for group, series in _generate_groups().items():
        sums = list(accumulate(x or 0 for _, x in series))
        expected += [
            (group, *row, running_sum, sums[-1])
            for row, running_sum in zip(series, sums)
        ]
    assert_rows_equal(
        ordered.with_running_sum(col("x"), "so_far", total="total"), expected
    )


def test_running_count_across_block_boundaries(ordered):
    expected = []
    for group, series in _generate_groups().items():
        count = None
        for ordinal, x in series:
            count = (
                (ordinal if ordinal % 37 == 0 else None)
                if count is None
                else count + (x or 0)
            )
            expected.append((group, ordinal, x, count))
    initial_count = when(col("place") % 37 == 0, col("place"))
    assert_rows_equal(
        ordered.with_running_count(initial_count, col("x"), "count"), expected
    )


def test_exact_medians_of_groups_that_span_partitions(spark, table):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randrange(40)) for _ in range(size)]
        for size in (1, 2, 75, 150)
    }
    rows = [(size, x) for size, values in groups.items() for x in [*values, None]] + [
        (0, None)
    ]
    expected = [
        (size, size, 1, statistics.mean(xs), statistics.median(xs), min(xs), max(xs))
        for size, xs in groups.items()
    ]
    with force_multiple_partitions(spark):
        stats_df = group_statistics(table("g int, x double", *rows), ["g"], "x")
        assert_rows_equal(stats_df, [*expected, (0, 0, 1, None, None, None, None)])


def test_cumulative_count_starts_at_first_non_null_initial_value(table):
    rows = [
        (1, 1, None, 5),
        (1, 2, 2, 9),
        (1, 9_000, 7, None),
        (1, 90_000, 0, 1),
        (2, 1, None, 1),
    ]
    df = table("s int, v int, initial int, added int", *rows)
    expected = [(*row, total) for row, total in zip(rows, [None, 2, 2, 3, None])]
    assert_rows_equal(cumulative_count(df, "s", "v", "initial", "added"), expected)


def test_adjacent_runs_are_merged(table):
    runs = [(1, 0, 8_191), (1, 8_192, 9_000), (1, 9_002, 9_002), (2, 1, 1)]
    merged = merge_adjacent_runs(
        table("g int, a int, b int", *runs), ["g"], "a", "b", F.count("*")
    )
    assert_rows_equal(merged, [(1, 0, 9_000, 2), (1, 9_002, 9_002, 1), (2, 1, 1, 1)])


def _generate_edges() -> list[tuple[int, int]]:
    rng = random.Random(4)
    return [(rng.randrange(40), rng.randrange(40)) for _ in range(300)]


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(1, 1), (1, 2), (1, 2)],
        [(n, (n + 1) % 70) for n in range(70)],
        [*_generate_edges(), *((n, n + 1) for n in range(39, 48))],
    ],
    ids=["none", "one", "long cycle", "dense with a tail"],
)
def test_shortest_hops_match_breadth_first_search(table, links):
    rows = [
        (graph, *edge)
        for graph in ("a", "b")
        for edge in links[: 999 if graph == "a" else 9]
    ]
    expected = []
    for graph in ("a", "b"):
        edges = [row[1:] for row in rows if row[0] == graph]
        for start in {source for source, _ in edges}:
            expected += [
                (graph, start, *entry) for entry in bfs_distances(start, edges).items()
            ]
    df = table("g string, source int, target int", *rows)
    assert_rows_equal(shortest_hops(df, ["g"], "source", "target"), expected)
