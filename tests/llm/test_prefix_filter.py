"""Test prefix filtering (candidate grouping by rare items) against an all-pairs reference."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from cohortloom.llm.prefix_filter import find_candidate_groups

SET_SCHEMA = "node long, root long, items array<long>"


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.8, 1.0])
def test_similar_sets_in_different_classes_share_candidate_group(table, threshold):
    rng = random.Random(0)
    pools = [
        range(start, start + size)
        for start, size in ((0, 5), (3, 10), (10, 18), (20, 45))
    ]
    sets = [
        set(rng.sample(pool, rng.randint(len(pool) // 2, len(pool))))
        for pool in pools
        for _ in range(60)
    ]
    rows = [(node, node // 2, sorted(items)) for node, items in enumerate(sets)]
    groups_by_node = defaultdict(set)
    for row in find_candidate_groups(table(SET_SCHEMA, *rows), threshold).collect():
        groups_by_node[row.node].add(row.leader)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if a // 2 != b // 2
        and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold
    ]
    assert similar_pairs and all(
        groups_by_node[a] & groups_by_node[b] for a, b in similar_pairs
    )


@pytest.mark.parametrize(
    "one, other, meet",
    [
        (range(100), range(80), True),
        (range(100), range(79), False),
        (range(90), range(10, 100), True),
        (range(90), range(11, 101), False),
    ],
)
def test_bounds_are_tight_at_threshold(table, one, other, meet):
    groups = find_candidate_groups(
        table(SET_SCHEMA, (1, 1, list(one)), (2, 2, list(other))), 0.8
    )
    assert groups.groupBy("leader").count().filter("count = 2").isEmpty() != meet


def test_shared_template_alone_produces_no_candidates(table):
    rows = [
        (n, n, [*range(100), *range(1_000 * n, 1_000 * n + 13)]) for n in range(1, 50)
    ]
    assert find_candidate_groups(table(SET_SCHEMA, *rows), 0.8).isEmpty()
