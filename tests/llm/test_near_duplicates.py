"""Test BagMinHash signatures and check near-duplicate classes against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cohortloom.llm import near_duplicates
from cohortloom.llm.bag_minhash import Bags, build_shingle_bags, compute_signatures
from cohortloom.llm.batches import sizes_to_offsets, mix64
from cohortloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm.corpus import (
    edge_case_rows,
    generate_text,
    count_shingles,
    weighted_jaccard,
)
from tests.support import assert_rows_equal, bfs_distances


def build_bags(*weights: list[int]) -> Bags:
    nonzero_indices = [np.flatnonzero(vector) for vector in weights]
    counts = np.concatenate(
        [np.array(vector)[indices] for vector, indices in zip(weights, nonzero_indices)]
    )
    elements = mix64(np.concatenate(nonzero_indices).astype(np.uint64) + 1)
    return Bags(elements, counts, sizes_to_offsets(list(map(len, nonzero_indices))))


@pytest.mark.parametrize(
    "one, other",
    [
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([1], [2]),
        ([5], [7]),
        ([1_000_000], [300_000]),
        ([3, 20, 0, 700, 1], [4, 9, 50, 513, 1]),
        ([1, 0], [0, 1]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    n_hashes = 20_000
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    first, second = compute_signatures(build_bags(one, other), n_hashes)
    assert abs((first == second).mean() - expected) <= 4 * np.sqrt(
        expected * (1 - expected) / n_hashes
    )


def test_signatures_are_independent_of_batching():
    texts = [
        "one",
        "a b " * 400,
        generate_text(1, 9_000),
        "",
        generate_text(2, 60, vocabulary=3),
    ]
    batched = compute_signatures(build_shingle_bags(pa.array(texts), 5), 160)
    unbatched = [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 160)[0]
        for text in texts
    ]
    assert (batched == unbatched).all()


def edited(text: str, seed: int, n_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}"
    return " ".join(tokens)


def brute_force_classes(rows):
    bags = {text or "": count_shingles(text) for _, text in rows}
    texts_by_size = sorted(bags, key=lambda text: len(bags[text]))
    edges = [
        (a, b)
        for a, b in combinations(texts_by_size, 2)
        if weighted_jaccard(bags[a], bags[b]) >= 0.8
    ]
    edges += [(b, a) for a, b in edges]
    for doc_id, text in rows:
        component = {text or "", *bfs_distances(text or "", edges)}
        ids = [
            other_id for other_id, other_text in rows if (other_text or "") in component
        ]
        yield doc_id, min((n for n in ids if n is not None), default=None), len(ids)


@pytest.mark.parametrize("tile_bytes", [2 << 20, 6_000])
def test_classes_match_brute_force(corpus, tile_bytes):
    tokens = generate_text(1, 104).split()
    chain = [generate_text(2, 150)]
    for step in range(8):
        chain.append(edited(chain[-1], step, 3))
    texts = [
        *chain,
        *(edited(generate_text(3, 120), seed, 1 + seed % 4) for seed in range(60)),
    ]
    # Overlaps of 80 and 79 out of 100 shingles: exactly at the threshold and just below it.
    texts += [" ".join(tokens), " ".join(tokens[:84]).upper(), " ".join(tokens[21:])]
    # Identical shingle sets with very different counts.
    texts += [
        "a b c " * 10,
        "a b c " * 11,
        "a b c " * 40,
        "Two words",
        "two, words!",
        "words two",
    ]
    texts += [
        generate_text(4, 60) + " " + generate_text(seed, 25) for seed in range(100, 130)
    ]
    rows = [
        *enumerate(texts),
        *((500 + n, texts[0]) for n in range(50)),
        *edge_case_rows(),
    ]
    result = near_duplicate_classes(corpus(rows), tile_bytes=tile_bytes)
    assert_rows_equal(
        result.select("doc_id", "class_id", "class_size"), brute_force_classes(rows)
    )


def test_texts_sharing_only_boilerplate_are_not_compared_across_tiles(
    corpus, monkeypatch
):
    rows = [
        (n, " ".join([generate_text(1, 104), *[f"own{n}"] * 20])) for n in range(300)
    ]
    counts = []
    original_may_link = near_duplicates._ExactComparator.may_link

    def spy_may_link(comparator, members):
        candidates = original_may_link(comparator, members)
        counts.extend([members.count(), candidates.count()])
        return candidates

    monkeypatch.setattr(near_duplicates._ExactComparator, "may_link", spy_may_link)
    result = near_duplicate_classes(corpus(rows), tile_bytes=10_000)
    assert_rows_equal(result.select("doc_id", "class_id"), [(n, n) for n in range(300)])
    assert counts[0] > 300 and counts[1] == 0


def generate_template_pages(n_pages: int) -> list[tuple[int, str]]:
    """Generate pages from one template plus three snippets, each shared by about twelve pages."""
    rng = random.Random(n_pages)
    template = generate_text(1, 104)
    snippets = [
        " ".join(f"f{n}x{position}" for position in range(8))
        for n in range(n_pages // 4)
    ]
    parts = ([template, *rng.sample(snippets, 3)] for _ in range(n_pages))
    return list(enumerate(map(" and then came the ".join, parts)))


def test_comparison_work_scales_linearly_for_template_pages(corpus, monkeypatch):
    tile_row_counts = []
    original_outsider_tiles = near_duplicates._outsider_tiles

    def spy_outsider_tiles(members, tile_bytes):
        tiles = original_outsider_tiles(members, tile_bytes)
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(near_duplicates, "_outsider_tiles", spy_outsider_tiles)
    result = near_duplicate_classes(
        corpus(generate_template_pages(400)), tile_bytes=100_000
    )
    expected = brute_force_classes(generate_template_pages(400))
    assert_rows_equal(result.select("doc_id", "class_id", "class_size"), expected)
    near_duplicate_classes(corpus(generate_template_pages(1_200)), tile_bytes=100_000)
    assert 0 < tile_row_counts[1] < 3.5 * tile_row_counts[0]


def test_deduplication_keeps_exactly_one_row_per_class(corpus):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    expected = [
        (3, edited(text, 0, 1)),
        (7, other_text),
        (7, generate_text(3, 50)),
        (None, "alone"),
        (8, None),
    ]
    docs = corpus(
        [(5, text), (None, text), (7, text), (7, other_text), (9, ""), *expected]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(deduplicated, corpus(expected).collect())


def test_empty_input_returns_no_rows(corpus):
    assert drop_near_duplicates(corpus([])).collect() == []
