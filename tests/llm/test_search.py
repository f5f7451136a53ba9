"""Tests for BM25 search, checked against brute-force scoring of every document."""

import math
from collections import Counter

import numpy as np
import pytest

from cohortloom.llm import search
from cohortloom.llm.block_max import ShardSearcher
from cohortloom.llm.jobs import related_documents
from cohortloom.llm.postings import SCORE_UNIT, PostingLists
from cohortloom.llm.search import SearchIndex
from tests.llm.corpus import edge_case_rows, generate_text, words

QUERY_SCHEMA = "query_id long, text string"


def brute_force_search(docs, queries, k):
    term_freqs = [Counter(words(text)) for _, text in docs]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    norms = [1.2 * (0.25 + 0.75 * tf.total() / avg_length) for tf in term_freqs]
    idf = {
        term: math.log1p((len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    for query_id, text in queries:
        hits = [
            (
                -math.fsum(
                    idf[t] * 2.2 * tf[t] / (tf[t] + norm) for t in matched_terms
                ),
                doc_id is None,
                doc_id,
            )
            for (doc_id, _), tf, norm in zip(docs, term_freqs, norms)
            if (matched_terms := tf.keys() & set(words(text)))
        ]
        for rank, (neg_score, _, doc_id) in enumerate(sorted(hits)[:k], 1):
            yield query_id, rank, doc_id, -neg_score


def assert_same_hits(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: repr(row[:3]))
        for rows in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-6
    )


def test_ranking_across_shards_and_blocks_matches_brute_force(
    spark, corpus, table, tmp_path
):
    docs = [
        (n, generate_text(n % 70, 20 + n % 70 * 3)) for n in range(200)
    ] + edge_case_rows()
    queries = [(n, generate_text(n, 20 + n * 3)) for n in range(0, 70, 9)]
    queries += [(100, "w1"), (100, "w1"), (101, None), (102, ""), (103, "unheard of")]
    queries += [
        (None, generate_text(9004, 30)),
        (104, generate_text(9008, 30)),
        (105, generate_text(1, 3_000)),
        (106, "語"),
    ]
    SearchIndex.build(corpus(docs), str(tmp_path / "index"), shard_bytes=25_000)
    index = SearchIndex.load(spark, str(tmp_path / "index"))
    assert index.shards.count() > 4
    hits_df = index.search(table(QUERY_SCHEMA, *queries), k=4, block_bytes=6_000)
    assert_same_hits(hits_df.collect(), brute_force_search(docs, queries, 4))


def test_each_shard_wave_uses_score_floors_from_earlier_waves(
    corpus, table, monkeypatch
):
    waves = []
    original_shard_hits = search._shard_hits

    def spy_shard_hits(shards, blocks, **kwargs):
        waves.append((shards.count(), "floors" in blocks.columns))
        return original_shard_hits(shards, blocks, **kwargs)

    monkeypatch.setattr(search, "_shard_hits", spy_shard_hits)
    docs = [(100 - n, generate_text(n % 30, 20 + n % 30)) for n in range(80)]
    queries = [(1, generate_text(0, 20)), (2, generate_text(29, 49)), (3, "w1")]
    hits_df = SearchIndex.build(corpus(docs), shard_bytes=100).search(
        table(QUERY_SCHEMA, *queries), k=2
    )
    assert_same_hits(hits_df.collect(), brute_force_search(docs, queries, 2))
    assert waves == [(2, False), (8, True), (70, True)]


def test_one_two_and_four_byte_term_frequencies_round_trip(corpus, table):
    docs = [(n, "echo " * n + "end") for n in (255, 256, 65_535, 65_536)]
    index = SearchIndex.build(corpus(docs), shard_bytes=100)
    queries = [(1, "echo")]
    assert index.shards.count() == len(docs)
    hits = (
        index.search(table(QUERY_SCHEMA, *queries)).select("doc_id", "score").collect()
    )
    expected = {
        doc_id: score for *_, doc_id, score in brute_force_search(docs, queries, 10)
    }
    assert dict(hits) == pytest.approx(expected, rel=1e-6)


def test_related_documents_uses_every_twentieth_document_as_query(spark, small_dir):
    docs = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    queries = [row for row in docs if row.doc_id % 20 == 0]
    assert_same_hits(
        related_documents(spark, small_dir).collect(),
        brute_force_search(docs, queries, 10),
    )


def build_searcher(matrix, lengths, weights, norm):
    """Build a searcher from a term frequency matrix (one row per term, one column per document)."""
    terms, docs = np.nonzero(matrix)
    postings = PostingLists.with_peaks(
        lengths, np.bincount(terms), docs, matrix[terms, docs]
    )
    return ShardSearcher(postings, weights, norm, np.arange(len(lengths)))


def answer(searcher, terms, k=10, floor=0.0):
    ((docs, scores),) = searcher.search(
        np.array(terms), np.array([0, len(terms)]), k, floor
    )
    return docs.tolist(), scores.tolist()


@pytest.mark.parametrize("k1, b", [(1.2, 0.75), (0.1, 0.0), (3.0, 1.0)])
def test_stored_bounds_preserve_hits_and_ties_across_bm25_parameters(k1, b):
    def norm(lengths):
        return k1 * (1 - b + b * lengths / 90)

    rng = np.random.default_rng(1)
    lengths = np.tile(rng.integers(5, 400, 700), 3)
    matrix = np.tile(
        rng.poisson(np.outer(0.2 / np.arange(1, 61) ** 1.8, lengths[:700])), 3
    )
    matrix[:, 0] += 1
    weights = np.log1p(len(lengths) / np.count_nonzero(matrix, axis=1))
    searcher = build_searcher(matrix, lengths, weights, norm)
    for _ in range(300):
        terms, k = rng.choice(60, rng.integers(1, 20), replace=False), rng.integers(
            1, 30
        )
        saturated_tf = matrix[terms] / (matrix[terms] + norm(lengths))
        scores = (
            np.ceil(saturated_tf * weights[terms, None] / SCORE_UNIT).sum(axis=0)
            * SCORE_UNIT
        )
        ranking = np.argsort(-scores, kind="stable")
        floor = rng.choice([0.0, scores[ranking[5]], scores[ranking[40]]])
        top_docs = [doc for doc in ranking[:k] if scores[doc] >= max(floor, SCORE_UNIT)]
        assert answer(searcher, [*terms, -1], k, floor) == (
            top_docs,
            scores[top_docs].tolist(),
        )


def build_multi_vocabulary_shard(group_sizes, scale=1.0):
    """Return a searcher and its term impact matrix for document groups with 600 terms each.

    Only terms 0 to 2 are shared across groups, and every document appears twice.
    """
    rng = np.random.default_rng(4)
    doc_groups = np.repeat(np.arange(len(group_sizes)), group_sizes)
    lengths = (40 * 60 ** rng.random(len(doc_groups))).astype(int)
    rates = np.outer(np.tile(0.15 / np.arange(1, 601), len(group_sizes)), lengths)
    rates[3:] *= np.arange(3, len(rates))[:, None] // 600 == doc_groups
    matrix, lengths = np.tile(rng.poisson(rates), 2), np.tile(lengths, 2)
    weights = scale * np.log1p(len(lengths) / np.count_nonzero(matrix, axis=1))
    saturated_tf = matrix / (matrix + (0.3 + 0.002 * lengths))
    impacts = np.ceil(saturated_tf * weights[:, None] / SCORE_UNIT) * SCORE_UNIT
    return (
        build_searcher(matrix, lengths, weights, lambda lengths: 0.3 + 0.002 * lengths),
        impacts,
    )


@pytest.mark.parametrize("unrelated", [200, 2_000])
def test_long_query_skips_documents_from_other_vocabularies(unrelated):
    searcher, impacts = build_multi_vocabulary_shard([500, unrelated, unrelated])
    terms = np.arange(0, 600, 4)
    scores = impacts[terms].sum(axis=0)
    top_docs = np.argsort(-scores, kind="stable")[:10]
    assert answer(searcher, terms) == (top_docs.tolist(), scores[top_docs].tolist())
    assert searcher.pivots < 1_100


@pytest.mark.parametrize(
    "scale, k", [(1.0, 1), (1.0, 9), (1e3, 9), (1e-7, 9), (1.0, 2_000)]
)
def test_cross_vocabulary_queries_preserve_hits_and_ties(scale, k):
    searcher, impacts = build_multi_vocabulary_shard([300, 200, 150], scale)
    rng = np.random.default_rng(5)
    queries = []
    floors = []
    expected = []
    for n_terms in rng.choice([0, 2, 15, 100, 600], 300):
        terms = rng.choice(rng.choice([600, 1_800]), n_terms, replace=False)
        scores = impacts[terms].sum(axis=0)
        ranking = np.argsort(-scores, kind="stable")
        floor = rng.choice(
            [0.0, scores[ranking[4]], scores[ranking[40]], scores.max() + 1]
        )
        top_docs = [doc for doc in ranking[:k] if scores[doc] >= max(floor, SCORE_UNIT)]
        queries.append(np.append(terms, np.full(rng.integers(3), -1)))
        floors.append(floor)
        expected.append((top_docs, scores[top_docs].tolist()))
    query_offsets = np.cumsum([0, *map(len, queries)])
    results = searcher.search(
        np.concatenate(queries), query_offsets, k, np.array(floors)
    )
    assert [(docs.tolist(), scores.tolist()) for docs, scores in results] == expected


def test_many_max_impact_terms_do_not_overflow_score_bound():
    lengths = np.full(40, 1_000)
    searcher = build_searcher(
        np.ones((1_000, 40), int), lengths, np.ones(1_000), lambda n: n / 1_000
    )
    assert answer(searcher, range(1_000), k=3, floor=500.0) == ([0, 1, 2], [500.0] * 3)


def build_rare_term_shard(n_unrelated):
    """Build a searcher with term 0 in every document and terms 1 to 3 in some of the first 200."""
    rng = np.random.default_rng(2)
    matrix = np.zeros((4, 200 + n_unrelated), int)
    matrix[0], matrix[1:, :200] = 1, rng.poisson(0.4, (3, 200))
    lengths = 50 + np.arange(200 + n_unrelated) % 100
    weights = np.array([0.1, 9.0, 8.0, 7.0])
    return build_searcher(
        matrix, lengths, weights, lambda lengths: 0.3 + 0.009 * lengths
    )


@pytest.mark.parametrize("terms", [[1], [1, 2, 3], [0, 1]])
def test_rare_term_query_cost_does_not_grow_with_unrelated_documents(terms):
    small = build_rare_term_shard(1_000)
    large = build_rare_term_shard(100_000)
    assert answer(small, terms) == answer(large, terms)
    assert 0 < small.pivots == large.pivots < 200


def test_skips_shard_with_max_score_below_floor():
    searcher = build_rare_term_shard(1_000)
    assert answer(searcher, [0, 1], floor=9.5) == ([], [])
    assert searcher.pivots == 0


def test_skips_most_blocks_of_long_posting_list():
    lengths = 20 + np.arange(50_000) // 50
    matrix = 1 + np.random.default_rng(3).poisson(0.002 * lengths)[None]
    searcher = build_searcher(
        matrix, lengths, np.ones(1), lambda lengths: 0.3 + 0.002 * lengths
    )
    scores = matrix[0] / (matrix[0] + 0.3 + 0.002 * lengths)
    assert answer(searcher, [0])[1] == pytest.approx(
        np.sort(scores)[::-1][:10], rel=1e-6
    )
    assert searcher.pivots < 50_000 / 50


def test_pruning_skips_most_documents_without_losing_hits():
    rng = np.random.default_rng(0)
    lengths = rng.integers(20, 200, 5_000)
    matrix = rng.poisson(np.outer(0.15 / np.arange(1, 401), lengths))
    norms = 0.3 + 0.9 * lengths / lengths.mean()
    weights = np.log1p(len(lengths) / np.count_nonzero(matrix, axis=1))
    searcher = build_searcher(
        matrix, lengths, weights, lambda n: 0.3 + 0.9 * n / lengths.mean()
    )
    for n_terms in (1, 2, 5, 20):
        terms = rng.choice(400, n_terms, replace=False)
        scores = (weights[terms, None] * matrix[terms] / (matrix[terms] + norms)).sum(
            axis=0
        )
        ((_, actual_scores),) = searcher.search(terms, np.array([0, n_terms]), 10)
        assert actual_scores == pytest.approx(np.sort(scores)[::-1][:10], rel=1e-6)
    assert searcher.scored < 4 * 5_000 / 5


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "?")]])
def test_corpus_without_tokens_returns_no_hits(corpus, table, docs):
    assert (
        SearchIndex.build(corpus(docs))
        .search(table(QUERY_SCHEMA, (1, "word")))
        .collect()
        == []
    )


def test_empty_query_table_returns_no_hits(corpus, table):
    assert (
        SearchIndex.build(corpus([(1, "word")])).search(table(QUERY_SCHEMA)).collect()
        == []
    )
