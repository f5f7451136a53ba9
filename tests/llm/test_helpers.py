"""Test tokenization, batching, group partitioning and connected components."""

import random
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from cohortloom.llm import frames
from cohortloom.llm.batches import ROW_BYTES, rebatch_by_bytes
from cohortloom.llm.components import connected_components, update_components
from cohortloom.llm.words import tokenize_texts, tokenize
from tests.llm.corpus import DOC_SCHEMA, edge_case_rows, words
from tests.support import assert_rows_equal


@given(st.lists(st.text() | st.text("aZ9 _é"), min_size=1))
@settings(deadline=None)
def test_arrow_tokenizer_matches_reference(texts):
    tokenized = tokenize_texts(pa.array(["skipped", *texts])[1:])
    tokens = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.codes).to_pylist()
    ]
    assert [tokens[start:stop] for start, stop in pairwise(tokenized.bounds)] == list(
        map(words, texts)
    )


def test_sql_tokenizer_matches_reference(table):
    rows = (
        table(DOC_SCHEMA, *edge_case_rows())
        .select("text", tokenize(col("text")))
        .collect()
    )
    assert all(tokens == words(text) for text, tokens in rows)


@given(st.lists(st.lists(st.integers(0, 900), max_size=9), max_size=9))
@settings(deadline=None)
def test_rebatching_limits_size_and_preserves_texts_and_order(sizes):
    batches = [
        pa.record_batch({"text": pa.array(["x" * n for n in lengths], pa.string())})
        for lengths in sizes
    ]
    rebatched_sizes = [
        list(map(len, batch["text"].to_pylist()))
        for batch in rebatch_by_bytes(batches, 1_000)
    ]
    assert sum(rebatched_sizes, []) == sum(sizes, [])
    assert all(
        0 < sum(lengths) + ROW_BYTES * len(lengths) < 1_250 + 900 + ROW_BYTES
        for lengths in rebatched_sizes
    )


def test_heavily_duplicated_row_is_distributed_across_groups(spark):
    doc_id = when(col("id") % 3 > 0, col("id"))
    docs = spark.range(0, 6_000, 1, 20).select(
        doc_id.alias("doc_id"), lit("same").alias("text")
    )
    sizes = (
        frames.partition_into_groups(docs, 30_000).groupBy("group").count().collect()
    )
    assert sum(row["count"] for row in sizes) == 6_000
    assert max(row["count"] for row in sizes) < 600


def test_connected_components_on_shuffled_chain_star_and_cycle(table):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*pairwise(chain), *((150, n) for n in range(100, 130)), (7, 7), (300, 300)]
    edges += [(201, 202), (202, 203), (203, 201), (202, 201)]
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in (*range(101, 130), 150)
    ]
    result = connected_components(table("a long, b long", *edges))
    assert_rows_equal(result, [*expected, (202, 201), (203, 201)])


def test_new_edges_merge_existing_components(table):
    components = table("node long, root long", (2, 1), (4, 3), (5, 3), (9, 8))
    result = update_components(
        components, table("a long, b long", (5, 2), (4, 5), (7, 4), (9, 0))
    )
    assert_rows_equal(result, [*((n, 1) for n in (2, 3, 4, 5, 7)), (8, 0), (9, 0)])
