"""Test the corpus jobs end to end on the sample tables and on null texts."""

import hashlib
import zlib
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq

from cohortloom.llm import jobs
from cohortloom.sources.tables import read_table
from tests.llm.corpus import DOC_SCHEMA, count_shingles, weighted_jaccard
from tests.support import assert_rows_equal, bfs_distances


def test_duplicate_classes_match_exact_reference_on_sample(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    bags = {doc.doc_id: count_shingles(doc.text) for doc in docs}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b) for a, b in candidate_pairs if weighted_jaccard(bags[a], bags[b]) >= 0.8
    ]
    assert any(bags[a] != bags[b] for a, b in edges)
    edges += [edge[::-1] for edge in edges]
    expected = [
        (doc_id, min([doc_id, *bfs_distances(doc_id, edges)])) for doc_id in bags
    ]
    assert_rows_equal(
        jobs.duplicate_classes(spark, sample_dir).select("doc_id", "class_id"), expected
    )


def test_packed_sequences_preserve_token_count_and_doc_ids(
    spark, small_dir, piece_model
):
    docs = read_table(spark, small_dir, "documents").collect()
    packed = (
        jobs.packed_sequences(spark, small_dir).select("n_tokens", "doc_ids").collect()
    )
    encoded = piece_model.open().encode([doc.text for doc in docs])
    assert sum(row.n_tokens for row in packed) == sum(len(ids) + 1 for ids in encoded)
    assert {doc_id for row in packed for doc_id in row.doc_ids} == {
        doc.doc_id for doc in docs
    }


def test_manifest_matches_written_shards(spark, small_dir, tmp_path):
    manifest = jobs.shard_manifest(spark, small_dir, str(tmp_path / "shards"))
    expected_manifest, texts = [], []
    for shard in range(jobs.SHARDS):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        texts += [(row["doc_id"], row["text"]) for row in rows]
        expected_manifest += [
            (row["doc_id"], zlib.crc32(row["text"].encode()), shard, slot)
            for slot, row in enumerate(rows)
        ]
    assert_rows_equal(
        manifest.select("doc_id", "text_crc32", "shard", "slot"), expected_manifest
    )
    assert_rows_equal(
        read_table(spark, small_dir, "documents").select("doc_id", "text"), texts
    )


def test_empty_input_returns_empty_manifest(spark, table, tmp_path):
    table(DOC_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.shard_manifest(spark, str(tmp_path)).collect() == []


def test_null_text_is_sharded_encoded_and_counted_as_empty(spark, table, tmp_path):
    table(DOC_SCHEMA, (1, None)).write.parquet(str(tmp_path / "documents.parquet"))
    input_dir = str(tmp_path)
    empty_digest = hashlib.sha256().hexdigest()
    assert_rows_equal(
        jobs.shard_manifest(spark, input_dir).select("size", "text_crc32"), [(1, 0)]
    )
    assert_rows_equal(
        jobs.token_digests(spark, input_dir), [(1, 0, empty_digest, empty_digest)]
    )
    assert_rows_equal(jobs.token_counts(spark, input_dir), [(1, 0, 0, False)])
