"""Test that chunked encoding produces the same token ids as SentencePiece does on whole texts."""

import hashlib
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm import pieces
from cohortloom.llm.batches import unpack_ints
from cohortloom.llm.jobs import token_digests
from cohortloom.llm.pieces import PieceModel, decoded, encode, encode_texts
from tests.llm.corpus import edge_case_rows, generate_text
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    force_multiple_partitions,
    collect_with_shuffle_loss,
)

WHITESPACE_CASES = [
    " ",
    "  a",
    "a ",
    "a  ",
    "a" + " " * 40 + "b",
    "▁a ▁b▁ c",
    "a\n b\r\n\tc",
    "<s> </s>",
]


@pytest.fixture(scope="module")
def processor(piece_model):
    return piece_model.open()


@given(st.lists(st.text() | st.text(" ▁ab\n"), min_size=1))
@settings(deadline=None, max_examples=300)
def test_chunked_encoding_matches_whole_text_encoding(processor, texts):
    assert encode_texts(processor, pa.array(texts)).to_pylist() == processor.encode(
        texts
    )


def test_ids_are_reassembled_across_blocks_and_lanes(corpus, piece_model, processor):
    rows = [
        *enumerate(WHITESPACE_CASES),
        *((n, generate_text(n, n)) for n in range(80)),
        *edge_case_rows(),
    ]
    encoded = encode(corpus(rows), piece_model, block_bytes=4_000)
    expected = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    assert_rows_equal(
        encoded.withColumn("text", decoded("ids", piece_model)),
        [(doc_id, ids, processor.decode(ids)) for doc_id, ids in expected],
    )
    assert "ReusedExchange" in get_final_plan(encoded)


def test_max_group_size_stays_bounded_as_corpus_grows(corpus, piece_model, monkeypatch):
    def measure_group(layouts, encoded_chunks, _):
        sizes = [
            len(layouts),
            sum(len(unpack_ints(row.as_py())) for row in encoded_chunks["items"]),
        ]
        return pa.table({"doc_id": [0], "ids": pa.array([sizes], pa.list_(pa.int32()))})

    def measure_encoding(n_documents: int) -> tuple[int, int]:
        docs = corpus(
            [(n, generate_text(n, 100)) for n in range(n_documents)]
        ).coalesce(1)
        group_sizes = [
            row.ids for row in encode(docs, piece_model, block_bytes=4_000).collect()
        ]
        assert {n_layouts for n_layouts, _ in group_sizes} == {1}
        return max(n_ids for _, n_ids in group_sizes), pieces.lane_count(docs, 4_000)

    monkeypatch.setattr(pieces, "_assemble_block", measure_group)
    (small_max_size, small_lanes), (large_max_size, large_lanes) = measure_encoding(
        60
    ), measure_encoding(240)
    assert large_max_size < 1.4 * small_max_size and large_lanes >= 3 * small_lanes


def test_ids_are_unchanged_after_shuffle_file_loss(
    spark, corpus, piece_model, processor
):
    rows = [(n, generate_text(n, 30)) for n in range(200)]
    with force_multiple_partitions(spark):
        encoded = encode(
            corpus(rows).repartition(4, "text"), piece_model, block_bytes=3_000
        )
        assert_rows_equal(
            collect_with_shuffle_loss(encoded),
            [(n, processor.encode(text)) for n, text in rows],
        )


def test_handles_empty_and_null_inputs(corpus, table, piece_model):
    assert encode(corpus([]), piece_model).collect() == []
    assert_rows_equal(encode(corpus([(1, None)]), piece_model), [(1, [])])
    assert_rows_equal(
        table("ids array<int>", (None,), ([],)).select(decoded("ids", piece_model)),
        [(None,), ("",)],
    )


def test_rejects_model_with_piece_crossing_word_boundary(spark, processor, tmp_path):
    piece = "▁of▁the".encode()
    entry = b"\x0a" + bytes([len(piece)]) + piece + b"\x15" + struct.pack("<f", -1)
    model_path = tmp_path / "altered.model"
    model_path.write_bytes(
        processor.serialized_model_proto() + b"\x0a" + bytes([len(entry)]) + entry
    )
    with pytest.raises(ValueError, match="cross a whitespace marker"):
        PieceModel(spark, str(model_path))


def test_job_returns_digests_of_ids_and_decoded_texts(spark, small_dir, processor):
    expected = []
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = processor.encode(doc["text"])
        texts = ",".join(map(str, ids)), processor.decode(ids)
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
            )
        )
    assert_rows_equal(token_digests(spark, small_dir), expected)
