"""Test best-fit-decreasing packing and document reconstruction from the written matrices."""

import json

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm.packing import binary_to_matrix, best_fit_decreasing, write_packed
from tests.llm.corpus import edge_case_rows, generate_text
from tests.support import assert_rows_equal


@given(st.data(), st.integers(1, 70))
@settings(deadline=None)
def test_assigns_each_segment_to_best_fit_sequence(data, capacity):
    sizes = data.draw(st.lists(st.integers(1, capacity)))
    sequences, starts = best_fit_decreasing(sizes, capacity)
    loads = {}
    for segment in sorted(range(len(sizes)), key=lambda n: -sizes[n]):
        best_fit_load = max(
            (n for n in loads.values() if n + sizes[segment] <= capacity), default=0
        )
        assert starts[segment] == loads.get(sequences[segment], 0) == best_fit_load
        loads[sequences[segment]] = best_fit_load + sizes[segment]


def test_written_matrices_contain_every_token_exactly_once(
    corpus, piece_model, tmp_path
):
    rows = [(n, generate_text(n, n % 90)) for n in range(400)] + edge_case_rows()
    output_dir = tmp_path / "packed"
    write_packed(
        corpus(rows),
        piece_model,
        str(output_dir),
        sequence_length=128,
        pack_bytes=200_000,
    )
    metadata = json.loads((output_dir / "_receipt.json").read_text())
    packed = pq.read_table(output_dir)
    ids = binary_to_matrix(packed["input_ids"], metadata["id_dtype"])
    positions = binary_to_matrix(packed["position_ids"], metadata["position_dtype"])
    assert ids.shape == positions.shape == (len(packed), 128)
    assert len(packed.group_by(["pack", "row"]).aggregate([])) == len(packed)
    assert sum(packed["n_tokens"].to_pylist()) > 0.99 * ids.size

    segments = []
    for row, tokens, position_ids in zip(
        packed.to_pylist(), ids.tolist(), positions.tolist()
    ):
        bounds = row["cu_seqlens"]
        assert (bounds[0], bounds[-1]) == (0, row["n_tokens"])
        assert set(tokens[bounds[-1] :]) <= {metadata["pad_id"]}
        for doc_id, offset, start, stop in zip(
            row["doc_ids"], row["doc_offsets"], bounds, bounds[1:]
        ):
            assert position_ids[start:stop] == list(range(stop - start))
            segments.append((doc_id, offset, tokens[start:stop]))
    processor = piece_model.open()
    encoded = [
        (doc_id, processor.encode(text or "") + [metadata["eos_id"]])
        for doc_id, text in rows
    ]
    assert_rows_equal(
        segments,
        [
            (n, doc_offset, all_ids[doc_offset : doc_offset + 128])
            for n, all_ids in encoded
            for doc_offset in range(0, len(all_ids), 128)
        ],
    )


def test_sequences_are_independent_of_partitioning(corpus, piece_model):
    docs = corpus([(n, generate_text(n, n)) for n in range(100)])
    single_partition, multi_partition = (
        write_packed(docs.repartition(n), piece_model, None, 64, 10_000) for n in (1, 5)
    )
    assert_rows_equal(single_partition, multi_partition.collect())


def test_empty_input_returns_no_sequences(corpus, piece_model):
    assert write_packed(corpus([]), piece_model).collect() == []
