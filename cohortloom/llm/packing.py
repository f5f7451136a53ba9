"""Pack token IDs into fixed-length training sequences using best-fit decreasing.

Unlike concatenating and chunking, this splits only documents longer than the sequence length
(Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Documents are randomly
partitioned into packs of a few thousand, enough to make padding negligible, and each pack is
processed by one task.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortloom.llm.batches import (
    Batches,
    binary_array,
    rebatch_by_bytes,
    sizes_to_offsets,
    list_array,
    parent_indices,
    concat_ranges,
    raw_bytes,
    run_offsets,
    group_sorted_batches,
)
from cohortloom.llm.frames import partition_into_groups, select_text_columns
from cohortloom.llm.pieces import PieceModel, encode_texts
from cohortloom.sources.storage import MANIFEST_FILE, join_path, write_note
from cohortloom.sources.workspace import resolve_output_dir

_SEQUENCE_SCHEMA = (
    "pack long, row int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)


class CapacityTree:
    """A segment tree that indexes open sequences by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._open: dict[int, list[int]] = {}

    def _count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._counts[node] += delta
            node >>= 1

    def add(self, sequence: int, remaining: int) -> None:
        """Register ``sequence`` as having ``remaining`` free token slots."""
        self._open.setdefault(remaining, []).append(sequence)
        self._count(remaining, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best fit for ``size`` as (sequence, remaining capacity), or None if none fits."""
        node = self._leaves + size
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._counts[2 * node])
        remaining = node - self._leaves
        self._count(remaining, -1)
        return self._open[remaining].pop(), remaining


def best_fit_decreasing(
    sizes: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's sequence and start offset. Equal sizes are placed in input order."""
    tree, n_sequences = CapacityTree(capacity), 0
    sequences = np.empty(len(sizes), np.int64)
    starts = np.empty(len(sizes), np.int64)
    for segment in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        sequence, remaining = tree.take_tightest(sizes[segment]) or (
            n_sequences,
            capacity,
        )
        n_sequences = max(n_sequences, sequence + 1)
        sequences[segment], starts[segment] = sequence, capacity - remaining
        if remaining > sizes[segment]:
            tree.add(sequence, remaining - sizes[segment])
    return sequences, starts


def _matrix_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    return binary_array(np.arange(len(matrix) + 1) * matrix.strides[0], matrix.ravel())


def binary_to_matrix(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Convert ``input_ids`` or ``position_ids`` to a matrix. The manifest records the dtype."""
    return raw_bytes(column.combine_chunks())[0].view(dtype).reshape(len(column), -1)


def _fill_pack(
    pack_id: int, doc_ids: pa.Array, encoded: pa.ListArray, layout: dict
) -> pa.RecordBatch:
    seq_len = layout["sequence_length"]
    token_offsets = encoded.offsets.to_numpy()
    tokens = np.insert(encoded.values.to_numpy(), token_offsets[1:], layout["eos_id"])
    doc_sizes = np.diff(token_offsets) + 1
    n_segments = -(-doc_sizes // seq_len)
    doc_idx = parent_indices(sizes_to_offsets(n_segments))
    doc_offsets = concat_ranges(np.zeros_like(n_segments), n_segments) * seq_len
    sizes = np.minimum(doc_sizes[doc_idx] - doc_offsets, seq_len)
    src_starts = sizes_to_offsets(doc_sizes)[doc_idx] + doc_offsets
    rows, starts = best_fit_decreasing(sizes.tolist(), seq_len)

    input_ids = np.full((rows.max() + 1, seq_len), layout["pad_id"], layout["id_dtype"])
    position_ids = np.zeros(input_ids.shape, layout["position_dtype"])
    positions = np.arange(seq_len)
    for row, start, size, src_start in np.stack(
        [rows, starts, sizes, src_starts], axis=1
    ).tolist():
        input_ids[row, start : start + size] = tokens[src_start : src_start + size]
        position_ids[row, start : start + size] = positions[:size]

    order = np.lexsort((starts, rows))
    row_offsets = run_offsets(rows[order])
    stops = (starts + sizes)[order].astype(np.int32)
    cu_seqlens = list_array(
        row_offsets + np.arange(len(row_offsets)), np.insert(stops, row_offsets[:-1], 0)
    )
    return pa.record_batch(
        {
            "pack": np.full(len(input_ids), pack_id),
            "row": np.arange(len(input_ids), dtype=np.int32),
            "n_tokens": stops[row_offsets[1:] - 1],
            "input_ids": _matrix_to_binary(input_ids),
            "position_ids": _matrix_to_binary(position_ids),
            "cu_seqlens": cu_seqlens,
            "doc_ids": list_array(row_offsets, doc_ids.take(doc_idx[order])),
            "doc_offsets": list_array(row_offsets, doc_offsets[order]),
        }
    )


def _fill_packs(
    batches: Batches, model: PieceModel, layout: dict, pack_bytes: int
) -> Batches:
    processor = model.open()
    for group, group_batches in group_sorted_batches(batches, "group"):
        for batch_idx, batch in enumerate(
            rebatch_by_bytes(group_batches, 2 * pack_bytes)
        ):
            encoded = encode_texts(processor, batch["text"])
            yield _fill_pack(batch_idx << 32 | group, batch["doc_id"], encoded, layout)


def write_packed(
    docs: DataFrame,
    model: PieceModel,
    path: str | None = None,
    sequence_length: int = 2048,
    pack_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize and pack ``docs`` into a new Parquet directory at ``path`` and return its rows.

    Each row is one sequence. ``input_ids`` and ``position_ids`` are fixed-length little-endian
    arrays, so each column forms a matrix (see ``binary_to_matrix``). The first ``n_tokens`` slots
    hold document segments and the rest are padding. Positions reset to 0 for each segment, and
    ``cu_seqlens`` holds the cumulative segment lengths, starting at 0. ``doc_ids`` and
    ``doc_offsets`` identify each segment's source. The manifest records the sequence length,
    dtypes and special token IDs.

    EOS is appended to every document, so null or empty text produces only that token. Long
    documents are split into full sequences plus a remainder, without dropping tokens. Duplicate
    rows are packed once per occurrence, and empty input produces no sequences.
    """
    spark, processor = docs.sparkSession, model.open()
    if sequence_length < 1 or processor.eos_id() < 0:
        raise ValueError("packing needs a positive length and a model with an end id")
    layout = {
        "sequence_length": sequence_length,
        "id_dtype": "<u2" if processor.get_piece_size() <= 1 << 16 else "<u4",
        "position_dtype": "<u2" if sequence_length <= 1 << 16 else "<u4",
        "eos_id": processor.eos_id(),
        "pad_id": max(processor.pad_id(), 0),
    }
    path = resolve_output_dir(spark, path, "packed-sequences")
    pack_partition = partial(
        _fill_packs, model=model, layout=layout, pack_bytes=pack_bytes
    )
    sequences = partition_into_groups(select_text_columns(docs), pack_bytes).mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )
    sequences.write.parquet(path, compression="zstd")
    write_note(spark, join_path(path, MANIFEST_FILE), layout)
    return spark.read.schema(_SEQUENCE_SCHEMA).parquet(path)
