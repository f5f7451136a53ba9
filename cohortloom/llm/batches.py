"""Arrow batches and ragged arrays, as the operators use them inside their tasks.

A ragged array is a flat array with ``bounds``: row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from xxhash import xxh3_64_intdigest

Batches = Iterator[pa.RecordBatch]

# What a row weighs beside its text, so that a bound on bytes is a bound on rows too.
ROW_BYTES = 128


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of rows that have these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each item of a ragged array, the row it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``start, ..., start + size - 1``, one after the other."""
    shifts = np.repeat(starts + sizes - sizes.cumsum(), sizes)
    return shifts + np.arange(len(shifts))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    edge = np.ones(len(values) + 1, bool)
    edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edge)


def list_array(
    bounds: np.ndarray | list[int], flat: np.ndarray | pa.Array
) -> pa.ListArray:
    """A ragged array as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def take_lists(
    table: pa.ListArray, codes: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """For each row of a ragged array of places in ``table``, the items at those places."""
    placed = table.take(codes)
    return list_array(placed.offsets.to_numpy()[bounds], placed.values)


def single_row_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow list column whose only row holds ``values``."""
    return list_array([0, len(values)], values)


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column without nulls as a ragged array of bytes, with no copy."""
    _, offsets, data = strings.buffers()
    width = (
        np.int64 if strings.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    ends = np.frombuffer(offsets, width, strings.offset + len(strings) + 1)[
        strings.offset :
    ]
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def binary_array(bounds: np.ndarray, data: np.ndarray | bytes) -> pa.BinaryArray:
    """A ragged array of bytes as an Arrow binary column."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def pack_ints(values: np.ndarray) -> bytes:
    """32-bit integers, compressed one byte plane after the other."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def unpack_ints(packed: bytes) -> np.ndarray:
    """The integers that :func:`pack_ints` was given."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(list(planes), axis=1).view("<i4").ravel()


def hash_values(values: pa.BinaryArray) -> np.ndarray:
    """A 64-bit hash of each value."""
    hashes = map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values scrambled one to one, by the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def rebatch_by_bytes(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """The same rows in batches of about ``max_bytes`` of ``text``. No text is ever cut."""
    full, held, room = [], [], max_bytes
    for batch in batches:
        ends = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(ends, ends[start] + room)), len(batch))
            held.append(batch.slice(start, stop - start))
            room = room - (ends[stop] - ends[start])
            start = stop
            # A full batch waits for a while, so that a short remainder can join it.
            if full and room < 0.75 * max_bytes:
                yield _concat_batches(full)
                full = []
            if room <= 0:
                full, held, room = held, [], max_bytes
    if full or held:
        yield _concat_batches(full + held)


def _concat_batches(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def slice_texts(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """A text column in slices of about ``max_bytes``."""
    return (
        part["text"]
        for part in rebatch_by_bytes([pa.record_batch({"text": texts})], max_bytes)
    )


def make_block_mapper(
    work: Callable[[int, pa.RecordBatch], pa.RecordBatch], max_bytes: int
) -> Callable[[Batches], Batches]:
    """A function for ``mapInArrow`` that does ``work`` on blocks of about ``max_bytes`` of text.

    Each block comes with a number that no other block of the stage has.
    """

    def run(batches: Batches) -> Batches:
        first = TaskContext.get().partitionId() << 32
        for number, block in enumerate(rebatch_by_bytes(batches, max_bytes), first):
            yield work(number, block)
            # Workers outlive their tasks, and Arrow would keep a block's scratch memory for itself.
            pa.default_memory_pool().release_unused()

    return run


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Batches]]:
    """Rows that are sorted by the integer column ``key``, as one stream of batches per key."""
    slices = (
        batch.slice(start, stop - start)
        for batch in batches
        for start, stop in pairwise(run_offsets(batch[key].to_numpy()))
    )
    return groupby(slices, lambda part: part[key][0].as_py())
