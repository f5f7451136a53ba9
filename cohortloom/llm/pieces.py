"""SentencePiece encoding with a lookup table of distinct chunks, and decoding.

A chunk is a word with its leading whitespace markers. If no piece in the model spans a word and
the next marker, a text's token IDs are the concatenation of its chunks' IDs, so each distinct chunk
in the corpus only needs to be encoded once:

1. Dictionary-encode each block of documents into distinct chunks and a layout of their positions.
2. Hash-partition the chunks into lanes. Each lane holds one shard of the lookup table and responds
   with token IDs.
3. Cogroup layouts and responses by block, and reassemble the token IDs by position.

Chunk requests are deduplicated within each block, so common words cause no skew. Shuffle data is
packed into compressed arrays, a fraction of the size of one row per word.
"""

import zlib
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    least,
    octet_length,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from cohortloom.llm.batches import (
    ROW_BYTES,
    Batches,
    binary_array,
    sizes_to_offsets,
    hash_values,
    take_lists,
    list_array,
    pack_ints,
    make_block_mapper,
    raw_bytes,
    run_offsets,
    unpack_ints,
)
from cohortloom.llm.encoders import PIECE_MODEL, SPACE_MARKER, resolve_tokenizer_file
from cohortloom.llm.frames import MAX_PARTITIONS, select_text_columns
from cohortloom.llm.words import split_at_spaces, tokenize_texts

_PROBE_TEXT = f" Two  words,\tone \t line\n and   a{SPACE_MARKER} marker: 12 é 語 "
# Sentinel lane ID for the row that holds a block's layout.
_LAYOUT_LANE = -1
_BLOCKS_PER_LANE = 2
# A lane's cache is reset when it exceeds this size, which costs time but does not affect the IDs.
_TABLE_BYTES = 256 << 20
# ``sizes`` splits ``items`` into lists: layout codes per document, or request bytes and response
# token IDs per chunk. ``seal`` is a checksum of the block's chunks. Only layout rows populate the
# last two fields.
_PACKED_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "seal": pa.int64(),
        "lane": pa.int32(),
        "sizes": pa.binary(),
        "items": pa.binary(),
        "lanes": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


class PieceModel:
    """A broadcast SentencePiece model, validated for chunk-by-chunk encoding."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        """Load the model from the local ``path``, or the default model in ``$TOKENIZER_DIR``."""
        model_file = resolve_tokenizer_file(path, PIECE_MODEL)
        self._bytes: Broadcast = spark.sparkContext.broadcast(model_file.read_bytes())
        require_separable(self.open())

    def open(self) -> SentencePieceProcessor:
        """Create a processor for this model."""
        return SentencePieceProcessor(model_proto=self._bytes.value, num_threads=1)


def require_separable(processor: SentencePieceProcessor) -> None:
    """Raise ``ValueError`` if the model's pieces or normalization cross chunk boundaries."""
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    spaces = {" ", SPACE_MARKER}
    if invalid_pieces := [
        piece for piece in pieces if spaces & set(piece.lstrip(SPACE_MARKER))
    ]:
        raise ValueError(
            f"pieces such as {invalid_pieces[0]!r} cross a whitespace marker"
        )
    if encode_texts(processor, pa.array([_PROBE_TEXT])).to_pylist() != [
        processor.encode(_PROBE_TEXT)
    ]:
        raise ValueError(
            "the model does not mark every word alike, so chunks would change its ids"
        )


def _split_chunks(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts on the first space after each word. The encoder restores that marker."""
    marker_ends = data == ord(" ")
    first, second, third = SPACE_MARKER.encode()
    marker_ends[2:] |= (
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return split_at_spaces(data, bounds, ~marker_ends)


def encode_texts(processor: SentencePieceProcessor, texts: pa.Array) -> pa.ListArray:
    """Encode ``texts`` to token IDs within one task, using a local chunk lookup table."""
    chunks = tokenize_texts(texts, _split_chunks)
    encoded_chunks = processor.encode(
        chunks.vocabulary.to_numpy(zero_copy_only=False).tolist()
    )
    offsets = sizes_to_offsets(np.fromiter(map(len, encoded_chunks), np.int64))
    lookup = list_array(
        offsets, np.fromiter(chain.from_iterable(encoded_chunks), np.int32)
    )
    del encoded_chunks
    return take_lists(lookup, chunks.codes, chunks.bounds)


def _split_block(block: int, batch: pa.RecordBatch, n_lanes: int) -> pa.RecordBatch:
    chunks = tokenize_texts(batch["text"], _split_chunks)
    # Sort by descending frequency, then byte order, so both codes and chunks compress well.
    order = pc.sort_indices(
        pa.table({"uses": np.bincount(chunks.codes), "chunk": chunks.vocabulary}),
        [("uses", "descending"), ("chunk", "ascending")],
    )
    vocabulary = chunks.vocabulary.take(order)
    rank = np.argsort(order.to_numpy()).astype(np.int32)
    hashes = hash_values(vocabulary)
    lanes = (hashes % n_lanes).astype(np.int32)
    layout = {
        "lane": _LAYOUT_LANE,
        "sizes": pack_ints(np.diff(chunks.bounds)),
        "items": pack_ints(rank[chunks.codes]),
        "lanes": pack_ints(lanes),
        "doc_ids": batch["doc_id"].to_pylist(),
    }
    block_metadata = {"block": block, "seal": zlib.crc32(hashes)}
    rows = [
        block_metadata | row for row in (layout, *_build_requests(vocabulary, lanes))
    ]
    return pa.RecordBatch.from_pylist(rows, _PACKED_SCHEMA)


def _build_requests(vocabulary: pa.BinaryArray, lanes: np.ndarray) -> Iterator[dict]:
    order = np.argsort(lanes, kind="stable")
    for start, stop in pairwise(run_offsets(lanes[order])):
        data, offsets = raw_bytes(vocabulary.take(order[start:stop]))
        yield {
            "lane": int(lanes[order[start]]),
            "sizes": pack_ints(np.diff(offsets)),
            "items": zstandard.compress(data.tobytes()),
        }


def _encode_lane_requests(requests: Batches, model: PieceModel) -> Batches:
    processor, cache, cache_bytes = model.open(), {}, 0
    for batch in requests:
        rows = batch.to_pylist()
        for row in rows:
            offsets = sizes_to_offsets(unpack_ints(row["sizes"]))
            data = zstandard.decompress(row["items"])
            chunks = binary_array(offsets, data).to_numpy(zero_copy_only=False).tolist()
            if cache_bytes > _TABLE_BYTES:
                cache, cache_bytes = {}, 0
            if misses := [chunk for chunk in chunks if chunk not in cache]:
                cache.update(
                    zip(
                        misses,
                        (array("i", ids).tobytes() for ids in processor.encode(misses)),
                    )
                )
                cache_bytes += 3 * sum(map(len, misses)) + ROW_BYTES * len(misses)
            encoded_chunks = [cache[chunk] for chunk in chunks]
            row["sizes"] = pack_ints(
                np.fromiter(map(len, encoded_chunks), np.int64) // 4
            )
            row["items"] = pack_ints(np.frombuffer(b"".join(encoded_chunks), np.int32))
        yield pa.RecordBatch.from_pylist(rows, _PACKED_SCHEMA)


def _decode_rows(
    processor: SentencePieceProcessor, rows: pa.ListArray
) -> pa.StringArray:
    id_lists = (
        row.values.to_numpy().tolist() if row.is_valid else None for row in rows
    )
    return pa.array(
        (None if ids is None else processor.decode(ids) for ids in id_lists),
        pa.string(),
    )


def _assemble_block(
    layout_table: pa.Table, response_table: pa.Table, decoder: PieceModel | None
) -> pa.Table:
    if layout_table["seal"].unique() != response_table["seal"].unique():
        raise RuntimeError(
            "the documents changed when they were computed again; store them first"
        )
    (layout,), responses = (
        layout_table.to_pylist(),
        response_table.sort_by("lane").to_pylist(),
    )
    sizes = np.concatenate([unpack_ints(response["sizes"]) for response in responses])
    ids = np.concatenate([unpack_ints(response["items"]) for response in responses])
    code_to_index = np.argsort(
        np.argsort(unpack_ints(layout["lanes"]), kind="stable")
    ).astype(np.int32)
    encoded = take_lists(
        list_array(sizes_to_offsets(sizes), ids),
        code_to_index[unpack_ints(layout["items"])],
        sizes_to_offsets(unpack_ints(layout["sizes"])),
    )
    rows = pa.table({"doc_id": pa.array(layout["doc_ids"], pa.int64()), "ids": encoded})
    return (
        rows.append_column("decoded", _decode_rows(decoder.open(), encoded))
        if decoder
        else rows
    )


def lane_count(rows: DataFrame, block_bytes: int) -> int:
    """Return the number of lanes needed to limit each to a few blocks' worth of text."""
    (total_bytes,) = rows.agg(zeroifnull(F.sum(octet_length("text")))).first()
    return min(total_bytes // (_BLOCKS_PER_LANE * block_bytes) + 1, MAX_PARTITIONS)


def encode(
    docs: DataFrame,
    model: PieceModel,
    decode: bool = False,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, matching SentencePiece without BOS or EOS.

    ``decode`` adds a ``decoded`` column with the round-tripped text. Null and empty texts produce
    no IDs, a very long text gets its own block, and duplicate rows are preserved. Other columns
    are ignored, and empty input returns no rows. The lane count scales with the input size, and a
    task holds either one lane's shard of the distinct chunks or one block.
    """
    texts = select_text_columns(docs)
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_lanes = max(lane_count(texts, block_bytes), shuffle_partitions)
    split_blocks = make_block_mapper(
        partial(_split_block, n_lanes=n_lanes), block_bytes
    )

    def encode_requests(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_lane_requests(requests, model)

    def assemble(layout_table: pa.Table, response_table: pa.Table) -> pa.Table:
        return _assemble_block(layout_table, response_table, model if decode else None)

    # Sorting keeps block boundaries deterministic across task retries. Layouts and requests share
    # one shuffle, which sends each layout directly to the partition that will get its responses.
    partition_key = when(col("lane") == _LAYOUT_LANE, col("block")).otherwise(
        -1 - col("lane")
    )
    packed_schema = from_arrow_schema(_PACKED_SCHEMA)
    blocks = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        split_blocks, packed_schema
    )
    blocks = blocks.withColumn("route", partition_key)
    partitioned = (
        blocks.repartition(n_lanes, "route")
        if n_lanes > shuffle_partitions
        else blocks.repartition("route")
    )
    # Using the partition ID prevents predicate pushdown past the shuffle, so blocks are split once.
    is_layout = least("lane", spark_partition_id()).eqNullSafe(_LAYOUT_LANE)
    responses = (
        partitioned.where(~is_layout)
        .groupBy("route")
        .applyInArrow(encode_requests, packed_schema)
    )
    output_schema = "doc_id long, ids array<int>" + (
        ", decoded string" if decode else ""
    )
    layouts = partitioned.where(is_layout).groupBy("route")
    return layouts.cogroup(responses.groupBy("block")).applyInArrow(
        assemble, output_schema
    )


def decoded(ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token ID arrays to text. Null arrays decode to null."""

    @arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(partial(_decode_rows, model.open()), batches)

    return decode_pieces(ids)
