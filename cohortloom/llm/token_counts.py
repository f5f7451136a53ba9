"""Exact token counts, with long texts encoded in parallel as overlapping chunks.

A text that fits in one chunk is counted without a shuffle. A longer one is split into chunks, each
encoded with an overlap into both neighbours. Adjacent chunks are spliced at the unit spanning their
boundary, provided both produce the same unit far enough from their truncated ends. This is exact:

- A token sequence is the BPE encoding of a text if and only if each adjacent pair is the encoding
  of its own text. After splicing at a shared token, each pair comes from one valid encoding.
- Split patterns have no lookbehind, so both chunks produce the same words after a shared word.

A boundary mismatch occurs inside a long word, or in a run such as ``-----`` whose tokens depend on
where it starts. The chunks on both sides are then re-encoded with a wider overlap, and all
boundaries are rechecked. Chunks grow with the overlap, so in the worst case this terminates when
the text is a single chunk.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortloom.llm.batches import Batches, slice_texts
from cohortloom.llm.encoders import Encoder, TokenUnits
from cohortloom.llm.frames import MAX_PARTITIONS, select_text_columns
from cohortloom.operators.joins import broadcast_if_small
from cohortloom.sources.workspace import materialize, materialize_with_metrics

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128

_OVERLAP_GROWTH_FACTOR = 8
_SLICE_BYTES = 1 << 20
_TASK_BYTES = 16 << 20
# A chunk covers characters ``start:stop`` of a text with ``length`` characters. Its ``text``
# includes the overlaps and begins at ``offset``.
_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(("row", "length", "start", "stop", "offset"), pa.int64())
    | {"text": pa.string()}
)
# ``head`` and ``tail`` identify a chunk's boundary units; ``n_tokens`` counts tokens between them.
_UNIT_TYPE = pa.list_(pa.int64())
_CHUNK_COUNT_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "start": pa.int64(),
        "head": _UNIT_TYPE,
        "tail": _UNIT_TYPE,
        "n_tokens": pa.int64(),
    }
)


def _count_unchunked_tokens(encoder: Encoder) -> Column:
    @arrow_udf("long")
    def count_text_tokens(texts: pa.Array) -> pa.Array:
        encoded = (
            encoder.encode(batch.to_pylist())
            for batch in slice_texts(texts, _SLICE_BYTES)
        )
        return pa.array(
            (len(token_ids) for batch in encoded for token_ids in batch), pa.int64()
        )

    return count_text_tokens("text")


def _iter_chunks(
    row_id: int, text: str, chunk_indices: list[int], size: int, overlap: int
) -> Iterator[dict]:
    for index in chunk_indices:
        start = index * size
        stop = min((index + 1) * size, len(text))
        offset = max(start - overlap, 0)
        metadata = {
            "row": row_id,
            "length": len(text),
            "start": start,
            "stop": stop,
            "offset": offset,
        }
        yield metadata | {"text": text[offset : stop + overlap]}


def _split_into_chunks(batches: Batches, size: int, overlap: int) -> Batches:
    chunks = (
        chunk
        for batch in batches
        for values in zip(*batch.columns)
        for chunk in _iter_chunks(*(value.as_py() for value in values), size, overlap)
    )
    while rows := list(islice(chunks, _SLICE_BYTES // size + 1)):
        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def _unit_at_boundary(
    boundary: int, chunk: dict, units: TokenUnits, margin: int
) -> tuple[list[int] | None, int]:
    """Return the fingerprint and token offset of the first unit that ends after ``boundary``.

    The fingerprint is None at either end of the text, or if truncation may have changed the unit.
    """
    offset, length = chunk["offset"], chunk["length"]
    if boundary in (0, length):
        return None, len(units.ids) if boundary else 0
    index = int(np.searchsorted(units.ends, boundary - offset, side="right"))
    if index < len(units.ends):
        start = offset + int(units.starts[index])
        end = offset + int(units.ends[index])
        token_ids = units.ids[units.bounds[index] : units.bounds[index + 1]]
    else:
        start, end, token_ids = length, length, b""
    chunk_end = offset + len(chunk["text"])
    is_stable = (offset == 0 or start >= offset + margin) and (
        chunk_end == length or end <= chunk_end - margin
    )
    return [start, end, zlib.crc32(token_ids)] if is_stable else None, int(
        units.bounds[index]
    )


def _count_chunks(batches: Batches, encoder: Encoder) -> Batches:
    for batch in batches:
        rows = batch.to_pylist()
        for chunk in rows:
            units = encoder.units(chunk["text"])
            head, token_start = _unit_at_boundary(
                chunk["start"], chunk, units, encoder.reach
            )
            tail, token_stop = _unit_at_boundary(
                chunk["stop"], chunk, units, encoder.reach
            )
            chunk.update(head=head, tail=tail, n_tokens=token_stop - token_start)
        yield pa.RecordBatch.from_pylist(rows, _CHUNK_COUNT_SCHEMA)


def _find_boundary_mismatches(chunks: DataFrame) -> DataFrame:
    previous_tail = lag("tail").over(Window.partitionBy("row").orderBy("start"))
    is_match = (col("start") == 0) | (previous_tail == col("head")).eqNullSafe(True)
    return chunks.select("row", col("start").alias("seam"), is_match.alias("ok")).where(
        "NOT ok"
    )


def _count_chunked_tokens(
    texts: DataFrame, encoder: Encoder, size: int, overlap: int, n_partitions: int
) -> DataFrame:
    """Return ``n_tokens``, ``n_chunks`` and ``overlap`` per ``row`` of materialized long texts."""

    def count_selected_chunks(
        selected_texts: DataFrame, size: int, overlap: int
    ) -> DataFrame:
        return (
            selected_texts.select("row", "text", "cells")
            .mapInArrow(
                partial(_split_into_chunks, size=size, overlap=overlap),
                from_arrow_schema(_CHUNK_SCHEMA),
            )
            .repartition(n_partitions, "row", "start")
            .mapInArrow(
                partial(_count_chunks, encoder=encoder),
                from_arrow_schema(_CHUNK_COUNT_SCHEMA),
            )
            .withColumn("overlap", lit(overlap).cast("long"))
        )

    all_chunk_indices = expr(f"sequence(0, (length(text) - 1) div {size})")
    chunks = materialize(
        count_selected_chunks(
            texts.withColumn("cells", all_chunk_indices), size, overlap
        )
    )
    while not (mismatches := _find_boundary_mismatches(chunks)).isEmpty():
        overlap *= _OVERLAP_GROWTH_FACTOR
        # Sizes only double, so every earlier chunk is fully contained in one of the new chunks.
        while size < 4 * overlap:
            size *= 2
        adjacent_chunks_expr = (
            f"explode(array((seam - 1) div {size}, seam div {size})) AS cell"
        )
        retry_chunks = mismatches.selectExpr("row", adjacent_chunks_expr).distinct()
        retries_by_row = broadcast_if_small(
            retry_chunks.groupBy("row").agg(collect_list("cell").alias("cells"))
        )
        indexed_chunks = chunks.withColumn("cell", expr(f"start div {size}"))
        unchanged_chunks = indexed_chunks.join(
            retry_chunks, ["row", "cell"], "anti"
        ).drop("cell")
        chunks = materialize(
            unchanged_chunks.unionByName(
                count_selected_chunks(texts.join(retries_by_row, "row"), size, overlap)
            )
        )
    return chunks.groupBy("row").agg(
        F.sum("n_tokens").alias("n_tokens"),
        count("*").alias("n_chunks"),
        F.max("overlap").alias("overlap"),
    )


def count_tokens(
    docs: DataFrame,
    encoder: Encoder,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching an unchunked encoding.

    ``n_chunks`` and the widest ``overlap`` needed are included as diagnostics. Null text is treated
    as empty and has no tokens. Long texts are never truncated, and are held whole only while being
    split. Duplicate rows and null or duplicate ids each produce a row, other columns are ignored,
    and empty input gives empty output. Raises ``ValueError`` for a unigram model.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    if not encoder.splices:
        raise ValueError(
            "the chunks of a unigram model have no provably stable boundaries"
        )
    texts = select_text_columns(docs).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    fits_one_chunk = col("n_bytes") <= chunk_chars
    short_counts = texts.where(fits_one_chunk).select(
        "doc_id",
        "n_bytes",
        _count_unchunked_tokens(encoder).alias("n_tokens"),
        expr("1L AS n_chunks"),
        expr("0L AS overlap"),
    )
    texts_with_ids = texts.where(~fits_one_chunk).withColumn(
        "row", monotonically_increasing_id()
    )
    long_texts, metrics = materialize_with_metrics(texts_with_ids)
    if not metrics["bytes"]:
        return short_counts
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        max(metrics["bytes"] // _TASK_BYTES, parallelism), MAX_PARTITIONS
    )
    long_counts = _count_chunked_tokens(
        long_texts, encoder, chunk_chars, overlap_chars, n_partitions
    )
    return short_counts.unionByName(
        long_texts.join(long_counts, "row").select(*short_counts.columns)
    )
