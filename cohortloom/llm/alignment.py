"""Token alignment between two tokenizers, for cross-tokenizer distillation.

The tokens of both tokenizers, A and B, decode to the text with a leading space. A *link* is an A
token and a B token whose byte spans overlap. Shared token boundaries split tokens into *groups*.

1. Deduplicate documents by shuffling on the full text, so each text is encoded and aligned once.
   Store the links per block, as indices into the block's list of distinct id pairs.
2. Count each pair's links per block, weighted by the copies of each text, then sum across blocks
   to get corpus-wide counts. Each block emits a pair once, so frequent pairs cause no skew.
3. Join the corpus-wide counts back to each block's pairs and compute per-text metrics.
4. Join the metrics to the documents on the text digest.

A task holds one block in memory. No step requires collecting all pair counts in one place.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from cohortloom.llm.batches import (
    binary_array,
    sizes_to_offsets,
    take_lists,
    list_array,
    single_row_list_array,
    pack_ints,
    make_block_mapper,
    raw_bytes,
    slice_texts,
    unpack_ints,
)
from cohortloom.llm.encoders import SPACE_MARKER, Encoder
from cohortloom.llm.frames import text_digest, select_text_columns
from cohortloom.llm.words import split_at_spaces, tokenize_texts
from cohortloom.operators.joins import broadcast_if_small, join_on
from cohortloom.sources.workspace import materialize

# Bit flags for the tokens that end at a link: A, B, or both (which closes a group).
_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3
# Separator after an id in ``groups``: within a side, between sides, between groups, end of text.
_SEPARATORS = (",", "|", ";", "")
_SLICE_BYTES = 256 << 10
_WORDS_PER_LINE = 64

# ``sizes`` holds the link count per text. Each link is ``(index into pairs) << 2 | end flags``.
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "digests": pa.list_(pa.binary()),
        "copies": pa.list_(pa.int64()),
        "sizes": pa.binary(),
        "links": pa.binary(),
        "pairs": pa.list_(pa.int64()),
        "weights": pa.list_(pa.int64()),
    }
)
_TEXT_METRICS_SCHEMA = pa.schema(
    {"digest": pa.binary(), "copies": pa.int64()}
    | dict.fromkeys(("a_ids", "b_ids", "a_sizes", "b_sizes"), pa.list_(pa.int32()))
    | {"groups": pa.string()}
    | dict.fromkeys(("n_links", "n_best", "count_sum"), pa.int64())
)


class _TokenizerAdapter:
    """Wraps a tokenizer, prepending a space to the input unless the tokenizer adds one itself."""

    def __init__(self, encoder: Encoder) -> None:
        self.encoder = encoder
        self.spellings = pa.array(encoder.spellings(), pa.binary())
        probe, self.prefix = pa.array(["a b"]), ""
        if not self.spells(self.encode(probe), probe).all():
            self.prefix = " "
        if not self.spells(self.encode(probe), probe).all():
            raise ValueError(
                "only tokenizers whose tokens spell the text can be aligned"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids = []
        for chunk in slice_texts(texts, _SLICE_BYTES):
            ids += self.encoder.encode(
                [self.prefix + text for text in chunk.to_pylist()]
            )
        return list_array(
            sizes_to_offsets(np.fromiter(map(len, ids), np.int64)), np.concatenate(ids)
        )

    def spells(self, ids: pa.ListArray, texts: pa.Array) -> np.ndarray:
        """Check whether each row of ``ids`` decodes exactly to its text with a leading space."""
        data, offsets = raw_bytes(self.spellings.take(ids.values))
        expected = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
        matches = pc.equal(binary_array(offsets[ids.offsets], data), expected)
        return matches.to_numpy(zero_copy_only=False)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(pc.binary_length(self.spellings).to_numpy()[ids])


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that cannot be the last byte of whitespace or a space marker."""
    mask = data > ord(" ")
    # In UTF-8, non-ASCII whitespace and the space marker start with one of these four lead bytes.
    mask[1:] &= data[:-1] != 0xC2
    mask[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return mask


def _encode_words(words: pa.StringArray, tokenizer: _TokenizerAdapter) -> pa.ListArray:
    """Return each word's token ids, batching words into long lines to amortize call overhead."""
    data, offsets = raw_bytes(words)
    joinable = np.append(False, _word_end_mask(data))[offsets[1:]] & (
        np.diff(offsets) > 0
    )
    joinable &= ~pc.match_substring(words, SPACE_MARKER).to_numpy(zero_copy_only=False)
    joinable[::-_WORDS_PER_LINE] = False
    line_offsets = np.append(0, np.flatnonzero(~joinable) + 1)
    ids = tokenizer.encode(pc.binary_join(list_array(line_offsets, words), " "))

    token_starts = np.append(0, tokenizer.ends(ids.values.to_numpy()))
    word_starts = offsets + np.arange(len(offsets))
    shifts = token_starts[ids.offsets] - word_starts[line_offsets]
    word_starts += np.repeat(shifts, np.diff(line_offsets, append=len(offsets)))
    encoded = list_array(
        np.searchsorted(token_starts[:-1], np.sort(word_starts)), ids.values
    )
    return (
        encoded
        if tokenizer.spells(encoded, words)[joinable].all()
        else tokenizer.encode(words)
    )


def _encode_texts(
    texts: pa.Array, sides: Sequence[_TokenizerAdapter]
) -> list[pa.ListArray]:
    """Encode ``texts`` with each tokenizer, deduplicating words if that yields the same ids."""
    if not all(tokenizer.encoder.wordwise for tokenizer in sides):
        return [tokenizer.encode(texts) for tokenizer in sides]
    words = tokenize_texts(
        texts,
        lambda data, offsets: split_at_spaces(data, offsets, _word_end_mask(data)),
    )
    lookups = (
        _encode_words(words.vocabulary.view(pa.string()), tokenizer)
        for tokenizer in sides
    )
    return [take_lists(lookup, words.codes, words.bounds) for lookup in lookups]


def _link_token_ids(ids: np.ndarray, end_mask: np.ndarray) -> np.ndarray:
    """Return the token id for each link, given a mask of the links that end a token."""
    return ids[np.cumsum(end_mask, dtype=np.int32) - end_mask].astype(np.int64)


def _align_block(
    block: int, batch: pa.RecordBatch, sides: Sequence[_TokenizerAdapter]
) -> pa.RecordBatch:
    texts = batch["text"]
    lengths = pc.binary_length(texts).to_numpy() + 1
    encoded, is_alignable = _encode_texts(texts, sides), lengths > 1
    for tokenizer, ids in zip(sides, encoded):
        is_alignable &= tokenizer.spells(ids, texts)
    a_ids, b_ids = (ids.filter(is_alignable).flatten().to_numpy() for ids in encoded)

    # Each span between consecutive token boundaries is exactly one link.
    text_offsets = sizes_to_offsets(lengths * is_alignable)
    byte_flags = np.zeros(text_offsets[-1] + 1, np.uint8)
    byte_flags[sides[0].ends(a_ids)] |= _A_ENDS
    byte_flags[sides[1].ends(b_ids)] |= _B_ENDS
    ends = np.flatnonzero(byte_flags)
    end_flags = byte_flags[ends]
    sizes = np.diff(np.searchsorted(ends, text_offsets, side="right"))
    pair_keys = _link_token_ids(a_ids, end_flags != _B_ENDS) << 32 | _link_token_ids(
        b_ids, end_flags != _A_ENDS
    )
    pairs = pa.array(pair_keys).dictionary_encode()
    pair_idx = pairs.indices.to_numpy()
    weights = np.bincount(
        pair_idx, np.repeat(batch["copies"].to_numpy(), sizes)
    ).astype(np.int64)
    row = {
        "block": [block],
        "digests": single_row_list_array(batch["digest"].cast(pa.binary())),
        "copies": single_row_list_array(batch["copies"]),
        "sizes": [pack_ints(sizes)],
        "links": [pack_ints(pair_idx << 2 | end_flags)],
        "pairs": single_row_list_array(pairs.dictionary),
        "weights": single_row_list_array(weights),
    }
    return pa.record_batch(row, _BLOCK_SCHEMA)


def _format_groups(columns: dict[str, pa.ListArray]) -> pa.StringArray:
    """Format each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    a_ids, b_ids, a_sizes, b_sizes = (
        column.values.to_numpy() for column in columns.values()
    )
    run_lengths = np.column_stack([a_sizes, b_sizes]).ravel()
    a_mask = np.repeat(np.tile([True, False], len(a_sizes)), run_lengths)
    codes = np.empty(len(a_mask), np.int32)
    codes[a_mask], codes[~a_mask] = a_ids * len(_SEPARATORS), b_ids * len(_SEPARATORS)
    text_offsets = (
        columns["a_ids"].offsets.to_numpy() + columns["b_ids"].offsets.to_numpy()
    )
    run_ends = np.cumsum(run_lengths)
    # The increments accumulate: a text end is also a group end, which is also the end of a run.
    for ends in (run_ends, run_ends[1::2], text_offsets[1:][np.diff(text_offsets) > 0]):
        codes[ends - 1] += 1
    encoded = pa.array(codes).dictionary_encode()
    parts = (divmod(code, len(_SEPARATORS)) for code in encoded.dictionary.to_pylist())
    formatted = pa.array(
        (f"{token_id}{_SEPARATORS[sep]}" for token_id, sep in parts), pa.string()
    )
    data, offsets = raw_bytes(formatted.take(encoded.indices))
    return binary_array(offsets[text_offsets], data).view(pa.string())


def _compute_block_metrics(stored: pa.Table, counts: pa.Table) -> pa.Table:
    links = unpack_ints(stored["links"][0].as_py())
    offsets = sizes_to_offsets(unpack_ints(stored["sizes"][0].as_py()))
    pair_idx = links >> 2
    end_flags = (links & _BOTH_END).astype(np.uint8)
    pairs, counts = stored["pairs"][0].values.to_numpy(), counts.sort_by("place")
    group_offsets = sizes_to_offsets(end_flags == _BOTH_END)[offsets]

    def get_token_ids(ids: np.ndarray, end_mask: np.ndarray) -> pa.ListArray:
        return list_array(
            sizes_to_offsets(end_mask)[offsets],
            ids.astype(np.int32)[pair_idx[end_mask]],
        )

    def get_group_sizes(end_mask: np.ndarray) -> pa.ListArray:
        group_ends = np.flatnonzero(end_flags[end_mask] == _BOTH_END)
        return list_array(
            group_offsets, np.diff(group_ends, prepend=-1).astype(np.int32)
        )

    def sum_per_text(name: str) -> np.ndarray:
        return np.diff(sizes_to_offsets(counts[name].to_numpy()[pair_idx])[offsets])

    columns = {
        "a_ids": get_token_ids(pairs >> 32, end_flags != _B_ENDS),
        "b_ids": get_token_ids(pairs & 0xFFFFFFFF, end_flags != _A_ENDS),
        "a_sizes": get_group_sizes(end_flags != _B_ENDS),
        "b_sizes": get_group_sizes(end_flags != _A_ENDS),
    }
    metrics = {
        "digest": stored["digests"][0].values,
        "copies": stored["copies"][0].values,
        "groups": _format_groups(columns),
        "n_links": np.diff(offsets),
        "n_best": sum_per_text("best"),
        "count_sum": sum_per_text("count"),
    }
    return pa.table(columns | metrics, _TEXT_METRICS_SCHEMA)


@dataclass(frozen=True)
class Alignment:
    """The result of aligning two tokenizers over a corpus.

    ``pairs`` has one row per linked ``a_id`` and ``b_id``, with its corpus-wide link ``count``.
    ``best`` flags the pairs with the highest count for each ``b_id``, including ties.

    ``texts`` has one row per distinct text: ``digest``, ``copies``, ``a_ids`` and ``b_ids``,
    per-group token counts in ``a_sizes`` and ``b_sizes``, ``groups`` formatted as
    ``a1,a2|b1;a3|b2,b3``, ``n_links``, ``n_best`` (links whose pair is ``best``) and
    ``count_sum`` (the pair counts summed over all links).
    """

    documents: DataFrame
    texts: DataFrame
    pairs: DataFrame

    def per_document(self, *columns: Column | str) -> DataFrame:
        """Return each input row's ``doc_id`` with ``columns``, computed once per distinct text."""
        metrics = self.texts.select("digest", *columns) if columns else self.texts
        return join_on(self.documents, metrics.hint("merge"), ["digest"], "left").drop(
            "digest"
        )


def align_tokenizers(
    docs: DataFrame, a: Encoder, b: Encoder, block_bytes: int = 4 << 20
) -> Alignment:
    """Align the ``a`` and ``b`` encodings of every text and count the linked id pairs.

    Texts that are null, empty or do not round-trip through both tokenizers have no tokens or
    links. A very long text is not split and forms its own block. Every duplicate of a text is
    counted and gets its own output row, regardless of its id. Other columns are ignored, and
    empty input produces empty results.
    """
    rows = select_text_columns(docs)
    deduped = (
        rows.groupBy("text").agg(count("*").alias("copies")).select("*", text_digest())
    )
    align = make_block_mapper(
        partial(_align_block, sides=(_TokenizerAdapter(a), _TokenizerAdapter(b))),
        block_bytes,
    )
    blocks = materialize(deduped.mapInArrow(align, from_arrow_schema(_BLOCK_SCHEMA)))

    block_pairs = blocks.select("block", posexplode("pairs").alias("place", "pair"))
    pair_weights = blocks.select(
        inline(arrays_zip("pairs", "weights")).alias("pair", "weight")
    )
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    pair_counts = broadcast_if_small(
        pair_weights.groupBy("pair")
        .agg(F.sum("weight").alias("count"))
        .selectExpr(
            "*", "int(shiftright(pair, 32)) AS a_id", "int(pair & 4294967295) AS b_id"
        )
        .withColumn("best", col("count") == max_count)
    )
    block_counts = block_pairs.join(pair_counts, "pair").select(
        "block", "place", "count", "best"
    )
    text_metrics = (
        blocks.drop("weights")
        .groupBy("block")
        .cogroup(block_counts.withColumnRenamed("block", "asker").groupBy("asker"))
        .applyInArrow(_compute_block_metrics, from_arrow_schema(_TEXT_METRICS_SCHEMA))
    )
    pairs = pair_counts.select("a_id", "b_id", "count", "best")
    return Alignment(rows.select("doc_id", text_digest()), text_metrics, pairs)
