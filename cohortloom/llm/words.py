"""Word tokenization shared by the operators.

A word is a maximal run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are
lowercased. This needs no Unicode tables, so Spark SQL and Python tasks tokenize identically.
"""

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

from cohortloom.llm.batches import (
    binary_array,
    sizes_to_offsets,
    raw_bytes,
    slice_texts,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_IS_WORD_BYTE = bytes(code not in _SEPARATORS for code in range(256))
_LOWER_CASE = bytes(range(256)).lower()
# Scan texts in chunks that fit in the CPU cache.
_SCAN_CHUNK_BYTES = 256 << 10


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens, stored as a ragged array of indices into ``vocabulary``."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray


def tokenize(text: Column) -> Column:
    """Split ``text`` into an array of words. Null input returns an empty array."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(coalesce(lowered, lit("")), lit(WORD_PATTERN), 0)


def cut_words(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Tokenize texts stored as a ragged byte array, returning the words and the count per text."""
    text = data.tobytes()
    in_word = np.frombuffer(text.translate(_IS_WORD_BYTE), bool)
    same_word = np.zeros(len(text) + 1, bool)
    same_word[1:-1] = in_word[1:] & in_word[:-1]
    same_word[bounds] = False
    starts = np.flatnonzero(in_word & ~same_word[:-1])
    ends = np.flatnonzero(in_word & ~same_word[1:])
    words = binary_array(
        sizes_to_offsets(ends - starts + 1), text.translate(_LOWER_CASE, _SEPARATORS)
    )
    return words, np.diff(np.searchsorted(starts, bounds))


def split_at_spaces(
    data: np.ndarray, bounds: np.ndarray, word_ends: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Like :func:`cut_words`, but split only on single spaces directly after ``word_ends``."""
    is_delimiter = (data == ord(" ")) & np.roll(word_ends, 1)
    # Keep a space at either end of a text in its chunk to avoid creating empty chunks.
    non_empty = np.diff(bounds) > 0
    is_delimiter[bounds[:-1][non_empty]] = is_delimiter[bounds[1:][non_empty] - 1] = (
        False
    )
    splits = np.flatnonzero(is_delimiter)
    splits_before = np.searchsorted(splits, bounds)
    offsets = np.insert(
        splits - np.arange(len(splits)), splits_before, bounds - splits_before
    )
    return binary_array(offsets, data[~is_delimiter]), np.diff(splits_before) + 1


def tokenize_texts(texts: pa.Array, tokenizer: Callable = cut_words) -> TokenizedTexts:
    """Tokenize and dictionary-encode one or more non-null texts.

    ``tokenizer`` takes texts as a ragged byte array and returns the words and the count per text.
    """
    words, counts = zip(
        *(
            tokenizer(*raw_bytes(chunk))
            for chunk in slice_texts(texts, _SCAN_CHUNK_BYTES)
        )
    )
    encoded = pa.chunked_array(words).dictionary_encode().chunks
    del words
    bounds = sizes_to_offsets(np.concatenate(counts))
    if not bounds[-1]:
        return TokenizedTexts(pa.array([], pa.binary()), np.empty(0, np.int32), bounds)
    return TokenizedTexts(
        encoded[-1].dictionary,
        np.concatenate([chunk.indices for chunk in encoded]),
        bounds,
    )


def sort_pairs(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs of non-negative 32-bit codes by ``major``, then ``minor``."""
    pairs = np.empty((len(major), 2), "<i4")
    pairs[:, 1], pairs[:, 0] = major, minor
    pairs.view("<i8").ravel().sort()
    return pairs[:, 1], pairs[:, 0]


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``(major, minor)`` pairs in ascending order, with their counts."""
    major, minor = sort_pairs(major, minor)
    is_boundary = np.ones(len(major) + 1, bool)
    is_boundary[1:-1] = (major[1:] != major[:-1]) | (minor[1:] != minor[:-1])
    major = major[is_boundary[:-1]]
    minor = minor[is_boundary[:-1]]
    return major, minor, np.diff(np.flatnonzero(is_boundary).astype(np.int32))
