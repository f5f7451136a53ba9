"""Tests for tokenizer alignment against a token-by-token pure Python reference implementation."""

import hashlib
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortloom.llm.alignment import _encode_texts, _TokenizerAdapter, align_tokenizers
from cohortloom.llm.encoders import (
    BYTE_MODEL,
    PIECE_MODEL,
    load_encoder,
    resolve_tokenizer_file,
)
from cohortloom.llm.jobs import tokenizer_alignment
from cohortloom.sources.tables import read_table
from tests.llm.corpus import edge_case_rows, generate_text
from tests.support import (
    assert_rows_equal,
    force_multiple_partitions,
    collect_with_shuffle_loss,
)

MEASURES = (
    "a_ids",
    "b_ids",
    "a_sizes",
    "b_sizes",
    "groups",
    "n_links",
    "n_best",
    "count_sum",
)


@pytest.fixture(scope="module")
def encoders(spark):
    return [load_encoder(spark, None, name, True) for name in (BYTE_MODEL, PIECE_MODEL)]


@pytest.fixture(scope="module")
def sides(encoders):
    assert all(encoder.wordwise for encoder in encoders)
    return list(map(_TokenizerAdapter, encoders))


@given(
    st.lists(
        st.text() | st.text("  ▁as'1.é語\n\t\x1f\x85\xa0\u1680\u2028\u3000"), min_size=1
    )
)
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(sides, texts):
    texts, non_empty_mask = pa.array(texts), list(map(bool, texts))
    for adapter, ids in zip(sides, _encode_texts(texts, sides)):
        assert ids.filter(non_empty_mask) == adapter.encode(texts).filter(
            non_empty_mask
        )


def reference_alignment(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Compute per-row ``MEASURES`` and token pair counts by mapping each byte to its token."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(None, BYTE_MODEL)))
    tokenizer.encode_special_tokens = True
    processor = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_file(None, PIECE_MODEL))
    )

    def count_piece_bytes(piece: str) -> int:
        return (
            1
            if re.fullmatch("<0x..>", piece)
            else len(piece.replace("▁", " ").encode())
        )

    def align(text: str | None) -> tuple[list[tuple], list[tuple]]:
        # The whitespace marker (U+2581) is the only character SentencePiece does not round-trip.
        if not text or "▁" in text:
            return [], []
        encoding = tokenizer.encode(" " + text, add_special_tokens=False)
        a_ids = encoding.ids
        b_ids = processor.encode(text)
        lengths = list(map(len, encoding.tokens)), list(
            map(count_piece_bytes, processor.id_to_piece(b_ids))
        )
        byte_to_token = [
            [i for i, n in enumerate(side) for _ in range(n)] for side in lengths
        ]
        links = [
            (a_ids[i], b_ids[j])
            for i, j in sorted(set(zip(*byte_to_token, strict=True)))
        ]
        boundaries = sorted(
            {0} | set(accumulate(lengths[0])) & set(accumulate(lengths[1]))
        )
        groups = [
            [
                ids[index[start] : index[stop - 1] + 1]
                for ids, index in zip((a_ids, b_ids), byte_to_token)
            ]
            for start, stop in zip(boundaries, boundaries[1:])
        ]
        return groups, links

    alignments = [align(text) for _, text in rows]
    counts = Counter(link for _, links in alignments for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    measures = [
        (
            doc_id,
            *([token for group in groups for token in group[side]] for side in (0, 1)),
            *([len(group[side]) for group in groups] for side in (0, 1)),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
        )
        for (doc_id, _), (groups, links) in zip(rows, alignments)
    ]
    return measures, [
        (*pair, count, count == max_counts[pair[1]]) for pair, count in counts.items()
    ]


def test_measures_and_pairs_match_reference(corpus, encoders):
    special_texts = [
        "<|endoftext|> and <s> <0x41>",
        "a ▁ marker",
        " two  spaces ",
        "語\U0001f9ff",
    ]
    rows = [
        *((seed, generate_text(seed, 5 * seed)) for seed in range(30)),
        *((100 + i, "A text of which there are many copies.") for i in range(200)),
        *enumerate(special_texts, 400),
        *edge_case_rows(),
    ]
    alignment = align_tokenizers(corpus(rows), *encoders, block_bytes=1_000)
    expected_measures, expected_pairs = reference_alignment(rows)
    assert_rows_equal(alignment.per_document(*MEASURES), expected_measures)
    assert_rows_equal(alignment.pairs, expected_pairs)
    text_counts = Counter(text or "" for _, text in rows)
    assert_rows_equal(
        alignment.texts.select("copies"), [(count,) for count in text_counts.values()]
    )


def test_matches_reference_without_broadcast_and_after_shuffle_loss(
    spark, corpus, encoders, monkeypatch
):
    monkeypatch.setattr("cohortloom.operators.joins.BROADCAST_BYTES", 0)
    rows = [(seed, generate_text(seed % 25, 40)) for seed in range(40)]
    with force_multiple_partitions(spark):
        result_df = align_tokenizers(
            corpus(rows), *encoders, block_bytes=500
        ).per_document(*MEASURES)
        assert_rows_equal(
            collect_with_shuffle_loss(result_df), reference_alignment(rows)[0]
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "▁")]])
def test_input_without_tokens_returns_empty_alignment(corpus, encoders, rows):
    alignment = align_tokenizers(corpus(rows), *encoders)
    expected = [(doc_id, [], [], [], [], "", 0, 0, 0) for doc_id, _ in rows]
    assert_rows_equal(alignment.per_document(*MEASURES), expected)
    assert alignment.pairs.isEmpty()


def test_rejects_lossy_tokenizer(spark, corpus, encoders):
    with pytest.raises(ValueError, match="spell"):
        align_tokenizers(
            corpus([]), load_encoder(spark, None, "word_bpe_49k.json"), encoders[1]
        )


def test_job_computes_measures_for_every_document(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, len(a_ids), len(b_ids), len(sizes), *counts)
        + (groups and hashlib.sha256(groups.encode()).hexdigest(),)
        for doc_id, a_ids, b_ids, sizes, _, groups, *counts in reference_alignment(
            rows
        )[0]
    ]
    assert_rows_equal(tokenizer_alignment(spark, small_dir), expected)
