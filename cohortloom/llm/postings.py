"""Per-shard posting lists, block-max metadata and BM25 scoring."""

from typing import NamedTuple

import numpy as np

from cohortloom.llm.batches import sizes_to_offsets, concat_ranges

# Each term's contribution is quantized to a multiple of this unit, so sums are exact and
# identical documents get the same score on any shard.
SCORE_UNIT = 2.0**-24
# Each posting list is split into blocks of 2 ** BLOCK_BITS postings.
BLOCK_BITS = 5


def blocks_per_list(sizes: np.ndarray) -> np.ndarray:
    """Return the number of blocks in each posting list, given the list sizes."""
    return -(-sizes >> BLOCK_BITS)


def block_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return block offsets into the concatenated postings, given the list sizes."""
    n_blocks = blocks_per_list(sizes)
    list_offsets = sizes_to_offsets(sizes)
    relative_offsets = concat_ranges(np.zeros_like(n_blocks), n_blocks) << BLOCK_BITS
    return np.append(
        np.repeat(list_offsets[:-1], n_blocks) + relative_offsets, list_offsets[-1]
    )


def compute_impacts(
    weights: np.ndarray, term_freqs: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Compute each term's score contribution, ``weight * tf / (tf + norm)``, rounded up."""
    impacts = term_freqs + norms
    np.divide(term_freqs, impacts, out=impacts)
    impacts *= weights
    return np.ceil(impacts, out=impacts)


class PostingLists(NamedTuple):
    """Posting lists sorted by document. ``sizes`` splits ``docs`` and ``counts`` by term.

    Each block stores a peak: a term frequency and document length such that no posting in the
    block has a higher frequency or frequency-to-length ratio. The peak's BM25 score is an upper
    bound for the block under any parameters and corpus statistics, so the peak can be stored
    before those are known.
    """

    lengths: np.ndarray
    sizes: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    peak_counts: np.ndarray
    peak_lengths: np.ndarray

    @classmethod
    def with_peaks(
        cls,
        doc_lengths: np.ndarray,
        sizes: np.ndarray,
        docs: np.ndarray,
        term_freqs: np.ndarray,
    ) -> "PostingLists":
        """Build posting lists and compute the peak of each block."""
        offsets = block_offsets(sizes)
        peak_counts = np.maximum.reduceat(term_freqs, offsets[:-1])
        scaled_lengths = doc_lengths.astype(np.int64)[docs]
        scaled_lengths *= np.repeat(peak_counts, np.diff(offsets))
        scaled_lengths //= term_freqs
        peak_lengths = np.minimum.reduceat(scaled_lengths, offsets[:-1])
        return cls(doc_lengths, sizes, docs, term_freqs, peak_counts, peak_lengths)


class TopKCollector:
    """Track the top ``k`` documents and the score ``threshold`` a new candidate must reach.

    Documents scoring below ``floor`` are discarded. Ties are broken by lowest ``precedence``.
    """

    def __init__(self, k: int, floor: float, precedence: np.ndarray) -> None:
        self.k = k
        self.threshold = max(floor, 1)
        self.precedence = precedence
        self.docs = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def offer(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Merge ``docs`` into the top ``k``. They must be distinct and not already collected."""
        (eligible_idx,) = (scores >= self.threshold).nonzero()
        if not len(eligible_idx):
            return
        docs = np.concatenate([self.docs, docs[eligible_idx]])
        scores = np.concatenate([self.scores, scores[eligible_idx]])
        top_idx = np.lexsort((self.precedence[docs], -scores))[: self.k]
        self.docs, self.scores = docs[top_idx], scores[top_idx]
        if len(top_idx) == self.k:
            self.threshold = self.scores[-1]
