"""Block-max WAND (Ding and Suel, SIGIR 2011) over the posting lists of one shard.

WAND scores a document only if the sum of its terms' upper bounds reaches the threshold, the k-th
best score so far. The stored block bounds are used to prune at three levels:

- The shard, if the summed bounds of the query's lists are below the threshold.
- A block, if its bound plus the bounds of all longer lists is below the threshold. A document that
  also appears in a shorter list is generated as a candidate from that list instead.
- A pivot, if the summed bounds of the query's blocks that cover it are below the threshold.

Blocks are processed in batches, highest bound first, so cursor movement is vectorized.
"""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import compress

import numpy as np

from cohortloom.llm.batches import sizes_to_offsets, parent_indices, concat_ranges
from cohortloom.llm.block_sweep import BlockSweep
from cohortloom.llm.postings import (
    BLOCK_BITS,
    SCORE_UNIT,
    TopKCollector,
    PostingLists,
    block_offsets,
    blocks_per_list,
    compute_impacts,
)

# Queries with more terms than this use BlockSweep if WAND could need more seeks than the shard has
# documents.
_KEYWORDS = 12
_NO_BLOCK = -1
_QUERY_BATCH_SIZE = 128
_SEEDED_STRIDE = 16


class ShardSearcher:
    """Top-k search over one shard's posting lists, using BM25 bounds from global statistics.

    A term's contribution to a score is ``weight * count / (count + norm(length))``, with
    ``weights`` indexed by term. Ties go to the lower ``precedence``. ``pivots`` counts the
    documents whose upper bound was computed, and ``scored`` counts those that were then scored.
    """

    def __init__(
        self,
        lists: PostingLists,
        weights: np.ndarray,
        norm: Callable[[np.ndarray], np.ndarray],
        precedence: np.ndarray,
    ) -> None:
        self.lists = lists
        self.weights = weights / SCORE_UNIT
        self.norm = norm
        self.precedence = precedence
        self.pivots = 0
        self.scored = 0
        self.cuts = block_offsets(lists.sizes)
        self.n_blocks = blocks_per_list(lists.sizes)
        self.first_block = sizes_to_offsets(self.n_blocks)
        block_terms = parent_indices(self.first_block).astype(np.int64)
        # Add one unit to allow for rounding. The appended entries are sentinels for ``_NO_BLOCK``.
        max_impacts = (
            compute_impacts(
                self.weights[block_terms], lists.peak_counts, norm(lists.peak_lengths)
            )
            + 1
        )
        self.list_bounds = np.maximum.reduceat(max_impacts, self.first_block[:-1])
        self.block_bounds = np.append(max_impacts, 0)
        self.first_keys = block_terms << 32 | lists.docs[self.cuts[:-1]]
        self.last_keys = np.append(
            block_terms << 32 | lists.docs[self.cuts[1:] - 1], -1
        )

    @cached_property
    def _sweep(self) -> BlockSweep:
        return BlockSweep(self.lists, self.weights, self.norm(self.lists.lengths))

    def search(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        k: int,
        min_scores: np.ndarray | float = 0.0,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield the top ``k`` documents matching any term, with their scores.

        Queries are a ragged array of distinct terms, with -1 for terms missing from the shard.
        ``min_scores`` sets each query's initial threshold: lower-scoring documents are excluded.
        """
        min_scores = np.broadcast_to(min_scores, len(offsets) - 1) / SCORE_UNIT
        for start in range(0, len(min_scores), _QUERY_BATCH_SIZE):
            stop = start + _QUERY_BATCH_SIZE
            collectors = [
                TopKCollector(k, min_score, self.precedence)
                for min_score in min_scores[start:stop].tolist()
            ]
            batch_offsets = offsets[start : stop + 1]
            valid_idx = batch_offsets[0] + np.flatnonzero(
                terms[batch_offsets[0] : batch_offsets[-1]] >= 0
            )
            self._answer(
                terms[valid_idx].astype(np.int64),
                np.searchsorted(valid_idx, batch_offsets),
                collectors,
            )
            yield from (
                (collector.docs, collector.scores * SCORE_UNIT)
                for collector in collectors
            )

    def _answer(
        self, terms: np.ndarray, offsets: np.ndarray, collectors: list[TopKCollector]
    ) -> None:
        n_terms = np.diff(offsets)
        upper_bounds, n_postings = (
            np.add.reduceat(np.append(term_values.take(terms), 0), offsets[:-1])
            for term_values in (self.list_bounds, self.lists.sizes)
        )
        is_competitive = (n_terms > 0) & (
            upper_bounds >= [collector.threshold for collector in collectors]
        )
        use_sweep = (
            is_competitive
            & (n_terms > _KEYWORDS)
            & (n_terms * n_postings > len(self.lists.lengths))
        )
        for query in np.flatnonzero(is_competitive & ~use_sweep):
            self._walk(terms[offsets[query] : offsets[query + 1]], collectors[query])
        if use_sweep.any():
            n_pivots, n_scored = self._sweep.search(
                terms[np.repeat(use_sweep, n_terms)],
                sizes_to_offsets(n_terms[use_sweep]),
                compress(collectors, use_sweep),
            )
            self.pivots, self.scored = self.pivots + n_pivots, self.scored + n_scored

    def _walk(self, terms: np.ndarray, collector: TopKCollector) -> None:
        """Evaluate pivots from blocks that can still reach the threshold, highest bound first."""
        terms = terms[np.argsort(-self.lists.sizes[terms], kind="stable")]
        blocks = concat_ranges(self.first_block[terms], self.n_blocks[terms])
        longer_list_bounds = self.list_bounds[terms].cumsum() - self.list_bounds[terms]
        upper_bounds = self.block_bounds[blocks] + np.repeat(
            longer_list_bounds, self.n_blocks[terms]
        )
        # Start with small batches to establish a threshold, unless a minimum score already set one.
        pending = np.argsort(-upper_bounds)
        stride = _SEEDED_STRIDE if collector.threshold > 1 else 2
        while len(pending) and upper_bounds[pending[0]] >= collector.threshold:
            batch = pending[:stride]
            pending = pending[stride:]
            stride = 2 * stride
            selected = blocks[batch[upper_bounds[batch] >= collector.threshold]]
            positions = concat_ranges(
                self.cuts[selected], self.cuts[selected + 1] - self.cuts[selected]
            )
            pivots = np.setdiff1d(
                self.lists.docs[positions].astype(np.int64), collector.docs
            )
            covering_blocks = self._blocks_around(terms, pivots)
            candidates = np.flatnonzero(
                self.block_bounds[covering_blocks].sum(axis=1) >= collector.threshold
            )
            if len(candidates):
                collector.offer(
                    pivots[candidates],
                    self._score(terms, pivots[candidates], covering_blocks[candidates]),
                )
            self.pivots, self.scored = self.pivots + len(pivots), self.scored + len(
                candidates
            )

    def _blocks_around(self, terms: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Find the block that may contain each pivot for each term, without reading postings."""
        keys = terms << 32 | pivots[:, None]
        blocks = np.searchsorted(self.first_keys, keys, side="right") - 1
        return np.where(self.last_keys[blocks] >= keys, blocks, _NO_BLOCK)

    def _score(
        self, terms: np.ndarray, pivots: np.ndarray, covering_blocks: np.ndarray
    ) -> np.ndarray:
        """Compute exact pivot scores using binary search within the covering blocks."""
        pivot_idx, term_idx = np.nonzero(covering_blocks != _NO_BLOCK)
        blocks = covering_blocks[pivot_idx, term_idx]
        docs = pivots[pivot_idx]
        positions = self.cuts[blocks]
        last_positions = self.cuts[blocks + 1] - 1
        for bit in reversed(range(BLOCK_BITS)):
            probes = np.minimum(positions + (1 << bit), last_positions)
            positions = np.where(self.lists.docs[probes] <= docs, probes, positions)
        counts = np.where(
            self.lists.docs[positions] == docs, self.lists.counts[positions], 0
        )
        impacts = compute_impacts(
            self.weights[terms[term_idx]], counts, self.norm(self.lists.lengths[docs])
        )
        return np.bincount(pivot_idx, impacts, len(pivots))
