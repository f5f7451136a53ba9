"""Block-max pruning for long queries whose posting lists cover most documents in a shard.

For these queries, seeking through hundreds of lists for each pivot would prune nothing. Instead,
documents are clustered by vocabulary (for example, by language), and the long lists in a cluster
share block boundaries. Short lists use their exact impacts as bounds. A query skips clusters that
cannot reach its threshold and sums its terms' block maxima in the rest. Only documents whose upper
bound reaches the threshold are looked up in the long lists. Clustering affects performance but
never the results.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from cohortloom.llm.batches import (
    binary_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    raw_bytes,
    run_offsets,
)
from cohortloom.llm.postings import TopKCollector, PostingLists, compute_impacts

# Maximum postings and documents per block. Each block groups documents of similar length.
_BLOCK_POSTINGS = 500
_BLOCK_DOCS = 4
# A list is long if it covers over 1/N of a cluster's documents, subject to the table size limit.
_LONG_LIST_DIVISOR = 32
_TABLE_CELLS = 1 << 24
_POSTING_BATCH_SIZE = 1 << 16
_FETCH_BATCH_SIZE = 1 << 20
# Block maxima are quantized to uint8, rounding up, and summed in batches that fit in uint16.
_QUANTIZATION_LEVELS = 255
_ROW_BATCH_SIZE = 256
# K-means starts from ``_SEEDS`` documents and uses the most frequent terms as features. If two
# centroids' cosine similarity reaches ``_SIMILARITY_THRESHOLD``, the smaller cluster is dropped.
# Clusters beyond ``_MAX_CLUSTERS`` are merged into the last one.
_SEEDS = 32
_PROFILE_TERMS = 256
_PROFILE_CELLS = 1 << 22
_KMEANS_ITERATIONS = 4
_SIMILARITY_THRESHOLD = 0.6
_MAX_CLUSTERS = 8


def _cluster_documents(lists: PostingLists) -> np.ndarray:
    """Assign each document a cluster using spherical k-means on the presence of frequent terms."""
    n_docs = len(lists.lengths)
    offsets = sizes_to_offsets(lists.sizes)
    n_features = min(max(_PROFILE_CELLS // n_docs, 1), _PROFILE_TERMS, len(lists.sizes))
    features = np.zeros((n_features, n_docs), np.float32)
    for row, term in zip(
        features, np.argpartition(lists.sizes, -n_features)[-n_features:]
    ):
        row[lists.docs[offsets[term] : offsets[term + 1]]] = 1
    centroids = features[:, np.linspace(0, n_docs - 1, _SEEDS).astype(int)].T
    for _ in range(_KMEANS_ITERATIONS):
        magnitudes = np.linalg.norm(centroids, axis=1).clip(1)
        centroids = (centroids / magnitudes[:, None])[
            np.argsort(-magnitudes, kind="stable")
        ]
        centroids = centroids[
            np.tril(centroids @ centroids.T, -1).max(axis=1) < _SIMILARITY_THRESHOLD
        ]
        labels = (centroids @ features).argmax(axis=0)
        centroids = (labels == np.arange(len(centroids))[:, None]).astype(
            np.float32
        ) @ features.T
    return np.minimum(labels, _MAX_CLUSTERS - 1).astype(np.uint8)


def _compute_posting_impacts(
    lists: PostingLists, weights: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Compute the impact (score contribution) of every posting."""
    needs_int64 = np.ceil(weights.max(initial=0)) >= 2**31
    offsets = sizes_to_offsets(lists.sizes)
    impacts = np.empty(len(lists.docs), np.int64 if needs_int64 else np.int32)
    for start, stop in pairwise(run_offsets(offsets[:-1] // _POSTING_BATCH_SIZE)):
        batch = slice(offsets[start], offsets[stop])
        posting_weights = np.repeat(weights[start:stop], lists.sizes[start:stop])
        impacts[batch] = compute_impacts(
            posting_weights, lists.counts[batch], norms.take(lists.docs[batch])
        )
    return impacts


def _select_long_lists(
    lists: PostingLists,
    is_queried: np.ndarray,
    cluster_postings: np.ndarray,
    n_docs: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the terms, sizes and posting indices of a cluster's long lists."""
    size_threshold = max(n_docs // _LONG_LIST_DIVISOR, _BLOCK_DOCS)
    offsets = sizes_to_offsets(lists.sizes)
    terms = np.flatnonzero((lists.sizes > size_threshold) & is_queried)
    starts, stops = np.searchsorted(
        cluster_postings, (offsets[terms], offsets[terms + 1])
    )
    sizes = stops - starts
    max_lists = _TABLE_CELLS // len(lists.lengths)
    selected = np.argsort(-sizes)[
        : min(np.count_nonzero(sizes > size_threshold), max_lists)
    ]
    return (
        terms[selected],
        sizes[selected],
        cluster_postings[concat_ranges(starts[selected], sizes[selected])],
    )


class _DocumentCluster:
    """A cluster's long posting lists, stored as dense tables of term counts and block maxima."""

    def __init__(
        self,
        docs: np.ndarray,
        norms: np.ndarray,
        docs_per_block: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        self.docs = docs
        self.norms = norms
        self.weights = weights
        run_lengths = np.diff(run_offsets(docs_per_block))
        self.block_of = (
            np.cumsum(
                concat_ranges(np.zeros_like(run_lengths), run_lengths) % docs_per_block
                == 0
            )
            - 1
        )

    def fill(
        self,
        rows: np.ndarray,
        doc_positions: np.ndarray,
        counts: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        """Load postings, where ``rows`` indexes ``weights`` and ``doc_positions`` indexes ``docs``."""
        n_lists = len(self.weights)
        n_blocks = self.block_of[-1] + 1
        self.counts = np.zeros(
            (len(self.docs), n_lists), np.min_scalar_type(counts.max(initial=0))
        )
        self.counts[doc_positions, rows] = counts
        self.step = np.ceil(impacts.max(initial=1) / _QUANTIZATION_LEVELS)
        self.maxima = np.zeros((n_lists, n_blocks), np.uint8)
        quantized = np.ceil(impacts / self.step).astype(np.uint8)
        np.maximum.at(
            self.maxima.ravel(),
            rows * n_blocks + self.block_of[doc_positions],
            quantized,
        )

    def block_steps(self, rows: np.ndarray) -> np.ndarray:
        """Return each block's upper bound over the long lists in ``rows``, in quantization steps."""
        quantized_bounds = np.add.reduce(
            self.maxima.take(rows[:_ROW_BATCH_SIZE], axis=0), dtype=np.uint16
        )
        for start in range(_ROW_BATCH_SIZE, len(rows), _ROW_BATCH_SIZE):
            quantized_bounds = quantized_bounds + self.block_steps(
                rows[start : start + _ROW_BATCH_SIZE]
            ).astype(np.uint32)
        return quantized_bounds

    def search(
        self,
        rows: np.ndarray,
        quantized_bounds: np.ndarray,
        partial_scores: np.ndarray,
        collector: TopKCollector,
    ) -> int:
        """Score pivots in descending order of upper bound to raise the threshold early."""
        upper_bounds = (quantized_bounds * self.step).take(self.block_of, mode="clip")
        upper_bounds += partial_scores
        (pending,), stride, n_scored = (
            (upper_bounds >= collector.threshold).nonzero(),
            2 * collector.k,
            0,
        )
        while len(pending) > stride:
            pivots = pending[upper_bounds[pending].argpartition(-stride)[-stride:]]
            self._score(rows, pivots, partial_scores, collector)
            upper_bounds[pivots], n_scored = 0, n_scored + stride
            stride = min(4 * stride, _FETCH_BATCH_SIZE // (len(rows) + 1) + 1)
            (pending,) = (upper_bounds >= collector.threshold).nonzero()
        if len(pending):
            self._score(rows, pending, partial_scores, collector)
        return n_scored + len(pending)

    def _score(
        self,
        rows: np.ndarray,
        pivots: np.ndarray,
        partial_scores: np.ndarray,
        collector: TopKCollector,
    ) -> None:
        pivot_column = pivots[:, None]
        counts = self.counts.take(pivot_column * len(self.weights) + rows).astype(float)
        scores = np.add.reduce(
            compute_impacts(self.weights[rows], counts, self.norms[pivot_column]),
            axis=1,
        )
        collector.offer(self.docs[pivots], scores + partial_scores[pivots])


class BlockSweep:
    """A shard index for long queries, with per-term ``weights`` and per-document ``norms``."""

    def __init__(
        self, lists: PostingLists, weights: np.ndarray, norms: np.ndarray
    ) -> None:
        doc_clusters = _cluster_documents(lists)
        impacts = _compute_posting_impacts(lists, weights, norms)
        postings_per_doc = np.bincount(lists.docs, minlength=len(norms))
        docs_per_block = (_BLOCK_POSTINGS // postings_per_doc.clip(1)).clip(
            1, _BLOCK_DOCS
        )
        order = np.lexsort((norms, docs_per_block, doc_clusters))
        doc_positions = np.argsort(order).astype(impacts.dtype)[lists.docs]
        posting_clusters = doc_clusters[lists.docs]
        self.cuts = run_offsets(doc_clusters[order])
        self.sizes = lists.sizes.copy()
        self.groups = []
        in_short_list = np.ones(len(impacts), bool)
        long_terms = []
        for start, stop in pairwise(self.cuts.tolist()):
            docs = order[start:stop]
            cluster_postings = np.flatnonzero(posting_clusters == doc_clusters[docs[0]])
            terms, sizes, long_postings = _select_long_lists(
                lists, weights > 0, cluster_postings, len(docs)
            )
            cluster = _DocumentCluster(
                docs, norms[docs], docs_per_block[docs], weights[terms]
            )
            rows = parent_indices(sizes_to_offsets(sizes))
            cluster.fill(
                rows,
                doc_positions[long_postings] - start,
                lists.counts[long_postings],
                impacts[long_postings],
            )
            in_short_list[long_postings] = False
            self.sizes[terms] -= sizes
            self.groups.append(cluster)
            long_terms.append(terms)
        # Interleave documents and impacts so that fetching a list takes a single memory copy.
        postings = np.column_stack(
            [doc_positions[in_short_list], impacts[in_short_list]]
        )
        self.integer = impacts.dtype
        self.short_lists = binary_array(
            sizes_to_offsets(self.sizes) * 2 * impacts.itemsize, postings
        )

        # Each term with a long list in any cluster gets a column. All others share the last one.
        common_terms = np.unique(np.concatenate(long_terms))
        self.column_of = np.full(
            len(weights), len(common_terms), np.min_scalar_type(len(common_terms))
        )
        self.column_of[common_terms] = np.arange(len(common_terms))
        self.row_of = np.full((len(self.groups), len(common_terms) + 1), -1)
        self.peaks = np.zeros(self.row_of.shape)
        for cluster, terms, rows, max_impacts in zip(
            self.groups, long_terms, self.row_of, self.peaks
        ):
            rows[self.column_of[terms]] = np.arange(len(terms))
            max_impacts[self.column_of[terms]] = (
                cluster.maxima.max(axis=1) * cluster.step
            )

    def search(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        collectors: Iterable[TopKCollector],
    ) -> tuple[int, int]:
        """Collect the top hits for each query in a ragged array of terms. Queries must be non-empty.

        Returns the number of documents whose upper bound was computed and the number scored.
        """
        columns = self.column_of.take(terms).astype(int)
        cluster_ranges = list(pairwise(self.cuts.tolist()))
        long_list_bounds = np.add.reduceat(
            self.peaks.take(columns, axis=1), offsets[:-1], axis=1
        ).T

        def compute_block_bounds(
            query: int, cluster: int
        ) -> tuple[np.ndarray, np.ndarray]:
            rows = self.row_of[cluster].take(
                columns[offsets[query] : offsets[query + 1]]
            )
            rows = rows[rows >= 0]
            return rows, self.groups[cluster].block_steps(rows)

        # Precompute bounds for each query's most promising cluster, in cluster order so that the
        # block maxima stay in cache.
        best_clusters = sorted(
            enumerate(long_list_bounds.argmax(axis=1).tolist()),
            key=lambda pair: pair[1],
        )
        precomputed = {pair: compute_block_bounds(*pair) for pair in best_clusters}
        n_pivots = 0
        n_scored = 0
        for query, (partial_scores, collector) in enumerate(
            zip(self._sum_lists(terms, offsets), collectors)
        ):
            upper_bounds = (
                long_list_bounds[query]
                + np.maximum.reduceat(partial_scores, self.cuts[:-1])
            ).tolist()
            for cluster in sorted(
                range(len(upper_bounds)), key=upper_bounds.__getitem__, reverse=True
            ):
                if upper_bounds[cluster] < collector.threshold:
                    break
                rows, quantized_bounds = precomputed.get(
                    (query, cluster)
                ) or compute_block_bounds(query, cluster)
                start, stop = cluster_ranges[cluster]
                n_scored += self.groups[cluster].search(
                    rows, quantized_bounds, partial_scores[start:stop], collector
                )
                n_pivots += stop - start
        return n_pivots, n_scored

    def _sum_lists(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each query, yield every document's partial score from the short lists."""
        posting_offsets = sizes_to_offsets(
            np.add.reduceat(self.sizes.take(terms), offsets[:-1])
        )
        for batch_start, batch_stop in pairwise(
            run_offsets(posting_offsets[:-1] // _FETCH_BATCH_SIZE)
        ):
            posting_bytes, _ = raw_bytes(
                self.short_lists.take(terms[offsets[batch_start] : offsets[batch_stop]])
            )
            doc_positions, impacts = posting_bytes.view(self.integer).reshape(-1, 2).T
            for start, stop in pairwise(
                (
                    posting_offsets[batch_start : batch_stop + 1]
                    - posting_offsets[batch_start]
                ).tolist()
            ):
                yield np.bincount(
                    doc_positions[start:stop], impacts[start:stop], self.cuts[-1]
                )
