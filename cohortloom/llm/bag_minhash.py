"""BagMinHash signatures (Ertl, KDD 2018) for texts represented as multisets of word shingles.

Each integer weight level of each element has a rate-1 Poisson process whose points are assigned to
random signature slots. A slot stores the earliest arrival time over all levels in the bag, so two
bags collide in a slot with probability equal to their weighted Jaccard similarity.

Levels are not simulated individually. They form binary trees over the ranges [0, 1), [1, 2),
[2, 4), [4, 8) and so on, and each range is simulated as one higher-rate process that splits at its
first point. A process stops once its time exceeds every slot value, so the cost is nearly
independent of the weights.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortloom.llm.batches import (
    sizes_to_offsets,
    hash_values,
    mix64,
    parent_indices,
    concat_ranges,
)
from cohortloom.llm.words import tokenize_texts

# Times are integer ticks, so sums are exact regardless of how points are batched. On average, one
# level generates one point per slot per time unit.
_TICKS_PER_TIME_UNIT = 2.0**55
_INFINITE_TIME = np.iinfo(np.int64).max
# The odd increment between successive SplitMix64 states.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_POINT_BATCH_SIZE = 1 << 15


class Bags(NamedTuple):
    """Multisets stored as a ragged array of distinct 64-bit elements and their weights."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand into ragged sets with one item per occurrence, preserving intersection sizes."""
        occurrence_idx = concat_ranges(
            np.zeros_like(self.weights), self.weights
        ).astype(np.uint64)
        items = (
            np.repeat(self.elements, self.weights)
            + occurrence_idx * _SPLITMIX_INCREMENT
        )
        return items, sizes_to_offsets(self.weights)[self.bounds]


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Build a multiset of hashed ``width``-word shingles for each text.

    Shorter texts are padded to a single shingle. A text with no words gets one shingle derived
    from its raw bytes, so it matches only exact duplicates.
    """
    tokens = tokenize_texts(texts)
    token_counts = np.diff(tokens.bounds)
    pad_values = np.zeros(len(token_counts), np.uint64)
    pad_values[token_counts == 0] = hash_values(
        texts.filter(token_counts == 0).cast(pa.binary())
    )
    pad_sizes = np.maximum(width - token_counts, 0)
    hashes = hash_values(tokens.vocabulary)[tokens.codes]
    hashes = np.insert(
        hashes,
        np.repeat(tokens.bounds[1:], pad_sizes),
        np.repeat(pad_values, pad_sizes),
    )

    rolling_hashes = np.zeros(len(hashes) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= _SPLITMIX_INCREMENT
        rolling_hashes += hashes[shift : shift + len(rolling_hashes)]
    sizes = token_counts + pad_sizes - width + 1
    shingles = rolling_hashes[
        concat_ranges(sizes_to_offsets(token_counts + pad_sizes)[:-1], sizes)
    ]
    offsets = sizes_to_offsets(sizes)

    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_boundary = np.ones(len(shingles) + 1, bool)
    is_boundary[1:-1] = shingles[1:] != shingles[:-1]
    is_boundary[offsets] = True
    run_starts = np.flatnonzero(is_boundary)
    return Bags(
        mix64(shingles[run_starts[:-1]]),
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


class _Ranges(NamedTuple):
    """Poisson processes, each covering ``2 ** height`` levels of an element starting at ``low``."""

    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    height: np.ndarray
    time: np.ndarray

    def take(self, selection: np.ndarray) -> "_Ranges":
        return _Ranges(*(values[selection] for values in self))

    def seeds(self) -> np.ndarray:
        return mix64(
            self.element + (2 * self.low + (1 << self.height)).astype(np.uint64)
        )


def _sample_point(
    random_bits: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a rate-1 exponential waiting time and a slot index from 64 random bits."""
    uniform = ((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40
    slots = ((random_bits & 0xFFFFFF).view(np.int64) * n_slots) >> 24
    return (np.log(uniform) * (-_TICKS_PER_TIME_UNIT / n_slots)).astype(np.int64), slots


def _split_ranges(ranges: _Ranges, signatures: np.ndarray) -> _Ranges:
    """Advance each range to its first point, update ``signatures`` and return the subranges."""
    random_bits = ranges.seeds()
    wait_times, slots = _sample_point(random_bits, signatures.shape[1])
    times = ranges.time + (wait_times >> ranges.height)
    levels = ranges.low + (
        mix64(random_bits).view(np.int64) & ((1 << ranges.height) - 1)
    )
    in_bag = levels < ranges.weight
    np.minimum.at(signatures, (ranges.bag[in_bag], slots[in_bag]), times[in_bag])

    # A range splits into the sampled level plus the sibling of each node on the path down to it.
    counts = np.where(times < signatures.max(axis=1)[ranges.bag], ranges.height + 1, 0)
    subranges = ranges._replace(low=levels, time=times).take(
        parent_indices(sizes_to_offsets(counts))
    )
    path_idx = concat_ranges(np.full_like(counts, -1), counts)
    heights = np.maximum(path_idx, 0)
    subranges = subranges._replace(
        low=((subranges.low >> heights) ^ (path_idx >= 0)) << heights, height=heights
    )
    return subranges.take(subranges.low < subranges.weight)


def _run_levels(
    bag_ids: np.ndarray,
    rng_states: np.ndarray,
    start_times: np.ndarray,
    signatures: np.ndarray,
) -> None:
    """Simulate single-level processes until none can lower a signature slot any further."""
    n_slots = signatures.shape[1]
    while len(bag_ids):
        n_draws = min(max(_POINT_BATCH_SIZE // len(bag_ids), 1), n_slots)
        next_states = (
            rng_states
            + np.arange(1, n_draws + 1, dtype=np.uint64)[:, None] * _SPLITMIX_INCREMENT
        )
        times, slots = _sample_point(mix64(next_states), n_slots)
        times[0] += start_times
        if n_draws > 1:
            times = times.cumsum(axis=0)
        np.minimum.at(
            signatures.ravel(), (slots + bag_ids * n_slots).ravel(), times.ravel()
        )
        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_ids])
        bag_ids = bag_ids[active]
        rng_states = next_states[-1][active]
        start_times = times[-1][active]


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` values for each bag. Bags must be non-empty."""
    signatures = np.full((len(bags.bounds) - 1, n_slots), _INFINITE_TIME)
    bag_ids = parent_indices(bags.bounds).astype(np.int64)
    _run_levels(bag_ids, mix64(bags.elements + 1), np.zeros_like(bag_ids), signatures)

    repeated = np.flatnonzero(bags.weights > 1)
    n_trees = np.frexp(bags.weights[repeated] - 1)[1].astype(np.int64)
    indices = np.repeat(repeated, n_trees)
    heights = concat_ranges(np.zeros_like(n_trees), n_trees)
    ranges = _Ranges(
        bag_ids[indices],
        bags.elements[indices],
        bags.weights[indices],
        1 << heights,
        heights,
        0 * heights,
    )
    leaf_batches = [ranges.take(ranges.height == 0)]
    while ranges.height.any():
        ranges = _split_ranges(ranges.take(ranges.height > 0), signatures)
        leaf_batches.append(ranges.take(ranges.height == 0))
    leaves = _Ranges(*map(np.concatenate, zip(*leaf_batches)))
    _run_levels(leaves.bag, leaves.seeds(), leaves.time, signatures)
    return signatures


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash each band to a 64-bit key."""
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(signatures), 1))
    for values in np.split(
        signatures.view(np.uint64), signatures.shape[1] // bands, axis=1
    ):
        keys = mix64(keys * _SPLITMIX_INCREMENT + values)
    return keys.view(np.int64)
