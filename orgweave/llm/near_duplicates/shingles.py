"""Build weighted sets of word shingles from texts and compare a bounded number of them exactly."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orgweave.llm.arrays import (
    GOLDEN_GAMMA,
    expand_runs,
    combine_hashes,
    counts_to_offsets,
    run_lengths,
)
from orgweave.llm.words import NOT_WHITE_SPACE, Words, as_strings, iter_text_slices

# Allow for floating-point error in weight sums, so that a similarity exactly at the threshold still matches.
TOLERANCE = 1e-9

# Elements that occur in more sets than the threshold use dense matrix products, _DENSE_COLUMNS columns at a time.
_SPARSE_FREQUENCY_THRESHOLD = 16
_DENSE_COLUMNS = 512


class WeightedSets(NamedTuple):
    """Weighted sets stored as flat arrays: element hashes, weights in (0, 1], and set sizes (each at least one)."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def sum_each(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-element ``values`` within each set."""
        return np.add.reduceat(values, counts_to_offsets(self.sizes)[:-1])


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Build a weighted set of lowercase shingles of ``shingle_size`` words for each text.

    A shorter text, even an empty one, produces a single shingle. Each occurrence of a shingle is a separate
    element, and the n-th has weight 1/n. Repetition therefore counts, but a line repeated a hundred times does
    not outweigh the rest of the text.
    """
    slice_sets = [
        _shingle_slice(as_strings(texts[text_slice]), shingle_size)
        for text_slice in iter_text_slices(texts)
    ]
    return WeightedSets(*map(np.concatenate, zip(*slice_sets)))


def cluster_similar_sets(sets: WeightedSets, threshold: float) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets are adjacent if their weighted Jaccard similarity is at least ``threshold``.
    """
    total_weights = sets.sum_each(sets.weights)
    scores = _compute_intersection_weights(sets)
    scores *= (1 + threshold) / threshold * (1 + TOLERANCE)
    scores -= total_weights
    adjacency = scores >= total_weights[:, None]
    adjacency |= adjacency.T
    roots = np.full(len(total_weights), -1)
    for root in range(len(total_weights)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _shingle_slice(texts: list[str], shingle_size: int) -> WeightedSets:
    words = Words.of(texts, NOT_WHITE_SPACE)
    [hashes] = words.hashes()
    pad_counts = np.maximum(shingle_size - words.per_text, 0)
    padded = np.insert(hashes, np.repeat(np.cumsum(words.per_text), pad_counts), 0)
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + padded[offset : offset + len(rolling_hashes)]
        )
    sizes = words.per_text + pad_counts - shingle_size + 1
    set_idx = np.repeat(np.arange(len(sizes)), sizes)
    shingles = rolling_hashes[np.arange(len(set_idx)) + set_idx * (shingle_size - 1)]
    for start, end in pairwise(counts_to_offsets(sizes).tolist()):
        shingles[start:end].sort()
    _, occurrence_idx = expand_runs(run_lengths(shingles + set_idx.astype(np.uint64)))
    return WeightedSets(
        combine_hashes(shingles, occurrence_idx), 1 / (occurrence_idx + 1), sizes
    )


def _compute_intersection_weights(sets: WeightedSets) -> np.ndarray:
    """Return the matrix of pairwise intersection weights: exact above the diagonal, lower bounds below it."""
    num_sets = len(sets.sizes)
    order = np.argsort(sets.elements, kind="stable")
    set_idx = np.repeat(np.arange(num_sets), sets.sizes)[order]
    weights = sets.weights[order]
    frequencies = run_lengths(sets.elements[order])
    run_idx, run_pos = expand_runs(frequencies)
    is_frequent = frequencies[run_idx] > _SPARSE_FREQUENCY_THRESHOLD
    intersections = np.zeros((num_sets, num_sets))

    rare = np.flatnonzero(~is_frequent)
    for lag in range(1, min(num_sets, _SPARSE_FREQUENCY_THRESHOLD)):
        rare = rare[run_pos[rare] >= lag]
        np.add.at(
            intersections.reshape(-1),
            set_idx[rare - lag] * num_sets + set_idx[rare],
            weights[rare],
        )

    frequent = np.flatnonzero(is_frequent)
    columns = np.cumsum(run_pos[frequent] == 0) - 1
    for start, end in pairwise(
        counts_to_offsets(run_lengths(columns // _DENSE_COLUMNS))
    ):
        dense = np.zeros((num_sets, _DENSE_COLUMNS))
        dense[set_idx[frequent[start:end]], columns[start:end] % _DENSE_COLUMNS] = (
            np.sqrt(weights[frequent[start:end]])
        )
        intersections += dense @ dense.T
    return intersections
