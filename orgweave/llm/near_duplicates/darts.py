"""DartMinHash (Christiani, 2020): weighted MinHash with running time additive in set size and signature length.

Each element has a strip of unit width and unbounded height. Darts are sampled on it by a Poisson process seeded
only by the element's hash, and a dart hits a set if it lands within the element's weight. Each dart is assigned
to one signature coordinate, which keeps its lowest hit. Two sets therefore agree on a coordinate with probability
equal to their weighted Jaccard similarity, independently of the other coordinates.
"""

import math

import numpy as np

from orgweave.llm.arrays import (
    GOLDEN_GAMMA,
    expand_runs,
    combine_hashes,
    counts_to_offsets,
    splitmix64,
)
from orgweave.llm.near_duplicates.shingles import WeightedSets

_NO_DART = np.iinfo(np.uint64).max
_QUANTILE_LEVELS = 1 << 16
# Inverse Poisson CDF: maps a 16-bit hash to the number of darts in a region of unit area.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(_QUANTILE_LEVELS) + 0.5) / _QUANTILE_LEVELS,
).astype(np.uint8)


def compute_dart_minhash(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return one signature row per set, holding the minimum dart rank (height) in each of ``num_hashes`` coordinates.

    Strips are split into regions of unit height and scanned from the bottom. The first pass goes high enough that
    every coordinate is likely to be hit. Later passes process only the sets that still have an empty coordinate.
    """
    total_weights = sets.sum_each(sets.weights)
    offsets = counts_to_offsets(sets.sizes)
    signatures = np.full((len(total_weights), num_hashes), _NO_DART)
    scanned_layers = np.zeros(len(total_weights), np.int64)
    pending = np.arange(len(total_weights))
    target_darts = num_hashes * math.log(num_hashes + 1)
    while pending.size:
        layer_counts = np.ceil(target_darts / total_weights[pending]).astype(np.int64)
        pending_idx, layer_pos = expand_runs(layer_counts)
        set_idx = pending[pending_idx]
        heights = scanned_layers[set_idx] + layer_pos
        layer_idx, element_pos = expand_runs(sets.sizes[set_idx])
        element_idx = offsets[set_idx][layer_idx] + element_pos
        region_hashes = combine_hashes(sets.elements[element_idx], heights[layer_idx])

        region_idx, dart_pos = expand_runs(
            _POISSON_TABLE[(region_hashes >> 48).view(np.int64)]
        )
        # Dart hash layout: 16 bits for the horizontal position, 16 for the coordinate, 32 for the height.
        darts = combine_hashes(region_hashes[region_idx], dart_pos)
        is_hit = (darts >> 48) + 0.5 < sets.weights[
            element_idx[region_idx]
        ] * _QUANTILE_LEVELS
        darts = darts[is_hit]
        layer_idx = layer_idx[region_idx[is_hit]]
        coordinates = ((darts >> 32 & 0xFFFF) * num_hashes >> 16).view(np.int64)
        ranks = (heights.astype(np.uint64) << 32)[layer_idx] | darts & 0xFFFFFFFF
        np.minimum.at(
            signatures.reshape(-1),
            (set_idx * num_hashes)[layer_idx] + coordinates,
            ranks,
        )

        scanned_layers[pending] += layer_counts
        pending = pending[(signatures[pending] == _NO_DART).any(axis=1)]
        target_darts = 2 * num_hashes
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a signed 64-bit key."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for coordinate in np.moveaxis(
        signatures.reshape(len(signatures), num_bands, -1), 2, 0
    ):
        keys = splitmix64(keys * GOLDEN_GAMMA + coordinate)
    return keys.view(np.int64)
