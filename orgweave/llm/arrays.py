"""Hashing and run-length utilities for NumPy arrays."""

import numpy as np

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each uint64 value to 64 bits using the SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding small integer to produce a new hash."""
    return splitmix64(hashes + (values + 1).astype(np.uint64) * GOLDEN_GAMMA)


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive run lengths into each element's run index and offset within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        run_idx,
        np.arange(len(run_idx)) - (np.cumsum(counts, dtype=np.int64) - counts)[run_idx],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.diff(boundaries, prepend=0, append=len(values))[: len(values)]
