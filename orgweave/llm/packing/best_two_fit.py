"""Best-two-fit bin packing (Friesen and Langston, 1991) on a histogram of lengths.

Pieces of equal length are interchangeable, so each packing pattern is computed once and reused while enough
pieces remain. The running time depends on the bin capacity, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (piece counts by length) and their bin counts until the histogram is exhausted.

    Each bin is filled greedily, longest piece first. If it then holds several pieces, the shortest is replaced by
    the two unpacked pieces that best fill the available space. This repeats as long as it makes the bin fuller.
    """
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(histogram)] = list(histogram.values())
    while unpacked.any():
        remaining = unpacked.copy()
        pattern, free_space = _fill_greedily(remaining, capacity)
        min_remaining = remaining.copy()
        while (
            free_space
            and pattern.total() > 1
            and (
                pair := _find_best_pair(remaining, shortest := min(pattern), free_space)
            )
        ):
            pattern = pattern - Counter([shortest]) + Counter(pair)
            free_space += shortest - sum(pair)
            np.subtract.at(remaining, list(pair), 1)
            min_remaining = np.minimum(min_remaining, remaining)
            remaining[shortest] += 1
        # The pattern repeats as long as every piece selected for this bin, even temporarily, is still available.
        num_bins = 1 + min(
            int(min_remaining[length]) // count for length, count in pattern.items()
        )
        unpacked -= num_bins * (unpacked - remaining)
        yield pattern, num_bins


def _fill_greedily(remaining: np.ndarray, free_space: int) -> tuple[Counter, int]:
    pattern = Counter()
    while (feasible_lengths := np.flatnonzero(remaining[: free_space + 1])).size:
        length = int(feasible_lengths[-1])
        pattern[length] = min(int(remaining[length]), free_space // length)
        remaining[length] -= pattern[length]
        free_space -= length * pattern[length]
    return pattern, free_space


def _find_best_pair(
    remaining: np.ndarray, shortest: int, free_space: int
) -> tuple[int, int] | None:
    """Return the two lengths with the largest sum that exceeds ``shortest`` and fits in its place, or None.

    Ties go to the pair with the closest lengths.
    """
    max_sum = shortest + free_space
    # List each length at most twice, since a pair cannot use more.
    lengths = np.repeat(np.arange(max_sum), np.minimum(remaining[:max_sum], 2))
    second_idx = np.searchsorted(lengths, max_sum - lengths, side="right") - 1
    first_idx = np.flatnonzero(second_idx > np.arange(len(lengths)))[::-1]
    sums = lengths[first_idx] + lengths[second_idx[first_idx]]
    if not first_idx.size or sums.max() <= shortest:
        return None
    best_idx = first_idx[sums.argmax()]
    return int(lengths[best_idx]), int(lengths[second_idx[best_idx]])
