"""Vectorised, bit-parallel Ratcliff-Obershelp scoring, using one bit per character of the second string."""

from collections.abc import Sequence

import numpy as np

from orgweave.functions.similarity import ratcliff

_WORD_BITS = 64
_PAIR_BATCH_SIZE = 4_096


def batch_ratcliff(
    texts: Sequence[str], left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute `ratcliff` for pairs of indices into non-empty ``texts``.

    Strings too long for a 64-bit mask fall back to the scalar implementation.
    """
    lengths = np.array([len(text) for text in texts])
    is_short = np.maximum(lengths[left_idx], lengths[right_idx]) <= _WORD_BITS
    scores = np.zeros(len(left_idx), np.int32)
    for i in np.flatnonzero(~is_short):
        scores[i] = ratcliff(texts[left_idx[i]], texts[right_idx[i]])

    code_points = (
        np.array(texts, f"U{_WORD_BITS}").view(np.uint32).reshape(-1, _WORD_BITS)
    )
    text_idx, positions = np.nonzero(np.arange(_WORD_BITS) < lengths[:, None])
    alphabet, char_ids = np.unique(
        code_points[text_idx, positions], return_inverse=True
    )
    encoded = np.full(code_points.shape, len(alphabet))
    encoded[text_idx, positions] = char_ids
    char_masks = np.zeros((len(texts), len(alphabet) + 1), np.uint64)
    np.add.at(char_masks, (text_idx, char_ids), 1 << positions.astype(np.uint64))

    short_pairs = np.flatnonzero(is_short)
    short_pairs = short_pairs[np.argsort(lengths[left_idx[short_pairs]])]
    for start in range(0, len(short_pairs), _PAIR_BATCH_SIZE):
        batch = short_pairs[start : start + _PAIR_BATCH_SIZE]
        left, right = left_idx[batch], right_idx[batch]
        match_counts = _count_matching_characters(
            char_masks[right[:, None], encoded[left, : lengths[left[-1]] + 1]]
        )
        scores[batch] = np.rint(
            100 * (2 * match_counts / (lengths[left] + lengths[right]))
        )
    return scores


def _count_matching_characters(masks: np.ndarray) -> np.ndarray:
    """Count the matching characters in each pair of strings.

    For each character of the first string, ``masks`` holds a bitmask of its positions in the second.
    Matching a substring clears all bits except those before it in both strings or after it in both.
    """
    match_counts = np.zeros(len(masks), int)
    pair_idx = np.arange(len(masks))
    positions = np.arange(masks.shape[1])
    while (has_match := masks.any(axis=1)).any():
        masks = masks[has_match]
        pair_idx = pair_idx[has_match]
        start, size, start_bit = _find_longest_common_substrings(masks)
        match_counts[pair_idx] += size
        before_mask = start_bit - 1
        after_mask = ~((start_bit << size.astype(np.uint64)) - 1)
        masks &= (positions < start[:, None]) * before_mask[:, None] | (
            positions >= (start + size)[:, None]
        ) * after_mask[:, None]
    return match_counts


def _find_longest_common_substrings(
    masks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the earliest longest common substring of each pair.

    Return its start index in the first string, its length, and its start in the second as a single-bit mask.
    """
    start = np.zeros(len(masks), int)
    size = np.zeros(len(masks), int)
    start_bits = np.zeros(len(masks), np.uint64)
    active_pairs = np.arange(len(masks))
    while masks.size:
        first_idx = (masks != 0).argmax(axis=1)
        first_mask = masks[np.arange(len(masks)), first_idx]
        has_match = first_mask != 0
        active_pairs = active_pairs[has_match]
        masks = masks[has_match]
        start[active_pairs], start_bits[active_pairs] = (
            first_idx[has_match],
            first_mask[has_match],
        )
        size[active_pairs] += 1
        masks = masks[:, :-1] & masks[:, 1:] >> 1
    return start, size, start_bits & ~start_bits + 1
