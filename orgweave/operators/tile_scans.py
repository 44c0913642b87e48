"""Pairwise comparisons that a task runs on the non-empty texts of one tile (see `orgweave.operators.tiles`).

Exact scoring is expensive. The longest common subsequence of two texts is an upper bound on their
matching characters, so each tile is prefiltered with that bound, which never drops a qualifying pair.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, combinations, product

import numpy as np

from orgweave.functions.bulk_similarity import batch_ratcliff
from orgweave.functions.similarity import ratcliff, unordered_ratcliff
from orgweave.operators.packed_texts import PackedTexts

ScoredPairs = Iterator[tuple[int, int, int]]

# Up to this many pairs, computing the upper bounds costs more than scoring every pair.
_SMALL_TILE_PAIRS = 64

# Minimum number of pairs for which vectorized scoring is worth its setup cost.
_MIN_BULK_PAIRS = 500

# Number of texts prefiltered against all later texts per batch. Limits the size of the upper-bound matrix.
_LEADER_BATCH_SIZE = 250


def every_pair(texts: list[str], split: int) -> ScoredPairs:
    """Score every pair, passing the lexicographically smaller text to the scorer first."""
    return _score_pairs(texts, list(_enumerate_pairs(texts, split)))


def plausible_pairs(texts: list[str], split: int, min_score: int) -> ScoredPairs:
    """Return the candidate pairs that pass the prefilter for ``min_score``, without scoring them."""
    return (
        (left, right, 0) for left, right in _prefilter_pairs(texts, split, min_score)
    )


def similar_pairs(
    texts: list[str], split: int, min_score: int, left_first: bool = False
) -> ScoredPairs:
    """Return the pairs that score at least ``min_score``.

    The lexicographically smaller text is passed to the scorer first, unless ``left_first`` is set.
    """
    scored = _score_pairs(
        texts, list(_prefilter_pairs(texts, split, min_score)), left_first
    )
    return (pair for pair in scored if pair[2] >= min_score)


def alike_names(texts: list[str], split: int, min_score: int) -> ScoredPairs:
    """Return the left-right pairs that are similar, have the same tokens, or where one is a token prefix of the other."""
    similar = list(similar_pairs(texts, split, min_score, left_first=True))
    pairs = set()
    tokens = [text.split(" ") for text in texts]
    by_first_token = defaultdict(list)
    by_sorted_tokens = defaultdict(list)
    for right, right_tokens in enumerate(tokens[split:], split):
        by_first_token[right_tokens[0]].append(right)
        by_sorted_tokens[tuple(sorted(right_tokens))].append(right)
    for left, left_tokens in enumerate(tokens[:split]):
        pairs.update(
            (left, right)
            for right in by_first_token[left_tokens[0]]
            if all(map(str.__eq__, left_tokens, tokens[right]))
        )
        pairs.update(
            (left, right) for right in by_sorted_tokens[tuple(sorted(left_tokens))]
        )
    return chain(
        similar,
        _score_pairs(
            texts, sorted(pairs - {pair[:2] for pair in similar}), left_first=True
        ),
    )


def spanning_pairs(texts: list[str], split: int, min_score: int) -> ScoredPairs:
    """Yield a spanning forest of `similar_pairs`: the same connected components, with fewer pairs than texts."""
    components = [[idx] for idx in range(len(texts))]
    for left, right in _prefilter_pairs(texts, split, min_score):
        if components[left] is not components[right]:
            score = unordered_ratcliff(texts[left], texts[right])
            if score >= min_score:
                smaller, larger = sorted((components[left], components[right]), key=len)
                larger += smaller
                for idx in smaller:
                    components[idx] = larger
                yield left, right, score


def find_first_matches(texts: list[str], split: int, min_score: int) -> ScoredPairs:
    """Match each right text to the first similar left text, if any."""
    matched = set()
    for left, right in _prefilter_pairs(texts, split, min_score):
        if (
            right not in matched
            and (score := unordered_ratcliff(texts[left], texts[right])) >= min_score
        ):
            matched.add(right)
            yield left, right, score


def assign_to_leaders(texts: list[str], min_score: int) -> ScoredPairs:
    """Assign each text to the first similar leader that precedes it. A text with no such match is itself a leader."""
    pending = list(range(len(texts)))
    while len(pending) > 1:
        leaders, assigned = pending[:_LEADER_BATCH_SIZE], set()
        if len(pending) ** 2 <= _SMALL_TILE_PAIRS:
            pairs = combinations(pending, 2)
        else:
            upper_bounds = _score_upper_bounds(
                *([texts[idx] for idx in indices] for indices in (leaders, pending))
            )
            pairs = np.take(
                pending, np.argwhere(np.triu(upper_bounds >= min_score, 1))
            ).tolist()
        for leader, candidate in pairs:
            both_unassigned = leader not in assigned and candidate not in assigned
            if (
                both_unassigned
                and (score := unordered_ratcliff(texts[leader], texts[candidate]))
                >= min_score
            ):
                assigned.add(candidate)
                yield leader, candidate, score
        pending = [idx for idx in pending[len(leaders) :] if idx not in assigned]


def fuller_forms(texts: list[str], split: int, min_score: int) -> ScoredPairs:
    """Match each text to the first similar text that precedes it in `fullest_first` order.

    Both sides of the tile must be sorted in that order.
    """
    matched = set()
    for pair in _prefilter_pairs(texts, split, min_score):
        canonical, variant = sorted(pair, key=lambda idx: fullest_first(texts[idx]))
        if (
            variant not in matched
            and (score := unordered_ratcliff(texts[canonical], texts[variant]))
            >= min_score
        ):
            matched.add(variant)
            yield variant, canonical, score


def fullest_first(text: str) -> tuple[int, str]:
    """Return a sort key that orders texts by descending length, then by code point."""
    return -len(text), text


def best_partners(texts: list[str], split: int) -> ScoredPairs:
    """Yield the highest-scoring right text for each left text, with no minimum score. Ties go to the lowest index."""
    left_texts = texts[:split]
    right_texts = texts[split:]
    if len(left_texts) * len(right_texts) <= _SMALL_TILE_PAIRS:
        upper_bounds = np.full((len(left_texts), len(right_texts)), 100)
    else:
        upper_bounds = _score_upper_bounds(left_texts, right_texts)
    for left, row_bounds in enumerate(upper_bounds):
        # Replace the highest upper bound with its exact score until the maximum is exact: that is the best match.
        scored = set()
        while (best := row_bounds.argmax()) not in scored:
            row_bounds[best] = ratcliff(left_texts[left], right_texts[best])
            scored.add(best)
        yield left, split + best, row_bounds[best]


def nearest_partners(records: list[list[str]], split: int, count: int) -> ScoredPairs:
    """Return at least the ``count`` nearest right records for each left record, without scoring them.

    Distance is the edit distance summed over all fields. Ties go to the lowest index.
    """
    if (
        len(records) - split <= count
        or split * (len(records) - split) <= _SMALL_TILE_PAIRS
    ):
        return ((left, right, 0) for left, right in _enumerate_pairs(records, split))
    distances = 0
    for texts in zip(*records):
        text_to_idx = {text: idx for idx, text in enumerate(set(texts[:split]))}
        distances += PackedTexts(texts[split:]).edit_distances(text_to_idx)[
            [text_to_idx[text] for text in texts[:split]]
        ]
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :count].tolist()
    return (
        (left, split + right, 0)
        for left, right_indices in enumerate(nearest)
        for right in right_indices
    )


def _score_pairs(
    texts: list[str], pairs: list[tuple[int, int]], left_first: bool = False
) -> ScoredPairs:
    if len(pairs) < _MIN_BULK_PAIRS:
        scorer = ratcliff if left_first else unordered_ratcliff
        return (
            (left, right, scorer(texts[left], texts[right])) for left, right in pairs
        )
    left_idx, right_idx = np.fromiter(chain.from_iterable(pairs), int).reshape(-1, 2).T
    ranks = np.argsort(sorted(range(len(texts)), key=texts.__getitem__))
    in_order = left_first | (ranks[left_idx] < ranks[right_idx])
    scores = batch_ratcliff(
        texts,
        np.where(in_order, left_idx, right_idx),
        np.where(in_order, right_idx, left_idx),
    )
    return zip(left_idx.tolist(), right_idx.tolist(), scores.tolist())


def _enumerate_pairs(items: list, split: int) -> Iterator[tuple[int, int]]:
    size = len(items)
    return (
        combinations(range(size), 2)
        if split == size
        else product(range(split), range(split, size))
    )


def _prefilter_pairs(
    texts: list[str], split: int, min_score: int
) -> Iterator[tuple[int, int]]:
    """Return the pairs from `_enumerate_pairs` that could reach ``min_score``, preserving their order."""
    right_start = split % len(texts)
    if split * (len(texts) - right_start) <= _SMALL_TILE_PAIRS:
        return _enumerate_pairs(texts, split)
    pairs = np.argwhere(
        _score_upper_bounds(texts[:split], texts[right_start:]) >= min_score
    ) + [0, right_start]
    return ((left, right) for left, right in pairs.tolist() if left < right)


def _score_upper_bounds(left_texts: list[str], right_texts: list[str]) -> np.ndarray:
    """Compute an upper bound on the score of each left-right pair from its longest common subsequence.

    Slightly more than 0.5 is added before truncating, because the exact score may have been rounded up.
    """
    lengths = [
        np.array([len(text) for text in texts], dtype=np.float32)
        for texts in (left_texts, right_texts)
    ]
    lcs_lengths = (
        PackedTexts(right_texts).common_subsequences(left_texts).astype(np.float32)
    )
    return (200 * lcs_lengths / np.add.outer(*lengths) + 0.51).astype(np.int8)
