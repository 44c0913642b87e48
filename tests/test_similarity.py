"""Tests that similarity scores match difflib and that candidate pruning in tile scans drops no matching pairs."""

import random
from difflib import SequenceMatcher
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orgweave.functions.bulk_similarity import batch_ratcliff
from orgweave.functions.similarity import (
    levenshtein_score,
    ratcliff,
    ratcliff_score,
    unordered_ratcliff,
)
from orgweave.operators import tile_scans
from orgweave.operators.packed_texts import PackedTexts
from orgweave.runtime import create_local_df
from tests.support import as_tuples, component_labels


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.text("AB C😀", max_size=40), st.text("AB C😀", max_size=40), st.integers(1, 8)
)
def test_ratcliff_matches_difflib_ratio(left, right, repeats):
    matcher = SequenceMatcher(None, left, right * repeats, autojunk=False)
    assert ratcliff(left, right * repeats) == round(100 * matcher.ratio())


@settings(database=None, deadline=None, max_examples=200)
@given(st.lists(st.text("AB \0😀", min_size=1, max_size=30), min_size=1, max_size=6))
def test_batch_ratcliff_matches_scalar_ratcliff(texts):
    texts += [(texts[0] * 65)[:length] for length in (63, 64, 65)]
    left_idx, right_idx = np.array(list(product(range(len(texts)), repeat=2))).T
    assert batch_ratcliff(texts, left_idx, right_idx).tolist() == [
        ratcliff(*pair) for pair in product(texts, repeat=2)
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.text("AB😀", max_size=20), min_size=1, max_size=5))
def test_packed_distances_match_dynamic_programming_reference(texts):
    def edit_distance(left, right, substitution_cost):
        row = range(len(right) + 1)
        for left_char in left:
            prev_row, row = row, [row[0] + 1]
            for i, right_char in enumerate(right):
                row.append(
                    min(
                        row[i] + 1,
                        prev_row[i + 1] + 1,
                        prev_row[i] + substitution_cost * (left_char != right_char),
                    )
                )
        return row[-1]

    distances = PackedTexts(texts).edit_distances(texts)
    lcs_lengths = PackedTexts(texts).common_subsequences(texts)
    for (row, left), (column, right) in product(enumerate(texts), repeat=2):
        assert distances[row, column] == edit_distance(left, right, substitution_cost=1)
        assert 2 * lcs_lengths[row, column] == len(left + right) - edit_distance(
            left, right, substitution_cost=2
        )


def test_levenshtein_threshold_preserves_distances_within_limit(spark):
    texts = [
        "".join(chars) for size in range(5) for chars in product("Aéè😀", repeat=size)
    ]
    pairs_df = create_local_df(spark, product(texts, repeat=2), "a string, b string")
    assert pairs_df.filter(
        "levenshtein(a, b, 2) != if(levenshtein(a, b) <= 2, levenshtein(a, b), -1)"
    ).isEmpty()


def test_ratcliff_and_levenshtein_score_columns(spark):
    cases = [
        ("TIDE", "DIET", 25, 25),
        ("DIET", "TIDE", 50, 25),
        ("A", None, 0, 0),
        ("", "", 100, 100),
    ]
    rounding_cases = [
        ("ABCDEFGH", "AZZZZZZZ", 12, 12),
        ("ABCDEFGH", "ABCZZZZZ", 38, 37),
    ]
    pairs_df = spark.createDataFrame(
        [case[:2] for case in cases + rounding_cases], "a string, b string"
    )
    scored_df = pairs_df.select(
        "*",
        ratcliff_score(pairs_df.a, pairs_df.b),
        levenshtein_score(pairs_df.a, pairs_df.b),
    )
    assert as_tuples(scored_df) == cases + rounding_cases


@pytest.mark.parametrize(
    "size, split", [(2, 2), (2, 1), (9, 4), (90, 90), (90, 1), (90, 40), (90, 89)]
)
def test_tile_scans_match_brute_force_scoring(size, split):
    rng = random.Random(size + split)
    base_texts = [
        "".join(rng.choices("ABCDE \u0081😀", k=length))
        for length in (3, 9, 20, 63, 66, 210)
    ]
    texts = [
        "".join(c for c in rng.choice(base_texts) if rng.random() < 0.9) or "A"
        for _ in range(size)
    ]
    pairs = list(
        combinations(range(size), 2)
        if split == size
        else product(range(split), range(split, size))
    )
    scored = [
        (left, right, unordered_ratcliff(texts[left], texts[right]))
        for left, right in pairs
    ]

    for min_score in (40, 70, 100):
        similar = [pair for pair in scored if pair[2] >= min_score]
        spanning = list(tile_scans.spanning_pairs(texts, split, min_score))
        assert list(tile_scans.similar_pairs(texts, split, min_score)) == similar
        assert len(spanning) < size and component_labels(spanning) == component_labels(
            similar
        )

    if split < size:
        for left, best_match, score in tile_scans.best_partners(texts, split):
            scores = [ratcliff(texts[left], text) for text in texts[split:]]
            assert (best_match, score) == (
                split + scores.index(max(scores)),
                max(scores),
            )
