"""Tests for near-duplicate detection, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from functools import cache
from itertools import combinations

import pyarrow as pa
import pytest

from orgweave.llm.near_duplicates import families
from orgweave.llm.near_duplicates.classes import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from orgweave.llm.near_duplicates.darts import compute_dart_minhash
from orgweave.llm.near_duplicates.shingles import (
    cluster_similar_sets,
    build_shingle_sets,
)
from orgweave.llm.queries import duplicate_classes, read_table
from orgweave.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    replace_random_words,
    random_sentence,
    with_colliding_columns,
    split_words,
)
from tests.support import as_tuples, assert_same_rows, component_labels, sample_dir


@cache
def weighted_shingles(text: str | None) -> dict[tuple, float]:
    words = split_words((text or "").lower())
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    return {
        shingle: sum(1 / k for k in range(1, count + 1))
        for shingle, count in counts.items()
    }


def similarity(*texts: str | None) -> float:
    left, right = map(weighted_shingles, texts)
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def brute_force_clusters(texts: list[str | None]) -> list[tuple[int, int]]:
    pairs = combinations(range(len(texts)), 2)
    labels = component_labels(
        pair
        for pair in pairs
        if similarity(*map(texts.__getitem__, pair)) >= 0.8 - 1e-12
    )
    return [(i, labels.get(i, i)) for i in range(len(texts))]


@cache
def hard_corpus() -> list[str | None]:
    """Build a corpus of borderline near duplicates, an edit chain, shared quotes, exact duplicates and edge cases."""
    rng = random.Random(1)
    base_text = random_sentence(rng, 120)
    passage = random_sentence(rng, 80)
    chain = [random_sentence(rng, 150)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    boundary_text = random_sentence(rng, 44)
    texts = [
        replace_random_words(rng, base_text, rng.randint(1, 5)) for _ in range(120)
    ]
    texts += [
        f"{passage} {random_sentence(rng, rng.randint(3, 60))}" for _ in range(80)
    ]
    texts += [
        *chain,
        *EDGE_CASE_TEXTS,
        *[random_sentence(rng, 30)] * 40,
        "Short Text",
        "short  text",
        "go " * 500,
        "go " * 600,
    ]
    texts += [
        boundary_text,
        f"{boundary_text} {random_sentence(rng, 10)}",
        f"{boundary_text} {random_sentence(rng, 11)}",
    ]
    return rng.sample(texts, len(texts))


def test_minhash_agreement_approximates_weighted_jaccard():
    rng = random.Random(2)
    base = random_sentence(rng, 300)
    texts = [
        base,
        replace_random_words(rng, base, 5),
        replace_random_words(rng, base, 30),
        f"{base} {base}",
        f"{base} {random_sentence(rng, 30_000)}",
    ]
    texts += ["go " * 6, "go " * 60, ""]
    signatures = compute_dart_minhash(build_shingle_sets(pa.array(texts), 5), 2_048)
    for i, j in combinations(range(len(texts)), 2):
        agreement = (signatures[i] == signatures[j]).mean()
        assert agreement == pytest.approx(similarity(texts[i], texts[j]), abs=0.035)
    assert (
        compute_dart_minhash(build_shingle_sets(pa.array(texts[2:3]), 5), 2_048)
        == signatures[2]
    ).all()


def test_single_tile_clustering_matches_brute_force():
    roots = cluster_similar_sets(build_shingle_sets(pa.array(hard_corpus()), 5), 0.8)
    assert list(enumerate(roots.tolist())) == brute_force_clusters(hard_corpus())


@pytest.mark.parametrize("block_documents", [families.BLOCK_DOCUMENTS, 15])
def test_clusters_are_independent_of_block_size(
    spark, monkeypatch, uncoalesced, block_documents
):
    monkeypatch.setattr(families, "BLOCK_DOCUMENTS", block_documents)
    assert_same_rows(
        cluster_near_duplicates(documents(spark, hard_corpus())),
        brute_force_clusters(hard_corpus()),
    )


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    rng = random.Random(3)
    long_text = random_sentence(rng, 60_000)
    same_prefix = f"{long_text[:200_000]} {random_sentence(rng, 30_000)}"
    rows = [
        (5, long_text),
        (-2, replace_random_words(rng, long_text, 50)),
        (6, same_prefix),
        (7, None),
        (8, ""),
        (None, "x"),
        *[(9, "y")] * 3,
    ]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(create_local_df(spark, rows, "doc_id long, text string"))
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [-2, 6, 7, 9]
    assert_colliding_columns_preserved(deduplicated_df)
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_clusters_match_brute_force_on_sample_data(spark):
    ids, texts = zip(
        *sorted(
            as_tuples(
                read_table(spark, sample_dir("sf0.001"), "documents").select(
                    "doc_id", "text"
                )
            )
        )
    )
    expected = [
        (ids[i], ids[root], i == root) for i, root in brute_force_clusters(list(texts))
    ]
    assert_same_rows(duplicate_classes(spark, sample_dir("sf0.001")), expected)
