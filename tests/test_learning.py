"""Tests that evaluate the ML jobs against held-out labels or a brute-force reference."""

from collections import Counter
from itertools import combinations
from math import prod
from operator import itemgetter
from statistics import mean

import pytest
from orgweave.functions.similarity import unordered_ratcliff
from orgweave.plans.learning.match_model import learn_match_model, learned_clusters
from orgweave.plans.learning.match_weights import unsupervised_match_weights
from orgweave.plans.loading.learned import learned_load
from tests.odd_tables import odd_tables
from tests.support import (
    as_tuples,
    assert_same_rows,
    sample_dir,
    select_rows,
    get_latest_verdicts,
    write_tables,
)


@pytest.fixture(scope="module")
def held_out() -> dict[tuple[int, int], bool]:
    return {
        pair: is_match
        for pair, is_match in get_latest_verdicts(sample_dir("sf0.01")).items()
        if sum(pair) % 5 == 0
    }


@pytest.fixture(scope="module")
def records() -> dict[int, tuple]:
    return {
        row[0]: row[1:5]
        for row in select_rows(sample_dir("sf0.01"), "SELECT * FROM master_records")
    }


def name_score(left: tuple, right: tuple) -> int:
    return unordered_ratcliff(left[0], right[0]) if left[0] and right[0] else 0


def area_under_curve(scores: dict, labels: dict) -> float:
    positives, negatives = (
        [scores[pair] for pair in labels if labels[pair] is label]
        for label in (True, False)
    )
    return mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def test_model_auc_exceeds_name_score_baseline_on_held_out_pairs(
    spark, held_out, records
):
    predictions = as_tuples(learn_match_model(spark, sample_dir("sf0.01")))
    assert_same_rows(
        [row[:3] for row in predictions],
        [(*pair, is_match) for pair, is_match in held_out.items()],
    )
    model_auc = area_under_curve({row[:2]: row[3] for row in predictions}, held_out)
    assert model_auc >= 0.88
    assert model_auc > area_under_curve(
        {pair: name_score(*map(records.get, pair)) for pair in held_out}, held_out
    )


def test_cluster_accuracy_exceeds_rule_baseline_on_held_out_pairs(
    spark, held_out, records
):
    def is_rule_match(left, right):
        return left[1:] == right[1:] and name_score(left, right) >= 70

    cluster_by_id = dict(as_tuples(learned_clusters(spark, sample_dir("sf0.01"))))
    accuracy = mean(
        (cluster_by_id[left] == cluster_by_id[right]) == is_match
        for (left, right), is_match in held_out.items()
    )
    assert accuracy >= 0.82
    assert accuracy > mean(
        is_rule_match(*map(records.get, pair)) == is_match
        for pair, is_match in held_out.items()
    )


def test_model_handles_edge_cases_without_leaking_held_out_labels(
    spark, odd_dir, tmp_path
):
    reviews = odd_tables()["pair_reviews"]
    flipped = [
        (
            (*row[:5], not row[5])
            if row[5] is not None and (row[1] + row[2]) % 5 == 0
            else row
        )
        for row in reviews
    ]
    flipped_dir = write_tables(tmp_path, odd_tables() | {"pair_reviews": flipped[::-1]})

    predictions = (
        learn_match_model(spark, odd_dir, f"{tmp_path}/model")
        .drop("is_match")
        .collect()
    )
    assert all(0 <= row.probability <= 1 for row in predictions)
    assert_same_rows(
        learn_match_model(spark, flipped_dir).drop("is_match"), predictions
    )

    assignments = as_tuples(learned_clusters(spark, odd_dir, f"{tmp_path}/model"))
    assert_same_rows(learned_clusters(spark, flipped_dir), assignments)
    cluster_by_id = dict(assignments)
    assert sorted(row_id for row_id, _ in assignments) == sorted(
        row[0] for row in odd_tables()["master_records"]
    )
    assert all(
        cluster_by_id[cluster_id] == cluster_id <= row_id
        for row_id, cluster_id in assignments
    )
    for left, right in combinations(odd_tables()["master_records"], 2):
        assert (
            cluster_by_id[left[0]] == cluster_by_id[right[0]]
            or left[1:5] != right[1:5]
            or None in left
        )


def test_match_weights_equal_brute_force_em_fit(spark, odd_dir):
    def extract_tokens(row):
        name = row[1].split(" ")
        address = row[2].split(" ", 1)
        return name[0], name[-1], address[0], address[-1]

    def likelihood(pattern, rates):
        return prod(
            rate if agrees else 1 - rate for agrees, rate in zip(pattern, rates)
        )

    def clamped_mean(weights, value_fn):
        return min(
            max(
                sum(weights[key] * value_fn(key) for key in weights)
                / sum(weights.values()),
                0.001,
            ),
            0.999,
        )

    rows = [row for row in odd_tables()["master_records"] if all(row[1:5])]
    same_zip_pairs = [
        (extract_tokens(a), extract_tokens(b))
        for a, b in combinations(rows, 2)
        if a[4] == b[4]
    ]
    counts = Counter(tuple(a == b for a, b in zip(*pair)) for pair in same_zip_pairs)
    prior, m, u = 0.1, [0.9] * 4, [0.1] * 4
    for _ in range(26):
        posterior = {
            key: 1
            / (1 + (1 - prior) * likelihood(key, u) / (prior * likelihood(key, m)))
            for key in counts
        }
        prior = clamped_mean(counts, posterior.get)
        m = [
            clamped_mean(
                {key: counts[key] * posterior[key] for key in counts}, itemgetter(i)
            )
            for i in range(4)
        ]
        u = [
            clamped_mean(
                {key: counts[key] * (1 - posterior[key]) for key in counts},
                itemgetter(i),
            )
            for i in range(4)
        ]
    assert_same_rows(
        unsupervised_match_weights(spark, odd_dir),
        [(*key, counts[key], posterior[key]) for key in counts],
    )


def test_learned_load_predicts_held_out_labels(spark, held_out, records):
    query = "SELECT entity, address, city, zipcode, min(record_id) FROM stored WHERE is_complete GROUP BY ALL"
    cleaned = select_rows(
        sample_dir("sf0.01"),
        query,
        "sources/feed_rows.sql",
        "operators/clean_records.sql",
    )
    feed_ids = {row[:4]: row[4] for row in cleaned}
    probabilities = {
        row[:2]: row[2] for row in as_tuples(learned_load(spark, sample_dir("sf0.01")))
    }
    assert all(
        probabilities[feed_ids[fields], row_id] == 1
        for row_id, fields in records.items()
        if fields in feed_ids
    )
    predictions = [
        (probabilities.get((feed_ids[records[left]], right), 0), is_match)
        for pair, is_match in held_out.items()
        for left, right in (pair, pair[::-1])
        if records[left] in feed_ids
    ]
    assert (
        mean((probability >= 0.5) == is_match for probability, is_match in predictions)
        >= 0.85
    )
    assert (
        mean(is_match for probability, is_match in predictions if probability >= 0.9)
        >= 0.85
    )
    assert (
        mean(probability >= 0.9 for probability, is_match in predictions if is_match)
        >= 0.35
    )
