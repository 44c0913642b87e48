"""Tests for source mixing, checked against brute-force flow search and iterative redistribution."""

import random
from collections import Counter
from itertools import cycle, product

import pytest
from pyspark.sql import functions as F

from orgweave.llm import mixing
from orgweave.llm.mixing import (
    COST_STEPS_PER_PASS,
    compute_capped_targets,
    mix_sources,
    allocate_words,
)
from orgweave.llm.queries import read_table, source_mix, build_weighted_mix
from orgweave.runtime import create_local_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
    split_words,
)
from tests.support import as_tuples, assert_same_rows, sample_dir, write_rows


def compute_expected_targets(sizes: dict) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_words = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining_words * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_mix_meets_its_targets(spark, data_dir: str) -> None:
    docs = read_table(spark, data_dir, "documents").collect()
    sizes = Counter()
    max_doc_words = Counter()
    sampled_words = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
        max_doc_words[doc.source] = max(
            max_doc_words[doc.source], len(split_words(doc.text))
        )
    targets = compute_expected_targets(sizes)
    mix = source_mix(spark, data_dir).collect()
    expected = [
        (doc.doc_id, len(split_words(doc.text)), sizes[doc.source]) for doc in docs
    ]
    assert_same_rows([row[:3] for row in mix], expected)
    for row in mix:
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[name] - targets[name]) <= max_doc_words[name] / 2 + 1
        for name in sizes
    )


def test_redistributes_excess_by_weight():
    sizes = {"a": 1, "b": 10, "c": 89, "d": 5}
    weights = {"a": 5, "b": 2, "c": 1, "d": 0}
    assert compute_capped_targets(sizes, weights, 100, 3) == {
        "a": 3,
        "b": 30,
        "c": 67,
        "d": 0,
    }


@pytest.mark.parametrize("seed", range(15))
def test_allocation_is_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = {
        pattern: COST_STEPS_PER_PASS * rng.randint(1, 2)
        for pattern in [("a",), ("a", "b"), ("b",)]
    }
    quotas = {"a": rng.randint(0, 14), "b": rng.randint(0, 24)}

    def score_flow(allocation):
        usage = zip(allocation, patterns.values())
        costs = [
            i * COST_STEPS_PER_PASS // size
            for num_words, size in usage
            for i in range(num_words)
        ]
        return sum(allocation), -sum(costs)

    feasible = [
        (only_a, both, only_b)
        for only_a, both, only_b in product(
            *(range(2 * size + 1) for size in patterns.values())
        )
        if only_a <= quotas["a"]
        and only_b <= quotas["b"]
        and only_a + both + only_b <= sum(quotas.values())
    ]
    flows = allocate_words(patterns, quotas, max_passes=2)
    assert score_flow([sum(flow.values()) for flow in flows.values()]) == max(
        map(score_flow, feasible)
    )
    assert sum(map(Counter, flows.values()), Counter()) <= Counter(quotas)


def test_assigns_shared_documents_to_scarce_source_deterministically(spark):
    tags = (
        [["news"]] * 600
        + [["law", "news", "law"]] * 100
        + [["law"]] * 100
        + [None, []] * 100
    )
    rows = [(i, "w " * 10, doc_tags) for i, doc_tags in enumerate(tags)]
    docs = create_local_df(spark, rows, "doc_id long, text string, tags array<string>")

    def collect_selection(df, seed=0):
        return (
            mix_sources(df, F.col("tags"), lambda names: [1, 1], seed=seed)
            .selection.orderBy("doc_id")
            .collect()
        )

    selected = collect_selection(docs)
    copy_counts = Counter(
        (tuple(row.sources), source) for row in selected for source in row.copies
    )
    assert copy_counts == {
        (("news",), "news"): 500,
        (("law", "news"), "law"): 250,
        (("law",), "law"): 250,
    }
    assert {len(row.copies) for row in selected if "law" in row.sources} == {2, 3}
    assert (
        collect_selection(docs.repartition(7))
        == selected
        != collect_selection(docs, seed=1)
    )


def test_handles_edge_case_long_and_duplicate_rows(spark, tmp_path):
    rng = random.Random(1)
    sources = ["a", "a", "a", "B", "", "😀", "￮", None]
    rows = [
        (i, "w " * rng.randint(1, 40), None, rng.choice(sources), None)
        for i in range(300)
    ]
    rows += [
        (400 + i, text, None, "odd", None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (500, "w " * 100_000, None, "a", None),
        (501, None, None, "void", None),
        *[(None, "w", None, "B", 1)] * 3,
    ]
    write_rows(tmp_path / "documents.parquet", rows, DOCUMENT_SCHEMA)
    assert_mix_meets_its_targets(spark, str(tmp_path))

    mix = build_weighted_mix(
        with_colliding_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA))
    )
    copies = [
        (doc_id,)
        for doc_id, sources in as_tuples(mix.selection.select("doc_id", "copies"))
        for _ in sources
    ]
    assert_same_rows(mix.documents.select("doc_id"), copies)
    assert_colliding_columns_preserved(mix.documents)
    assert build_weighted_mix(documents(spark, [])).documents.count() == 0


def test_too_many_patterns_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 2)
    with pytest.raises(ValueError, match="combinations of sources"):
        mix_sources(documents(spark, "abc"), F.array("text"), lambda names: cycle([1]))


def test_mix_meets_targets_on_sample_data(spark):
    assert_mix_meets_its_targets(spark, sample_dir("sf0.01"))
