"""Tests for clustering jobs that cannot be expressed in SQL, using brute-force references and invariants."""

import random
from functools import cache
from itertools import combinations

import pytest

from orgweave.functions.similarity import unordered_ratcliff
from orgweave.model import MASTER_SCHEMA
from orgweave.operators import constrained
from orgweave.plans.clustering.clusters import (
    ClusterStore,
    cluster_with_verdicts,
    write_golden_records,
)
from orgweave.runtime import create_local_df
from orgweave.sources.tables import SCHEMAS
from tests.odd_tables import START, odd_tables
from tests.support import (
    as_tuples,
    assert_same_rows,
    component_labels,
    run_sql,
    specification,
)

score = cache(unordered_ratcliff)

COMPLETE_MASTER_RECORDS = {
    row[0]: row[1:5] for row in odd_tables()["master_records"] if all(row[1:5])
}


def house(address: str) -> str:
    return address.partition(" ")[0]


def are_linked(left: tuple, right: tuple) -> bool:
    is_name_match = left[1] == right[1] and score(left[0], right[0]) >= 70
    is_address_match = (
        left[0] == right[0]
        and house(left[1]) == house(right[1])
        and score(left[1], right[1]) >= 70
    )
    return left[2:] == right[2:] and (is_name_match or is_address_match)


@pytest.mark.parametrize("limit", [constrained.MAX_TASK_LINKS, 25])
def test_join_based_and_single_task_clustering_match_greedy_reference(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(constrained, "MAX_TASK_LINKS", limit)
    rng = random.Random(5)
    pairs = rng.sample(list(combinations(range(60), 2)), 130)
    links = [(*pair, rng.randint(70, 73)) for pair in pairs[:120]]
    cannot_link_pairs = pairs[118:]
    accepted_links = []
    for link in sorted(links, key=lambda link: (-link[2], link)):
        labels = component_labels([*accepted_links, link])
        if all(
            labels.get(id_1, id_1) != labels.get(id_2, id_2)
            for id_1, id_2 in cannot_link_pairs
        ):
            accepted_links.append(link)

    components_df = constrained.cluster_with_constraints(
        create_local_df(spark, links, "id_1 long, id_2 long, strength int"),
        create_local_df(spark, cannot_link_pairs, "id_1 long, id_2 long"),
    )
    assert component_labels(
        as_tuples(components_df.filter("node != component"))
    ) == component_labels(accepted_links)


def test_cannot_link_constraint_splits_chain_at_lowest_scoring_link(spark):
    names = [
        "ALDER DENTAL CLINIC",
        "ALDER DENTAL CLINICS",
        "BIRCH DENTAL CLINICS",
        "BIRCH DENTAL CLINIC",
        "DR BIRCH",
    ]
    master_df = create_local_df(
        spark,
        [(i, name, "1 A", "X", "1", 1, 1) for i, name in enumerate(names)],
        MASTER_SCHEMA,
    )
    reviews_df = create_local_df(
        spark,
        [(1, 0, 3, "r1", START, False), (2, 4, 3, "r1", START, True)],
        SCHEMAS["pair_reviews"],
    )
    assert_same_rows(
        cluster_with_verdicts(master_df, reviews_df),
        [(0, 0, 2), (1, 0, 2), (2, 2, 3), (3, 2, 3), (4, 2, 3)],
    )


def test_conflicting_verdicts_drop_least_similar_match(spark):
    names = ["QUILL TOWING", "ALDER DENTAL", "ALDER DENTAL CLINIC"]
    master_df = create_local_df(
        spark,
        [(i, name, "1 A", "X", "1", 1, 1) for i, name in enumerate(names)],
        MASTER_SCHEMA,
    )
    review_rows = [
        (1, 0, 1, "r1", START, True),
        (2, 1, 2, "r1", START, True),
        (3, 0, 2, "r1", START, False),
    ]
    reviews_df = create_local_df(spark, review_rows, SCHEMAS["pair_reviews"])
    assert_same_rows(
        cluster_with_verdicts(master_df, reviews_df), [(0, 0, 1), (1, 1, 2), (2, 1, 2)]
    )


def test_cluster_store_supports_repeated_incremental_updates(
    spark, odd, odd_dir, tmp_path
):
    store = ClusterStore(spark, str(tmp_path))
    store.create(odd.master().filter("file_name = 3"))
    store.extend(odd.master().filter("file_name >= 2"))
    store.extend(odd.master())
    expected = run_sql(specification("entity_clusters"), odd_dir).select(
        ["id", "cluster_id"]
    )
    assert_same_rows(store.rows.read().select("id", "cluster_id"), expected)


def test_writes_golden_records_and_cluster_members(spark, odd, odd_dir, tmp_path):
    golden_df = write_golden_records(odd.master(), str(tmp_path))
    expected_members = run_sql(specification("entity_clusters"), odd_dir).select(
        ["id", "cluster_id"]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/golden"), golden_df)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/members"), expected_members)
