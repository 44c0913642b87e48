"""Tests for exact top-k search against a brute-force reference."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orgweave.catalog import load_reference_sql
from orgweave.llm.queries import nearest_embeddings
from orgweave.llm.search import top_k
from orgweave.llm.search.metric_tree import MetricTree
from orgweave.llm.search.top_k import quantize, top_k_by_inner_product
from orgweave.runtime import create_local_df
from tests.llm.corpus import with_colliding_columns
from tests.support import as_tuples, assert_same_rows, run_sql, sample_dir, write_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(
    query: list[int], rows: list[tuple], k: int
) -> list[tuple[int, int]]:
    scored = [
        (vec_id, sum(a * b for a, b in zip(query, vector))) for vec_id, vector in rows
    ]
    return sorted(scored, key=lambda hit: (-hit[1], hit[0]))[:k]


@pytest.mark.parametrize("shape", ["clustered", "tied", "equal"])
def test_metric_tree_matches_brute_force_and_prunes_clusters(shape):
    rng = np.random.default_rng(1)
    vectors = {
        "clustered": rng.integers(-900, 900, (40, 8)).repeat(100, axis=0)
        + rng.integers(-40, 40, (4_000, 8)),
        "tied": rng.integers(-1, 2, (4_000, 3)),
        "equal": np.ones((4_000, 2), int),
    }[shape]
    ids = rng.permutation(len(vectors))
    tree = MetricTree(ids, vectors)
    rows = list(zip(ids.tolist(), vectors.tolist()))
    queries = [*vectors[::200], -vectors[1], 0 * vectors[0]]
    expected = [
        (i, *hit)
        for i, query in enumerate(queries)
        for hit in brute_force_top_k(query.tolist(), rows, 10)
    ]
    assert list(zip(*tree.search(np.array(queries), 10))) == expected
    assert shape != "clustered" or tree.computations < 0.35 * len(queries) * len(
        vectors
    )


@pytest.mark.parametrize("magnitude", [2**20, 2**25, 2**27, 2**40])
def test_ranking_is_exact_beyond_double_precision(magnitude):
    vectors = np.random.default_rng(3).integers(-3, 4, (600, 3)) + [magnitude, 0, 0]
    ids = np.arange(len(vectors))
    rows = list(enumerate(vectors.tolist()))
    expected = [
        (i, *hit)
        for i, query in rows[:40]
        for hit in brute_force_top_k(query, rows[:i] + rows[i + 1 :], 7)
    ]
    assert (
        list(zip(*MetricTree(ids, vectors).search(vectors[:40], 7, ids[:40])))
        == expected
    )


def test_handles_edge_case_and_duplicate_rows_across_blocks_and_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "SHARD_VECTORS", 70)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 100)
    rng = random.Random(2)
    rows = [
        (i - 9, [rng.randint(-2, 2) for _ in range(rng.randint(0, 4))])
        for i in range(300)
    ]
    rows += [(900, [2**40, 1]), (901, [1] * 5_000)]
    vectors_df = with_colliding_columns(
        create_local_df(
            spark,
            [*rows, *rows[:50], (None, [1]), (950, None), (951, [1, None])],
            VECTOR_SCHEMA,
        )
    )
    expected = [
        (query_id, rank, *hit)
        for query_id, query in rows
        for rank, hit in enumerate(
            brute_force_top_k(query, [row for row in rows if row[0] != query_id], 5), 1
        )
    ]
    assert_same_rows(top_k_by_inner_product(vectors_df, vectors_df, 5), expected)


def test_handles_fewer_than_k_candidates_empty_inputs_and_int64_overflow(spark):
    vectors_df = create_local_df(spark, [(1, [2**40]), (2, [-(2**40)])], VECTOR_SCHEMA)
    result_df = top_k_by_inner_product(
        vectors_df.limit(1), vectors_df, exclude_self=False
    )
    assert_same_rows(result_df, [(1, 1, 1, 2**63 - 1), (1, 2, 2, -(2**63))])
    assert top_k_by_inner_product(vectors_df, vectors_df.limit(0)).count() == 0
    assert top_k_by_inner_product(vectors_df.limit(0), vectors_df).count() == 0


def test_quantize_rounds_down_and_rejects_non_finite_values(spark, tmp_path):
    embeddings = [
        [0.5, -0.0001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [1.0, 1.0],
    ]
    rows = [(100 * i, embedding) for i, embedding in enumerate(embeddings)]
    quantized_df = create_local_df(spark, rows, EMBEDDING_SCHEMA).select(
        quantize(F.col("embedding"))
    )
    assert [row[0] for row in as_tuples(quantized_df)] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
        [1024, 1024],
    ]
    write_rows(tmp_path / "embeddings.parquet", rows, EMBEDDING_SCHEMA)
    expected = run_sql(load_reference_sql(nearest_embeddings), str(tmp_path))
    assert_same_rows(nearest_embeddings(spark, str(tmp_path)), expected)


def test_nearest_embeddings_match_reference_sql_on_sample(spark):
    expected = run_sql(load_reference_sql(nearest_embeddings), sample_dir("sf0.1"))
    assert_same_rows(nearest_embeddings(spark, sample_dir("sf0.1")), expected)
