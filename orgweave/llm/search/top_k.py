"""Exact top-k search of query blocks against candidate shards, with each shard indexed by an M-tree."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from orgweave.llm.arrays import expand_runs
from orgweave.llm.search.metric_tree import MetricTree
from orgweave.runtime import arrow_schema, checkpoint_as_table, task_count

# Approximate number of candidates and queries a task holds in memory, regardless of table size.
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 8_192

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_LONG = np.iinfo(np.int64)


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if the vector or a component is null or not finite."""
    double_vector = embedding.cast("array<double>")
    # Spark orders NaN above infinity.
    is_finite = F.forall(
        double_vector, lambda component: F.abs(component) < float("inf")
    )
    return F.when(
        is_finite,
        F.transform(double_vector, lambda component: F.floor(component * scale)),
    )


def top_k_by_inner_product(
    queries: DataFrame, candidates: DataFrame, k: int = 10, exclude_self: bool = True
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and a ``vector`` of integers; other columns are ignored. Ties are broken by
    the lower id, and ``exclude_self`` prevents a query from matching its own id. If there are fewer than ``k``
    candidates, all are returned; an empty input gives no rows. Rows with a null id, vector or component are dropped,
    and both inputs are deduplicated. Shorter vectors are zero-padded. Scores are clamped to the int64 range.
    """
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    n_shards = candidates.count() // SHARD_VECTORS + 1
    n_blocks = queries.count() // BLOCK_QUERIES + 1
    schema = arrow_schema(_MATCH_SCHEMA)

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        bucketed_df = df.withColumn(
            bucket_col, F.pmod(F.hash("vec_id"), F.lit(n_buckets))
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated_df.repartition(
            task_count(df.sparkSession), "shard", "block"
        ).groupBy("shard", "block")

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return (
            _search_shard(query_block, shard, k, exclude_self)
            if len(query_block) and len(shard)
            else schema.empty_table()
        )

    query_blocks = group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    tiles = query_blocks.cogroup(
        group_by_tile(candidates, "shard", n_shards, "block", n_blocks)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = tiles.applyInArrow(search_tile, _MATCH_SCHEMA).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    return checkpoint_as_table(
        typed_df.filter(
            "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
        ).distinct()
    )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (query_block, shard)
    )
    tree = MetricTree(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], n_dims))
    query_ids = query_block["vec_id"].to_numpy()
    row_idx, ids, scores = tree.search(
        _to_matrix(query_block["vector"], n_dims),
        k,
        query_ids if exclude_self else None,
    )
    scores = np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
    return pa.table({"query_id": query_ids[row_idx], "vec_id": ids, "score": scores})


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[expand_runs(pc.list_value_length(vectors).to_numpy())] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
