"""Shortest paths between given pairs of nodes."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.operators.columns import union_all
from orgweave.operators.skew import skew_safe_join, apply_to_small_groups
from orgweave.runtime import checkpoint, checkpoint_and_count

# A component with more edges and query pairs than this is searched with joins.
MAX_TASK_EDGES = 20_000

_PAIR_COLUMNS = ["id_1", "id_2"]


def shortest_path_lengths(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the shortest path length over the undirected ``edges`` for each connected pair.

    Both inputs have ``id_1``, ``id_2`` and their ``component``; the result has ``id_1``,
    ``id_2`` and ``path_length``. Uses bidirectional BFS and always expands the frontier with the
    lower total degree, so the two sides can meet at a high-degree node without expanding it.
    """
    relevant_edges = skew_safe_join(
        edges, pairs.select("component").distinct(), ["component"], "left_semi"
    )
    edges_and_queries = relevant_edges.selectExpr(
        "component", "false AS is_question", *_PAIR_COLUMNS
    ).union(pairs.selectExpr("component", "true", *_PAIR_COLUMNS))
    path_lengths, large_groups = apply_to_small_groups(
        checkpoint(edges_and_queries),
        ["component"],
        MAX_TASK_EDGES,
        _bfs_in_memory,
        "id_1 bigint, id_2 bigint, path_length int",
    )
    if large_groups is None:
        return path_lengths
    return union_all(
        [
            path_lengths,
            *_bfs_with_joins(
                large_groups.filter("NOT is_question"),
                large_groups.filter("is_question"),
            ),
        ]
    )


def _bfs_in_memory(
    members: list[tuple[bool, int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Run bidirectional BFS for each query pair. Edges sort first, so the graph is complete before any query."""
    neighbours = defaultdict(list)
    for is_query, source, target in members:
        if not is_query:
            neighbours[source].append(target)
            neighbours[target].append(source)
            continue
        frontier, other_frontier, visited, length = (
            {source},
            {target},
            {source, target},
            1,
        )
        while frontier:
            frontier, other_frontier = sorted(
                (frontier, other_frontier),
                key=lambda nodes: sum(len(neighbours[node]) for node in nodes),
            )
            next_nodes = {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            if next_nodes & other_frontier:
                yield source, target, length
                break
            frontier, length = next_nodes - visited, length + 1
            visited |= frontier


def _bfs_with_joins(edges: DataFrame, pairs: DataFrame) -> Iterator[DataFrame]:
    """Run bidirectional BFS with joins, yielding the pairs at distance 1, then 2, and so on."""
    neighbours = checkpoint(
        edges.selectExpr("stack(2, id_1, id_2, id_2, id_1) AS (node, neighbour)")
    )
    degrees = checkpoint(neighbours.groupBy("node").agg(F.count("*").alias("degree")))
    visited = pairs.selectExpr(
        *_PAIR_COLUMNS, "stack(2, 1, id_1, 2, id_2) AS (side, node)", "true AS is_front"
    )
    for length in count(1):
        sides_to_expand = (
            skew_safe_join(visited.filter("is_front"), degrees, ["node"])
            .groupBy(*_PAIR_COLUMNS)
            .agg(
                *[
                    F.expr(f"sum(degree) FILTER (WHERE side = {side}) AS ahead_{side}")
                    for side in (1, 2)
                ]
            )
            .dropna()
            .selectExpr(*_PAIR_COLUMNS, "if(ahead_1 <= ahead_2, 1, 2) AS turn")
        )
        visited = skew_safe_join(visited, sides_to_expand, _PAIR_COLUMNS)
        expanded = visited.filter("is_front AND side = turn").join(neighbours, "node")
        merged = (
            visited.selectExpr(
                *_PAIR_COLUMNS, "node", "side", "is_front AND side != turn AS is_front"
            )
            .union(expanded.select(*_PAIR_COLUMNS, "neighbour", "side", "is_front"))
            .groupBy(*_PAIR_COLUMNS, "node")
            .agg(
                F.min("side").alias("side"),
                F.every("is_front").alias("is_front"),
                (F.min("side") != F.max("side")).alias("met"),
            )
        )
        merged, active_count = checkpoint_and_count(merged, step=length)
        if not active_count:
            return
        resolved_pairs = merged.filter("met").select(_PAIR_COLUMNS).distinct()
        yield resolved_pairs.withColumn("path_length", F.lit(length))
        visited = skew_safe_join(
            merged.drop("met"), resolved_pairs, _PAIR_COLUMNS, "left_anti"
        )
