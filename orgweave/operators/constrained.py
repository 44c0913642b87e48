"""Greedy clustering of links in descending order of strength, subject to cannot-link constraints."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.operators.components import connected_components, map_to_components
from orgweave.operators.skew import skew_safe_join, apply_to_small_groups
from orgweave.runtime import checkpoint, checkpoint_as_table

# Strength of manually confirmed links; higher than any similarity score.
MUST_LINK_STRENGTH = 1_000

# A conflicting component with more links and constraints than this is first contracted using joins.
MAX_TASK_LINKS = 200_000

# Cannot-links are encoded as links of the highest strength, so they override any link between the same nodes.
_CANNOT_LINK_STRENGTH = 2 * MUST_LINK_STRENGTH
_PAIR_COLUMNS = ["id_1", "id_2"]
# Global sort key for processing links. It uses a link's original endpoints, so it is stable across merges.
_MERGE_ORDER_EXPR = "struct(-strength AS weakness, least(id_1, id_2) AS low, greatest(id_1, id_2) AS high) AS turn"
_LABEL_SCHEMA = "node bigint, component bigint"


def cluster_with_constraints(links: DataFrame, cannot_links: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``component``; nodes missing from the result are their own component.

    ``links`` has ``id_1``, ``id_2`` and a ``strength`` below twice `MUST_LINK_STRENGTH`; ``cannot_links``
    has ``id_1`` and ``id_2``. No component contains both endpoints of a cannot-link, and a link is dropped
    only if merging it would violate that constraint. Links are processed by descending strength, then by
    id, and the result is the same whether a component is resolved in a single task or with joins.
    Each component is identified by one of its node ids.
    """
    links = checkpoint(links.select(*_PAIR_COLUMNS, "strength"))
    unconstrained = connected_components(links)
    cannot_links = cannot_links.selectExpr(
        *_PAIR_COLUMNS,
        "id_1 AS group",
        "id_2 AS other_group",
        f"{_CANNOT_LINK_STRENGTH} AS strength",
    )
    violations = checkpoint(
        map_to_components(
            map_to_components(cannot_links, "group", unconstrained),
            "other_group",
            unconstrained,
        ).filter("group = other_group")
    )
    conflict_groups = violations.select("group").distinct()
    conflict_free_labels = skew_safe_join(
        unconstrained, conflict_groups.toDF("component"), ["component"], "left_anti"
    )

    grouped_links = map_to_components(
        links.withColumn("group", F.col("id_1")), "group", unconstrained
    )
    conflict_links = skew_safe_join(
        grouped_links, conflict_groups, ["group"], "left_semi"
    )
    pending = checkpoint(
        _get_first_link_per_node(
            conflict_links.unionByName(violations.drop("other_group")).selectExpr(
                "*", _MERGE_ORDER_EXPR
            )
        )
    )
    levels = []
    while True:
        labels, large_groups = apply_to_small_groups(
            pending, ["group"], MAX_TASK_LINKS, _run_constrained_kruskal, _LABEL_SCHEMA
        )
        if large_groups is None:
            break
        merges = checkpoint_as_table(
            connected_components(_find_safe_links(large_groups))
        )
        levels.append(labels.unionByName(merges.filter("node != component")))
        pending = checkpoint_as_table(
            _get_first_link_per_node(
                map_to_components(
                    map_to_components(large_groups, "id_1", merges), "id_2", merges
                )
            )
        )

    for level in reversed(levels):
        labels = checkpoint_as_table(
            map_to_components(level, "component", labels).unionByName(labels)
        )
    return labels.unionByName(conflict_free_labels)


def _get_first_link_per_node(links: DataFrame) -> DataFrame:
    endpoints = F.least(*_PAIR_COLUMNS).alias("id_1"), F.greatest(*_PAIR_COLUMNS).alias(
        "id_2"
    )
    first_links = (
        links.filter("id_1 != id_2")
        .groupBy("group", *endpoints)
        .agg(F.min("turn").alias("turn"))
    )
    return first_links.select("group", "turn", *_PAIR_COLUMNS)


def _run_constrained_kruskal(
    links: list[tuple[dict, int, int]],
) -> list[tuple[int, int]]:
    """Run Kruskal's algorithm, tracking the set of nodes that each cluster must not merge with."""
    node_to_cluster = {node: node for _, *endpoints in links for node in endpoints}
    members = {node: {node} for node in node_to_cluster}
    forbidden = defaultdict(set)
    for sort_key, node_1, node_2 in links:
        smaller, larger = sorted(
            (node_to_cluster[node_1], node_to_cluster[node_2]),
            key=lambda cluster: len(members[cluster]),
        )
        if sort_key["weakness"] == -_CANNOT_LINK_STRENGTH:
            forbidden[node_1].add(node_2)
            forbidden[node_2].add(node_1)
        elif smaller != larger and members[smaller].isdisjoint(forbidden[larger]):
            node_to_cluster.update(dict.fromkeys(members[smaller], larger))
            members[larger] |= members.pop(smaller)
            forbidden[larger] |= forbidden.pop(smaller, set())
    return list(node_to_cluster.items())


def _find_safe_links(links: DataFrame) -> DataFrame:
    """Find links that would be accepted regardless of earlier merges, and can therefore be merged in parallel.

    A node is a singleton until its first link in merge order is processed. That link is accepted if the
    node has no cannot-link constraint, or if it is also the first link of its other endpoint.
    """
    is_cannot_link = f"turn.weakness = {-_CANNOT_LINK_STRENGTH}"
    return (
        links.withColumn("node", F.explode(F.array(*_PAIR_COLUMNS)))
        .groupBy("node")
        .agg(
            F.expr(
                f"min(if({is_cannot_link}, NULL, struct(turn, id_1, id_2))) AS link"
            ),
            F.expr(f"bool_or({is_cannot_link}) AS has_barrier"),
        )
        .filter("link IS NOT NULL")
        .groupBy("link.id_1", "link.id_2")
        .agg(F.expr("count(*) = 2 OR NOT bool_and(has_barrier) AS is_certain"))
        .filter("is_certain")
    )
