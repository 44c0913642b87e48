"""Connected components of a graph whose nodes are ids."""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.operators.skew import OUTPUT_BATCH_ROWS, skew_safe_join
from orgweave.runtime import checkpoint, checkpoint_and_count

# Once at most this many cross-partition edges remain, they are resolved in a single task.
MAX_TASK_TIES = 500_000

_STAR_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` in ``edges`` (``id_1``, ``id_2``) with the lowest id in its ``component``.

    Each task labels the edges in its own partition. A node that appears in several partitions connects
    their local roots, and these cross-partition edges form the much smaller graph of the next iteration.
    Edges are partitioned by a randomly chosen endpoint, so even a long chain shrinks by a constant
    factor per iteration.

    ``near`` lists columns that connected edges tend to share, such as a zip code. The first iteration
    co-locates those edges, which usually resolves every component. It is only a hint: partitions are
    rebalanced to a bounded size, so hot keys and high-degree nodes are still split.
    """
    levels = []
    for step in count(1):
        partition_key = (
            F.xxhash64(*near) if near and step == 1 else _min_endpoint_hash(step)
        )
        partitioned = edges.select("id_1", "id_2", partition_key.alias("share")).hint(
            "rebalance", "share"
        )
        local_labels = partitioned.drop("share").mapInArrow(
            _label_partition_components, _STAR_SCHEMA
        )
        # A node has at most one row per task, so this window is small even for a high-degree node.
        node_window = Window.partitionBy("node").orderBy("root")
        ranked = local_labels.withColumns(
            {
                "component": F.first("root").over(node_window),
                "sighting": F.row_number().over(node_window),
            }
        )
        is_cross_edge = "root != component"
        ranked, cross_edge_count = checkpoint_and_count(ranked, is_cross_edge)
        levels.append(ranked.filter("sighting = 1").select("node", "component"))
        if not cross_edge_count:
            break
        edges = (
            ranked.filter(is_cross_edge)
            .selectExpr("component AS id_1", "root AS id_2")
            .distinct()
        )
        if cross_edge_count <= MAX_TASK_TIES:
            local_labels = edges.repartition(1).mapInArrow(
                _label_partition_components, _STAR_SCHEMA
            )
            levels.append(
                checkpoint(local_labels.withColumnRenamed("root", "component"))
            )
            break

    labels = levels.pop()
    while levels:
        labels = map_to_components(levels.pop(), "component", labels)
    return labels


def map_to_components(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids, leaving unlabelled ids unchanged."""
    labelled = skew_safe_join(
        df,
        labels.selectExpr(f"node AS {column}", "component AS _label"),
        [column],
        "left",
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).select(df.columns)


def _min_endpoint_hash(step: int) -> Column:
    return F.least(F.xxhash64("id_1", F.lit(step)), F.xxhash64("id_2", F.lit(step)))


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition with the lowest id reachable through that partition's edges.

    The result is independent of edge order, so task retries are deterministic.
    """
    endpoints = [
        np.stack([batch["id_1"].to_numpy(), batch["id_2"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
    )
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield from pa.table({"node": nodes, "root": nodes[parent]}).to_batches(
        OUTPUT_BATCH_ROWS
    )
