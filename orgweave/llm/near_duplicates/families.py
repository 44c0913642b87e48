"""Group near-duplicate candidates by shared keys and find exactly verified edges within each group.

Candidate pairs are never materialised as rows. Each bucket links its members to its lowest id, and a task that
compares a tile of documents emits at most one edge per document. Group size is not capped: a group too large for
one tile is first split by a lossless prefix filter, and groups that are still too large are compared tile by tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.llm.arrays import counts_to_offsets, run_lengths
from orgweave.llm.near_duplicates.shingles import (
    TOLERANCE,
    cluster_similar_sets,
    build_shingle_sets,
)
from orgweave.llm.words import iter_text_slices
from orgweave.operators.components import connected_components
from orgweave.runtime import checkpoint_as_table, task_count

# Approximate limits on the shingles and documents per block. A tile consists of one or two blocks.
SHINGLES_PER_BLOCK = 400_000
BLOCK_DOCUMENTS = 800

_POSTING_SLICE_BYTES = 4 << 20


def group_candidates_by_key(keys: DataFrame) -> DataFrame:
    """Assign each ``doc_id`` that shares a ``key`` with another to a ``family``, its connected component over keys.

    ``company`` is the total size of a document's buckets. It serves as a centrality score, as it is highest near
    the centre of a group of duplicates.
    """
    buckets = keys.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    shared_keys = checkpoint_as_table(buckets.filter("members > 1"))
    edges = checkpoint_as_table(
        keys.join(shared_keys, "key")
        .groupBy("doc_id", "leader")
        .agg(F.sum("members").alias("met"))
    )
    components = connected_components(
        edges.selectExpr("doc_id AS id_1", "leader AS id_2")
    )
    centrality = edges.groupBy("doc_id").agg(F.sum("met").alias("company"))
    return checkpoint_as_table(
        components.selectExpr("node AS doc_id", "component AS family").join(
            centrality, "doc_id"
        )
    )


def find_verified_edges(
    members: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return edges (``id_1``, ``id_2``) with the same connected components as the similar pairs within each group.

    ``members`` must be materialised and have the columns ``doc_id``, ``text``, ``shingles``, ``weight``,
    ``family`` and ``company``.
    """
    large_groups = checkpoint_as_table(
        _count_blocks_per_group(members).filter("blocks > 1").select("family")
    )
    if large_groups.isEmpty():
        return _find_edges_in_tiles(members, ["family"], shingle_size, threshold)
    small_group_docs = members.join(large_groups, "family", "left_anti")
    large_group_docs = checkpoint_as_table(
        members.join(large_groups, "family", "left_semi").drop("family")
    )
    regrouped = group_candidates_by_key(
        _build_prefix_filter_keys(large_group_docs, shingle_size, threshold)
    ).drop("company")
    edges = _find_edges_in_blocks(
        checkpoint_as_table(large_group_docs.join(regrouped, "doc_id")),
        shingle_size,
        threshold,
    )
    return _find_edges_in_tiles(
        small_group_docs, ["family"], shingle_size, threshold
    ).union(edges)


def _count_blocks_per_group(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    doc_cost = F.greatest(
        F.col("shingles") * BLOCK_DOCUMENTS, F.lit(SHINGLES_PER_BLOCK)
    )
    num_blocks = F.ceil(F.sum(doc_cost) / (SHINGLES_PER_BLOCK * BLOCK_DOCUMENTS))
    return members.groupBy("family").agg(num_blocks.alias("blocks"), *extra_aggs)


def _build_prefix_filter_keys(
    members: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Build prefix filter keys (Bayardo, Ma and Srikant, 2007), so that every similar pair shares at least one.

    Every shingle in the intersection of two documents is at least as frequent as the rarest one in it. A shingle
    is therefore a key only if it and the more frequent shingles make up ``threshold`` of the document's weight.
    This keeps a widely quoted passage from grouping documents together, unless they contain little else.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one posting list per distinct shingle in each slice, so frequent shingles do not become hot keys."""
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], _POSTING_SLICE_BYTES):
                sets = build_shingle_sets(batch["text"][text_slice], shingle_size)
                order = np.argsort(sets.elements)
                offsets = counts_to_offsets(run_lengths(sets.elements[order])).astype(
                    np.int32
                )
                doc_ids = np.repeat(batch["doc_id"][text_slice].to_numpy(), sets.sizes)[
                    order
                ]
                first_idx = order[offsets[:-1]]
                shingles = {
                    "key": sets.elements[first_idx].view(np.int64),
                    "part": sets.weights[first_idx],
                }
                yield pa.record_batch(
                    shingles | {"doc_ids": pa.ListArray.from_arrays(offsets, doc_ids)}
                )

    postings = members.select("doc_id", "text").mapInArrow(
        build_postings, "key long, part double, doc_ids array<long>"
    )
    doc_frequencies = postings.groupBy("key").agg(
        F.sum(F.size("doc_ids")).alias("holders")
    )
    shared_keys = checkpoint_as_table(doc_frequencies.filter("holders > 1"))
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "key")
    return checkpoint_as_table(
        postings.join(shared_keys, "key")
        .select("key", "part", "holders", F.explode("doc_ids").alias("doc_id"))
        .withColumn("so_far", F.sum("part").over(frequency_window))
        .join(members.select("doc_id", "weight"), "doc_id")
        .filter(F.col("so_far") * (1 + TOLERANCE) >= threshold * F.col("weight"))
        .select("doc_id", "key")
    )


def _find_edges_in_blocks(
    members: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Find verified edges in candidate groups of any size by splitting them into blocks.

    Documents are compared within each block and with the anchor, the group's most central document. Those that
    connect to the anchor form one cluster and need no further comparison with each other, so a large group of
    near-duplicates takes linear work. Only the unanchored documents are then compared with every block.
    """
    anchor = F.max(F.struct("company", "doc_id"))["doc_id"].alias("anchor")
    groups = checkpoint_as_table(_count_blocks_per_group(members, anchor))
    members = members.join(groups, "family").withColumn("block", _hash_bucket("blocks"))
    block_ids = F.when(
        F.col("doc_id") == F.col("anchor"), _all_buckets("blocks")
    ).otherwise(F.array("block"))
    block_edges = _find_edges_in_tiles(
        members.withColumn("block", F.explode(block_ids)),
        ["family", "block"],
        shingle_size,
        threshold,
    )
    block_edges = checkpoint_as_table(block_edges)

    anchored = block_edges.join(
        groups.selectExpr("anchor AS id_2"), "id_2", "left_semi"
    ).selectExpr("id_1 AS doc_id")
    unanchored = checkpoint_as_table(
        members.filter("blocks > 1 AND doc_id != anchor").join(
            anchored, "doc_id", "left_anti"
        )
    )
    if unanchored.isEmpty():
        return block_edges
    probe_block_counts = checkpoint_as_table(
        _count_blocks_per_group(unanchored).withColumnRenamed("blocks", "parties")
    )
    probe_docs = unanchored.join(probe_block_counts, "family").withColumn(
        "party", _hash_bucket("parties")
    )
    target_docs = members.join(probe_block_counts, "family").withColumn(
        "party", F.explode(_all_buckets("parties"))
    )
    tiles = target_docs.unionByName(
        probe_docs.withColumn("block", F.explode(_all_buckets("blocks")))
    )
    return block_edges.union(
        _find_edges_in_tiles(
            tiles, ["family", "block", "party"], shingle_size, threshold
        )
    )


def _hash_bucket(count: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(count))


def _all_buckets(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _find_edges_in_tiles(
    members: DataFrame, tile_keys: list[str], shingle_size: int, threshold: float
) -> DataFrame:
    """Within each tile, link documents (``id_1``) to the most central document in their component (``id_2``)."""

    def find_tile_edges(docs: pa.Table) -> pa.Table:
        docs = docs.sort_by([("company", "descending"), ("doc_id", "descending")])
        ids = docs["doc_id"].to_numpy()
        roots = ids[
            cluster_similar_sets(
                build_shingle_sets(docs["text"].combine_chunks(), shingle_size),
                threshold,
            )
        ]
        return pa.table({"id_1": ids[ids != roots], "id_2": roots[ids != roots]})

    partitioned = members.select(*tile_keys, "doc_id", "company", "text").repartition(
        task_count(members.sparkSession), *tile_keys
    )
    return partitioned.groupBy(*tile_keys).applyInArrow(
        find_tile_edges, "id_1 long, id_2 long"
    )
