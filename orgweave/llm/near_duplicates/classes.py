"""Near-duplicate clustering: DartMinHash LSH generates candidates and exact weighted Jaccard verifies them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.llm.arrays import splitmix64
from orgweave.llm.near_duplicates.darts import compute_band_keys, compute_dart_minhash
from orgweave.llm.near_duplicates.families import (
    group_candidates_by_key,
    find_verified_edges,
)
from orgweave.llm.near_duplicates.shingles import build_shingle_sets
from orgweave.llm.words import iter_text_slices
from orgweave.operators.components import connected_components, map_to_components
from orgweave.runtime import arrow_schema, checkpoint_as_table

# A 128-bit fingerprint that is identical for texts with the same shingles.
_FINGERPRINT_COLUMNS = ["print_1", "print_2"]
_SIGNATURE_SCHEMA = "doc_id long, print_1 long, print_2 long, shingles long, weight double, bands array<long>"


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    num_bands: int = 32,
    band_size: int = 6,
) -> DataFrame:
    """Assign each ``doc_id`` a ``class_id``: the lowest id in its connected component of similar documents.

    Documents are similar if the weighted Jaccard similarity of their shingle sets (see `build_shingle_sets`) is at
    least ``threshold``. Every edge is verified on the full texts, so there are no false positives. A similar pair
    can be missed only if none of its LSH bands match. With the defaults, that happens to 6 in 100,000 pairs at
    similarity 0.8 and to 3 in 10 million at 0.85.

    Texts shorter than a shingle match only if their words are equal, so null, empty and blank texts form one
    cluster. Exact duplicates are collapsed before comparison. Duplicate rows produce one output row, rows with a
    null id are dropped, and empty input produces empty output. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    signatures = checkpoint_as_table(
        _compute_signatures(texts, shingle_size, num_bands, band_size)
    )
    deduped = checkpoint_as_table(
        signatures.groupBy(signatures.drop("doc_id").columns).agg(
            F.min("doc_id").alias("doc_id")
        )
    )

    groups = group_candidates_by_key(
        deduped.select("doc_id", F.explode("bands").alias("key"))
    )
    candidates = groups.join(deduped.select("doc_id", "shingles", "weight"), "doc_id")
    members = checkpoint_as_table(texts.join(candidates, "doc_id").distinct())
    components = connected_components(
        find_verified_edges(members, shingle_size, threshold)
    )

    exact_clusters = signatures.select("doc_id", *_FINGERPRINT_COLUMNS).join(
        deduped.selectExpr("doc_id AS class_id", *_FINGERPRINT_COLUMNS),
        _FINGERPRINT_COLUMNS,
    )
    labelled = map_to_components(
        exact_clusters.select("doc_id", "class_id"), "class_id", components
    )
    return labelled.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep one row, with all columns, for the lowest ``doc_id`` in each cluster from `cluster_near_duplicates`."""
    canonical_ids = (
        cluster_near_duplicates(docs, **kwargs)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    row_structs = docs.select("doc_id", F.struct("*").alias("row"))
    return (
        row_structs.join(canonical_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select("row.*")
    )


def _compute_signatures(
    texts: DataFrame, shingle_size: int, num_bands: int, band_size: int
) -> DataFrame:
    schema = arrow_schema(_SIGNATURE_SCHEMA)

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                sets = build_shingle_sets(batch["text"][text_slice], shingle_size)
                fingerprints = [
                    sets.sum_each(hashes).view(np.int64)
                    for hashes in (sets.elements, splitmix64(sets.elements))
                ]
                keys = compute_band_keys(
                    compute_dart_minhash(sets, num_bands * band_size), num_bands
                )
                key_lists = pa.ListArray.from_arrays(
                    np.arange(len(keys) + 1, dtype=np.int32) * num_bands,
                    keys.reshape(-1),
                )
                columns = [
                    batch["doc_id"][text_slice],
                    *fingerprints,
                    sets.sizes,
                    sets.sum_each(sets.weights),
                    key_lists,
                ]
                yield pa.record_batch(columns, schema=schema)

    return texts.mapInArrow(compute_batch_signatures, _SIGNATURE_SCHEMA)
