"""Cluster linked master rows into organisations. Links are defined in `orgweave.operators.record_links`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.similarity import levenshtein_score
from orgweave.model import FIELDS, FIELDS_SCHEMA, SOURCE_COLUMN
from orgweave.operators.cleaning import filter_non_empty_records
from orgweave.operators.columns import size_class
from orgweave.operators.components import map_to_components
from orgweave.operators.constrained import MUST_LINK_STRENGTH, cluster_with_constraints
from orgweave.operators.record_links import (
    cluster_rows,
    deduplicate_records,
    find_linked_components,
    find_scored_links,
    with_node_id,
)
from orgweave.operators.skew import skew_safe_join
from orgweave.operators.verdicts import labelled_pairs
from orgweave.runtime import checkpoint, new_work_folder
from orgweave.sources.files import write_table
from orgweave.sources.tables import Tables
from orgweave.sources.versioned import VersionedTable

# Links between exact duplicates outrank any similarity score.
_EXACT_DUPLICATE_STRENGTH = 101


class ClusterStore:
    """A persisted table of clustered rows that supports incremental additions without full reclustering."""

    def __init__(self, spark: SparkSession, folder: str):
        self.rows = VersionedTable(
            spark, folder, f"id bigint, {FIELDS_SCHEMA}, cluster_id bigint", ["id"]
        )

    def create(self, master: DataFrame) -> None:
        """Write the initial rows with their cluster ids, unless the store already exists."""
        self.rows.create(cluster_rows(filter_non_empty_records(master)))

    def extend(self, master: DataFrame) -> None:
        """Commit the rows that are not yet in the store as one new version.

        New rows are compared with each other and with the existing rows, treating each existing cluster
        as one node. Only new rows and rows whose cluster id changes are written.
        """
        version = self.rows.latest_version()
        existing_rows = self.rows.read(version)
        new_rows = (
            filter_non_empty_records(master)
            .join(existing_rows, "id", "left_anti")
            .select("id", *FIELDS)
        )
        records = deduplicate_records(new_rows)
        components = find_linked_components(
            records,
            settled=existing_rows.selectExpr(*FIELDS, "cluster_id AS node").distinct(),
        )
        nodes = existing_rows.withColumn("node", F.col("cluster_id")).unionByName(
            with_node_id(new_rows, records), True
        )
        upserts = map_to_components(nodes, "node", components).filter(
            "NOT node <=> cluster_id"
        )
        self.rows.commit(upserts.withColumn("cluster_id", F.col("node")), version + 1)


def with_cluster_aggregate(members: DataFrame, agg_expr: Column) -> DataFrame:
    """Add a per-cluster aggregate to ``members`` without shuffling an entire cluster into one task."""
    aggregates = members.groupBy("cluster_id").agg(agg_expr)
    return skew_safe_join(members, aggregates, ["cluster_id"]).select(
        *members.columns, aggregates.columns[-1]
    )


def cluster_with_sizes(master: DataFrame) -> DataFrame:
    """Return the ``id``, ``cluster_id`` and ``cluster_size`` of each non-empty master row."""
    members = checkpoint(
        cluster_rows(filter_non_empty_records(master)).select("id", "cluster_id")
    )
    return with_cluster_aggregate(members, F.count("*").alias("cluster_size"))


def evaluate_clusters(members: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute precision and recall against review labels, by the ``size_class`` of each pair's larger cluster.

    Transitive links that merge different organisations show up as lower precision in larger clusters.
    """
    outcomes = labelled_pairs(
        members, reviews, ["cluster_id", "cluster_size"]
    ).selectExpr(
        "is_match",
        "cluster_id_1 = cluster_id_2 AS is_joined",
        "greatest(cluster_size_1, cluster_size_2) AS size",
    )
    return (
        outcomes.groupBy(size_class("size"))
        .agg(
            F.count("*").alias("judged_pairs"),
            F.expr("count_if(is_joined AND is_match) AS rightly_joined"),
            F.expr("count_if(is_joined AND NOT is_match) AS wrongly_joined"),
            F.expr("count_if(is_match AND NOT is_joined) AS wrongly_apart"),
        )
        .withColumn(
            "precision",
            F.expr("try_divide(rightly_joined, rightly_joined + wrongly_joined)"),
        )
        .withColumn(
            "recall",
            F.expr("try_divide(rightly_joined, rightly_joined + wrongly_apart)"),
        )
    )


def write_golden_records(master: DataFrame, folder: str) -> DataFrame:
    """Write cluster assignments to ``folder``/members and one golden record per cluster to ``folder``/golden.

    The golden record takes the longest name and the longest address in its cluster, chosen independently.
    """
    clustered = checkpoint(cluster_rows(filter_non_empty_records(master)))
    write_table(clustered.select("id", "cluster_id"), f"{folder}/members")
    golden = clustered.groupBy("cluster_id").agg(
        *[
            F.expr(f"min_by({field}, struct(-length({field}), {field})) AS {field}")
            for field in ("entity", "address")
        ],
        F.min("city").alias("city"),
        F.min("zipcode").alias("zipcode"),
        F.count("*").alias("members"),
        F.sum("count_occurrences").alias("count_occurrences"),
    )
    return write_table(golden, f"{folder}/golden")


def cluster_with_verdicts(master: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each master row's ``cluster_id`` (the lowest id) and ``cluster_size``, using review labels as constraints.

    Two rows labelled as a non-match never share a cluster. Confirmed matches are merged first, then
    similar rows, both in descending order of similarity, so a path between two organisations is cut at
    its weakest link. A confirmed match stays unmerged only if other labels contradict it.
    """
    reviewed_pairs = checkpoint(labelled_pairs(master, reviews, ["entity"]))
    records = deduplicate_records(filter_non_empty_records(master))
    duplicates = with_node_id(filter_non_empty_records(master), records).filter(
        "id != node"
    )
    name_similarity = levenshtein_score(F.col("entity_1"), F.col("entity_2"))
    links = (
        find_scored_links(records)
        .withColumnRenamed("score", "strength")
        .union(duplicates.select("node", "id", F.lit(_EXACT_DUPLICATE_STRENGTH)))
        .union(
            reviewed_pairs.filter("is_match").select(
                "id_1", "id_2", MUST_LINK_STRENGTH + name_similarity
            )
        )
    )
    components = cluster_with_constraints(links, reviewed_pairs.filter("NOT is_match"))
    members = checkpoint(
        map_to_components(
            master.selectExpr("id", "id AS cluster_id"), "cluster_id", components
        )
    )
    summary = F.expr(
        "struct(min(id) AS cluster_id, count(*) AS cluster_size) AS summary"
    )
    return with_cluster_aggregate(members, summary).select("id", "summary.*")


@job
def entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the master rows that are transitively linked by similar names or similar addresses."""
    return cluster_with_sizes(Tables(spark, data_dir).master())


@job
def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule-based clusters against manual review labels to find the sizes at which they become unreliable."""
    tables = Tables(spark, data_dir)
    return evaluate_clusters(
        cluster_with_sizes(tables.master()), tables.read("pair_reviews")
    )


@job
def golden_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build one golden record per organisation and write it along with the mapping to its member rows."""
    return write_golden_records(
        Tables(spark, data_dir).master(), folder or new_work_folder(spark)
    )


@job
def extend_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally add the other sources to the first source's clusters and report which existing clusters they join."""
    master = Tables(spark, data_dir).master()
    store = ClusterStore(spark, folder or new_work_folder(spark))
    store.create(master.filter(f"{SOURCE_COLUMN} = 1"))
    initial_clusters = store.rows.read(0).selectExpr(
        "id", "cluster_id AS old_cluster_id"
    )
    store.extend(master.filter(f"{SOURCE_COLUMN} != 1"))
    members = (
        store.rows.read()
        .join(initial_clusters, "id", "left")
        .select("id", "old_cluster_id", "cluster_id")
    )
    return with_cluster_aggregate(
        members, F.expr("count_if(id = old_cluster_id) AS old_clusters")
    )


@job
def constrained_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the master by similarity, using manual review labels as must-link and cannot-link constraints."""
    tables = Tables(spark, data_dir)
    return cluster_with_verdicts(tables.master(), tables.read("pair_reviews"))
