"""Select candidate pairs for manual review and detect conflicting verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.model import MATCH_THRESHOLD, LOCATION_COLUMNS
from orgweave.operators.bundles import (
    bundle_and_tile,
    build_row_pair_count_sql,
    explode_row_pairs,
    with_self_pairs,
)
from orgweave.operators.cleaning import filter_non_empty_records
from orgweave.operators.columns import union_all
from orgweave.operators.components import connected_components, map_to_components
from orgweave.operators.fuzzy_join import ORDERED_IDS, fuzzy_self_join
from orgweave.operators.ordering import number_rows
from orgweave.operators.paths import shortest_path_lengths
from orgweave.operators.record_links import deduplicate_records, with_node_id
from orgweave.operators.skew import skew_safe_join
from orgweave.operators.tile_scans import every_pair
from orgweave.operators.tiles import scan_tiles
from orgweave.operators.verdicts import labelled_pairs, latest_verdicts
from orgweave.plans.matching.places import build_place_items
from orgweave.runtime import checkpoint, checkpoint_as_table
from orgweave.sources.tables import Tables

BORDERLINE_SCORES = range(60, 80)
PAIRS_PER_BAND = 50
BAND_WIDTH = 10


def build_review_queue(
    master: DataFrame, reviews: DataFrame, scores: range = BORDERLINE_SCORES
) -> DataFrame:
    """Return unreviewed same-location pairs that score near the threshold, ranked by combined occurrences.

    Exact duplicates need no review, so records are deduplicated for scoring and then joined back to their rows.
    """
    records = deduplicate_records(filter_non_empty_records(master))
    rows = with_node_id(filter_non_empty_records(master), records).selectExpr(
        "node", "struct(id, count_occurrences)"
    )
    record_pairs = checkpoint_as_table(
        fuzzy_self_join(
            records.selectExpr(*LOCATION_COLUMNS, "node AS id", "entity AS text"),
            LOCATION_COLUMNS,
            scores.start,
        )
        .filter(f"score < {scores.stop}")
        .selectExpr("left.id AS left_node", "right.id AS right_node", "score")
    )
    unreviewed_pairs = (
        record_pairs.join(rows.toDF("left_node", "left"), "left_node")
        .join(rows.toDF("right_node", "right"), "right_node")
        .selectExpr(
            *ORDERED_IDS,
            "score",
            "left.count_occurrences + right.count_occurrences AS occurrences",
        )
        .join(latest_verdicts(reviews), ["id_1", "id_2"], "left_anti")
    )
    priority_order = [
        F.desc("occurrences"),
        F.abs(F.col("score") - MATCH_THRESHOLD),
        "id_1",
        "id_2",
    ]
    return number_rows(checkpoint(unreviewed_pairs), priority_order, "queue_no")


def sample_pairs(master: DataFrame, per_band: int = PAIRS_PER_BAND) -> DataFrame:
    """Sample the same-location pairs with the lowest MD5 of their ids per score ``band``, with the band's size.

    Each pair of distinct names is scored once, and band sizes are derived from the names' duplicate counts.
    Sampling runs in the JVM, where each task keeps only its top-k pairs and avoids a full sort.
    """
    names, tiles = bundle_and_tile(
        build_place_items(master), LOCATION_COLUMNS, screened=False
    )
    scored = with_self_pairs(scan_tiles(tiles, every_pair), names, score="100")
    scored = checkpoint_as_table(scored).withColumn(
        "band", F.expr(f"score - score % {BAND_WIDTH}")
    )
    band_sizes = scored.groupBy("band").agg(
        F.expr(f"sum({build_row_pair_count_sql()}) AS band_pairs")
    )
    hashed_pairs = explode_row_pairs(scored).withColumn(
        "lot", F.md5(F.concat_ws(":", "id_1", "id_2"))
    )
    bands = [
        hashed_pairs.filter(F.col("band") == band) for band in range(0, 101, BAND_WIDTH)
    ]
    sampled_pairs = union_all(
        band.orderBy("lot", "id_1", "id_2").limit(per_band) for band in bands
    )
    return sampled_pairs.join(band_sizes, "band").select(
        "id_1", "id_2", "score", "band", "band_pairs"
    )


def find_conflicts(master: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return non-match pairs connected by confirmed matches, with their component and shortest path length."""
    verdicts = checkpoint(labelled_pairs(master, reviews, columns=()))
    components = connected_components(verdicts.filter("is_match"))
    edges = verdicts.selectExpr("*", "id_1 AS component", "id_2 AS other_component")
    intra_component_edges = checkpoint(
        map_to_components(
            map_to_components(edges, "component", components),
            "other_component",
            components,
        ).filter("component = other_component")
    )
    conflicts = intra_component_edges.filter("NOT is_match")
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("group_size")
    )
    return (
        skew_safe_join(conflicts, component_sizes, ["component"])
        .join(
            shortest_path_lengths(intra_component_edges.filter("is_match"), conflicts),
            ["id_1", "id_2"],
        )
        .selectExpr(
            "id_1", "id_2", "component AS group_id", "group_size", "path_length"
        )
    )


def measure_agreement(reviews: DataFrame) -> DataFrame:
    """Return each reviewer's pair count and rate of agreement with the majority of a pair's other reviewers."""
    votes = latest_verdicts(reviews, "reviewer").withColumn(
        "vote", F.expr("if(is_match, 1, -1)")
    )
    net_votes = votes.groupBy("id_1", "id_2").agg(F.sum("vote").alias("balance"))
    return (
        votes.join(net_votes, ["id_1", "id_2"])
        .withColumn("support", F.expr("(balance - vote) * vote"))
        .groupBy("reviewer")
        .agg(
            F.count("*").alias("pairs"),
            F.expr("count_if(is_match) AS matches"),
            F.expr("count_if(support > 0) AS upheld"),
            F.expr("count_if(support < 0) AS outvoted"),
        )
        .withColumn("agreement", F.expr("try_divide(upheld, upheld + outvoted)"))
    )


@job
def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue unreviewed pairs near the match threshold for manual review, highest occurrence count first."""
    tables = Tables(spark, data_dir)
    return build_review_queue(tables.master(), tables.read("pair_reviews"))


@job
def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of pairs, stratified by score band, for spot-checking the matcher."""
    return sample_pairs(Tables(spark, data_dir).master())


@job
def review_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs labelled as non-matches that are transitively connected by confirmed matches."""
    tables = Tables(spark, data_dir)
    return find_conflicts(tables.master(), tables.read("pair_reviews"))


@job
def verdict_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reviewer's agreement with other reviewers, before their verdicts are used as labels."""
    return measure_agreement(Tables(spark, data_dir).read("pair_reviews"))
