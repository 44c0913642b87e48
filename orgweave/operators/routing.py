"""Classification of incoming records by scoring them against master rows at the same location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.functions.rules import RuleSet
from orgweave.model import FIELDS, MATCH_THRESHOLD, LOCATION_COLUMNS, RECORD_COLUMNS
from orgweave.operators.cleaning import (
    clean_and_trim,
    filter_non_null_records,
    is_complete,
)
from orgweave.operators.fuzzy_join import find_best_match
from orgweave.operators.ordering import number_rows
from orgweave.operators.skew import (
    skew_safe_join,
    prefilter_by_keys,
    build_key_prefilter,
)
from orgweave.runtime import checkpoint_as_table, task_count
from orgweave.sources.master_store import NEW_ROW_DEFAULTS, IS_LIVE, MasterStore

DECISION_COLUMNS = ["record_id", "decision", "master_id", "score"]


def clean_incoming_records(feed: DataFrame, rules: RuleSet) -> DataFrame:
    """Deduplicate the feed and clean it to the master's format. Repartitioning by ``record_id`` spreads the work."""
    repartitioned = feed.select("record_id", *RECORD_COLUMNS).repartition(
        task_count(feed.sparkSession), "record_id"
    )
    return clean_and_trim(repartitioned.distinct(), rules)


def route_records(records: DataFrame, master: DataFrame) -> DataFrame:
    """Add the best candidate's ``master_id`` and ``score``, and a ``decision``, to cleaned ``records``.

    A record is ``incomplete`` if a field is null, ``known`` at a score of 100, ``similar`` at or above the
    match threshold, and otherwise ``new``. Records are never compared with each other. They are
    read several times, so they should be materialised.
    """
    valid_records = filter_non_null_records(records)
    candidates = prefilter_by_keys(
        filter_non_null_records(master), valid_records, LOCATION_COLUMNS
    )
    matches = find_best_match(
        valid_records.selectExpr(*LOCATION_COLUMNS, "entity AS text"),
        candidates.selectExpr(*LOCATION_COLUMNS, "id", "entity AS text"),
        LOCATION_COLUMNS,
    )
    matched = skew_safe_join(
        records,
        matches.withColumnsRenamed({"text": "entity", "id": "master_id"}),
        FIELDS,
        "left",
    )
    decision = (
        F.when(~is_complete(), "incomplete")
        .when(F.col("score") == 100, "known")
        .when(F.col("score") >= MATCH_THRESHOLD, "similar")
        .otherwise("new")
    )
    return matched.select(
        *records.columns, "master_id", "score", decision.alias("decision")
    )


def build_exact_match_upserts(
    records: DataFrame, store: MasterStore, version: int
) -> DataFrame:
    """Run `build_upserts` on materialised ``records``, matching each to the identical live row with the lowest id, if any.

    The master, as of ``version``, is scanned once.
    """
    incoming_counts = records.groupBy(*RECORD_COLUMNS).agg(
        F.count("*").alias("arrivals")
    )
    candidates = store.rows.read(
        version, build_key_prefilter(records, RECORD_COLUMNS)
    ).filter(IS_LIVE)
    exact_matches = checkpoint_as_table(
        skew_safe_join(candidates, incoming_counts, RECORD_COLUMNS)
    )
    matched = (
        exact_matches.groupBy(*RECORD_COLUMNS, "arrivals")
        .agg(F.min("id").alias("id"))
        .select("id", "arrivals")
    )
    unmatched = incoming_counts.join(
        exact_matches.select(RECORD_COLUMNS).distinct(), RECORD_COLUMNS, "left_anti"
    )
    return build_upserts(
        exact_matches.drop("arrivals"), matched, unmatched, store.highest_id(version)
    )


def build_upserts(
    master: DataFrame, matched: DataFrame, unmatched: DataFrame, max_id: int
) -> DataFrame:
    """Return the master rows to update or insert for a batch of incoming records.

    ``matched`` has the number of ``arrivals`` per ``id``, and ``unmatched`` per distinct record. New
    rows are assigned consecutive ids after ``max_id``; the assignment is deterministic.
    """
    inserts = number_rows(unmatched, RECORD_COLUMNS, "number").selectExpr(
        f"number + {max_id} AS id",
        *RECORD_COLUMNS,
        "arrivals AS count_occurrences",
        "NULL AS old_id",
        *NEW_ROW_DEFAULTS,
    )
    updates = master.join(matched, "id").withColumn(
        "count_occurrences", F.expr("count_occurrences + arrivals")
    )
    return updates.drop("arrivals").unionByName(inserts)
