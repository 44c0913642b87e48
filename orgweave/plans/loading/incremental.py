"""Incremental loads: score incoming records against the master, then route or upsert them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.rules import RuleSet
from orgweave.model import RECORD_COLUMNS
from orgweave.operators.routing import (
    DECISION_COLUMNS,
    clean_incoming_records,
    build_upserts,
    route_records,
)
from orgweave.runtime import checkpoint, new_work_folder
from orgweave.sources.files import write_partitioned
from orgweave.sources.master_store import IS_LIVE, MasterStore
from orgweave.sources.tables import Tables


def route_and_write_feed(
    feed: DataFrame, master: DataFrame, rules: RuleSet, folder: str
) -> DataFrame:
    """Write each cleaned record with its best candidate to ``folder``, partitioned by ``decision``."""
    return write_partitioned(
        route_records(checkpoint(clean_incoming_records(feed, rules)), master),
        folder,
        "decision",
    )


def load(store: MasterStore, feed: DataFrame, rules: RuleSet) -> None:
    """Upsert the feed's unprocessed records into the store in one atomic step.

    A known or similar record increments its master row's occurrence count, and new records are
    deduplicated and inserted. Incomplete records go to the store's ``quarantine`` journal.
    """
    version = store.begin_step()
    unprocessed = get_unprocessed_records(store, feed, rules)
    if not unprocessed.isEmpty():
        commit_load(
            store,
            route_records(unprocessed, store.rows.read().filter(IS_LIVE)),
            ("known", "similar"),
            "new",
            version,
        )


def get_unprocessed_records(
    store: MasterStore, feed: DataFrame, rules: RuleSet
) -> DataFrame:
    """Return the cleaned feed records that have not yet been loaded into the store."""
    return checkpoint(
        clean_incoming_records(
            feed.join(store.loaded.read(), "record_id", "left_anti"), rules
        )
    )


def commit_load(
    store: MasterStore,
    routed: DataFrame,
    merge_decisions: Sequence[str],
    insert_decision: str,
    version: int,
) -> None:
    """Journal the ``routed`` records, then upsert those matching ``merge_decisions`` or ``insert_decision``."""
    routed = store.loaded.commit(routed, version)
    store.quarantine.commit(routed.filter("decision = 'incomplete'"), version)
    decision = F.col("decision")
    incoming_count = F.count("*").alias("arrivals")
    matched = (
        routed.filter(decision.isin(*merge_decisions))
        .groupBy(F.col("master_id").alias("id"))
        .agg(incoming_count)
    )
    unmatched = (
        routed.filter(decision == insert_decision)
        .groupBy(*RECORD_COLUMNS)
        .agg(incoming_count)
    )
    store.rows.commit(
        build_upserts(
            store.rows.read(), matched, unmatched, store.highest_id(version - 1)
        ),
        version,
    )


@job
def route_incoming(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score each incoming record against the master and route it as known, similar, new or incomplete."""
    tables = Tables(spark, data_dir)
    path = f"{folder or new_work_folder(spark)}/routed"
    return route_and_write_feed(
        tables.feed(), tables.master(), tables.rules(), path
    ).select(DECISION_COLUMNS)


@job
def incremental_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert incoming records into a stored copy of the master, updating occurrence counts or inserting rows."""
    tables = Tables(spark, data_dir)
    store = MasterStore.copy_of(tables.master(), folder or new_work_folder(spark))
    load(store, tables.feed(), tables.rules())
    return store.read()
