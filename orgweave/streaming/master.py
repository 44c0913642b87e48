"""Streaming jobs that match records against the master table or update it."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.rules import RuleSet
from orgweave.model import FIELDS_SCHEMA, ROUTED_SCHEMA
from orgweave.operators.cleaning import filter_non_null_records
from orgweave.operators.columns import union_all
from orgweave.operators.edits import (
    apply_changes,
    latest_change_aggs,
    get_initial_state,
    get_state_changes,
)
from orgweave.operators.routing import (
    DECISION_COLUMNS,
    build_exact_match_upserts,
    route_records,
)
from orgweave.runtime import checkpoint, new_work_folder
from orgweave.sources.master_store import MasterStore
from orgweave.sources.tables import Tables
from orgweave.sources.versioned import VersionedTable
from orgweave.streaming.live import LiveJob, clean_feed

# Maps each destination table to the decisions that are routed to it.
DESTINATIONS = {
    "accepted": ("known", "new"),
    "review": ("similar",),
    "quarantine": ("incomplete",),
}


def route_feed(
    feed: DataFrame, master: DataFrame, rules: RuleSet, folder: str
) -> LiveJob:
    """Score each record against ``master`` and append it to one of the `DESTINATIONS` under ``folder``."""
    records = clean_feed(feed, rules)
    arrivals = VersionedTable.like(records, f"{folder}/arrivals")
    tables = {
        name: VersionedTable(feed.sparkSession, f"{folder}/{name}", ROUTED_SCHEMA)
        for name in DESTINATIONS
    }

    def route_batch(batch_df: DataFrame, version: int) -> None:
        routed_df = checkpoint(
            route_records(arrivals.commit(batch_df, version), master)
        )
        for name, table in tables.items():
            table.commit(
                routed_df.filter(F.col("decision").isin(*DESTINATIONS[name])), version
            )

    def read_decisions() -> DataFrame:
        return union_all(table.read() for table in tables.values()).select(
            DECISION_COLUMNS
        )

    return LiveJob.for_each_batch(records, route_batch, folder, read_decisions)


def upsert_feed(feed: DataFrame, store: MasterStore, rules: RuleSet) -> LiveJob:
    """Upsert each complete record: increment the occurrence count of its lowest-id exact match, or insert it.

    The stream must be the store's only writer, because store versions are derived from its micro-batch ids.
    """
    records = filter_non_null_records(clean_feed(feed, rules))
    arrivals = VersionedTable.like(records, f"{store.folder}/arrivals")

    @cache
    def require_single_writer() -> None:
        if store.rows.latest_version() > (arrivals.latest_version() or 0):
            raise RuntimeError(
                f"The master in {store.folder} was changed by something other than this stream."
            )

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        require_single_writer()
        store.rows.commit(
            build_exact_match_upserts(
                arrivals.commit(batch_df, version), store, version - 1
            ),
            version,
        )

    return LiveJob.for_each_batch(records, upsert_batch, store.folder, store.read)


def apply_edit_stream(edits: DataFrame, master: DataFrame, folder: str) -> LiveJob:
    """Maintain the current state of every edited master row in the table ``folder``/current.

    The streaming state tracks when each part of a row was last updated, so edits may arrive out of order.
    """
    latest_changes_df = (
        get_state_changes(edits)
        .dropDuplicates(["edit_id"])
        .groupBy("id")
        .agg(
            *latest_change_aggs(),
            F.count("*").alias("edits"),
            F.max("edited_at").alias("last_edited_at"),
        )
    )
    schema = f"id bigint, {FIELDS_SCHEMA}, is_closed boolean, edits bigint, last_edited_at timestamp"
    states = VersionedTable(edits.sparkSession, f"{folder}/current", schema, ["id"])
    changes = VersionedTable.like(latest_changes_df, f"{folder}/changes")

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        # Writing the batch first gives it size statistics, so a small one is joined without shuffling the master.
        states.commit(
            apply_changes(
                get_initial_state(master).join(changes.commit(batch_df, version), "id")
            ),
            version,
        )

    return LiveJob.for_each_batch(latest_changes_df, upsert_batch, folder, states.read)


@job
def stream_route_incoming(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Route each record in the live feed: accept it, queue it for manual review, or quarantine it."""
    tables = Tables(spark, data_dir)
    return route_feed(
        tables.feed_stream(),
        tables.master(),
        tables.rules(),
        folder or new_work_folder(spark),
    ).catch_up()


@job
def stream_upsert_master(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the live feed into the master store, incrementing counts for existing records and inserting new ones."""
    tables = Tables(spark, data_dir)
    store = MasterStore.copy_of(tables.master(), folder or new_work_folder(spark))
    return upsert_feed(tables.feed_stream(), store, tables.rules()).catch_up()


@job
def stream_master_edits(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain each edited row's state from the data stewards' change feed, handling late and out-of-order edits."""
    tables = Tables(spark, data_dir)
    return apply_edit_stream(
        tables.read_stream("master_edits"),
        tables.master(),
        folder or new_work_folder(spark),
    ).catch_up()
