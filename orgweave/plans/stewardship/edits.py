"""Apply steward edits to the master, build its version history and resolve merge chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.operators.edits import (
    STATE_COLUMNS,
    apply_changes,
    latest_change_aggs,
    get_latest_merges,
    get_initial_state,
    get_state_changes,
)
from orgweave.operators.ordering import with_previous_values, slice_large_groups
from orgweave.operators.pointers import resolve_pointers
from orgweave.operators.skew import skew_safe_join
from orgweave.runtime import checkpoint, new_work_folder
from orgweave.sources.master_store import MasterStore
from orgweave.sources.tables import Tables


def apply_edits(store: MasterStore, edits: DataFrame) -> None:
    """Atomically apply the fix, close and reopen edits that the store has not yet processed.

    Previous edits to the same rows are replayed, so a late-arriving edit never overwrites a newer one.
    Edits with an unknown master id are written to the store's ``unknown_edits`` journal.
    """
    version = store.begin_step()
    rows = store.rows.read()
    prior_edits = store.applied_edits.read()
    processed = prior_edits.union(store.unknown_edits.read())
    known_ids = rows.selectExpr("id AS master_id", "true AS is_known")
    pending = checkpoint(
        edits.distinct()
        .join(processed, "edit_id", "left_anti")
        .join(known_ids, "master_id", "left")
    )
    if pending.isEmpty():
        return

    store.unknown_edits.commit(pending.filter("is_known IS NULL"), version)
    new_edits = store.applied_edits.commit(pending.filter("is_known"), version)
    replayed_edits = skew_safe_join(
        prior_edits,
        new_edits.select("master_id").distinct(),
        ["master_id"],
        "left_semi",
    )
    latest_changes = (
        get_state_changes(new_edits.unionByName(replayed_edits))
        .groupBy("id")
        .agg(*latest_change_aggs())
    )
    store.rows.commit(apply_changes(rows.join(latest_changes, "id")), version)


def build_version_history(master: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each master row, with versions numbered from 1 and their validity periods.

    Edits with the same timestamp are applied together. No-op edits do not create a version.
    """
    window_keys = (["id"], ["edited_at"])
    events = (
        get_state_changes(edits)
        .groupBy("id", "edited_at")
        .agg(*latest_change_aggs())
        .join(get_initial_state(master), "id")
    )
    events = slice_large_groups(checkpoint(events), *window_keys)
    previous_columns = {
        f"earlier_{field}": F.col(f"new_{field}") for field in STATE_COLUMNS
    }
    before = F.struct(
        *[F.coalesce(f"earlier_{field}", field).alias(field) for field in STATE_COLUMNS]
    )
    after = F.struct(
        *[
            F.coalesce(f"new_{field}", f"earlier_{field}", field).alias(field)
            for field in STATE_COLUMNS
        ]
    )
    states = with_previous_values(events, *window_keys, previous_columns).withColumns(
        {"before": before, "after": after}
    )
    changes = with_previous_values(
        states.filter("before != after"),
        *window_keys,
        {"valid_from": F.col("edited_at")},
        "change_no",
    )
    changes = checkpoint(
        changes.select("id", "change_no", "before", "after", "valid_from", "edited_at")
    )

    expired = changes.selectExpr(
        "id",
        "int(change_no) AS version_no",
        "before.*",
        "valid_from",
        "edited_at AS valid_to",
    )
    last_changes = changes.groupBy("id").agg(
        F.expr("max(struct(change_no, after, edited_at)) AS last")
    )
    current = (
        get_initial_state(master)
        .join(last_changes, "id", "left")
        .selectExpr(
            "id",
            "int(zeroifnull(last.change_no) + 1) AS version_no",
            *[
                f"coalesce(last.after.{field}, {field}) AS {field}"
                for field in STATE_COLUMNS
            ],
            "last.edited_at AS valid_from",
        )
    )
    return expired.unionByName(current, allowMissingColumns=True)


def resolve_merges(master: DataFrame, edits: DataFrame) -> DataFrame:
    """Resolve each master row to its surviving ``final_id``, with the total occurrences for that survivor.

    Only a row's latest merge into another existing row is used. A cycle resolves to its lowest id.
    """
    merges = get_latest_merges(edits, master)
    resolved = master.join(
        resolve_pointers(merges).withColumnRenamed("node", "id"), "id", "left"
    ).selectExpr(
        "id",
        "coalesce(target, id) AS final_id",
        "int(zeroifnull(hops)) AS hops",
        "count_occurrences",
    )
    totals = resolved.groupBy("final_id").agg(
        F.sum("count_occurrences").alias("total_occurrences")
    )
    return skew_safe_join(resolved, totals, ["final_id"]).select(
        "id", "final_id", "hops", "total_occurrences"
    )


@job
def apply_master_edits(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply steward corrections, closures and reopenings to a stored copy of the master."""
    tables = Tables(spark, data_dir)
    store = MasterStore.copy_of(tables.master(), folder or new_work_folder(spark))
    apply_edits(store, tables.read("master_edits"))
    return store.read().drop("old_id")


@job
def master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each master row with its validity period."""
    tables = Tables(spark, data_dir)
    return build_version_history(tables.master(), tables.read("master_edits"))


@job
def resolve_merge_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of steward merges to the surviving row for each master id."""
    tables = Tables(spark, data_dir)
    return resolve_merges(tables.master(), tables.read("master_edits"))
