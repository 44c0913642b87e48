"""Merge rows of the stored master, either from steward edits or to deduplicate after a rule change."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.rules import RuleSet
from orgweave.model import RECORD_COLUMNS
from orgweave.operators.cleaning import filter_non_null_records
from orgweave.operators.columns import compute_once
from orgweave.operators.edits import (
    apply_changes,
    apply_merges,
    latest_change_aggs,
    get_latest_merges,
    get_state_changes,
)
from orgweave.operators.skew import skew_safe_join
from orgweave.runtime import checkpoint_as_table, repartition_evenly, new_work_folder
from orgweave.sources.master_store import IS_LIVE, MasterStore
from orgweave.sources.tables import Tables

_STANDARDIZED_FIELDS = ("entity", "address")
_IGNORE_REASON_EXPR = """CASE
    WHEN row_exists IS NULL THEN 'unknown_master_id'
    WHEN edit_kind NOT IN ('fix', 'close', 'reopen', 'merge') THEN 'unknown_kind'
    WHEN edit_kind = 'merge' AND into_id = master_id THEN 'merge_into_itself'
    WHEN edit_kind = 'merge' AND target_exists IS NULL THEN 'unknown_into_id'
END"""


def apply_edits_and_merges(store: MasterStore, edits: DataFrame) -> None:
    """Atomically apply all edit types, including merges, to the store.

    Invalid edits are written to the ``ignored_edits`` journal with a reason. The full history of valid edits
    is replayed, so a duplicate or late-arriving edit never overwrites a newer one.
    """
    version = store.begin_step()
    rows = _with_before_image(store.rows.read())
    prior_edits = store.applied_edits.read()
    processed_ids = prior_edits.select("edit_id").union(
        store.ignored_edits.read().select("edit_id")
    )
    pending = checkpoint_as_table(
        edits.distinct()
        .join(processed_ids, "edit_id", "left_anti")
        .join(
            rows.selectExpr("id AS master_id", "true AS row_exists"),
            "master_id",
            "left",
        )
        .join(
            rows.selectExpr("id AS into_id", "true AS target_exists"), "into_id", "left"
        )
        .withColumn("reason", F.expr(_IGNORE_REASON_EXPR))
    )
    valid_edits = prior_edits.union(
        pending.filter("reason IS NULL").select(prior_edits.columns)
    )
    edited = apply_changes(
        rows.join(
            get_state_changes(valid_edits).groupBy("id").agg(*latest_change_aggs()),
            "id",
            "left",
        )
    )
    changes = _filter_changed_rows(
        apply_merges(edited, checkpoint_as_table(get_latest_merges(valid_edits, rows))),
        store,
    )
    if not (pending.isEmpty() and changes.isEmpty()):
        store.ignored_edits.commit(pending.filter("reason IS NOT NULL"), version)
        store.applied_edits.commit(pending.filter("reason IS NULL"), version)
        _commit_changes(store, changes, version)


def restandardize(store: MasterStore, rules: RuleSet) -> None:
    """Atomically apply ``rules`` to the stored names and addresses and merge the resulting duplicates.

    Non-normalized text is left unchanged, and rows with a null are never merged. The ``rewrites`` journal records old
    and new values. Rules are not idempotent (a rerun may strip another suffix), so the last applied set is skipped.
    """
    version = store.begin_step()
    if store.inputs("rules")[-1:] == [rules.fingerprint()]:
        return

    def standardize_field(field: str) -> Column:
        is_eligible = F.col("merged_into").isNull() & ~F.col(field).rlike("[^A-Z0-9 ]")
        standardized = F.get(
            F.array_remove(F.array(F.trim(rules.standardize(field, field))), ""), 0
        )
        return F.when(is_eligible, standardized).otherwise(F.col(field))

    rows = _with_before_image(repartition_evenly(store.rows.read()))
    rows = checkpoint_as_table(
        compute_once(
            rows, {field: standardize_field(field) for field in _STANDARDIZED_FIELDS}
        )
    )
    candidates = filter_non_null_records(rows.filter(IS_LIVE))
    survivors = candidates.groupBy(*RECORD_COLUMNS).agg(
        F.min("id").alias("target"), F.count("*").alias("equals")
    )
    merges = skew_safe_join(
        candidates, survivors.filter("equals > 1"), RECORD_COLUMNS
    ).filter("id != target")
    changes = _filter_changed_rows(
        apply_merges(
            rows, checkpoint_as_table(merges.selectExpr("id AS node", "target"))
        ),
        store,
    )

    rewritten = changes.filter(
        " OR ".join(f"NOT {field} <=> before.{field}" for field in _STANDARDIZED_FIELDS)
    )
    old_values = {
        f"old_{field}": F.col(f"before.{field}") for field in _STANDARDIZED_FIELDS
    }
    store.rewrites.commit(rewritten.withColumns(old_values), version)
    store.note_input("rules", rules.fingerprint(), version)
    _commit_changes(store, changes, version)


def _with_before_image(rows: DataFrame) -> DataFrame:
    return rows.withColumn("before", F.struct(*rows.columns))


def _filter_changed_rows(rows: DataFrame, store: MasterStore) -> DataFrame:
    return checkpoint_as_table(
        rows.filter(F.struct(*store.rows.columns) != F.col("before"))
    )


def _commit_changes(store: MasterStore, changes: DataFrame, version: int) -> None:
    redirected = changes.filter("NOT merged_into <=> before.merged_into")
    store.redirects.commit(
        redirected.withColumnRenamed("merged_into", "survivor_id"), version
    )
    store.rows.commit(changes, version)


@job
def consolidate_master(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply steward merges and other edits to a stored copy of the master, redirecting merged ids to survivors."""
    tables = Tables(spark, data_dir)
    store = MasterStore.copy_of(tables.master(), folder or new_work_folder(spark))
    apply_edits_and_merges(store, tables.read("master_edits"))
    return store.survivors().select(
        "id", *RECORD_COLUMNS, "is_closed", "members", "count_occurrences"
    )


@job
def restandardize_master(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the current rules to a stored copy of the master without a rebuild, merging the resulting duplicates."""
    tables = Tables(spark, data_dir)
    store = MasterStore.copy_of(tables.master(), folder or new_work_folder(spark))
    restandardize(store, tables.rules())
    rewritten = store.rows.read().join(store.rewrites.read(), "id", "left_semi")
    counts = rewritten.groupBy(F.coalesce("merged_into", "id").alias("id")).count()
    return (
        store.survivors()
        .join(counts, "id", "left")
        .select(
            "id",
            *RECORD_COLUMNS,
            "members",
            F.zeroifnull("count").alias("rewritten"),
            "count_occurrences",
        )
    )
