"""Data steward edits, applied in order of ``edited_at``, then ``edit_id``, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.model import FIELDS
from orgweave.operators.pointers import resolve_pointers

STATE_COLUMNS = [*FIELDS, "is_closed"]


def get_initial_state(master: DataFrame) -> DataFrame:
    """Return the state of each master row before any edits."""
    return master.selectExpr("id", *FIELDS, "false AS is_closed")


def get_state_changes(edits: DataFrame) -> DataFrame:
    """Return fix, close and reopen edits by master ``id``, with a ``new_<column>`` for each state column.

    The new value is null for columns that an edit does not change.
    """
    return edits.filter("edit_kind IN ('fix', 'close', 'reopen')").selectExpr(
        "master_id AS id",
        "edit_id",
        "edited_at",
        *[
            f"if(edit_kind = 'fix', new_{field}, NULL) AS new_{field}"
            for field in FIELDS
        ],
        "if(edit_kind = 'fix', NULL, edit_kind = 'close') AS new_is_closed",
    )


def latest_change_aggs() -> list[Column]:
    """Build aggregates for each column's latest non-null value in `get_state_changes`. Duplicate edits have no effect."""
    return [
        F.expr(
            f"max_by(new_{column}, if(new_{column} IS NULL, NULL, struct(edited_at, edit_id))) AS new_{column}"
        )
        for column in STATE_COLUMNS
    ]


def apply_changes(df: DataFrame) -> DataFrame:
    """Overwrite each state column with its ``new_<column>`` where that is not null."""
    updated = df.withColumns(
        {column: F.coalesce(f"new_{column}", column) for column in STATE_COLUMNS}
    )
    return updated.drop(*[f"new_{column}" for column in STATE_COLUMNS])


def get_latest_merges(edits: DataFrame, master: DataFrame) -> DataFrame:
    """Return the latest merge ``target`` for each ``node``, ignoring self-merges and targets not in ``master``."""
    return (
        edits.filter("edit_kind = 'merge' AND master_id != into_id")
        .join(master.selectExpr("id AS into_id"), "into_id", "left_semi")
        .groupBy(F.col("master_id").alias("node"))
        .agg(F.expr("max_by(into_id, struct(edited_at, edit_id)) AS target"))
    )


def apply_merges(master: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply ``merges`` (``node``, ``target``) to stored master rows, overriding any previous merge of the same row.

    Each row's own occurrences roll up to its final merge target, so the total over surviving rows is preserved.
    """
    previous_merges = (
        master.selectExpr("id AS node", "merged_into AS target")
        .dropna()
        .join(merges, "node", "left_anti")
    )
    final_targets = (
        resolve_pointers(merges.unionByName(previous_merges))
        .filter("node != target")
        .selectExpr("node AS id", "target")
    )
    with_targets = master.join(final_targets, "id", "left").withColumn(
        "own", F.expr("count_occurrences - merged_occurrences")
    )
    merged_totals = (
        with_targets.filter("target IS NOT NULL")
        .groupBy(F.col("target").alias("id"))
        .agg(F.count("*").alias("gained_rows"), F.sum("own").alias("gained"))
    )
    updated_columns = {
        "merged_into": F.col("target"),
        "members": 1 + F.zeroifnull("gained_rows"),
        "merged_occurrences": F.zeroifnull("gained"),
        "count_occurrences": F.col("own") + F.zeroifnull("gained"),
    }
    return (
        with_targets.join(merged_totals, "id", "left")
        .withColumns(updated_columns)
        .select(master.columns)
    )
