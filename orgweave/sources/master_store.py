"""A persistent master table that loads and edits update atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.model import (
    INCOMING_RECORD_SCHEMA,
    EDIT_SCHEMA,
    MASTER_COLUMNS,
    MASTER_SCHEMA,
    RECORD_SCHEMA,
    ROUTED_SCHEMA,
)
from orgweave.runtime import create_local_df
from orgweave.sources.versioned import VersionedTable

IS_LIVE = "NOT is_closed AND merged_into IS NULL"

# Initial values of the metadata columns for a newly inserted row.
NEW_ROW_DEFAULTS = (
    "false AS is_closed",
    "bigint(NULL) AS merged_into",
    "1L AS members",
    "0L AS merged_occurrences",
)

_ROW_SCHEMA = f"{MASTER_SCHEMA}, old_id bigint, is_closed boolean, merged_into bigint, members bigint, merged_occurrences bigint"


class MasterStore:
    """The master table under ``folder``, with journals that record what each step processed.

    In addition to the master columns, rows from the initial copy keep their original id in ``old_id``. Rows
    are soft-deleted by setting ``is_closed`` or ``merged_into``, because a later edit may restore them.
    A merge survivor tracks its number of ``members`` and the ``merged_occurrences`` they contributed.

    Each step writes its journal entries first and its master rows last, all under one version number,
    so a step that fails partway is never committed. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.rows = VersionedTable(spark, f"{folder}/rows", _ROW_SCHEMA, ["id"])
        self._highest_ids = VersionedTable(spark, f"{folder}/highest_ids", "id bigint")
        self._journals = []
        self.loaded = self._journal("loaded", ROUTED_SCHEMA)
        self.quarantine = self._journal("quarantine", INCOMING_RECORD_SCHEMA)
        candidate_schema = "master_id bigint, probability double"
        self.matches = self._journal(
            "matches", f"record_id bigint, {candidate_schema}, decision string"
        )
        self.review = self._journal(
            "review", f"{INCOMING_RECORD_SCHEMA}, {candidate_schema}"
        )
        self.repairs = self._journal(
            "repairs", f"{RECORD_SCHEMA}, null_column string, master_id bigint"
        )
        self.unrepaired = self._journal("unrepaired", f"{RECORD_SCHEMA}, reason string")
        self.applied_edits = self._journal("applied_edits", EDIT_SCHEMA)
        self.unknown_edits = self._journal("unknown_edits", EDIT_SCHEMA)
        self.ignored_edits = self._journal(
            "ignored_edits", f"{EDIT_SCHEMA}, reason string"
        )
        self.redirects = self._journal(
            "redirects", "id bigint, survivor_id bigint", "id"
        )
        rewrite_schema = (
            "old_entity string, entity string, old_address string, address string"
        )
        self.rewrites = self._journal("rewrites", f"id bigint, {rewrite_schema}")
        self._inputs = self._journal(
            "inputs", "step bigint, kind string, fingerprint string"
        )

    @classmethod
    def copy_of(cls, master: DataFrame, folder: str) -> "MasterStore":
        """Open the store in ``folder``, initializing it from ``master`` if it does not exist yet."""
        store = cls(master.sparkSession, folder)
        store.rows.create(
            master.selectExpr(*MASTER_COLUMNS, "id AS old_id", *NEW_ROW_DEFAULTS)
        )
        return store

    def begin_step(self) -> int:
        """Roll back the journal entries of any uncommitted step and return the next version number."""
        committed_version = self.rows.latest_version()
        if committed_version is None:
            raise FileNotFoundError(
                f"There is no master in {self.folder}; start one with MasterStore.copy_of."
            )
        for journal in self._journals:
            if journal.latest_version() == committed_version + 1:
                journal.commit(
                    journal.read(committed_version).limit(0), committed_version + 1
                )
        return committed_version + 1

    def read(self) -> DataFrame:
        """Return the active rows (neither closed nor merged), with the ``old_id`` column after ``id``."""
        return (
            self.rows.read().filter(IS_LIVE).select("id", "old_id", *MASTER_COLUMNS[1:])
        )

    def survivors(self) -> DataFrame:
        """Return the rows that have not been merged into another, including closed rows."""
        return self.rows.read().filter("merged_into IS NULL")

    def highest_id(self, version: int) -> int:
        """Return the highest id as of a committed version, or 0. It is saved so the next version avoids a full scan."""
        previous_max_df = self._highest_ids.changes(version - 1)
        master_df = (
            self.rows.read(version)
            if previous_max_df.isEmpty()
            else self.rows.changes(version)
        )
        max_id_df = (
            master_df.select("id")
            .union(previous_max_df)
            .selectExpr("greatest(max(id), 0) AS id")
        )
        return self._highest_ids.commit(max_id_df, version).first().id

    def inputs(self, kind: str) -> list[str]:
        """Return the input fingerprints that committed steps recorded for ``kind``, oldest first."""
        inputs_df = self._inputs.read(self.rows.latest_version()).filter(
            F.col("kind") == kind
        )
        return [row.fingerprint for row in sorted(inputs_df.collect())]

    def note_input(self, kind: str, fingerprint: str, version: int) -> None:
        """Record a step's input fingerprint, to detect reprocessing of inputs that have no row ids."""
        self._inputs.commit(
            create_local_df(
                self.rows.spark, [(version, kind, fingerprint)], self._inputs.schema
            ),
            version,
        )

    def _journal(self, name: str, schema: str, *key: str) -> VersionedTable:
        self._journals.append(
            VersionedTable(self.rows.spark, f"{self.folder}/{name}", schema, key)
        )
        return self._journals[-1]
