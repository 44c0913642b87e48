"""Versioned Parquet tables for idempotent batch and streaming writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orgweave.runtime import create_local_df
from orgweave.sources.files import (
    glob_any_of,
    list_committed_folders,
    get_path_status,
    write_records,
)

# Keyed tables compact their changes into one change set (a digest) at this version interval, to keep reads fast.
COMPACT_EVERY = 32
# Rewrite the snapshot only when the digest reaches this fraction of its size, so cost scales with change volume.
COMPACTION_RATIO = 0.25

_DIGEST = "digest"
_CHANGES = "version"
_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table made up of a snapshot and subsequent versioned changes, each in its own folder.

    Commits are atomic: a folder is visible to readers only after its write completes. Rewriting a
    version overwrites it, so replays are idempotent. Write cost depends on the size of the change,
    not of the table. With a ``key``, reads return the latest row per key; without one, they return
    all rows.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()

    @classmethod
    def like(
        cls, df: DataFrame, path: str, key: Sequence[str] = ()
    ) -> "VersionedTable":
        """Return the table at ``path``, using the schema of ``df``."""
        return cls(
            df.sparkSession,
            path,
            ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes),
            key,
        )

    @cached_property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        return max(self._finished(_SNAPSHOT) + self._finished(_CHANGES), default=None)

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as version 0 if the table does not exist."""
        if self.latest_version() is None:
            self._write(df, _SNAPSHOT, 0)

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as the changes for ``version`` and read them back."""
        self._write(df, _CHANGES, version)
        if self.key and version % COMPACT_EVERY == 0:
            self.compact(version - 1)
        return self._scan(_CHANGES, [version]).select(self.columns)

    def changes(self, version: int) -> DataFrame:
        """Return the changes written by ``version``, or an empty DataFrame if it was not committed."""
        return self._scan(_CHANGES, self._finished(_CHANGES, str(version))).select(
            self.columns
        )

    def read(
        self,
        up_to: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table as of version ``up_to`` (default: latest).

        ``prefilter`` can filter rows during the scan, before the snapshot is joined to its changes.
        """
        snapshot, changes_df = self._parts(up_to)
        base_df = prefilter(self._scan(_SNAPSHOT, snapshot).select(self.columns))
        if changes_df is None:
            return base_df
        if self.key and snapshot:
            base_df = base_df.join(changes_df, list(self.key), "left_anti")
        return prefilter(changes_df).unionByName(base_df)

    def compact(self, version: int) -> None:
        """Compact the changes up to ``version`` into a digest, and write a new snapshot if the digest is large.

        Nothing is deleted, so earlier versions remain readable.
        """
        snapshot, changes_df = self._parts(version)
        if changes_df is None or self._finished(_DIGEST, str(version)):
            return
        self._write(changes_df, _DIGEST if snapshot else _SNAPSHOT, version)
        if snapshot and self._size(_DIGEST, version) >= COMPACTION_RATIO * self._size(
            _SNAPSHOT, *snapshot
        ):
            self._write(self.read(version), _SNAPSHOT, version)

    def _parts(self, up_to: int | None) -> tuple[list[int], DataFrame | None]:
        """Return the base snapshot's version, if any, and the current rows from subsequent changes, if any."""

        def find_latest(kind: str, after: int) -> list[int]:
            return [
                v
                for v in self._finished(kind)
                if v > after and (up_to is None or v <= up_to)
            ][-1:]

        snapshot = find_latest(_SNAPSHOT, -1)
        digest = find_latest(_DIGEST, max(snapshot, default=-1))
        compacted_version = max(snapshot + digest, default=-1)
        version_glob = (
            "*" if up_to is None else glob_any_of(range(compacted_version, up_to + 1))
        )
        versions = [
            version
            for version in self._finished(_CHANGES, version_glob)
            if version > compacted_version
        ]
        if not digest and not versions:
            return snapshot, None
        changes_df = self._scan(_CHANGES, versions)
        if digest:
            changes_df = changes_df.union(self._scan(_DIGEST, digest))
        if self.key and len(digest + versions) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc(_CHANGES))
            )
            changes_df = changes_df.withColumn("recency", recency_rank).filter(
                "recency = 1"
            )
        return snapshot, changes_df.select(self.columns)

    def _finished(self, kind: str, version_glob: str = "*") -> list[int]:
        names = list_committed_folders(self.spark, self.path, f"{kind}={version_glob}")
        return sorted(int(name.partition("=")[2]) for name in names)

    def _size(self, kind: str, number: int) -> int:
        return get_path_status(self.spark, f"{self.path}/{kind}={number}").size

    def _write(self, df: DataFrame, kind: str, number: int) -> None:
        write_records(
            df.select(self.columns), f"{self.path}/{kind}={number}", "parquet"
        )

    def _scan(self, kind: str, versions: list[int]) -> DataFrame:
        schema = f"{self.schema}, {kind} bigint"
        if not versions:
            return create_local_df(self.spark, [], schema)
        folders = [f"{self.path}/{kind}={version}" for version in versions]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
