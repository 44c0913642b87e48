"""Readers for the input tables, each stored as ``<name>.parquet`` (a single file or a folder of files)."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orgweave.functions.rules import RuleSet
from orgweave.model import EDIT_SCHEMA, FIELDS, MASTER_SCHEMA, SOURCES
from orgweave.runtime import new_work_folder
from orgweave.sources.files import get_path_status, stream_reader
from orgweave.sources.source_files import SourceFiles, source_schema, union_sources

SOURCE_TABLES = [f"org_file{source}" for source in SOURCES]
RAW_COLUMNS = ["raw_name", "raw_address", "raw_city", "raw_zip"]

SCHEMAS = {
    "org_file1": source_schema(1),
    "org_file2": source_schema(2),
    "csv_lines": "file_id bigint, line_no bigint, file_name int, line_text string",
    "incoming_records": (
        "record_id bigint, file_name int, sent_at timestamp, received_at timestamp, "
        "raw_name string, raw_address string, raw_city string, raw_zip string"
    ),
    "master_records": MASTER_SCHEMA,
    "master_edits": EDIT_SCHEMA,
    "pair_reviews": (
        "review_id bigint, id_1 bigint, id_2 bigint, reviewer string, reviewed_at timestamp, is_match boolean"
    ),
    "zip_directory": "zipcode string, city string, state_code string, other_cities array<string>",
    "rewrite_rules": "rule_no bigint, applies_to string, rule_group string, regex string, replacement string",
    "brand_rules": "rule_no bigint, pass_no int, match_kind string, needle string, second_needle string, brand string",
}

# Below this many bytes per core, a Parquet table has too few row groups to use every core.
_SCAN_BYTES_PER_CORE = 32 << 20

_MAX_BROADCAST_BYTES = 8 << 20


@dataclass(frozen=True)
class Tables:
    """Reads the tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table as stored."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning it across all cores if it is too small to split."""
        return self._spread_if_small(self.read(name), [name])

    def read_stream(self, name: str) -> DataFrame:
        """Stream a table's existing files and any that are added later."""
        path = self._path(name)
        if not get_path_status(self.spark, path).is_folder:
            # The file stream source requires a folder or a glob, so match a single file with a glob.
            path = self._path("{" + name + "}")
        return stream_reader(self.spark).schema(SCHEMAS[name]).parquet(path)

    def sources(self, spread: bool = True) -> DataFrame:
        """Read the raw records from all sources, with the four fields and the source number.

        Pass ``spread=False`` to skip repartitioning if there is little per-row work before the next shuffle.
        """
        df = union_sources([self.read(name) for name in SOURCE_TABLES])
        return self._spread_if_small(df, SOURCE_TABLES) if spread else df

    def source_files(self, folder: str | None = None) -> SourceFiles:
        """Export the sources as CSV files under ``folder``, for jobs that take CSV input."""
        sources = [self.read_spread(name) for name in SOURCE_TABLES]
        return SourceFiles.export(
            sources, folder or new_work_folder(self.spark, "sources")
        )

    def feed(self) -> DataFrame:
        """Read the incoming records, renaming raw columns to the common field names. May contain duplicates."""
        return self.read_spread("incoming_records").withColumnsRenamed(
            dict(zip(RAW_COLUMNS, FIELDS))
        )

    def feed_stream(self) -> DataFrame:
        """Return the streaming equivalent of `feed`."""
        return self.read_stream("incoming_records").withColumnsRenamed(
            dict(zip(RAW_COLUMNS, FIELDS))
        )

    def master(self) -> DataFrame:
        """Read the master table produced by previous loads."""
        return self.read("master_records")

    def zip_directory(self) -> DataFrame:
        """Read the zip directory with a broadcast hint, unless it is far larger than expected for five-digit zips."""
        directory = self.read("zip_directory")
        return (
            directory.hint("broadcast")
            if self.size("zip_directory") <= _MAX_BROADCAST_BYTES
            else directory
        )

    def rules(self) -> RuleSet:
        """Load the configured rewrite and brand rules."""
        return RuleSet.from_tables(self.read("rewrite_rules"), self.read("brand_rules"))

    def rewrite_rules(self) -> RuleSet:
        """Load only the configured rewrite rules."""
        return RuleSet.from_tables(self.read("rewrite_rules"))

    def size(self, name: str) -> int:
        """Return a table's size in bytes."""
        return get_path_status(self.spark, self._path(name)).size

    def fingerprint(self, *names: str) -> str:
        """Return a short hash of file metadata that changes when any of the named tables is rewritten."""
        metadata = [
            (self._path(name), *get_path_status(self.spark, self._path(name)))
            for name in names
        ]
        return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _spread_if_small(self, df: DataFrame, names: list[str]) -> DataFrame:
        cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(cores)
            if sum(map(self.size, names)) < cores * _SCAN_BYTES_PER_CORE
            else df
        )
