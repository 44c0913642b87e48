"""The master build pipeline: source files -> cleaned staging table -> four batches -> master table.

For each source, the batches contain:

1. records that are the only one at their location;
2. exact duplicates, reduced to one record each;
3. the matcher's survivors among non-duplicate records that share a location;
4. the matcher's survivors among non-duplicate records that share a name, city and zip code.

In both batches 3 and 4, the matcher compares the first two names at a location and drops the remaining
candidates there; `lost_records` reports the dropped records.
"""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.rules import RuleSet
from orgweave.model import (
    LOCAL_NAME_COLUMNS,
    MASTER_COLUMNS,
    MASTER_SCHEMA,
    MATCH_THRESHOLD,
    LOCATION_COLUMNS,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    STAGE_SCHEMA,
)
from orgweave.operators.cleaning import (
    from_stage,
    standardize_nulls,
    to_stage,
    trim_fields,
)
from orgweave.operators.columns import union_all
from orgweave.operators.first_pairs import Policy, keep_second, survivors
from orgweave.operators.record_classes import (
    candidates,
    count_copies,
    leading_unrepeated,
    repeated,
)
from orgweave.runtime import (
    checkpoint,
    checkpoint_as_table,
    get_shared_folder,
    new_work_folder,
)
from orgweave.sources.files import (
    list_committed_folders,
    read_records,
    require_disjoint_paths,
    write_records,
    write_table,
)
from orgweave.sources.source_files import SourceFiles
from orgweave.sources.tables import SOURCE_TABLES, Tables

BATCH_NUMBERS = (1, 2, 3, 4)


@dataclass(frozen=True)
class BuildPaths:
    """Output paths for the Parquet staging table, the CSV batches and the CSV master. Each is overwritten."""

    stage: str
    batches: str
    master: str


def build_master(
    spark: SparkSession,
    sources: SourceFiles,
    rules: RuleSet,
    paths: BuildPaths,
    policy: Policy = keep_second,
    threshold: int = MATCH_THRESHOLD,
) -> DataFrame:
    """Run the full build and return the master table, read back from storage.

    When two names score at least ``threshold``, the survivorship ``policy`` chooses which to keep.
    Every step overwrites its output, so a build that failed at any point can safely be rerun.
    """
    require_disjoint_paths(spark, astuple(paths), sources.paths)
    stage = store_stage(sources.read(spark), rules, paths.stage)
    write_batches(stage, paths.batches, policy, threshold, reread=False)
    # Cleaned text has no line breaks, so multiline CSV parsing is unnecessary.
    write_records(
        count_occurrences(
            read_records(spark, paths.batches, RECORD_SCHEMA, multi_line=False)
        ),
        paths.master,
    )
    return read_records(spark, paths.master, MASTER_SCHEMA, multi_line=False)


def store_stage(records: DataFrame, rules: RuleSet, path: str) -> DataFrame:
    """Clean raw records, write them to ``path`` as Parquet and return the written table."""
    return write_table(to_stage(records, rules), path)


def select_batches(
    stage: DataFrame,
    policy: Policy = keep_second,
    threshold: int = MATCH_THRESHOLD,
    reread: bool = True,
) -> DataFrame:
    """Return the trimmed records of all four batches, each with its ``batch_no``.

    A single ranking by location yields both batch 1 and the candidates for batch 3, so it is checkpointed,
    partitioned by batch. Batches 2-4 are also checkpointed unless ``reread`` is False, in which case they
    are computed lazily and each should be read only once.
    """
    counted = checkpoint(count_copies(from_stage(stage)))
    by_location = _with_batch_no(
        leading_unrepeated(counted, LOCATION_COLUMNS), "if(is_alone, 1, 3)"
    )
    by_location = checkpoint_as_table(by_location, partitionBy="batch_no")
    match_candidates = union_all(
        [
            by_location.filter("batch_no = 3"),
            _with_batch_no(candidates(counted, LOCAL_NAME_COLUMNS), "4"),
        ]
    )
    matched = survivors(
        match_candidates,
        ["batch_no", *LOCATION_COLUMNS],
        "entity",
        policy=policy,
        threshold=threshold,
    )
    remaining_batches = union_all(
        [
            _with_batch_no(repeated(counted), "2"),
            matched.select("batch_no", *RECORD_COLUMNS),
        ]
    )
    if reread:
        remaining_batches = checkpoint_as_table(
            remaining_batches, partitionBy="batch_no"
        )
    batches = union_all(
        [by_location.filter("batch_no = 1"), remaining_batches.filter("batch_no > 1")]
    )
    return trim_fields(batches.select("batch_no", *RECORD_COLUMNS))


def write_batches(
    stage: DataFrame,
    path: str,
    policy: Policy = keep_second,
    threshold: int = MATCH_THRESHOLD,
    reread: bool = True,
) -> DataFrame:
    """Write the four batches to ``path`` as CSV and return them with their ``batch_no``.

    The first batch overwrites the directory, so a retry does not duplicate any batch.
    Set ``reread`` to False if the returned DataFrame will not be read.
    """
    batches = select_batches(stage, policy, threshold, reread)
    for batch_no in BATCH_NUMBERS:
        mode = "overwrite" if batch_no == BATCH_NUMBERS[0] else "append"
        write_records(
            batches.filter(f"batch_no = {batch_no}").select(RECORD_COLUMNS),
            path,
            "csv",
            mode,
        )
    return batches


def count_occurrences(batch_rows: DataFrame) -> DataFrame:
    """Return one master row per distinct record, with its occurrence count and a unique positive surrogate key."""
    counted = batch_rows.groupBy(*RECORD_COLUMNS).agg(
        F.count("*").alias("count_occurrences")
    )
    return counted.withColumn("id", F.monotonically_increasing_id() + 1).select(
        MASTER_COLUMNS
    )


@job
def master_build(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build a deduplicated master table with ids and occurrence counts from both sources."""
    tables = Tables(spark, data_dir)
    folder = folder or new_work_folder(spark)
    paths = BuildPaths(f"{folder}/stage", f"{folder}/batches", f"{folder}/master")
    return build_master(spark, tables.source_files(), tables.rules(), paths)


@job
def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both source files under common column names and convert missing-value placeholders to null."""
    return standardize_nulls(Tables(spark, data_dir).source_files().read(spark))


@job
def stage_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Clean and stage every source row, keeping the name and address from before and after the rules are applied."""
    tables = Tables(spark, data_dir)
    stage_name = _stage_name(tables)
    path = f"{folder}/{stage_name}" if folder else new_work_folder(spark, stage_name)
    return store_stage(tables.source_files().read(spark), tables.rules(), path)


@job
def export_batches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the four batches to one directory, reusing the staging table for these sources or creating it."""
    staging_dir = folder or get_shared_folder(spark)
    stage_name = _stage_name(Tables(spark, data_dir))
    if committed := list_committed_folders(spark, staging_dir, f"{stage_name}*"):
        stage = read_records(
            spark, f"{staging_dir}/{committed[0]}", STAGE_SCHEMA, "parquet"
        )
    else:
        stage = stage_records(spark, data_dir, staging_dir)
    return write_batches(stage, f"{folder or new_work_folder(spark)}/batches")


def _with_batch_no(records: DataFrame, batch_expr: str) -> DataFrame:
    """Select the record columns and a ``batch_no`` computed from the SQL expression ``batch_expr``."""
    return records.selectExpr(f"{batch_expr} AS batch_no", *RECORD_COLUMNS)


def _stage_name(tables: Tables) -> str:
    """Derive the staging table name from a fingerprint of its inputs, so a stale table is never reused."""
    return "stage-" + tables.fingerprint(*SOURCE_TABLES, "rewrite_rules", "brand_rules")
