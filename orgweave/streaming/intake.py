"""Streaming ingestion jobs that stage, count and deduplicate incoming records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.rules import RuleSet
from orgweave.model import FIELDS, RECORD_COLUMNS, SOURCE_COLUMN, SOURCES
from orgweave.operators.cleaning import clean, clean_and_trim, filter_non_null_records
from orgweave.runtime import new_work_folder
from orgweave.sources.files import make_folder
from orgweave.sources.source_files import SourceFiles
from orgweave.sources.tables import Tables
from orgweave.streaming.live import LiveJob, clean_feed, deduplicate_feed


def stage_feed(feed: DataFrame, rules: RuleSet, folder: str) -> LiveJob:
    """Append cleaned records to ``folder``/stage as Parquet. The file sink's log ensures exactly-once writes."""
    records = clean(
        deduplicate_feed(
            feed.select("record_id", SOURCE_COLUMN, "received_at", *FIELDS)
        ),
        rules,
    )
    path = f"{folder}/stage"
    writer = records.writeStream.format("parquet").option("path", path)
    return LiveJob(
        records,
        writer,
        folder,
        lambda: feed.sparkSession.read.schema(records.schema).parquet(path),
    )


def count_records(records: DataFrame, rules: RuleSet, folder: str) -> LiveJob:
    """Maintain a running count (``copies``) of each complete, cleaned record per source."""
    counts = (
        filter_non_null_records(clean_and_trim(records, rules))
        .groupBy(*RECORD_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    return LiveJob.upserting(counts, RECORD_COLUMNS, folder)


def track_first_seen(feed: DataFrame, rules: RuleSet, folder: str) -> LiveJob:
    """Group complete records by cleaned content, tracking each group's first record, last arrival time and count."""
    first_seen_df = (
        filter_non_null_records(clean_feed(feed, rules))
        .groupBy(*FIELDS)
        .agg(
            F.min(F.struct("received_at", "record_id", SOURCE_COLUMN)).alias("first"),
            F.max("received_at").alias("last_received_at"),
            F.count("*").alias("records"),
        )
        .selectExpr(
            *FIELDS,
            "first.record_id AS first_record_id",
            f"first.{SOURCE_COLUMN}",
            "first.received_at AS first_received_at",
            "last_received_at",
            "records",
        )
    )
    return LiveJob.upserting(first_seen_df, FIELDS, folder)


@job
def stream_stage_incoming(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Clean new records as they arrive and append each to the staging table exactly once."""
    tables = Tables(spark, data_dir)
    return stage_feed(
        tables.feed_stream(), tables.rules(), folder or new_work_folder(spark)
    ).catch_up()


@job
def stream_csv_folders(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    drop: SourceFiles | None = None,
) -> DataFrame:
    """Watch a drop folder per source and keep a running count of every distinct cleaned record.

    The stream is seeded with the source tables, exported as CSV to ``folder``/exported. The ``drop`` folders
    are treated as read-only. They default to ``folder``/drop/source_<number>, with one record per line.
    """
    tables = Tables(spark, data_dir)
    folder = folder or new_work_folder(spark)
    drop = drop or SourceFiles(
        [make_folder(spark, f"{folder}/drop/source_{number}") for number in SOURCES]
    )
    records = (
        tables.source_files(f"{folder}/exported")
        .read_stream(spark)
        .union(drop.read_stream(spark))
    )
    return count_records(records, tables.rules(), folder).catch_up()


@job
def stream_first_seen(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the live feed by cleaned content, keeping the earliest record in each group."""
    tables = Tables(spark, data_dir)
    return track_first_seen(
        tables.feed_stream(), tables.rules(), folder or new_work_folder(spark)
    ).catch_up()
