"""Windowed streaming aggregations for monitoring the feed. A late record updates its window, however old."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.rules import RuleSet
from orgweave.model import SOURCE_COLUMN
from orgweave.operators.cleaning import (
    is_complete,
    standardize_nulls,
    plain_field,
    with_base_name,
)
from orgweave.operators.ordering import top_n_per_group
from orgweave.runtime import new_work_folder
from orgweave.sources.daily_log import DAY_IN_MICROS
from orgweave.sources.tables import Tables
from orgweave.sources.versioned import VersionedTable
from orgweave.streaming.live import LiveJob, deduplicate_feed

TOP_NAMES = 10


def monitor_quality(feed: DataFrame, zip_directory: DataFrame, folder: str) -> LiveJob:
    """Count records that are over a day late, incomplete or have an unknown zip code, per source and hour sent.

    Event time is ``sent_at``, falling back to ``received_at`` when ``sent_at`` is null or later than it.
    """
    records = standardize_nulls(deduplicate_feed(feed)).select(
        SOURCE_COLUMN,
        "received_at",
        F.least("sent_at", "received_at").alias("time"),
        is_complete().alias("is_complete"),
        plain_field("zipcode").alias("zipcode"),
    )
    hourly_metrics = (
        records.join(
            zip_directory.selectExpr("zipcode", "true AS is_listed"), "zipcode", "left"
        )
        .groupBy(SOURCE_COLUMN, F.window("time", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("records"),
            F.expr(
                f"count_if(unix_micros(received_at) - unix_micros(time) > {DAY_IN_MICROS}) AS late_records"
            ),
            F.expr("count_if(NOT is_complete) AS incomplete"),
            F.expr("count_if(is_complete AND is_listed IS NULL) AS unknown_zips"),
        )
    )
    return LiveJob.upserting(hourly_metrics, [SOURCE_COLUMN, "hour_start"], folder)


def rank_weekly_names(
    feed: DataFrame, rules: RuleSet, folder: str, top_n: int = TOP_NAMES
) -> LiveJob:
    """Maintain the ``top_n`` most frequent names without a brand rule per seven-day window, sliding at midnight.

    Counts only increase, so a window's new top N can be computed from its previous top N and the updated counts.
    """
    counts = (
        with_base_name(
            deduplicate_feed(feed.select("record_id", "received_at", "entity")), rules
        )
        .filter(~rules.has_brand("entity"))
        .groupBy(
            F.window("received_at", "7 days", "1 day")["start"].alias("window_start"),
            "entity",
        )
        .agg(F.count("*").alias("records"))
    )
    schema = "window_start timestamp, entity_no int, entity string, records bigint"
    rankings = VersionedTable(
        feed.sparkSession, f"{folder}/leaders", schema, ["window_start", "entity_no"]
    )

    def get_top_names(name_counts: DataFrame) -> DataFrame:
        return top_n_per_group(
            name_counts,
            ["window_start"],
            [F.desc("records"), "entity"],
            top_n,
            "entity_no",
        )

    def update_rankings(batch_df: DataFrame, version: int) -> None:
        candidates = get_top_names(batch_df).unionByName(rankings.read(version - 1))
        latest_counts = candidates.groupBy("window_start", "entity").agg(
            F.max("records").alias("records")
        )
        rankings.commit(get_top_names(latest_counts), version)

    return LiveJob.for_each_batch(counts, update_rankings, folder, rankings.read)


@job
def stream_quality_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute hourly data quality metrics per source: missing fields, unknown zip codes and late records."""
    tables = Tables(spark, data_dir)
    return monitor_quality(
        tables.feed_stream(), tables.zip_directory(), folder or new_work_folder(spark)
    ).catch_up()


@job
def stream_frequent_names(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report the ten most frequent names that have no brand rule yet in each sliding seven-day window."""
    tables = Tables(spark, data_dir)
    return rank_weekly_names(
        tables.feed_stream(), tables.rules(), folder or new_work_folder(spark)
    ).catch_up()
