"""Streaming jobs that compare each record with a neighbouring record in event time.

A late record can fall between any two earlier ones, so these jobs need a key's full history. Spark's keyed
state would put a hot key's entire history in one task, so it is stored in a log partitioned by day instead. Each
micro-batch reads only its own keys from the days it can affect, and writes only the results that it changes.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.rules import RuleSet
from orgweave.functions.similarity import ratcliff_score
from orgweave.model import (
    FIELDS,
    FIELDS_SCHEMA,
    MATCH_THRESHOLD,
    LOCATION_COLUMNS,
    SOURCE_COLUMN,
    SOURCES,
)
from orgweave.operators.cleaning import filter_non_null_records
from orgweave.operators.ordering import (
    with_previous_values,
    slice_large_groups,
    top_n_per_group,
)
from orgweave.operators.skew import prefilter_by_keys, build_key_prefilter
from orgweave.runtime import checkpoint, new_work_folder
from orgweave.sources.daily_log import DAY_EXPR, DAY_IN_MICROS, DailyLog
from orgweave.sources.tables import Tables
from orgweave.sources.versioned import VersionedTable
from orgweave.streaming.live import LiveJob, clean_feed

_FILING = ["micros", "record_id", "entity"]
_FILING_SCHEMA = "micros bigint, record_id bigint, entity string"
_PLACE_FILING_SCHEMA = f"address string, city string, zipcode string, {_FILING_SCHEMA}"


def flag_name_changes(feed: DataFrame, rules: RuleSet, folder: str) -> LiveJob:
    """Flag complete records whose name has low similarity to the previous name received for the same location.

    The log is read only from the day of a micro-batch's earliest record. A location's last record before that
    time, however old, is either in the latest-record table or in the ``previous`` field of its successor in the log.
    """
    spark = feed.sparkSession
    records = _clean_with_event_time(feed, rules).select(*LOCATION_COLUMNS, *_FILING)
    history = DailyLog(
        spark,
        f"{folder}/history",
        f"{_PLACE_FILING_SCHEMA}, previous struct<{_FILING_SCHEMA}>",
    )
    latest_table = VersionedTable(
        spark, f"{folder}/latest", _PLACE_FILING_SCHEMA, LOCATION_COLUMNS
    )
    schema = "record_id bigint, previous_record_id bigint, previous_entity string, entity string, score int"
    scores_table = VersionedTable(spark, f"{folder}/successions", schema, ["record_id"])
    window_args = (LOCATION_COLUMNS, ["micros", "record_id"])

    def read_history(new_df: DataFrame, version: int) -> DataFrame:
        start = new_df.agg(F.min("micros")).first()[0]
        days = [day for day in history.days() if day >= start // DAY_IN_MICROS]
        recent = history.read(days, version).filter(f"micros >= {start}")
        exploded = recent.select(
            *LOCATION_COLUMNS,
            F.inline(F.array_compact(F.array(F.struct(*_FILING), "previous"))),
        )
        key_filter = build_key_prefilter(new_df, LOCATION_COLUMNS)
        existing = checkpoint(
            key_filter(exploded)
            .union(latest_table.read(version - 1, key_filter))
            .distinct()
        )
        return existing.filter(f"micros >= {start}").union(
            _get_latest_per_place(existing.filter(f"micros < {start}"))
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        new_df = checkpoint(batch_df)
        if new_df.isEmpty():
            return
        df = _union_with_new_flag(
            new_df, read_history(new_df, version) if version > 1 else new_df.limit(0)
        )
        lag_columns = {"previous": F.struct(*_FILING), "follows_new": F.col("is_new")}
        lagged_df = with_previous_values(
            slice_large_groups(df, *window_args), *window_args, lag_columns
        )
        affected_df = checkpoint(lagged_df.filter("is_new OR follows_new"))
        history.append(affected_df, version)
        latest_table.commit(_get_latest_per_place(df).filter("is_new"), version)
        pairs = affected_df.filter("previous IS NOT NULL").selectExpr(
            "record_id",
            "previous.record_id AS previous_record_id",
            "previous.entity AS previous_entity",
            "entity",
        )
        scores_table.commit(
            pairs.withColumn(
                "score", ratcliff_score(pairs.previous_entity, pairs.entity)
            ),
            version,
        )

    return LiveJob.for_each_batch(
        records,
        process_batch,
        folder,
        lambda: scores_table.read().filter(f"score < {MATCH_THRESHOLD}"),
    )


def confirm_records(
    reported: DataFrame,
    confirming: DataFrame,
    rules: RuleSet,
    folder: str,
    tolerance_micros: int = DAY_IN_MICROS,
) -> LiveJob:
    """Match each complete ``reported`` record to the earliest equal ``confirming`` record within the time tolerance.

    This is a forward as-of join: a reported record is sorted at the start of its tolerance window, so the next
    confirming record is its only candidate. A hot key therefore costs a sort rather than an all-pairs comparison.
    """
    claims = _clean_with_event_time(reported, rules).withColumn("is_claim", F.lit(True))
    records = claims.union(
        _clean_with_event_time(confirming, rules).withColumn("is_claim", F.lit(False))
    )
    spark = reported.sparkSession
    history_schema = f"record_id bigint, received_at timestamp, {FIELDS_SCHEMA}, micros bigint, is_claim boolean"
    history = DailyLog(spark, f"{folder}/history", history_schema)
    schema = "record_id bigint, confirmed_by bigint, confirmed_at timestamp"
    confirmations = VersionedTable(
        spark, f"{folder}/confirmations", schema, ["record_id"]
    )
    window_args = (FIELDS, [F.desc("sorted_at"), "is_claim", F.desc("record_id")])
    tolerance_days = math.ceil(tolerance_micros / DAY_IN_MICROS)

    def read_history(new_df: DataFrame, version: int) -> DataFrame:
        # Look back twice the tolerance: once for claims a new record can confirm, once more for their other candidates.
        batch_days = new_df.selectExpr(DAY_EXPR).distinct().collect()
        days = {
            day + offset
            for [day] in batch_days
            for offset in range(-2 * tolerance_days, tolerance_days + 1)
        }
        return prefilter_by_keys(history.read(days, version), new_df, FIELDS)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        new_df = checkpoint(batch_df.drop(SOURCE_COLUMN))
        history.append(new_df, version)
        df = _union_with_new_flag(
            new_df, read_history(new_df, version) if version > 1 else new_df.limit(0)
        )
        df = df.withColumn(
            "sorted_at", F.expr(f"micros - if(is_claim, {tolerance_micros}, 0)")
        )
        lead_columns = {
            "next": F.expr(
                "if(is_claim, NULL, struct(record_id, received_at, micros, is_new))"
            )
        }
        affected_df = (
            with_previous_values(
                slice_large_groups(df, *window_args), *window_args, lead_columns
            )
            .withColumn(
                "next",
                F.expr(f"if(next.micros <= micros + {tolerance_micros}, next, NULL)"),
            )
            .filter("is_claim AND (is_new OR next.is_new)")
            .selectExpr(
                "record_id",
                "next.record_id AS confirmed_by",
                "next.received_at AS confirmed_at",
            )
        )
        confirmations.commit(affected_df, version)

    return LiveJob.for_each_batch(records, process_batch, folder, confirmations.read)


def _clean_with_event_time(feed: DataFrame, rules: RuleSet) -> DataFrame:
    return filter_non_null_records(clean_feed(feed, rules)).withColumn(
        "micros", F.unix_micros("received_at")
    )


def _get_latest_per_place(df: DataFrame) -> DataFrame:
    return top_n_per_group(
        df, LOCATION_COLUMNS, [F.desc("micros"), F.desc("record_id")], 1, "age"
    ).drop("age")


def _union_with_new_flag(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return new_df.withColumn("is_new", F.lit(True)).unionByName(
        existing_df.withColumn("is_new", F.lit(False))
    )


@job
def stream_name_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flag each record whose name has low similarity to the previous name for the same location."""
    tables = Tables(spark, data_dir)
    return flag_name_changes(
        tables.feed_stream(), tables.rules(), folder or new_work_folder(spark)
    ).catch_up()


@job
def stream_source_confirmations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """For each record from source 1, report whether source 2 has a matching record within one day."""
    tables = Tables(spark, data_dir)
    reported, confirming = (
        tables.feed_stream().filter(f"{SOURCE_COLUMN} = {source}") for source in SOURCES
    )
    return confirm_records(
        reported, confirming, tables.rules(), folder or new_work_folder(spark)
    ).catch_up()
