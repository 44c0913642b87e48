"""Screen incoming records with a Bloom filter and find their nearest master rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.text import first_word
from orgweave.model import FIELDS
from orgweave.operators.bloom import (
    BLOOM_SCHEMA,
    build_bloom_filter,
    probe_bloom_filter,
)
from orgweave.operators.cleaning import filter_non_null_records
from orgweave.operators.ordering import top_n_per_group
from orgweave.operators.routing import clean_incoming_records
from orgweave.operators.skew import skew_safe_join, prefilter_by_keys
from orgweave.operators.tile_scans import nearest_partners
from orgweave.operators.tiles import scan_tiles, build_cross_join_tiles
from orgweave.runtime import checkpoint, new_work_folder
from orgweave.sources.files import read_records, write_records
from orgweave.sources.tables import Tables

CANDIDATES_SHOWN = 3

_HOUSE_KEYS = ["zipcode", "house"]
_CONTENT_COLUMNS = ["zipcode", "entity", "address"]


def find_nearest_rows(
    records: DataFrame, master: DataFrame, count: int = CANDIDATES_SHOWN
) -> DataFrame:
    """Return the ``count`` nearest master rows with the same zip and house number for each cleaned record.

    ``distance`` is the sum of the name and address edit distances; ties go to the lower id. Duplicate
    records are compared once, and each tile emits only its local nearest neighbours.
    """
    records = checkpoint(_with_house_number(records, "record_id"))
    filtered_master = prefilter_by_keys(
        _with_house_number(master, "id"), records, _HOUSE_KEYS
    )
    select_exprs = [*_HOUSE_KEYS, "id", "array(entity, address) AS texts"]
    targets = top_n_per_group(
        filtered_master, _CONTENT_COLUMNS, ["id"], count, "copy_no"
    ).selectExpr(*select_exprs)
    probes = (
        records.withColumn("id", F.lit(None).cast("bigint"))
        .selectExpr(*select_exprs)
        .distinct()
    )

    pairs = scan_tiles(
        build_cross_join_tiles(probes, targets, _HOUSE_KEYS),
        partial(nearest_partners, count=count),
        "texts",
    )
    nearest_per_tile = pairs.selectExpr(
        "zipcode",
        "left.texts[0] AS entity",
        "left.texts[1] AS address",
        "right.id AS master_id",
        "levenshtein(left.texts[0], right.texts[0]) + levenshtein(left.texts[1], right.texts[1]) AS distance",
    )
    nearest = top_n_per_group(
        nearest_per_tile,
        _CONTENT_COLUMNS,
        ["distance", "master_id"],
        count,
        "candidate_no",
    )
    return skew_safe_join(records, nearest, _CONTENT_COLUMNS).select(
        "record_id", "candidate_no", "master_id", "distance"
    )


def write_bloom_filter(master: DataFrame, path: str) -> None:
    """Write a Bloom filter of the master's records. It takes a few bytes per row and contains no record text."""
    write_records(
        build_bloom_filter(filter_non_null_records(master), FIELDS), path, "parquet"
    )


def screen(records: DataFrame, bloom_filter_path: str) -> DataFrame:
    """Flag each complete, cleaned record with ``maybe_known``; false means it is definitely not in the master."""
    bloom_filter = read_records(
        records.sparkSession, bloom_filter_path, BLOOM_SCHEMA, "parquet"
    )
    return probe_bloom_filter(
        filter_non_null_records(records), FIELDS, bloom_filter, "maybe_known"
    )


def _with_house_number(records: DataFrame, id_column: str) -> DataFrame:
    return records.dropna(subset=_CONTENT_COLUMNS).select(
        id_column, *_CONTENT_COLUMNS, first_word("address").alias("house")
    )


@job
def top_master_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three nearest master rows per incoming record for a data steward, even if street spellings differ."""
    tables = Tables(spark, data_dir)
    return find_nearest_rows(
        clean_incoming_records(tables.feed(), tables.rules()), tables.master()
    )


@job
def approx_known_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Screen incoming records against a Bloom filter of the master, so definitely new ones can skip the lookup."""
    tables = Tables(spark, data_dir)
    path = f"{folder or new_work_folder(spark)}/summary"
    write_bloom_filter(tables.master(), path)
    return screen(clean_incoming_records(tables.feed(), tables.rules()), path).select(
        "record_id", "maybe_known"
    )
