"""Approximate distinct counts and overlaps using mergeable sketches. Data is scanned once; only sketches are shuffled."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.model import LOCATION_COLUMNS, SOURCE_COLUMN
from orgweave.operators.cleaning import (
    clean_locations,
    clean_and_trim,
    filter_non_null_records,
)
from orgweave.operators.columns import total, union_all, pad_with_labels
from orgweave.runtime import new_work_folder
from orgweave.sources.tables import SOURCE_TABLES, Tables
from orgweave.sources.versioned import VersionedTable

ALL_SOURCES = 0
ALL_AREAS = "ALL"

# Log2 of the sketch sizes. The standard errors are about 0.8% (HLL) and 0.4% (Theta).
_HLL_BITS = 14
_THETA_BITS = 16


class AreaSketches:
    """HyperLogLog sketches of names and locations per source and zip area, persisted per batch."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{SOURCE_COLUMN} int, zip_area string, records bigint, entities binary, places binary, delivery string"
        self._table = VersionedTable(spark, folder, schema)

    def add(self, records: DataFrame, batch_id: str) -> None:
        """Append sketches of the cleaned ``records`` with no null fields. No-op if ``batch_id`` was already added."""
        latest_version = self._table.latest_version() or 0
        if (
            latest_version
            and not self._table.read().filter(F.col("delivery") == batch_id).isEmpty()
        ):
            return
        sketches = (
            filter_non_null_records(records)
            .groupBy(SOURCE_COLUMN, F.substring("zipcode", 1, 1).alias("zip_area"))
            .agg(
                F.count("*").alias("records"),
                F.hll_sketch_agg("entity", _HLL_BITS).alias("entities"),
                F.hll_sketch_agg(F.xxhash64(*LOCATION_COLUMNS), _HLL_BITS).alias(
                    "places"
                ),
            )
        )
        self._table.commit(
            sketches.withColumn("delivery", F.lit(batch_id)), latest_version + 1
        )

    def estimates(self) -> DataFrame:
        """Return row counts and distinct estimates across batches, with totals under `ALL_SOURCES` and `ALL_AREAS`."""
        with_totals = (
            self._table.read()
            .withColumn(
                SOURCE_COLUMN, F.explode(F.array(SOURCE_COLUMN, F.lit(ALL_SOURCES)))
            )
            .withColumn("zip_area", F.explode(F.array("zip_area", F.lit(ALL_AREAS))))
        )
        distinct_aggs = [
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("entities", "places")
        ]
        return (
            pad_with_labels(
                with_totals,
                [(ALL_SOURCES, ALL_AREAS)],
                f"{SOURCE_COLUMN} int, zip_area string",
            )
            .groupBy(SOURCE_COLUMN, "zip_area")
            .agg(total("records").alias("records"), *distinct_aggs)
        )


def estimate_overlaps(locations: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the union and intersection sizes of the locations in each pair of tables using Theta sketches."""
    non_empty = " AND ".join(f"{field} != ''" for field in LOCATION_COLUMNS)
    sketch = F.theta_sketch_agg(F.xxhash64(*LOCATION_COLUMNS), _THETA_BITS).alias(
        "sketch"
    )
    sketches = union_all(
        df.filter(non_empty).agg(sketch, F.lit(name).alias("name"))
        for name, df in locations.items()
    )
    table_pairs = F.array(
        *[
            F.array(F.lit(left), F.lit(right))
            for left, right in combinations(sorted(locations), 2)
        ]
    )
    return (
        sketches.withColumn("pair", F.explode(table_pairs))
        .filter("array_contains(pair, name)")
        .groupBy(F.expr("pair[0] AS table_1"), F.expr("pair[1] AS table_2"))
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("sketch", _THETA_BITS)).alias(
                "places_either"
            ),
            F.theta_sketch_estimate(F.theta_intersection_agg("sketch")).alias(
                "places_both"
            ),
        )
    )


@job
def approx_distinct_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct names and locations per source and zip area, using sketches that support incremental loads."""
    tables = Tables(spark, data_dir)
    sketches = AreaSketches(spark, folder or new_work_folder(spark))
    sketches.add(
        clean_and_trim(tables.sources(), tables.rules()),
        tables.fingerprint(*SOURCE_TABLES),
    )
    return sketches.estimates()


@job
def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise location overlap between the sources, the feed and the master."""
    tables = Tables(spark, data_dir)
    rules = tables.rewrite_rules()
    sources = tables.sources()
    raw = {
        name: sources.filter(f"{SOURCE_COLUMN} = {source_id}")
        for source_id, name in enumerate(SOURCE_TABLES, 1)
    }
    locations = {
        name: clean_locations(df, rules)
        for name, df in (raw | {"incoming_records": tables.feed()}).items()
    }
    return estimate_overlaps(locations | {"master_records": tables.master()})
