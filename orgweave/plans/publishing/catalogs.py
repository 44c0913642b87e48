"""Catalogs that aggregate master records across sources by location and by business name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.model import FIELDS, LOCATION_COLUMNS, SOURCE_COLUMN, SOURCES
from orgweave.operators.cleaning import filter_non_empty_records
from orgweave.operators.columns import total
from orgweave.sources.tables import Tables


def catalog_places(master: DataFrame) -> DataFrame:
    """Return one row per location with its names, occurrences per source and most frequent name.

    Rows are pre-aggregated by name, so a task processes only one row per name in a location's output.
    """
    source_filters = {
        f"occurrences_{source}": F.col(SOURCE_COLUMN) == source for source in SOURCES
    }
    name_counts = (
        filter_non_empty_records(master)
        .groupBy(*FIELDS)
        .agg(
            F.sum("count_occurrences").alias("occurrences"),
            *[
                total("count_occurrences", is_source).alias(name)
                for name, is_source in source_filters.items()
            ],
        )
    )
    return name_counts.groupBy(*LOCATION_COLUMNS).agg(
        F.sort_array(F.collect_list("entity")).alias("entities"),
        *[F.sum(name).alias(name) for name in source_filters],
        F.expr(
            "min_by(entity, struct(-occurrences, -length(entity), entity)) AS main_entity"
        ),
    )


def catalog_entities(master: DataFrame, zip_directory: DataFrame) -> DataFrame:
    """Return one row per name with its location count, sources, states and most frequent location.

    Only sources and states are collected into sets, and both have low cardinality.
    """
    locations = (
        filter_non_empty_records(master)
        .groupBy(*FIELDS)
        .agg(
            F.sum("count_occurrences").alias("loads"),
            F.collect_set(SOURCE_COLUMN).alias("sources"),
        )
        .join(zip_directory.select("zipcode", "state_code"), "zipcode", "left")
    )
    entries = locations.groupBy("entity").agg(
        F.count("*").alias("places"),
        F.sum("loads").alias("occurrences"),
        F.expr("sort_array(array_distinct(flatten(collect_set(sources)))) AS sources"),
        F.expr("sort_array(collect_set(state_code)) AS states"),
        F.expr("min(struct(-loads, zipcode, city, address)) AS main"),
    )
    return entries.withColumns(
        {f"main_{field}": F.col(f"main.{field}") for field in LOCATION_COLUMNS}
    ).drop("main")


@job
def place_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both sources into one row per location with all its business names."""
    return catalog_places(Tables(spark, data_dir).master())


@job
def entity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both sources into one row per business name with its location count, states and primary address."""
    tables = Tables(spark, data_dir)
    return catalog_entities(tables.master(), tables.zip_directory())
