"""Iteratively canonicalize spelling variants to their longest form until no variants remain."""

from pyspark.sql import DataFrame, SparkSession

from orgweave.catalog import job
from orgweave.model import LOCATION_COLUMNS
from orgweave.operators.absorption import find_fuzzy_duplicates
from orgweave.operators.cleaning import filter_non_empty_records
from orgweave.operators.record_links import deduplicate_records, with_node_id
from orgweave.operators.skew import skew_safe_join
from orgweave.operators.unification import unify_names_and_addresses
from orgweave.sources.tables import Tables


def assign_survivors(master: DataFrame) -> DataFrame:
    """Map each non-empty row to the ``survivor_id`` that represents it at its location, with their similarity ``score``.

    Rows are processed by descending name length, then by id. A row survives unless it is similar to an earlier
    survivor. Exact duplicates inherit the result of the one with the lowest id, so only that row is compared.
    """
    rows = filter_non_empty_records(master)
    records = deduplicate_records(rows)
    items = records.selectExpr(
        *LOCATION_COLUMNS, "-length(entity) AS rank", "node AS id", "entity AS text"
    )
    fuzzy_duplicates = find_fuzzy_duplicates(items, LOCATION_COLUMNS).withColumnRenamed(
        "id", "node"
    )
    return skew_safe_join(
        with_node_id(rows, records), fuzzy_duplicates, ["node"], "left"
    ).selectExpr(
        "id",
        "coalesce(survivor_id, node) AS survivor_id",
        "coalesce(score, 100) AS score",
    )


@job
def repeat_survivorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the longer of similar names at a location until no two survivors are similar, without dropping rows."""
    return assign_survivors(Tables(spark, data_dir).master())


@job
def alternate_names_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize names and addresses in alternating passes until no further variants are found."""
    return unify_names_and_addresses(
        filter_non_empty_records(Tables(spark, data_dir).master())
    )
