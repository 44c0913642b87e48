"""Find likely duplicates among master rows at the same location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.model import MATCH_THRESHOLD, LOCATION_COLUMNS, SOURCE_COLUMN
from orgweave.operators.bundles import (
    bundle_and_tile,
    explode_row_pairs,
    with_self_pairs,
)
from orgweave.operators.cleaning import filter_non_empty_records
from orgweave.operators.fuzzy_join import (
    levenshtein_join_tiles,
    fuzzy_join,
    fuzzy_join_tiles,
)
from orgweave.runtime import checkpoint
from orgweave.sources.tables import Tables


def build_place_items(master: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the location, id, name (as ``text``) and ``extra_columns`` of the non-empty master rows."""
    return filter_non_empty_records(master).selectExpr(
        *LOCATION_COLUMNS, "id", "entity AS text", *extra_columns
    )


def find_similar_pairs(
    master: DataFrame, min_score: int = MATCH_THRESHOLD
) -> DataFrame:
    """Return same-location pairs with Ratcliff-Obershelp name similarity >= ``min_score``, lower id first."""
    names, tiles = bundle_and_tile(build_place_items(master), LOCATION_COLUMNS)
    return explode_row_pairs(
        with_self_pairs(fuzzy_join_tiles(tiles, min_score), names, score="100")
    )


def find_levenshtein_pairs(
    master: DataFrame, min_score: int = MATCH_THRESHOLD
) -> DataFrame:
    """Like `find_similar_pairs`, but using Levenshtein ``distance`` and a normalised 0-100 ``similarity``."""
    names, tiles = bundle_and_tile(build_place_items(master), LOCATION_COLUMNS)
    pairs = with_self_pairs(
        levenshtein_join_tiles(tiles, min_score),
        names,
        distance="0",
        longer="length(text)",
    )
    return explode_row_pairs(pairs).selectExpr(
        "id_1", "id_2", "distance", "100 * (1 - distance / longer) AS similarity"
    )


def link_one_to_one(master: DataFrame) -> DataFrame:
    """Link mutual best matches between sources 1 and 2. Each non-empty row appears once, linked or unmatched.

    Ties go to the lowest id, so among exact duplicates only that row can be linked.
    """
    records = build_place_items(master, SOURCE_COLUMN).filter(
        f"{SOURCE_COLUMN} IN (1, 2)"
    )
    names = checkpoint(
        records.groupBy(*LOCATION_COLUMNS, "text", SOURCE_COLUMN).agg(
            F.min("id").alias("id")
        )
    )
    left, right = (
        names.filter(f"{SOURCE_COLUMN} = {source}").drop(SOURCE_COLUMN)
        for source in (1, 2)
    )
    explode_ids_expr = "explode(array(link.id_1, link.id_2)) AS id"
    links = (
        fuzzy_join(left, right, LOCATION_COLUMNS)
        .selectExpr(
            "struct(100 - score AS shortfall, left.id AS id_1, right.id AS id_2) AS link"
        )
        .selectExpr(explode_ids_expr, "link")
        .groupBy("id")
        .agg(F.min("link").alias("link"))
        .groupBy("link")
        .count()
        .filter("count = 2")
        .selectExpr(
            explode_ids_expr, "link.id_2 AS partner", "100 - link.shortfall AS score"
        )
    )
    return (
        records.join(links, "id", "left")
        .filter(f"{SOURCE_COLUMN} = 1 OR score IS NULL")
        .selectExpr(
            f"if({SOURCE_COLUMN} = 1, id, NULL) AS id_1",
            f"if({SOURCE_COLUMN} = 1, partner, id) AS id_2",
            "score",
        )
    )


@job
def all_pairs_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the likely duplicates among all names at a location, not only the first two."""
    return find_similar_pairs(Tables(spark, data_dir).master())


@job
def levenshtein_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the likely duplicates at each location by Levenshtein similarity."""
    return find_levenshtein_pairs(Tables(spark, data_dir).master())


@job
def link_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the master rows of the two sources one to one where they describe the same organisation."""
    return link_one_to_one(Tables(spark, data_dir).master())
