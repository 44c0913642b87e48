"""The sorted-neighbourhood method (Hernandez and Stolfo, 1995), for duplicates with a mistyped location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.model import FIELDS, LOCATION_COLUMNS
from orgweave.operators.cleaning import filter_non_empty_records
from orgweave.operators.ordering import number_rows
from orgweave.sources.tables import Tables

WINDOW_SIZE = 5
MAX_EDITS = 2

# The sorted rows are processed in pages (window partitions) of this size.
PAGE_ROWS = 4_096


def find_sorted_neighbourhood_pairs(
    master: DataFrame, window_size: int = WINDOW_SIZE, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Find pairs of rows at different locations whose names and addresses are each within ``max_edits``.

    Rows are sorted by address and name, and compared when their ``gap`` is at most ``window_size``. The first
    rows of each page are replicated into the previous page, so no pair is lost at a page boundary.
    """
    page_size = max(PAGE_ROWS, window_size)
    numbered = number_rows(
        filter_non_empty_records(master).select("id", *FIELDS),
        ["address", "entity", "id"],
        "position",
    )
    paged = numbered.selectExpr(
        "position",
        f"struct(id, {', '.join(FIELDS)}) AS own",
        f"explode(sequence((position - {window_size}) DIV {page_size}, position DIV {page_size})) AS page",
    )
    page_window = Window.partitionBy("page").orderBy("position")
    return (
        paged.withColumn(
            "following",
            F.array(
                *[
                    F.lead("own", offset).over(page_window)
                    for offset in range(1, window_size + 1)
                ]
            ),
        )
        .filter(f"page = position DIV {page_size}")
        .selectExpr("own", "posexplode(following) AS (at, other)")
        .filter(
            " OR ".join(f"own.{field} != other.{field}" for field in LOCATION_COLUMNS)
        )
        .selectExpr(
            "own.id AS id_1",
            "other.id AS id_2",
            "at + 1 AS gap",
            f"levenshtein(own.entity, other.entity, {max_edits}) AS entity_distance",
            f"levenshtein(own.address, other.address, {max_edits}) AS address_distance",
        )
        .filter("entity_distance >= 0 AND address_distance >= 0")
    )


@job
def neighbour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates with a mistyped address, city or zip in a single sorted-neighbourhood pass."""
    return find_sorted_neighbourhood_pairs(Tables(spark, data_dir).master())
