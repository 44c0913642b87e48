"""Record linkage and clustering of master rows that refer to the same organisation.

Two rows with the same city and zip code are linked if they have the same address and similar names, or
the same name and similar addresses with the same house number.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.functions.text import first_word
from orgweave.model import FIELDS
from orgweave.operators.components import connected_components, map_to_components
from orgweave.operators.fuzzy_join import find_spanning_pairs, fuzzy_self_join
from orgweave.operators.skew import skew_safe_join
from orgweave.runtime import checkpoint

_BLOCK_KEYS = ["zipcode", "city", "shared_text", "house"]


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Deduplicate records to avoid repeated comparisons, keeping the lowest id of each as ``node``."""
    return checkpoint(
        df.groupBy(*FIELDS).agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )


def with_node_id(df: DataFrame, records: DataFrame) -> DataFrame:
    """Add each row's ``node`` from the output of `deduplicate_records`, falling back to the row's own id."""
    duplicates = records.filter("copies > 1").drop("copies")
    return skew_safe_join(df, duplicates, FIELDS, "left").select(
        *df.columns, F.coalesce("node", "id").alias("node")
    )


def find_scored_links(records: DataFrame) -> DataFrame:
    """Return all links between records from `deduplicate_records`, as ``id_1``, ``id_2`` and ``score``."""
    return fuzzy_self_join(_build_blocking_items(records), _BLOCK_KEYS).selectExpr(
        "left.id AS id_1", "right.id AS id_2", "score"
    )


def find_linked_components(
    records: DataFrame, settled: DataFrame | None = None
) -> DataFrame:
    """Return the ``component`` of each linked ``node``. ``settled`` records are not compared with each other."""
    pairs = find_spanning_pairs(
        _build_blocking_items(records),
        _BLOCK_KEYS,
        None if settled is None else _build_blocking_items(settled),
    )
    return connected_components(
        pairs.selectExpr("left.id AS id_1", "right.id AS id_2", "zipcode"),
        near=["zipcode"],
    )


def cluster_rows(df: DataFrame) -> DataFrame:
    """Add a ``cluster_id`` to each row: the lowest id in its connected component."""
    records = deduplicate_records(df)
    nodes = with_node_id(df, records).withColumnRenamed("node", "cluster_id")
    return map_to_components(nodes, "cluster_id", find_linked_components(records))


def _build_blocking_items(records: DataFrame) -> DataFrame:
    """Emit one row per record and link type, so that both link types share a single shuffle."""
    return records.withColumn("own_house", first_word("address")).selectExpr(
        "zipcode",
        "city",
        "node AS id",
        "stack(2, address, NULL, entity, entity, own_house, address) AS (shared_text, house, text)",
    )
