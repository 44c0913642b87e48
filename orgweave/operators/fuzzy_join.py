"""Text similarity joins within blocks, with exact results for blocks of any size.

Inputs contain the blocking keys, the non-empty ``text`` to compare, and any pass-through columns, such
as an ``id``. Results contain the blocking keys, the two items as structs ``left`` and
``right``, and their Ratcliff-Obershelp ``score``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.model import MATCH_THRESHOLD
from orgweave.operators import tile_scans
from orgweave.operators.columns import compute_once
from orgweave.operators.tiles import (
    scan_tiles,
    build_cross_join_tiles,
    build_self_join_tiles,
)

# The ids of a pair, in ascending order.
ORDERED_IDS = (
    "least(left.id, right.id) AS id_1",
    "greatest(left.id, right.id) AS id_2",
)


def fuzzy_self_join(
    items: DataFrame, block_keys: Sequence[str], min_score: int = MATCH_THRESHOLD
) -> DataFrame:
    """Return all pairs within a block that score at least ``min_score``, with the smaller text first."""
    return fuzzy_join_tiles(build_self_join_tiles(items, block_keys), min_score)


def fuzzy_join_tiles(tiles: DataFrame, min_score: int = MATCH_THRESHOLD) -> DataFrame:
    """Like `fuzzy_self_join`, but for items that are already tiled."""
    return scan_tiles(tiles, partial(tile_scans.similar_pairs, min_score=min_score))


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    min_score: int = MATCH_THRESHOLD,
    by_words: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Return all left-right pairs within a block that score at least ``min_score``, with the left text first.

    ``by_words`` also includes pairs that have the same words or where one starts with the other, regardless of score.
    Set ``stored`` to skip checkpointing when the inputs are already materialised.
    """
    similarity_scan = partial(tile_scans.similar_pairs, left_first=True)
    scan = partial(
        tile_scans.alike_names if by_words else similarity_scan, min_score=min_score
    )
    return scan_tiles(build_cross_join_tiles(left, right, block_keys, stored), scan)


def find_spanning_pairs(
    items: DataFrame,
    block_keys: Sequence[str],
    existing_items: DataFrame | None = None,
    min_score: int = MATCH_THRESHOLD,
) -> DataFrame:
    """Return a subset of the `fuzzy_self_join` pairs with the same connectivity, which is enough for clustering.

    ``existing_items`` are compared with ``items`` but not with each other.
    """
    tiles = build_self_join_tiles(items, block_keys)
    if existing_items is not None:
        tiles = tiles.unionByName(
            build_cross_join_tiles(items, existing_items, block_keys)
        )
    return scan_tiles(tiles, partial(tile_scans.spanning_pairs, min_score=min_score))


def levenshtein_join_tiles(
    tiles: DataFrame, min_score: int = MATCH_THRESHOLD
) -> DataFrame:
    """Return all pairs within a tile whose normalised Levenshtein similarity is at least ``min_score`` percent.

    Instead of a score, the result has the Levenshtein ``distance`` and the ``longer`` length used to normalise it.
    Unedited characters form a common subsequence, so the tile prefilter is valid here too.
    """
    candidates = scan_tiles(
        tiles, partial(tile_scans.plausible_pairs, min_score=min_score)
    )
    metrics = {
        "distance": F.levenshtein("left.text", "right.text"),
        "longer": F.greatest(F.length("left.text"), F.length("right.text")),
    }
    return compute_once(candidates.drop("score"), metrics).filter(
        f"100 * distance <= {100 - min_score} * longer"
    )


def find_best_match(
    queries: DataFrame, targets: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Return the ``id`` and ``score`` of the best target for each distinct, non-empty ``text`` in ``queries``.

    The query is the first argument to the scorer, ties go to the lowest id, and queries whose block has
    no target are omitted. Both sides are deduplicated before comparison.
    """
    queries = queries.select(
        *block_keys, F.lit(None).cast("bigint").alias("id"), "text"
    ).distinct()
    targets = targets.groupBy(*block_keys, "text").agg(F.min("id").alias("id"))
    best_per_tile = scan_tiles(
        build_cross_join_tiles(queries, targets, block_keys), tile_scans.best_partners
    )
    return best_per_tile.groupBy(*block_keys, F.col("left.text").alias("text")).agg(
        F.expr("min_by(right.id, struct(-score, right.id)) AS id"),
        F.max("score").alias("score"),
    )
