"""Bundle rows with identical text so duplicates are compared once, then expand matches to id pairs in the JVM."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.operators.skew import GROUP_SIZE, split_by_group_size
from orgweave.operators.tiles import build_self_join_tiles, build_single_tiles
from orgweave.runtime import checkpoint

# Texts with more rows than this are salted into multiple bundles to distribute their pairs across tasks.
MAX_BUNDLE_ROWS = 200


def bundle_and_tile(
    items: DataFrame, block_keys: Sequence[str], screened: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Group items (``id``, ``text``) into bundles and return them with their tiles (see `build_self_join_tiles`).

    A bundle holds one ``text`` within a block and the sorted ``ids`` that share it. Blocks of up to
    `MAX_BUNDLE_ROWS` rows, usually the vast majority, are bundled and tiled in a single shuffle. Only larger
    blocks are recounted and checkpointed.
    """
    small_blocks, large_blocks, num_partitions, _ = split_by_group_size(
        items, block_keys, MAX_BUNDLE_ROWS
    )
    bundles = _collect_ids(
        small_blocks.repartition(num_partitions, *block_keys), block_keys
    )
    tiles = build_single_tiles(bundles, block_keys, num_partitions)
    if large_blocks is None:
        return bundles, tiles
    large_block_bundles = checkpoint(
        _build_bounded_bundles(large_blocks.drop(GROUP_SIZE), block_keys)
    )
    return bundles.unionByName(large_block_bundles), tiles.unionByName(
        build_self_join_tiles(large_block_bundles, block_keys, screened)
    )


def with_self_pairs(
    pairs: DataFrame, bundles: DataFrame, **exact_match_metrics: str
) -> DataFrame:
    """Return the ``left`` and ``right`` ids of bundle ``pairs``, plus a self-pair for each multi-row bundle.

    Self-pairs have a null ``right``. ``exact_match_metrics`` maps each metric column to keep to the SQL
    expression for its value on identical texts.
    """
    self_pairs = bundles.filter("size(ids) > 1").selectExpr(
        "ids", "NULL", *exact_match_metrics.values()
    )
    return pairs.selectExpr(
        "left.ids AS left", "right.ids AS right", *exact_match_metrics
    ).union(self_pairs)


def build_row_pair_count_sql() -> str:
    """Return SQL that counts the row pairs represented by one output row of `with_self_pairs`."""
    return "if(right IS NULL, size(left) * (size(left) - 1) DIV 2, size(left) * size(right))"


def explode_row_pairs(pairs: DataFrame) -> DataFrame:
    """Explode the output of `with_self_pairs` into one row per id pair, with the lower id as ``id_1``."""
    metric_cols = pairs.columns[2:]
    return (
        pairs.selectExpr("*", "posexplode(left) AS (at, one)")
        .selectExpr(
            *metric_cols, "one", "explode(coalesce(right, slice(left, 1, at))) AS other"
        )
        .selectExpr(
            "least(one, other) AS id_1", "greatest(one, other) AS id_2", *metric_cols
        )
    )


def _build_bounded_bundles(items: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    small_groups, large_groups, *_ = split_by_group_size(
        items, [*block_keys, "text"], MAX_BUNDLE_ROWS
    )
    salted_df = small_groups.withColumn("bundle", F.lit(0))
    if large_groups is not None:
        salt = F.pmod(F.xxhash64("id"), F.ceil(F.col(GROUP_SIZE) / MAX_BUNDLE_ROWS))
        salted_df = salted_df.unionByName(
            large_groups.withColumn("bundle", salt).drop(GROUP_SIZE)
        )
    return _collect_ids(salted_df, [*block_keys, "bundle"]).drop("bundle")


def _collect_ids(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    return items.groupBy(*keys, "text").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
