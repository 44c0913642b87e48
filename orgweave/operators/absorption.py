"""Greedy fuzzy deduplication: process texts in a fixed order, keeping each unless it matches an earlier survivor."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.model import MATCH_THRESHOLD
from orgweave.operators.columns import union_all
from orgweave.operators.ordering import with_previous_values, slice_large_groups
from orgweave.operators.skew import apply_to_groups, apply_to_small_groups
from orgweave.operators.tile_scans import assign_to_leaders, find_first_matches
from orgweave.operators.tiles import scan_tiles, build_cross_join_tiles
from orgweave.runtime import checkpoint_as_table

# Blocks with more texts than this are processed in batches of this size.
MAX_TASK_TEXTS = 10_000

_SORT_COLUMNS = ["rank", "id"]
_DUPLICATE_SCHEMA = "id bigint, survivor_id bigint, score int"


def find_fuzzy_duplicates(items: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Return each duplicate's ``id`` with the ``survivor_id`` and ``score`` of its earliest matching survivor.

    Within a block, items are compared on ``text`` in order of ``rank``, then ``id``. No other pairs are emitted.
    Each batch of a large block is matched against earlier survivors, then its remaining rows are deduplicated.
    """
    items = items.select(*block_keys, *_SORT_COLUMNS, "text")
    small_duplicates, large_blocks = apply_to_small_groups(
        items,
        block_keys,
        MAX_TASK_TEXTS,
        _find_duplicates_in_task,
        _DUPLICATE_SCHEMA,
        min_rows=2,
    )
    if large_blocks is None:
        return small_duplicates
    numbered_df = with_previous_values(
        slice_large_groups(large_blocks, block_keys, _SORT_COLUMNS),
        block_keys,
        _SORT_COLUMNS,
        number="position",
    )
    batched_df = checkpoint_as_table(
        numbered_df.selectExpr(
            *items.columns, f"(position - 1) DIV {MAX_TASK_TEXTS} AS turn"
        )
    )
    duplicate_dfs = [small_duplicates]
    survivors = items.limit(0)
    for batch_index in range(batched_df.agg(F.max("turn")).first()[0] + 1):
        candidates = batched_df.filter(F.col("turn") == batch_index).drop("turn")
        if batch_index:
            duplicate_dfs.append(
                checkpoint_as_table(
                    _match_to_survivors(survivors, candidates, block_keys)
                )
            )
            candidates = _exclude_duplicates(candidates, duplicate_dfs[-1])
        duplicate_dfs.append(
            checkpoint_as_table(
                apply_to_groups(
                    candidates,
                    block_keys,
                    _find_duplicates_in_task,
                    _DUPLICATE_SCHEMA,
                    min_rows=2,
                )
            )
        )
        survivors = checkpoint_as_table(
            survivors.union(_exclude_duplicates(candidates, duplicate_dfs[-1]))
        )
    return union_all(duplicate_dfs)


def _find_duplicates_in_task(
    items: list[tuple[int, int, str]],
) -> Iterator[tuple[int, int, int]]:
    _, ids, texts = zip(*items)
    return (
        (ids[duplicate], ids[survivor], score)
        for survivor, duplicate, score in assign_to_leaders(texts, MATCH_THRESHOLD)
    )


def _match_to_survivors(
    survivors: DataFrame, candidates: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    tiles = build_cross_join_tiles(survivors, candidates, block_keys)
    return (
        scan_tiles(
            tiles,
            lambda texts, split: find_first_matches(texts, split, MATCH_THRESHOLD),
        )
        .groupBy("right.id")
        .agg(
            F.expr("min(struct(left.rank, left.id AS survivor_id, score)) AS earliest")
        )
        .select("id", "earliest.survivor_id", "earliest.score")
    )


def _exclude_duplicates(items: DataFrame, duplicates: DataFrame) -> DataFrame:
    return items.join(duplicates, "id", "left_anti").select(items.columns)
