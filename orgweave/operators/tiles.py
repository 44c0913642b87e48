"""Pairwise comparison within blocks of any size, by splitting them into tiles of bounded size.

A *block* is the set of rows that share a blocking key, such as a location. A *tile* is one row that holds
a bounded, sorted array of a block's ``items`` and the ``split`` index between its left and right sides. If
all items are on the left, they are compared with each other; otherwise left is compared with right.

A small block is one tile. A large block is hash-partitioned into chunks, and each pair of chunks forms
exactly one tile, which distributes the work across the cluster without missing any pair. Pairs are
generated inside the task that scans a tile; only those the scan returns are materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.operators.skew import GROUP_SIZE, OUTPUT_BATCH_ROWS, split_by_group_size
from orgweave.runtime import checkpoint, task_count

# Upper limit on the average number of items on one side of a tile.
TILE_SIDE = 1_000

# The same limit for scans without a prefilter, which score every pair and are much slower.
UNFILTERED_TILE_SIDE = 200

# Takes a tile's values and split index; returns (left index, right index, score) for each selected pair.
Scan = Callable[[list, int], Iterable[tuple[int, int, int]]]

_CHUNK_COLUMNS = ["left_chunk", "right_chunk"]
_HAS_BOTH_SIDES = "split > 0 AND split < size(items)"


def build_single_tiles(
    items: DataFrame, block_keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Build tiles like `build_self_join_tiles`, for blocks that are known to fit in one tile each."""
    return _group_into_tiles(
        _tag_join_side(items, block_keys), block_keys, num_partitions
    ).filter("split > 1")


def build_self_join_tiles(
    items: DataFrame,
    block_keys: Sequence[str],
    prefiltered: bool = True,
    chunk_size: int | None = None,
) -> DataFrame:
    """Build tiles that cover each pair of ``items`` in a block exactly once.

    ``chunk_size`` overrides the default number of items per tile side.
    """
    chunk_size = chunk_size or (TILE_SIDE if prefiltered else UNFILTERED_TILE_SIDE)
    small_blocks, large_blocks, _, num_partitions = split_by_group_size(
        _tag_join_side(items, block_keys), block_keys, chunk_size
    )
    if large_blocks is None:
        return build_single_tiles(items, block_keys, num_partitions)
    chunked = _replicate_across_chunks(
        large_blocks, GROUP_SIZE, GROUP_SIZE, chunk_size
    ).selectExpr(
        *block_keys, "item", "own > other", "least(own, other)", "greatest(own, other)"
    )
    tiles = _group_chunks_into_tiles(small_blocks, chunked, block_keys, num_partitions)
    return tiles.filter(
        f"if(left_chunk = right_chunk, split > 1, {_HAS_BOTH_SIDES})"
    ).drop(*_CHUNK_COLUMNS)


def build_cross_join_tiles(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    materialized: bool = False,
) -> DataFrame:
    """Build tiles that pair each ``left`` item with each ``right`` item in its block exactly once.

    Both sides must have the same columns. They are read several times, so they are checkpointed
    unless already ``materialized``.
    """
    tagged = _tag_join_side(left, block_keys).union(
        _tag_join_side(right.select(left.columns), block_keys, is_right=True)
    )
    tagged = tagged if materialized else checkpoint(tagged)
    small_blocks, large_blocks, _, num_partitions = split_by_group_size(
        tagged, block_keys, TILE_SIDE, right_size=F.count_if("is_right")
    )
    if large_blocks is None:
        return _group_into_tiles(small_blocks, block_keys, num_partitions).filter(
            _HAS_BOTH_SIDES
        )
    own_size_expr = f"if(is_right, right_size, {GROUP_SIZE} - right_size)"
    two_sided_blocks = large_blocks.filter(f"{own_size_expr} < {GROUP_SIZE}")
    replicated = _replicate_across_chunks(
        two_sided_blocks, own_size_expr, f"{GROUP_SIZE} - {own_size_expr}", TILE_SIDE
    )
    chunked = replicated.selectExpr(
        *block_keys,
        "item",
        "is_right",
        "if(is_right, other, own)",
        "if(is_right, own, other)",
    )
    return (
        _group_chunks_into_tiles(small_blocks, chunked, block_keys, num_partitions)
        .filter(_HAS_BOTH_SIDES)
        .drop(*_CHUNK_COLUMNS)
    )


def scan_tiles(tiles: DataFrame, scan: Scan, field: str = "text") -> DataFrame:
    """Run ``scan`` on one ``field`` of each tile's items.

    Returns the blocking keys, the ``left`` and ``right`` items and the ``score`` of each selected pair.
    """
    block_keys = tiles.columns[:-2]
    schema = tiles.selectExpr(
        *block_keys, "items[0] AS left", "items[0] AS right", "split AS score"
    ).schema

    def iter_pairs(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int]]:
        values = batch["items"].values.field(field).to_pylist()
        offsets = batch["items"].offsets.to_pylist()
        for tile_idx, split in enumerate(batch["split"].to_pylist()):
            start = offsets[tile_idx]
            for left, right, score in scan(
                values[start : offsets[tile_idx + 1]], split
            ):
                yield tile_idx, start + left, start + right, score

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch["items"].values
            for pairs in batched(iter_pairs(batch), OUTPUT_BATCH_ROWS):
                tile_idx, left, right, score = np.array(pairs, dtype=np.int32).T
                columns = [
                    *(batch[name].take(tile_idx) for name in block_keys),
                    items.take(left),
                    items.take(right),
                    score,
                ]
                yield pa.record_batch(
                    columns, names=[*block_keys, "left", "right", "score"]
                )

    return tiles.mapInArrow(scan_batches, schema)


def _tag_join_side(
    items: DataFrame, block_keys: Sequence[str], is_right: bool = False
) -> DataFrame:
    item_fields = ", ".join(name for name in items.columns if name not in block_keys)
    return items.selectExpr(
        *block_keys, f"struct({item_fields}) AS item", f"{is_right} AS is_right"
    )


def _replicate_across_chunks(
    df: DataFrame, own_size_expr: str, other_size_expr: str, chunk_size: int
) -> DataFrame:
    """Hash each item to its ``own`` chunk and replicate it for every ``other`` chunk it must be compared with.

    A large block may be concentrated in a few files, so it is repartitioned before its items are replicated.
    """
    return df.repartition(task_count(df.sparkSession), "item").selectExpr(
        "*",
        f"pmod(xxhash64(item), ceil(({own_size_expr}) / {chunk_size})) AS own",
        f"explode(sequence(0, ceil(({other_size_expr}) / {chunk_size}) - 1)) AS other",
    )


def _group_chunks_into_tiles(
    small_blocks: DataFrame,
    chunked: DataFrame,
    block_keys: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    return _group_into_tiles(
        small_blocks.withColumns(dict.fromkeys(_CHUNK_COLUMNS, F.lit(0))).union(
            chunked
        ),
        [*block_keys, *_CHUNK_COLUMNS],
        num_partitions,
    )


def _group_into_tiles(
    tagged: DataFrame, tile_keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Aggregate the items into one row per tile.

    Tiles are small in bytes but expensive to process, so the partition count is fixed rather than left to AQE.
    """
    return (
        tagged.repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.expr("sort_array(collect_list(struct(is_right, item))).item AS items"),
            F.expr("cast(count_if(NOT is_right) AS int) AS split"),
        )
    )
