"""Joins and per-group operations that tolerate data skew, where one key has a large share of all rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.runtime import (
    arrow_batch,
    arrow_schema,
    checkpoint,
    checkpoint_and_count,
    task_count,
)

# Only hashes and counts are broadcast (at most 24 bytes per row), and only after checking the row count.
MAX_BROADCAST_ROWS = 2_000_000

# Number of rows per output batch from Python tasks.
OUTPUT_BATCH_ROWS = 10_000

GROUP_SIZE = "_group_size"
_KEY_HASH = "_key_hash"

# Takes a group's rows as sorted tuples and returns the output rows as tuples.
GroupFunction = Callable[[list[tuple]], Iterable[tuple]]


class SizeSplit(NamedTuple):
    """Rows split into small and large groups; ``large`` is None if there are no large groups.

    ``small_tasks`` is the number of tasks needed for the small groups, and ``all_tasks`` the number needed
    for pairwise comparison within every group.
    """

    small: DataFrame
    large: DataFrame | None
    small_tasks: int
    all_tasks: int


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` table with few rows per key.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a
    shuffle. ``lookup`` is usually an aggregate on the same keys, which does not. Adding the key hash to
    the join keys forces a separate shuffle on each side, and lets the sort compare numbers instead of strings.
    """
    key_hash = F.xxhash64(*keys).alias(_KEY_HASH)
    return (
        df.select("*", key_hash)
        .join(lookup.select("*", key_hash), [_KEY_HASH, *keys], how)
        .drop(_KEY_HASH)
    )


def prefilter_by_keys(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Prefilter a large table during its scan, before joining it to a small batch.

    The result is a superset of the rows of ``df`` whose keys occur in ``batch_df``. If there are too many
    keys to broadcast, all rows are returned and the downstream join does the filtering.
    """
    return build_key_prefilter(batch_df, keys)(df)


def build_key_prefilter(
    batch_df: DataFrame, keys: Sequence[Column | str]
) -> Callable[[DataFrame], DataFrame]:
    """Return the `prefilter_by_keys` filter as a function that can be reused across tables."""
    hashes, hash_count = checkpoint_and_count(
        batch_df.select(F.xxhash64(*keys).alias(_KEY_HASH)).distinct()
    )
    if hash_count > MAX_BROADCAST_ROWS:
        return lambda df: df
    return lambda df: df.join(
        F.broadcast(hashes), F.xxhash64(*keys) == F.col(_KEY_HASH), "left_semi"
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], limit: int, **extra_counts: Column
) -> SizeSplit:
    """Split ``df`` into small groups, guaranteed to have at most ``limit`` rows, and large groups.

    Rows of large groups include ``GROUP_SIZE`` and any ``extra_counts``. Group sizes are computed
    by key hash with partial aggregation, so a skewed group is never shuffled to a single task.
    ``all_tasks`` assumes that each row of a large group is compared with every chunk of ``limit`` rows in it.
    """
    key_hash = F.xxhash64(*keys).alias(_KEY_HASH)
    aggs = {
        GROUP_SIZE: F.count("*"),
        "_load": F.count("*") * F.ceil(F.count("*") / limit),
    } | extra_counts
    group_stats = df.groupBy(key_hash).agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    # Aggregate all small groups into a single row with a null key.
    large_group_key = F.when(F.col(GROUP_SIZE) > limit, F.col(_KEY_HASH)).alias(
        _KEY_HASH
    )
    sizes = checkpoint(
        group_stats.groupBy(large_group_key).agg(
            *[F.sum(name).alias(name) for name in aggs]
        )
    )
    small_load = F.when(F.isnull(_KEY_HASH), F.col("_load"))
    [(large_group_count, *loads)] = sizes.agg(
        F.count(_KEY_HASH), F.sum(small_load), F.sum("_load")
    ).collect()
    task_counts = [task_count(df.sparkSession, load or 0) for load in loads]
    if large_group_count == 0:
        return SizeSplit(df, None, *task_counts)
    large_sizes = (
        sizes.drop("_load")
        .dropna()
        .hint("broadcast" if large_group_count <= MAX_BROADCAST_ROWS else "merge")
    )
    hashed = df.select("*", key_hash)
    return SizeSplit(
        *(
            hashed.join(large_sizes, _KEY_HASH, how).drop(_KEY_HASH)
            for how in ("left_anti", "inner")
        ),
        *task_counts,
    )


def apply_to_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    limit: int,
    func: GroupFunction,
    schema: str,
    min_rows: int = 1,
) -> tuple[DataFrame, DataFrame | None]:
    """Run `apply_to_groups` on every group with at most ``limit`` rows.

    Also returns the rows of larger groups (None if there are none), for the caller to process with joins.
    """
    small_groups, large_groups, num_tasks, _ = split_by_group_size(df, keys, limit)
    return apply_to_groups(small_groups, keys, func, schema, min_rows, num_tasks), (
        None if large_groups is None else large_groups.drop(GROUP_SIZE)
    )


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupFunction,
    schema: str,
    min_rows: int = 1,
    num_tasks: int | None = None,
) -> DataFrame:
    """Run a sequential algorithm on each group. All groups must be small.

    ``func`` receives a group's non-key columns and returns tuples matching ``schema``. Only one shuffle is
    needed, however many iterations it runs. Groups with fewer than ``min_rows`` rows are filtered out in the JVM.
    """
    row_struct = F.struct(*[name for name in df.columns if name not in keys])
    groups = (
        df.repartition(num_tasks or task_count(df.sparkSession), *keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(row_struct)).alias("members"))
        .filter(F.size("members") >= min_rows)
    )
    output_schema = arrow_schema(schema)

    def iter_output_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            members = list(
                zip(
                    *(
                        column.to_pylist()
                        for column in batch["members"].values.flatten()
                    )
                )
            )
            offsets = batch["members"].offsets.to_pylist()
            for start, end in zip(offsets, offsets[1:]):
                yield from func(members[start:end])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in batched(iter_output_rows(batches), OUTPUT_BATCH_ROWS):
            yield arrow_batch(output_rows, output_schema)

    return groups.select("members").mapInArrow(process_batches, schema)
