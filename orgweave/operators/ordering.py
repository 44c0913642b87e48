"""Row numbers, running totals and lagged values over ordered data that is too large for one task.

A window function processes a whole group in one task. Here the rows are range-partitioned into slices.
Each slice is processed independently, and one summary row per slice carries state across slice boundaries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgweave.operators.skew import GROUP_SIZE, split_by_group_size
from orgweave.runtime import checkpoint, create_local_df

# Groups up to this size use a regular window function.
MAX_WINDOW_ROWS = 200_000

Order = Sequence[Column | str]

_SLICE = "_slice"
_POSITION = "_position"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, count: int, rank_col: str
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {count}")


def number_rows(df: DataFrame, order_by: Order, number_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1, sorted by ``order_by``, which should have no ties."""
    numbered, _ = _number_sliced_rows(df, order_by, number_col, F.lit(0))
    return numbered.select(*df.columns, number_col)


def number_rows_with_cumulative_share(
    df: DataFrame, order_by: Order, number_col: str, weight_col: str, share_col: str
) -> DataFrame:
    """Like `number_rows`, but also add ``share_col``: the running sum of ``weight_col`` divided by its total."""
    numbered, total_weight = _number_sliced_rows(
        df, order_by, number_col, F.col(weight_col)
    )
    running_window = (
        Window.partitionBy(_SLICE)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_weight = F.col("_weight_before") + F.sum(weight_col).over(running_window)
    return numbered.select(
        *df.columns,
        number_col,
        F.try_divide(running_weight, F.lit(total_weight)).alias(share_col),
    )


def slice_large_groups(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Prepare ``df`` for `with_previous_values` by range-partitioning groups that are too large for a window."""
    small_groups, large_groups, *_ = split_by_group_size(df, keys, MAX_WINDOW_ROWS)
    small_groups = small_groups.selectExpr("*", f"-1 AS {_SLICE}", f"0L AS {_POSITION}")
    return (
        small_groups
        if large_groups is None
        else small_groups.unionByName(
            _range_partition(large_groups.drop(GROUP_SIZE), [*keys, *order_by])
        )
    )


def with_previous_values(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_exprs: Mapping[str, Column] | None = None,
    number: str | None = None,
) -> DataFrame:
    """Add columns computed from the preceding rows in each row's group.

    Each entry in ``value_exprs`` adds the last non-null value of an expression over those rows, and
    ``number`` names an optional 1-based row number column. ``sliced`` must come from `slice_large_groups`
    with the same keys and ordering, though it may have been filtered since.
    """
    value_exprs = value_exprs or {}
    last_value_aggs = [
        F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION))).alias(name)
        for name, value in value_exprs.items()
    ]
    summaries = (
        sliced.filter(f"{_SLICE} >= 0")
        .groupBy(*keys, _SLICE)
        .agg(F.count("*").alias("_rows"), *last_value_aggs)
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_state = summaries.select(
        *keys,
        _SLICE,
        F.struct(
            F.sum("_rows").over(preceding_slices).alias("_rows"),
            *[
                F.last(name, ignorenulls=True).over(preceding_slices).alias(name)
                for name in value_exprs
            ],
        ).alias("_carried"),
    )

    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    preceding_rows = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    new_columns = {
        name: F.coalesce(
            F.last(value, ignorenulls=True).over(preceding_rows), f"_carried.{name}"
        )
        for name, value in value_exprs.items()
    }
    if number:
        new_columns[number] = F.row_number().over(slice_window) + F.zeroifnull(
            "_carried._rows"
        )
    return (
        sliced.join(carried_state, [*keys, _SLICE], "left")
        .withColumns(new_columns)
        .drop("_carried")
    )


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Split ``df`` into sorted slices. Range boundaries are sampled, so a checkpoint keeps them stable across reads."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_columns = {
        _SLICE: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_columns))


def _number_sliced_rows(
    df: DataFrame, order_by: Order, number_col: str, weight: Column
) -> tuple[DataFrame, int]:
    """Return the sliced rows, with their row number and the weight of preceding slices, and the total weight.

    Only one row per partition is collected and broadcast.
    """
    sliced = _range_partition(df, order_by)
    aggs = (
        F.min(_POSITION).alias("start"),
        F.count("*").alias("size"),
        F.sum(weight).alias("weight"),
    )
    slice_stats = sorted(sliced.groupBy(_SLICE).agg(*aggs).collect())
    first_numbers = accumulate((stats.size for stats in slice_stats), initial=1)
    weight_offsets = list(
        accumulate((stats.weight for stats in slice_stats), initial=0)
    )
    offsets = create_local_df(
        df.sparkSession,
        [
            (stats[_SLICE], first_number - stats.start, weight_offset)
            for stats, first_number, weight_offset in zip(
                slice_stats, first_numbers, weight_offsets
            )
        ],
        f"{_SLICE} int, _shift bigint, _weight_before bigint",
    )
    numbered = sliced.join(F.broadcast(offsets), _SLICE).withColumn(
        number_col, F.expr(f"{_POSITION} + _shift")
    )
    return numbered, weight_offsets[-1]
