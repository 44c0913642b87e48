"""DataFrame and column helpers shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.runtime import create_local_df


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns like ``withColumns``, but evaluate expensive expressions only once.

    Predicate pushdown inlines projected expressions into the filter, which would evaluate every cleaning
    rule or Python scoring UDF twice. The optimizer does not do this for generator output, so the values
    are wrapped in a single-row generator that acts as an optimization barrier.
    """
    generator = F.inline(F.array(F.struct(*columns.values()))).alias(
        *[f"_new_{name}" for name in columns]
    )
    select_exprs = {name: f"`{name}`" for name in df.columns} | {
        name: f"_new_{name} AS {name}" for name in columns
    }
    return df.select("*", generator).selectExpr(*select_exprs.values())


def explode_grouping_keys(
    keys: Mapping[str, Sequence[Column | str]], label_col: str
) -> Column:
    """Generate one row per grouping key, with its name in ``label_col`` and its string values in ``key``.

    Grouping by both columns aggregates over multiple keys with one scan and one shuffle.
    """
    key_structs = [
        F.struct(F.lit(name).alias(label_col), F.array(*values).alias("key"))
        for name, values in keys.items()
    ]
    return F.inline(F.array(*key_structs))


def pad_with_labels(
    df: DataFrame, labels: Iterable[Sequence], schema: str
) -> DataFrame:
    """Append one null-padded row per label so that labels with no data still appear in reports."""
    return df.unionByName(
        create_local_df(df.sparkSession, labels, schema), allowMissingColumns=True
    )


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 instead of null if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def pair_count(size_col: str) -> Column:
    """Return the number of unordered pairs in a group, given its row count in ``size_col``."""
    return F.expr(f"{size_col} * ({size_col} - 1) DIV 2")


def size_class(size_col: str) -> Column:
    """Round the positive value in ``size_col`` down to a power of two, aliased as ``size_class``."""
    return F.expr(f"shiftleft(1L, length(bin({size_col})) - 1) AS size_class")
