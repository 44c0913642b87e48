"""Running totals over groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_prefix_sum(
    df: DataFrame, group_col: str, bucket: Column, order_col: str, amount: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each group, ordered by ``bucket``, then ``order_col``.

    Sums are computed within each bucket, then offset by the totals of the preceding buckets. With about as many
    buckets as rows per bucket, both windows' partitions grow with the square root of the largest group's size.
    """
    df = df.withColumn("part", bucket)
    bucket_window = Window.partitionBy(group_col).orderBy("part")
    offsets_df = (
        df.groupBy(group_col, "part")
        .agg(F.sum(amount).alias("part_total"))
        .select(
            group_col,
            "part",
            (F.sum("part_total").over(bucket_window) - F.col("part_total")).alias(
                "carried"
            ),
        )
    )
    row_window = (
        Window.partitionBy(group_col, "part")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = F.col("carried") + F.sum(amount).over(row_window) - amount
    return (
        df.join(offsets_df, [group_col, "part"])
        .withColumn("before", prefix_sum)
        .drop("part", "carried")
    )
