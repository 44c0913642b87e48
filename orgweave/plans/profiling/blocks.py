"""Profile block sizes per blocking key, which determine the cost of a matching run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.functions.rules import RuleSet
from orgweave.model import LOCAL_NAME_COLUMNS, LOCATION_COLUMNS
from orgweave.operators.cleaning import clean, filter_non_null_records
from orgweave.operators.columns import pair_count, size_class, explode_grouping_keys
from orgweave.sources.tables import Tables

BLOCKING_KEYS = {
    "place": LOCATION_COLUMNS,
    "name": LOCAL_NAME_COLUMNS,
    "zip": ["zipcode"],
}
PERCENTILES = (25, 50, 75, 90, 99)


def compute_block_sizes(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the ``size`` of every block of complete, cleaned records for each ``blocking`` key."""
    keys = filter_non_null_records(clean(records, rules)).select(
        explode_grouping_keys(BLOCKING_KEYS, "blocking")
    )
    return keys.groupBy("blocking", "key").agg(F.count("*").alias("size")).drop("key")


def compute_size_histogram(block_sizes: DataFrame) -> DataFrame:
    """Count blocks, rows and pairwise comparisons per ``size_class``, the size rounded down to a power of two."""
    return block_sizes.groupBy("blocking", size_class("size")).agg(
        F.count("*").alias("blocks"),
        F.sum("size").alias("row_count"),
        F.sum(pair_count("size")).alias("pairs"),
        F.max("size").alias("largest"),
    )


def compute_size_quantiles(block_sizes: DataFrame) -> DataFrame:
    """Return the block size at each of the `PERCENTILES`, weighted by record count.

    N records produce fewer than sqrt(2N) distinct block sizes, so the counts per size stay small
    and the quantiles are exact.
    """
    blocking_window = Window.partitionBy("blocking")
    return (
        block_sizes.groupBy("blocking", "size")
        .agg(F.sum("size").alias("members"))
        .withColumn("so_far", F.sum("members").over(blocking_window.orderBy("size")))
        .withColumn("records", F.sum("members").over(blocking_window))
        .withColumn("percentile", F.expr(f"explode(array{PERCENTILES})"))
        .filter("100 * so_far >= percentile * records")
        .groupBy("blocking", "percentile")
        .agg(F.min("size").alias("block_size"), F.max("records").alias("records"))
    )


@job
def block_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the block size distribution and the number of pairwise comparisons per blocking key."""
    tables = Tables(spark, data_dir)
    return compute_size_histogram(compute_block_sizes(tables.sources(), tables.rules()))


@job
def approx_block_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record-weighted block size percentiles per blocking key."""
    tables = Tables(spark, data_dir)
    return compute_size_quantiles(compute_block_sizes(tables.sources(), tables.rules()))
