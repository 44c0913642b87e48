"""Publish the master as a catalog table, partitioned and bucketed for lookups by state, city and zip."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.catalog import job
from orgweave.model import MASTER_COLUMNS
from orgweave.runtime import new_work_folder
from orgweave.sources.tables import Tables

UNKNOWN_STATE = "UNKNOWN"
BUCKET_KEY = ("city", "zipcode")

# Each bucket has a file in each of about 50 state partitions, so this yields files of about 100 MB.
_BYTES_PER_BUCKET = 5 << 30
_MIN_BUCKETS = 4


def publish_by_state(
    master: DataFrame, zip_directory: DataFrame, table: str, path: str, buckets: int
) -> DataFrame:
    """Overwrite ``table`` at ``path``, partitioned by ``state_code`` and bucketed by city and zip.

    Rows are shuffled by output partition and bucket to keep the file count low. Unlike a repartition,
    the rebalance hint lets multiple tasks write a skewed bucket.
    """
    states = zip_directory.select("zipcode", "state_code")
    (
        master.join(states, "zipcode", "left")
        .fillna({"state_code": UNKNOWN_STATE})
        .withColumn("bucket", F.pmod(F.hash(*BUCKET_KEY), F.lit(buckets)))
        .hint("rebalance", "state_code", "bucket")
        .select(*MASTER_COLUMNS, "state_code")
        .write.partitionBy("state_code")
        .bucketBy(buckets, *BUCKET_KEY)
        .sortBy(*BUCKET_KEY)
        .saveAsTable(
            table, "parquet", "overwrite", path=path, partitionOverwriteMode="static"
        )
    )
    return master.sparkSession.table(table)


@job
def publish_master_by_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Look up each master row's state by zip and publish the result as the ``master_by_state`` table."""
    tables = Tables(spark, data_dir)
    buckets = max(
        _MIN_BUCKETS, math.ceil(tables.size("master_records") / _BYTES_PER_BUCKET)
    )
    path = f"{folder or new_work_folder(spark)}/master_by_state"
    return publish_by_state(
        tables.master(), tables.zip_directory(), "master_by_state", path, buckets
    )
