"""Stream history partitioned by day, so a micro-batch reads only the partitions it needs."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orgweave.runtime import create_local_df
from orgweave.sources.files import glob_paths

DAY_IN_MICROS = 24 * 60 * 60 * 1_000_000
DAY_EXPR = f"(micros - pmod(micros, {DAY_IN_MICROS})) DIV {DAY_IN_MICROS}"


@dataclass(frozen=True)
class DailyLog:
    """A log of rows with a ``micros`` timestamp, partitioned by ``day`` and ``version``.

    Replays are idempotent: a micro-batch reads only earlier versions and overwrites only its own partitions.
    """

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, version: int) -> None:
        """Write ``df`` to the log under ``version``."""
        log_df = df.selectExpr(
            *StructType.fromDDL(self.schema).names,
            f"{DAY_EXPR} AS day",
            f"{version} AS version",
        )
        writer = log_df.hint("rebalance", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, "overwrite", ["day", "version"])

    def days(self) -> list[int]:
        """List the existing day partitions, as days since the Unix epoch."""
        return [
            int(folder.rpartition("=")[2])
            for folder in glob_paths(self.spark, f"{self.path}/day=*")
        ]

    def read(self, days: Iterable[int], before_version: int) -> DataFrame:
        """Read the rows for ``days`` from versions earlier than ``before_version``."""
        folders = [
            f"{self.path}/day={day}" for day in set(days).intersection(self.days())
        ]
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, day bigint, version bigint"
        ).option("basePath", self.path)
        return (
            reader.parquet(*folders)
            .filter(F.col("version") < before_version)
            .drop("day", "version")
        )
