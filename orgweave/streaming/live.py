"""Helpers for running streaming queries and applying each micro-batch to tables exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orgweave.functions.rules import RuleSet
from orgweave.model import RECORD_COLUMNS
from orgweave.operators.cleaning import clean_and_trim
from orgweave.runtime import default_settings, scratch_space, task_count
from orgweave.sources.versioned import VersionedTable

# State has an entry for every id ever seen, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Callback that takes a micro-batch and the version under which to commit its output.
BatchStep = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class LiveJob:
    """A configured streaming query, with a ``result`` function that reads its current output."""

    stream: DataFrame
    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]

    @classmethod
    def for_each_batch(
        cls,
        stream: DataFrame,
        batch_fn: BatchStep,
        folder: str,
        result: Callable[[], DataFrame],
    ) -> "LiveJob":
        """Create a job that runs ``batch_fn`` on every micro-batch. A replayed batch gets the same version."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space(batch_df.sparkSession):
                batch_fn(batch_df, batch_id + 1)

        return cls(
            stream,
            stream.writeStream.outputMode("update").foreachBatch(process_batch),
            folder,
            result,
        )

    @classmethod
    def upserting(
        cls, updates: DataFrame, key: Sequence[str], folder: str
    ) -> "LiveJob":
        """Create a job that upserts a streaming aggregate by ``key`` into the table ``folder``/current."""
        table = VersionedTable.like(updates, f"{folder}/current", key)
        return cls.for_each_batch(updates, table.commit, folder, table.read)

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query from its checkpoint, with a trigger such as ``processingTime="1 minute"``."""
        writer = self.writer.trigger(**trigger) if trigger else self.writer
        spark = self.stream.sparkSession
        with default_settings(
            spark,
            STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(task_count(spark))},
        ):
            return writer.start(checkpointLocation=f"{self.folder}/progress")

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``, however late duplicates arrive. The shuffle also parallelizes later cleaning."""
    return feed.dropDuplicates(["record_id"])


def clean_feed(feed: DataFrame, rules: RuleSet) -> DataFrame:
    """Apply `deduplicate_feed` and normalize the records to the master's format, keeping ``received_at``."""
    return clean_and_trim(
        deduplicate_feed(feed.select("record_id", "received_at", *RECORD_COLUMNS)),
        rules,
    )
