"""Base classes for streaming jobs: query startup, checkpoint recovery and deduplication."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from marketlens.sources.workspace import temporary_copy

# State never expires, so keep it on disk and checkpoint changelogs instead of full snapshots.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that writes micro-batches to tables under a single output directory.

    Spark replays an unfinished batch with the same batch ID, and the tables skip IDs they have
    already committed. A stopped job therefore resumes without losing or duplicating rows.
    The checkpoint and tables must stay in sync: to start from scratch, use a new directory.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the stream to write, filtering rows and pruning columns to minimize the scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Write one prepared micro-batch to the tables, identified by ``load_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume. Run every ``interval`` (e.g. "1 minute") or, if unset, until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"batch{batch_id}")
            )
            .trigger(**trigger)
            .start(
                checkpointLocation=f"{self.folder}/checkpoints/{type(self).__name__}"
            )
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        query = self.start(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


class StatefulJob(StreamJob):
    """A job that tracks previous batches in Spark's state store and writes only the changes.

    State never expires. It is stored in RocksDB unless the session configures another provider.
    """

    @abstractmethod
    def apply_new(self, batch_df: DataFrame, load_id: str) -> None:
        """Write the new rows or deltas produced by one micro-batch."""

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Evaluate the batch exactly once, as state must be updated even if the tables skip it."""
        with temporary_copy(self.spark, batch_df, "new-rows") as materialized_df:
            self.apply_new(materialized_df, load_id)

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume, then restore the session config, since the query keeps its own copy."""
        unset_keys = [
            key for key in _STATE_SETTINGS if self.spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            self.spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            return super().start(*streams, interval=interval)
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)


class DistinctRowsJob(StatefulJob):
    """A job that deduplicates rows across batches, no matter how late the duplicates arrive."""

    @abstractmethod
    def rows(self, *streams: DataFrame) -> DataFrame:
        """Return the stream before deduplication."""

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Keep only the distinct rows first seen in the current batch.

        ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
        combines them map-side. The timestamp is fixed per batch and does not change on replay.
        """
        df = self.rows(*streams)
        return (
            df.withColumn("_batch_time", current_timestamp())
            .groupBy(*df.columns)
            .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
            .filter("_is_new")
            .drop("_is_new")
        )
