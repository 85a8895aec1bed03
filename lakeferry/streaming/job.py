"""Base class for streaming jobs, with a checkpoint and output folder and two trigger modes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeferry.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    get_shuffle_partitions,
)

# Late rows are never dropped, so use RocksDB to let streaming state grow beyond the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output in ``folder`` and resumes from there on restart.

    Spark replays the unfinished micro-batch after a restart, so every job writes its batches idempotently.
    No job sets a watermark: late rows are always processed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a processing-time trigger of ``every``, or an ``availableNow`` trigger if omitted.

        The state store provider and partition count are fixed on a query's first start, so defaults are applied
        here unless the session already sets them.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        partition_settings = {
            SHUFFLE_PARTITIONS: str(get_shuffle_partitions(self.spark))
        }
        with default_settings(self.spark, ROCKSDB_STATE_SETTINGS), default_settings(
            self.spark, partition_settings
        ):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all currently available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def pause_after(self, num_batches: int, *streams: DataFrame) -> None:
        """Run until ``num_batches`` micro-batches complete, then stop immediately, even mid-batch."""
        query = self.start(*streams)
        while len(query.recentProgress) < num_batches and not query.awaitTermination(
            0.05
        ):
            pass
        query.stop()
