"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.sources.tables import MICRO_BATCH
from tillwatch.sources.versioned import FileChangeSet, VersionedTables
from tillwatch.workspace import lent_options

# For state that can exceed executor memory.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch, then unpersist it. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


class StreamJob(ABC):
    """A streaming job that stores its outputs and checkpoint under ``root``.

    Restarting with the same root resumes from the checkpoint. Spark replays the interrupted
    micro-batch with the same rows and batch ID, so :meth:`write_batch` must be idempotent.
    """

    output_mode = "append"
    default_options: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("No output folder is set")
        self.spark = spark
        self.root = root

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations between the source and :meth:`write_batch`."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the outputs with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the outputs."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with ``trigger_interval`` (e.g. ``"1 minute"``), or an ``availableNow`` trigger if unset."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
        )
        with lent_options(self.spark, self.default_options):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop the query and return the result."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


class VersionedStream(StreamJob):
    """A streaming job that writes versioned tables. Each version records its batch ID, so replays are idempotent."""

    schemas: Mapping[str, str]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.tables = VersionedTables(spark, f"{root}/tables", self.schemas)

    @abstractmethod
    def write_change(self, batch_df: DataFrame) -> FileChangeSet:
        """Write the data files for a non-empty micro-batch and return the change set to commit."""

    def tidy(self) -> None:
        """Run optional table maintenance, such as compaction, after a micro-batch. Must not change the result."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            # Evaluating a batch commits its state, so a replay must evaluate it even if the tables are up to date.
            if (
                cached_df.count()
                and self.tables.version().marks.get(MICRO_BATCH, -1) < batch_id
            ):
                self.tables.publish(
                    *self.write_change(cached_df), marks={MICRO_BATCH: batch_id}
                )
                self.tidy()
