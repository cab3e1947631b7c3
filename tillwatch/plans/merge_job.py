"""Base class for jobs that incrementally merge the feed into stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources.versioned import FileChangeSet, DataFile, VersionedTables

HISTORY = "history"


def _load_marker(load_id: str) -> str:
    return f"rows of load {load_id}"


class MergeJob(ABC):
    """A job that bootstraps tables from historical purchases, then merges incremental loads of feed messages.

    Each load has an ID and is applied exactly once, so any call is safe to retry after an
    interruption. A load must be complete when it is merged: replaying it with a different row
    count raises ``ValueError``.
    """

    schemas: Mapping[str, str]

    def __init__(self, spark: SparkSession, path: str):
        self.tables = VersionedTables(spark, path, self.schemas)

    @abstractmethod
    def write_history(self, purchases: DataFrame) -> Sequence[DataFile]:
        """Write the initial table contents from historical purchases only."""

    @abstractmethod
    def write_load(self, messages: DataFrame) -> FileChangeSet:
        """Write the changes for one incremental load."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def tidy(self) -> None:
        """Run file maintenance, such as compaction, after a load without changing the result. No-op by default."""

    def start_from(self, purchases: DataFrame) -> None:
        """Bootstrap the tables from purchases that predate the feed. Must run before any other load."""
        markers = self.tables.version().marks
        if not markers:
            self.tables.publish(self.write_history(purchases), marks={HISTORY: 1})
        elif HISTORY not in markers:
            raise ValueError(
                f"{self.tables.path} holds feed messages already, so it cannot start from history"
            )

    def merge(self, load_id: str, messages: DataFrame) -> bool:
        """Merge one load. Return ``False`` without making changes if it was already merged."""
        return self._merge_counted(load_id, messages, messages.count())

    def catch_up(self, feed: DataFrame) -> list[int]:
        """Merge the feed's pending daily loads in ascending ``batch_no`` order and return their batch numbers."""
        batch_counts = sorted(feed.groupBy("batch_no").count().collect())
        markers = self.tables.version().marks
        pending = [
            batch_no
            for batch_no, _ in batch_counts
            if _load_marker(str(batch_no)) not in markers
        ]
        with (
            self._expecting(feed.filter(F.col("batch_no").isin(pending)))
            if len(pending) > 1
            else nullcontext()
        ):
            return [
                batch_no
                for batch_no, row_count in batch_counts
                if self._merge_counted(
                    str(batch_no), feed.filter(F.col("batch_no") == batch_no), row_count
                )
            ]

    def _expecting(self, messages: DataFrame) -> AbstractContextManager:
        """Return a context for sharing work across loads. Only these messages may be merged within it."""
        return nullcontext()

    def _merge_counted(self, load_id: str, messages: DataFrame, row_count: int) -> bool:
        marker = _load_marker(load_id)
        merged_count = self.tables.version().marks.get(marker)
        if merged_count is None:
            self.tables.publish(*self.write_load(messages), marks={marker: row_count})
            self.tidy()
        elif merged_count != row_count:
            raise ValueError(
                f"Load {load_id} was merged with {merged_count} rows and now has {row_count}; send a new load"
            )
        return merged_count is None
