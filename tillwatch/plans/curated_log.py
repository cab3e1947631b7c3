"""Append-only curated table with small-file compaction."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import purchase_date
from tillwatch.functions.rules import is_valid
from tillwatch.functions.stats import finite_sum
from tillwatch.plans.merge_job import MergeJob
from tillwatch.schema import PURCHASE_COLUMNS, PURCHASE_DDL
from tillwatch.sources.tables import DAY, by_day, day_name
from tillwatch.sources.versioned import FileChangeSet, DataFile, group_files_by_day

_FILE_STATS_COLUMNS = ("files_before", "files_after", "bytes_after")
_FILE_STATS_SCHEMA = pa.schema(
    {"day": pa.string()} | dict.fromkeys(_FILE_STATS_COLUMNS, pa.int64())
)


class CuratedLog(MergeJob):
    """All valid purchases and messages, including duplicates and settlements, partitioned by day.

    Each load appends files to every partition it touches, and late-arriving messages touch many partitions.
    """

    schemas = {"curated": f"{PURCHASE_DDL}, {DAY} date"}

    def write_history(self, purchases: DataFrame) -> list[DataFile]:
        valid_df = purchases.filter(is_valid()).select(
            *PURCHASE_COLUMNS, purchase_date()
        )
        return self.tables.write(curated=by_day(valid_df))

    def write_load(self, messages: DataFrame) -> FileChangeSet:
        return FileChangeSet(self.write_history(messages))

    def read(self) -> DataFrame:
        return self.tables.read("curated")

    def compact(self) -> DataFrame:
        """Compact small files eagerly, then read back each day's row count, finite amount total and file stats."""
        files_before = group_files_by_day(self.tables.files("curated"))
        self.tables.compact("curated")
        file_stats = [
            dict(
                zip(
                    _FILE_STATS_SCHEMA.names,
                    (
                        day,
                        len(files_before[day]),
                        len(files),
                        sum(file.size for file in files),
                    ),
                )
            )
            for day, files in group_files_by_day(self.tables.files("curated")).items()
        ]
        file_stats_df = self.tables.spark.createDataFrame(
            pa.Table.from_pylist(file_stats, _FILE_STATS_SCHEMA)
        )
        aggs = (
            F.count("*").alias("row_count"),
            finite_sum("purchase_amount").alias("amount_total"),
        )
        return (
            self.read()
            .groupBy(DAY)
            .agg(*aggs)
            .join(file_stats_df, day_name() == F.col("day"))
            .drop("day")
        )
