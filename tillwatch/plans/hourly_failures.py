"""Incrementally update the hourly failure table with new and late-arriving failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.rules import is_valid
from tillwatch.operators.intervals import (
    failed_by_interval,
    count_failures_by_interval,
    lagged_count,
)
from tillwatch.plans.merge_job import MergeJob
from tillwatch.schema import ANALYTICS_SCHEMAS
from tillwatch.sources.versioned import FileChangeSet, DataFile


def merge_hourly_counts(published_df: DataFrame, increments: DataFrame) -> DataFrame:
    """Add ``increments`` to the hourly table, recompute the lagged counts and set each row's ``change_kind``."""
    existing_df = published_df.select(
        "region",
        "bucket_start",
        "failed_count",
        F.col("failed_count").alias("old_count"),
        F.col("lagged_failed_count").alias("old_lagged"),
    )
    change_kind = (
        F.when(F.col("old_count").isNull(), "inserted")
        .when(F.col("old_count") != F.col("failed_count"), "recounted")
        .when(F.col("old_lagged").eqNullSafe(F.col("lagged_failed_count")), "unchanged")
        .otherwise("relinked")
    )
    return (
        existing_df.unionByName(increments, allowMissingColumns=True)
        .repartition("region")
        .groupBy("region", "bucket_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("failed_count", "old_count", "old_lagged")
            )
        )
        .withColumn("lagged_failed_count", lagged_count())
        .select(
            "region",
            "failed_count",
            "bucket_start",
            "lagged_failed_count",
            change_kind.alias("change_kind"),
        )
    )


class HourlyFailures(MergeJob):
    """Valid failure counts per region and UTC hour. Matches a full recompute however late the data arrives.

    ``change_kind`` records the latest load's effect on a row: ``inserted``, ``recounted`` (count changed),
    ``relinked`` (only the lagged count changed) or ``unchanged``. The table grows with the time range
    rather than data volume, so each load rewrites it in full. Purchases are never reprocessed.
    """

    schemas = {
        "hours": f"{ANALYTICS_SCHEMAS['failed_by_interval']}, change_kind string"
    }

    def write_history(self, purchases: DataFrame) -> list[DataFile]:
        hourly_counts = failed_by_interval(purchases.filter(is_valid()))
        return self.tables.write(
            hours=hourly_counts.withColumn("change_kind", F.lit("inserted"))
        )

    def write_load(self, messages: DataFrame) -> FileChangeSet:
        hourly_counts = merge_hourly_counts(
            self.read(), count_failures_by_interval(messages.filter(is_valid()))
        )
        return FileChangeSet(
            self.tables.write(hours=hourly_counts), self.tables.files("hours")
        )

    def read(self) -> DataFrame:
        return self.tables.read("hours")
