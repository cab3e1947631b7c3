"""A data directory holding the inputs of the built-in queries, each a Parquet file or directory ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.rules import is_valid
from tillwatch.schema import CSV_LINE_SCHEMA, FEED_SCHEMA, PROFILE_SCHEMA
from tillwatch.sources.layouts import Layout
from tillwatch.sources.readers import read_layouts, read_parquet, stream_feed


@dataclass(frozen=True)
class Dataset:
    """Typed access to the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{table}.parquet"

    def layouts(self, table: str) -> list[Layout]:
        """Return the table's files grouped by stored schema."""
        return read_layouts(self.spark, self.path(table))

    def purchases(self) -> DataFrame:
        """Read all purchase attempts, including invalid ones."""
        return read_parquet(self.spark, self.path("purchases"))

    def valid_purchases(self) -> DataFrame:
        """Read the purchase attempts that pass status and amount validation."""
        return self.purchases().filter(is_valid())

    def feed(self) -> DataFrame:
        """Read the feed messages as a batch DataFrame."""
        return read_parquet(self.spark, self.path("purchase_feed"), FEED_SCHEMA)

    def valid_messages(self) -> DataFrame:
        """Read the feed messages that pass status and amount validation."""
        return self.feed().filter(is_valid())

    def feed_stream(self, max_files: int | None = None) -> DataFrame:
        """Read the feed messages as a streaming DataFrame."""
        return stream_feed(self.spark, self.path("purchase_feed"), max_files)

    def csv_lines(self) -> DataFrame:
        """Read the numbered lines of the CSV exports."""
        return read_parquet(
            self.spark, self.path("purchase_csv_lines"), CSV_LINE_SCHEMA
        )

    def profiles(self) -> DataFrame:
        """Read the named profiles of detection settings."""
        return read_parquet(self.spark, self.path("run_settings"), PROFILE_SCHEMA)
