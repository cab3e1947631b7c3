"""Exact deduplication against a persistent index of the SHA-256 digests of all previously seen texts.

The index is a Parquet table, bucketed and sorted by digest. Each load is checked against it with a sort-merge
anti-join that shuffles only the load, and new digests are appended. Implemented entirely in Spark SQL.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.joins import salted_join
from tillwatch.sources.storage import Location
from tillwatch.workspace import materialize

# The directory name stores the bucket count, which is required to read the files as a bucketed table.
FOLDER_PREFIX = "buckets-"
MIN_BUCKETS = 16
DIGESTS_PER_BUCKET = 2_000_000


def _compute_digests(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    digest = F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))
    return docs.select(
        F.col("doc_id").cast("long"), digest.alias("digest"), *extra_cols
    )


class DigestIndex:
    """A digest index stored at ``path``. It is created by the first load and needs no persistent catalog.

    The number of ``buckets`` is fixed at creation. By default it is sized for the first load; pass a
    higher value if the index will grow substantially. Concurrent writes are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.folder = Location(spark, path)
        self.buckets = buckets

    def _bucket_count(self, n_digests: int) -> int:
        for name in self.folder.names():
            if name.startswith(FOLDER_PREFIX):
                return int(name.removeprefix(FOLDER_PREFIX))
        return self.buckets or max(MIN_BUCKETS, n_digests // DIGESTS_PER_BUCKET)

    @contextmanager
    def _as_table(self, buckets: int) -> Iterator[str]:
        """Temporarily register the index as an external table. Dropping the table does not delete its files."""
        table = f"digest_index_{uuid.uuid4().hex}"
        table_path = f"{self.folder}/{FOLDER_PREFIX}{buckets}"
        Location(self.spark, table_path).make_folder()
        self.spark.sql(
            f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT, first_load STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION {{files}}",
            files=table_path,
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def _enter(self, digests: DataFrame, load: str) -> DataFrame:
        """Insert new digests, then return the index entry and ``group_size`` for each distinct input digest."""
        aggregates = (
            F.max("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        groups = materialize(digests.groupBy("digest").agg(*aggregates))
        buckets = self._bucket_count(groups.count())
        groups = groups.repartition(buckets, "digest")
        with self._as_table(buckets) as table:
            new_digests = groups.join(
                self.spark.table(table).hint("merge"), "digest", "left_anti"
            )
            new_digests.select("digest", "keep_id", F.lit(load)).write.insertInto(table)
            return materialize(
                groups.drop("keep_id").join(
                    self.spark.table(table).hint("merge"), "digest"
                )
            )

    def add(self, docs: DataFrame, load: str) -> DataFrame:
        """Index ``docs`` under the load name ``load`` and return a deduplication result for each row.

        A text's ``keep_id`` is its largest ``doc_id`` in the first load that contained it. ``group_size`` is
        the number of rows with that text in the current load. Rerunning a load under the same name is
        idempotent, even after an interruption: it inserts no duplicates and returns the same results.

        Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. Texts are compared exactly,
        with null treated as empty. A null ``doc_id`` sorts lowest, duplicate rows get the same result, and
        other columns are ignored.
        """
        digests = materialize(_compute_digests(docs))
        results = salted_join(digests, self._enter(digests, load), ["digest"])
        is_kept = (F.col("first_load") == load) & F.col("doc_id").eqNullSafe(
            F.col("keep_id")
        )
        return results.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
        )

    def deduplicate(self, docs: DataFrame, load: str) -> DataFrame:
        """Index ``docs`` as :meth:`add` does, and return one unchanged row per text first seen in this load.

        Among rows with the same ``doc_id`` and text, an arbitrary one is kept. Partial aggregation means each
        task shuffles one row per distinct text, so duplicate texts or rows cannot cause skew.
        """
        new_digests = (
            self._enter(_compute_digests(docs), load)
            .filter(F.col("first_load") == load)
            .select("digest")
        )
        # Wrap the id in a struct so that null sorts lowest; max_by skips rows whose ordering value is null.
        max_id_row = F.max_by("row", F.struct("doc_id")).alias("row")
        deduplicated = (
            _compute_digests(docs, F.struct("*").alias("row"))
            .groupBy("digest")
            .agg(max_id_row)
        )
        # Repartition the digests to match the rows. Their bucket partitioning could force a second shuffle of the texts.
        return deduplicated.join(
            new_digests.repartition("digest"), "digest", "left_semi"
        ).select("row.*")
