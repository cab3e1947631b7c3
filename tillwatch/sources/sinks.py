"""Idempotent Parquet writers: rerunning a write never duplicates rows."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import combinations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch.settings import require_positive_int
from tillwatch.sources.readers import read_parquet
from tillwatch.sources.storage import Location
from tillwatch.workspace import lent_options, new_run_folder, scratch_folder

# Without this, a task that writes to two partitions first sorts all of its rows.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def _paths_overlap(first: str, second: str) -> bool:
    first = first.rstrip("/") + "/"
    second = second.rstrip("/") + "/"
    return first.startswith(second) or second.startswith(first)


def require_safe_outputs(
    spark: SparkSession, outputs: Mapping[str, str | None], inputs: Iterable[str]
) -> None:
    """Raise ``ValueError`` if an output path is unset or overlaps an input or another output.

    Spark clears a directory before overwriting it, so a run with overlapping paths would destroy its own data.
    """
    unset_outputs = [name for name, path in outputs.items() if not path]
    if unset_outputs:
        raise ValueError(f"No folder is set for {', '.join(unset_outputs)}")
    targets = {name: str(Location(spark, path)) for name, path in outputs.items()}
    for first, second in combinations(targets, 2):
        if _paths_overlap(targets[first], targets[second]):
            raise ValueError(f"{first} overlaps {second}")
    sources = [match for path in inputs for match in Location(spark, path).matches()]
    for name, target in targets.items():
        if any(_paths_overlap(source, target) for source in sources):
            raise ValueError(f"{name} overlaps the input")


def overwrite(
    rows: DataFrame, path: str | None, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite an entire Parquet directory with ``rows``."""
    if not path:
        raise ValueError("No output folder is set")
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )


@contextmanager
def overwrite_where(rows: DataFrame, wanted: Column, path: str) -> Iterator[DataFrame]:
    """:func:`overwrite` a directory with the rows matching ``wanted`` and yield the rest, in a single pass.

    The yielded DataFrame is only valid inside the ``with`` block.

    The directory is registered as a partition of a staging table. Spark stages the write and replaces a
    partition only after all tasks succeed, so a failed write leaves the directory unchanged.
    """
    spark = rows.sparkSession
    staging_table = f"staging_{uuid.uuid4().hex}"
    observation = Observation()
    target = str(Location(spark, path))
    with scratch_folder(
        spark, ".staging", parent=target.rpartition("/")[0]
    ) as staging_dir:
        spark.sql(
            f"CREATE TABLE {staging_table} ({rows.schema.toNullable().toDDL()}, wanted BOOLEAN) USING parquet "
            "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (wanted) LOCATION {staging}",
            staging=staging_dir,
        )
        try:
            partition_specs = (
                "PARTITION (wanted = false) PARTITION (wanted = true) LOCATION {target}"
            )
            spark.sql(
                f"ALTER TABLE {staging_table} ADD {partition_specs}", target=target
            )
            flagged_df = rows.withColumn("wanted", F.coalesce(wanted, F.lit(False)))
            with lent_options(spark, CONCURRENT_WRITERS_CONF):
                flagged_df.observe(
                    observation, F.bool_or("wanted").alias("any")
                ).write.insertInto(staging_table, overwrite=True)
        finally:
            spark.sql(f"DROP TABLE {staging_table}")
        if not observation.get["any"]:
            overwrite(rows.limit(0), target)
        yield read_parquet(spark, f"{staging_dir}/wanted=false", rows.schema)


def store(
    rows: DataFrame, path: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """:func:`overwrite` a directory with ``rows`` and return a DataFrame that reads them back."""
    overwrite(rows, path, partition_by)
    return read_parquet(rows.sparkSession, path, rows.schema)


def store_shared(rows: DataFrame, label: str) -> DataFrame:
    """:func:`store` rows in a new subdirectory of the cluster's shared directory.

    For large intermediate results this outperforms a checkpoint, because Parquet is compressed and columnar.
    """
    return store(rows, new_run_folder(rows.sparkSession, label))


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_by)
    )


def write_slices(
    rows: DataFrame, path: str, num_slices: int, num_chunks: int = 2**16
) -> DataFrame:
    """Write ``rows`` to nearly equal-sized partitions, numbered from ``slice_no=0``, and read them back.

    Each task assigns its rows round-robin, starting at its own offset. Assignment ignores column values,
    so data skew has no effect. There is no shuffle, and no slice is funnelled through a single task.

    The rows are counted first and assigned in about ``num_chunks`` contiguous chunks. A task writes one file per
    slice it touches, so a large input produces about one file per task rather than one per task and slice. The
    relative standard deviation of a slice's size is at most ``sqrt(num_slices / num_chunks)``.
    """
    require_positive_int(num_slices, "slices")
    require_positive_int(num_chunks, "runs")
    task_row_index = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    task_chunk_index = F.floor(task_row_index / max(rows.count() // num_chunks, 1))
    slice_no = F.pmod(
        task_chunk_index + F.hash(F.spark_partition_id()), F.lit(num_slices)
    ).cast("int")
    return store(rows.withColumn("slice_no", slice_no), path, ["slice_no"])
