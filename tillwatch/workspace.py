"""Spark execution utilities: reliable checkpoints, size-checked broadcasts, and concurrent job steps."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources.storage import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
BYTES_PER_CELL = 16


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to every executor.

    A local session without one falls back to a temporary directory that is deleted on process exit.
    On a cluster that directory would be local to each node, so it must be configured explicitly.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillwatch-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for this run under the checkpoint directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Create a temporary directory, by default under the checkpoint directory, and delete it on exit."""
    temp_dir = Location(
        spark, f"{parent or shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )
    temp_dir.make_folder()
    try:
        yield str(temp_dir)
    finally:
        temp_dir.remove()


@contextmanager
def lent_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session options that are not already set. A stream started in the block keeps its own copy."""
    missing_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that multiple jobs can reuse it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the estimated size of ``lookup`` is within the broadcast threshold.

    The table should have a flat schema and be stored or materialized, as this triggers a scan.
    """
    string_bytes = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in lookup.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_bytes, F.lit(BYTES_PER_CELL * len(lookup.columns)))
    (total_bytes,) = lookup.agg(F.sum(row_bytes)).first()
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES


def max_broadcast_rows(cells: int) -> int:
    """Return how many rows of ``cells`` non-string columns fit within the broadcast threshold."""
    return MAX_BROADCAST_BYTES // (BYTES_PER_CELL * cells)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a flat lookup table and add a broadcast hint if it fits within the threshold.

    Adaptive query execution would also detect the small side, but only after starting to shuffle the
    large one. A lookup over the threshold falls back to a shuffle join, so if the other side can have
    skewed join keys, use :func:`tillwatch.operators.joins.lookup_join` instead.
    """
    lookup = materialize(lookup)
    return F.broadcast(lookup) if fits_broadcast(lookup) else lookup


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to make use of idle executors.

    Returns their results in input order. An exception is raised only after all steps have finished,
    so no writes are still in progress when the caller retries.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
