"""Helpers for running NumPy code over a DataFrame's text column in size-limited batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillwatch.llm import arrays

# Sized to fit in the CPU cache. Intermediate arrays are about 30 times as large.
TEXT_BATCH_BYTES = 2**19

TextMetricsFn = Callable[[pa.StringArray], Mapping[str, np.ndarray | pa.Array]]


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``.

    This is enough in local mode. On a cluster, install the package or ship it with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def text_column() -> Column:
    """Return the ``text`` column as a string, with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def iter_text_batches(
    texts: pa.Array, budget: int = TEXT_BATCH_BYTES
) -> Iterator[pa.StringArray]:
    """Yield the texts in order, in batches of about ``budget`` bytes. A text is never split across batches."""
    for batch_slice in arrays.iter_batch_slices(
        pc.binary_length(texts).to_numpy(), budget
    ):
        yield texts[batch_slice].cast(pa.string())


def with_text_metrics(
    docs: DataFrame,
    metrics_fn: TextMetricsFn,
    schema_ddl: str,
    budget: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed by ``metrics_fn``. Only the text is sent to Python workers."""
    add_package_to_worker_path(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)
    names = schema.names

    @F.arrow_udf(schema)
    def compute_text_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for metrics in map(metrics_fn, iter_text_batches(batch, budget)):
                yield pa.StructArray.from_arrays(
                    [metrics[name] for name in names], names
                ).cast(arrow_type)

    # Name the temporary struct after its first field so that it cannot overwrite an unrelated column.
    struct_df = docs.withColumn(names[0], compute_text_metrics(text_column()))
    return struct_df.withColumns({name: F.col(names[0])[name] for name in names})


def map_texts(
    docs: DataFrame,
    map_fn: Callable[[pa.Array, pa.StringArray], pa.RecordBatch],
    schema_ddl: str,
    budget: int,
) -> DataFrame:
    """Apply ``map_fn`` to document ids and texts in batches of about ``budget`` bytes and return its output rows."""
    add_package_to_worker_path(docs.sparkSession)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in arrays.iter_batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), budget
            ):
                yield map_fn(batch["doc_id"][batch_slice], batch["text"][batch_slice])

    return docs.select(
        F.col("doc_id").cast("long"), text_column().alias("text")
    ).mapInArrow(map_batches, schema_ddl)
