"""Training data preparation for the text classifiers."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.tasks import text_column
from tillwatch.workspace import broadcast_if_small, materialize


@dataclass(frozen=True)
class SampleLimit:
    """Size limits for the training sample collected to the driver, regardless of corpus size."""

    texts: int = 8_000
    text_bytes: int = 8 * 2**20


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join documents to their binary labels on ``doc_id`` and return ``text`` and ``label``.

    Null ids and labels are dropped. Conflicting labels for a document resolve to 1.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(deduped_labels), "doc_id")
        .drop("doc_id")
    )


def draw_sample(examples: DataFrame, limit: SampleLimit) -> pa.RecordBatch:
    """Collect distinct pairs of untruncated ``text`` and non-null ``label``, in a deterministic pseudorandom order.

    The sample is stratified: each label gets about the same number of bytes, or all its texts if it has less.
    Sampling uses only hashes and sizes, so only the selected texts are shuffled and collected.
    """
    keyed = (
        examples.select(text_column().alias("text"), "label")
        .dropna()
        .withColumn("key", F.xxhash64("text"))
    )
    sizes = materialize(
        keyed.select("key", "label", F.octet_length("text").alias("size")).distinct()
    )
    label_totals = sizes.groupBy("label").agg(F.sum("size").alias("total"))
    top_labels = label_totals.orderBy(F.desc("total"), "label").limit(limit.texts)
    sort_key = F.pmod("key", F.lit(2**32)) / 2**32 * F.col("total")
    candidates = (
        sizes.join(F.broadcast(top_labels), "label")
        .orderBy(sort_key, "key", "label")
        .limit(limit.texts)
        .toArrow()
    )

    remaining_bytes, fits = limit.text_bytes, []
    for size in candidates["size"].to_pylist():
        fits.append(size <= remaining_bytes)
        remaining_bytes -= size * fits[-1]
    selected_keys = examples.sparkSession.createDataFrame(
        candidates.select(["key", "label"]).filter(pa.array(fits, pa.bool_()))
    )

    sample = (
        keyed.join(F.broadcast(selected_keys), ["key", "label"], "left_semi")
        .distinct()
        .toArrow()
    )
    sorted_sample = sample.sort_by([("key", "ascending"), ("label", "ascending")])
    return pa.record_batch(
        {name: sorted_sample[name].combine_chunks() for name in ("text", "label")}
    )
