"""Shuffle one record per corpus word using only a few bytes per record.

One Spark row per word would be several times larger than the text itself. Instead, each task packs its
records for a shard into a single row, called a block, and Spark shuffles the blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import arrays
from tillwatch.llm.tasks import map_texts

PARCEL_COLUMNS = "shard long, runs long, senders binary, records long, payload binary"
TEXT_BYTES_PER_DEAL = 2**23
RECORDS_PER_DELIVERY = 2**19

# A shard must fit in one task's memory; the minimum shard count keeps a small cluster fully utilised.
RECORDS_PER_SHARD = 2**21
MIN_SHARDS = 64
# Splitting one input batch across more shards than this would produce blocks too small to be worth packing.
MAX_DIRECT_SHARDS = 2**12


class OutgoingRecords(NamedTuple):
    """Records and their destination ``shards``, stored as one uint32 array per field.

    If the records belong to documents, ``bounds`` holds the offsets that group them by ``doc_ids``.
    """

    shards: np.ndarray
    fields: Sequence[np.ndarray]
    doc_ids: pa.Array | None = None
    bounds: np.ndarray | None = None


class ShardBatch(NamedTuple):
    """A batch of one shard's records, as one array per field. ``bounds`` groups them by ``doc_ids``, if any."""

    shard: int
    fields: np.ndarray
    doc_ids: pa.Array
    bounds: np.ndarray


def compute_shard_count(records: int) -> int:
    """Return the number of shards needed for the given record count."""
    return max(MIN_SHARDS, -(-records // RECORDS_PER_SHARD))


def _pack(fields: np.ndarray) -> bytes:
    """Split each field into byte planes before compressing, so small integers compress well."""
    planes = (
        np.ascontiguousarray(fields)
        .view(np.uint8)
        .reshape(len(fields), -1, 4)
        .transpose(0, 2, 1)
    )
    codec = pa.Codec("zstd", 1)
    return b"".join(
        codec.compress(plane.tobytes(), asbytes=True)
        for field in planes
        for plane in field
    )


def _unpack(payload: pa.Buffer, n_fields: int, records: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(payload, 4 * n_fields * records, "zstd"), np.uint8
    ).reshape(n_fields, 4, records)
    return np.stack(list(planes.transpose(1, 0, 2)), axis=-1).view("<u4")[..., 0]


def _pack_doc_runs(senders: np.ndarray) -> bytes:
    """Compress a row of document ids and a row of run lengths. Ids are delta-encoded, as the deltas are often small."""
    encoded = senders.astype("<i8", order="C")
    encoded[0, 1:] -= senders[0, :-1]
    return pa.compress(
        encoded.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1).tobytes(),
        "zstd",
        asbytes=True,
    )


def _unpack_doc_runs(packed: pa.Buffer, runs: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 16 * runs, "zstd"), np.uint8).reshape(
        2, 8, runs
    )
    doc_runs = planes.transpose(0, 2, 1).copy().view("<i8")[..., 0]
    doc_runs[0] = doc_runs[0].cumsum()
    return doc_runs


def _pack_by_shard(outgoing: OutgoingRecords) -> pa.RecordBatch:
    """Pack records into one block per destination shard. A negative run length marks a null document id."""
    shards, fields, doc_ids, bounds = outgoing
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shards = shards[order]
    records = np.stack([field.astype("<u4")[order] for field in fields])
    block_offsets = arrays.find_run_offsets(shards)
    run_offsets, doc_runs = np.zeros(1, np.int64), np.zeros((2, 0), np.int64)
    if doc_ids is not None:
        doc_indices = arrays.parent_indices(bounds)[order]
        run_offsets = arrays.find_run_offsets(shards, doc_indices)
        ids_and_signs = np.stack(
            [doc_ids.fill_null(0).to_numpy(), np.where(doc_ids.is_valid(), 1, -1)]
        )
        doc_runs = ids_and_signs.take(doc_indices[run_offsets[:-1]], axis=1)
        doc_runs[1] *= np.diff(run_offsets)
    block_run_offsets = np.searchsorted(run_offsets[:-1], block_offsets)
    packed_doc_runs = [
        _pack_doc_runs(doc_runs[:, start:stop])
        for start, stop in pairwise(block_run_offsets)
    ]
    return pa.record_batch(
        {
            "shard": shards[block_offsets[:-1]].astype(np.int64),
            "runs": np.diff(block_run_offsets),
            "senders": pa.array(packed_doc_runs, pa.binary()),
            "records": np.diff(block_offsets),
            "payload": pa.array(
                [
                    _pack(records[:, start:stop])
                    for start, stop in pairwise(block_offsets)
                ],
                pa.binary(),
            ),
        }
    )


def create_empty_blocks(spark: SparkSession, n_shards: int) -> DataFrame:
    """Create one empty block per shard."""
    zero = F.lit(0).cast("long")
    empty_payload = F.lit(pa.compress(b"", "zstd", asbytes=True))
    empty_columns = {
        "runs": zero,
        "senders": empty_payload,
        "records": zero,
        "payload": empty_payload,
    }
    return (
        spark.range(n_shards, numPartitions=1).toDF("shard").withColumns(empty_columns)
    )


def _decode_blocks(blocks: pa.RecordBatch, n_fields: int) -> ShardBatch:
    payloads = zip(blocks["payload"], blocks["records"].to_pylist(), strict=True)
    fields = np.hstack(
        [
            _unpack(payload.as_buffer(), n_fields, n_records)
            for payload, n_records in payloads
        ]
    )
    packed_doc_runs = zip(blocks["senders"], blocks["runs"].to_pylist(), strict=True)
    ids, lengths = np.hstack(
        [
            _unpack_doc_runs(packed.as_buffer(), n_runs)
            for packed, n_runs in packed_doc_runs
        ]
    )
    doc_ids = pa.array(ids, mask=lengths < 0)
    return ShardBatch(
        blocks["shard"][0].as_py(),
        fields,
        doc_ids,
        arrays.lengths_to_offsets(np.abs(lengths)),
    )


def _iter_shard_batches(
    batches: Iterable[pa.RecordBatch], n_fields: int
) -> Iterator[ShardBatch]:
    for batch in batches:
        for start, stop in pairwise(arrays.find_run_offsets(batch["shard"].to_numpy())):
            blocks = batch[start:stop]
            for batch_slice in arrays.iter_batch_slices(
                blocks["records"].to_numpy(), RECORDS_PER_DELIVERY
            ):
                yield _decode_blocks(blocks[batch_slice], n_fields)


def deliver(
    blocks: DataFrame,
    n_fields: int,
    process_shard: Callable[[int, Iterator[ShardBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    divisible: bool = False,
) -> DataFrame:
    """Shuffle blocks of records with ``n_fields`` fields and stream each shard's records through ``process_shard``.

    If ``divisible`` is true, adaptive query execution may split a skewed shard across several tasks.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groupby(
            _iter_shard_batches(batches, n_fields), attrgetter("shard")
        ):
            yield from process_shard(shard, shard_batches)

    shuffled_df = (
        blocks.hint("rebalance", "shard") if divisible else blocks.repartition("shard")
    )
    return shuffled_df.sortWithinPartitions("shard").mapInArrow(
        process_partition, schema
    )


def shard_documents(
    docs: DataFrame,
    address: Callable[[pa.Array, pa.StringArray], OutgoingRecords],
    n_fields: int,
    n_shards: int,
) -> DataFrame:
    """Map document ids and texts to records of ``n_fields`` fields using ``address``, and pack them into blocks.

    With a very high shard count, a task has barely more than one record per shard. Records are then routed
    through intermediate buckets, which combine records from all tasks and repack them by shard. This costs
    a second shuffle, but limits each stage's fan-out to the square root of the shard count.
    """
    if n_shards <= MAX_DIRECT_SHARDS:
        return map_texts(
            docs,
            lambda *args: _pack_by_shard(address(*args)),
            PARCEL_COLUMNS,
            TEXT_BYTES_PER_DEAL,
        )
    n_buckets = math.isqrt(n_shards)

    def pack_by_bucket(doc_ids: pa.Array, strings: pa.StringArray) -> pa.RecordBatch:
        records = address(doc_ids, strings)
        local_shards, buckets = np.divmod(records.shards, n_buckets)
        return _pack_by_shard(
            records._replace(shards=buckets, fields=[local_shards, *records.fields])
        )

    def repack_by_shard(
        bucket: int, batches: Iterator[ShardBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, (local_shards, *fields), doc_ids, bounds in batches:
            shards = local_shards.astype(np.int64) * n_buckets + bucket
            yield _pack_by_shard(
                OutgoingRecords(
                    shards, fields, doc_ids if len(doc_ids) else None, bounds
                )
            )

    bucketed_df = map_texts(docs, pack_by_bucket, PARCEL_COLUMNS, TEXT_BYTES_PER_DEAL)
    return deliver(
        bucketed_df, n_fields + 1, repack_by_shard, PARCEL_COLUMNS, divisible=True
    )


def shard_rows(
    rows: DataFrame, address: Callable[[pa.RecordBatch], OutgoingRecords], n_shards: int
) -> DataFrame:
    """Map ``rows`` to records using ``address`` and pack them into blocks. ``rows`` must have a ``shard`` column."""
    sorted_df = (
        rows if n_shards <= MAX_DIRECT_SHARDS else rows.repartition("shard")
    ).sortWithinPartitions("shard")
    return sorted_df.mapInArrow(
        lambda batches: (_pack_by_shard(address(batch)) for batch in batches),
        PARCEL_COLUMNS,
    )
