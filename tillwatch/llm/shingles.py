"""Word shingle sets for documents, and a prefilter for near-duplicate candidates."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.llm import arrays, parcels
from tillwatch.llm.tasks import iter_text_batches, with_text_metrics
from tillwatch.llm.texts import TextBuffer

# Sentinel for a shingle that is already known to be shared on the map side.
KNOWN_SHARED = 0


def compute_shingle_sets(
    texts: pa.StringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct hashes of each ASCII-lowercased text's ``width``-word shingles, and per-text offsets."""
    hashes, offsets = TextBuffer(pc.ascii_lower(texts)).words.windows(width)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    run_starts = arrays.find_run_offsets(hashes, arrays.parent_indices(offsets))[:-1]
    return hashes[run_starts], np.searchsorted(run_starts, offsets)


def with_shingles(docs: DataFrame, width: int, members: bool) -> DataFrame:
    """Add a ``signature`` identifying each shingle set, plus the ``shingles`` array if ``members`` is true.

    The signature consists of the set's ``size`` and a 128-bit hash.
    """

    def compute_metrics(texts: pa.StringArray) -> dict:
        hashes, offsets = compute_shingle_sets(texts, width)
        rehashed = arrays.hash_int64(hashes)
        sums = [
            arrays.reduce_segments(half, offsets).view(np.int64)
            for half in (rehashed, arrays.hash_int64(rehashed))
        ]
        signatures = pa.StructArray.from_arrays(
            [np.diff(offsets), *sums], ["size", "high", "low"]
        )
        return {
            "signature": signatures,
            "shingles": arrays.to_list_array(hashes.view(np.int64), offsets),
        }

    schema_ddl = "signature struct<size: long, high: long, low: long>" + (
        ", shingles array<long>" if members else ""
    )
    return with_text_metrics(docs, compute_metrics, schema_ddl)


def count_shared_shingles(
    docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return partial ``shared`` counts that sum, per ``doc_id``, to the number of its shingles found in other rows.

    Every shingle in the corpus is checked, but only 32 bits of its hash are shuffled. Collisions can cause a
    slight overcount, never an undercount. To avoid skew from common passages, each map-side batch emits a
    shingle at most twice and shards further occurrences by document id.
    """
    n_shards = parcels.compute_shard_count(total_shingles)

    def assign_shards(
        doc_ids: pa.Array, texts: pa.StringArray
    ) -> parcels.OutgoingRecords:
        shingle_sets = [
            compute_shingle_sets(batch, width) for batch in iter_text_batches(texts)
        ]
        hashes = np.concatenate([batch_hashes for batch_hashes, _ in shingle_sets])
        offsets = arrays.lengths_to_offsets(
            np.concatenate(
                [np.diff(batch_offsets) for _, batch_offsets in shingle_sets]
            )
        )
        duplicate_idx = np.flatnonzero(arrays.duplicated(hashes))
        excess_idx = duplicate_idx[arrays.duplicated(hashes[duplicate_idx])]
        excess_doc_ids = doc_ids.to_numpy()[
            np.searchsorted(offsets, excess_idx, "right") - 1
        ]
        hashes[excess_idx] = arrays.hash_int64(excess_doc_ids) << 32 | KNOWN_SHARED
        return parcels.OutgoingRecords(
            (hashes >> 32).astype(np.uint32) % n_shards, [hashes], doc_ids, offsets
        )

    def count_in_shard(
        _: int, shard_batches: Iterator[parcels.ShardBatch]
    ) -> Iterator[pa.RecordBatch]:
        batches = list(shard_batches)
        hashes = np.sort(np.concatenate([batch.fields[0] for batch in batches]))
        shared_hashes = arrays.Int64HashTable(
            np.union1d(hashes[1:][hashes[1:] == hashes[:-1]], [KNOWN_SHARED])
        )
        for batch in batches:
            counts = arrays.reduce_segments(
                shared_hashes.find(batch.fields[0].astype(np.int64)) >= 0, batch.bounds
            )
            yield pa.record_batch({"doc_id": batch.doc_ids, "shared": counts}).filter(
                counts > 0
            )

    return parcels.deliver(
        parcels.shard_documents(docs, assign_shards, 1, n_shards),
        1,
        count_in_shard,
        "doc_id long, shared long",
    )
