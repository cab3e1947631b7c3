import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows, tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tillwatch.llm import arrays, parcels
from tillwatch.llm.language_model import LanguageModel
from tillwatch.llm.shingles import count_shared_shingles


def route_numbers_to_shards(docs, n_shards: int):
    """Shuffle each number ``n`` in the texts to shard ``n % n_shards`` and return ``(doc_id, n, shard)`` rows."""

    def assign_shards(doc_ids, strings):
        numbers = [[*map(int, text.split())] for text in strings.to_pylist()]
        flat_numbers = np.concatenate(numbers).astype(np.int64)
        return parcels.OutgoingRecords(
            flat_numbers % n_shards,
            [flat_numbers],
            doc_ids,
            arrays.lengths_to_offsets(np.array([*map(len, numbers)])),
        )

    def process_shard(shard, batches):
        for _, (numbers,), doc_ids, offsets in batches:
            record_doc_ids = doc_ids.take(arrays.parent_indices(offsets))
            yield pa.record_batch(
                {
                    "doc_id": record_doc_ids,
                    "n": numbers.astype(np.int64),
                    "shard": [shard] * len(numbers),
                }
            )

    return parcels.deliver(
        parcels.shard_documents(docs, assign_shards, 1, n_shards),
        1,
        process_shard,
        "doc_id long, n long, shard long",
    )


@pytest.mark.parametrize("n_shards", [7, parcels.MAX_DIRECT_SHARDS + 1, 8_000_000])
def test_routes_each_record_to_its_shard_with_its_doc_id(spark, n_shards):
    rng = random.Random(1)
    numbers_by_doc = {
        doc_id: [rng.randrange(2**32) for _ in range(200)]
        for doc_id in (None, -(2**63), 2**63 - 1, 0)
    }
    numbers_by_doc |= {5: [], 6: [0, 0, 2**32 - 1]}
    docs = make_documents_df(
        spark,
        [" ".join(map(str, numbers)) for numbers in numbers_by_doc.values()],
        numbers_by_doc,
    )
    expected = [
        (doc_id, number, number % n_shards)
        for doc_id, numbers in numbers_by_doc.items()
        for number in numbers
    ]
    assert_rows(route_numbers_to_shards(docs, n_shards), expected)
    assert_rows(
        route_numbers_to_shards(make_documents_df(spark, ["", None]), n_shards), []
    )


def test_sorted_doc_ids_encode_compactly_with_one_record_per_document_per_shard():
    shards = np.tile(np.arange(100), 2_000)
    doc_ids = pa.array(10**15 + 3 * np.arange(2_000))
    packed = parcels._pack_by_shard(
        parcels.OutgoingRecords(shards, [shards], doc_ids, np.arange(2_001) * 100)
    )
    assert packed["senders"].nbytes < len(shards)


def test_two_stage_shuffle_preserves_scores_and_shared_shingle_counts(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(2)
    texts = [generate_prose(rng) for _ in range(40)]
    docs = make_documents_df(spark, [*texts, *texts[:10], *EDGE_CASE_TEXTS])

    def compute_results(model_name: str):
        scores_df = LanguageModel.fit(docs, str(tmp_path / model_name)).score(docs)
        return scores_df, count_shared_shingles(docs, 5, 0).groupBy("doc_id").sum(
            "shared"
        )

    direct_results = [*map(tuples, compute_results("direct"))]
    monkeypatch.setattr(parcels, "MAX_DIRECT_SHARDS", 1)
    for two_stage_df, expected in zip(
        compute_results("depots"), direct_results, strict=True
    ):
        assert_rows(two_stage_df, expected)
