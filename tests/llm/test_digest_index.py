import hashlib
import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tillwatch.llm.digest_index import DigestIndex


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "someone's index"


def read_stored_digests(index_dir) -> list[list[bytes]]:
    return [
        pq.read_table(file)["digest"].to_pylist()
        for file in index_dir.rglob("*.parquet")
    ]


def test_keeps_largest_id_among_exact_duplicates(spark, folder):
    texts = random.Random(1).choices([*EDGE_CASE_TEXTS, "One", "one ", "é", "é"], k=80)
    expected = []
    for doc_id, text in enumerate(texts):
        duplicate_ids = [
            other_id
            for other_id, other_text in enumerate(texts)
            if (other_text or "") == (text or "")
        ]
        digest = hashlib.sha256((text or "").encode()).digest()
        expected.append(
            (
                doc_id,
                duplicate_ids[-1],
                len(duplicate_ids),
                doc_id == duplicate_ids[-1],
                digest,
            )
        )
    assert_rows(
        DigestIndex(spark, str(folder)).add(make_documents_df(spark, texts), "monday"),
        expected,
    )


def test_incremental_load_checks_existing_index_and_appends_only_new_digests(
    spark, folder
):
    DigestIndex(spark, str(folder), buckets=2).add(
        make_documents_df(spark, [*"abcdefgh"]), "monday"
    )
    result_df = DigestIndex(spark, str(folder)).add(
        make_documents_df(spark, [*"abzz"], [0, 20, 21, 22]), "tuesday"
    )
    assert_rows(
        result_df.drop("digest"),
        [(0, 0, 1, False), (20, 1, 1, False), (21, 22, 2, False), (22, 22, 2, True)],
    )
    digests_per_file = read_stored_digests(folder)
    assert (
        sum(map(len, digests_per_file)) == 9
        and len(digests_per_file) == 3
        and all(digests == sorted(digests) for digests in digests_per_file)
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("digest_index")
    ]


def test_retry_completes_partially_written_load(spark, folder):
    index = DigestIndex(spark, str(folder), buckets=4)
    docs = make_documents_df(spark, [*"abcdefghaa"])
    first_run_rows = collect_sorted_by_id(index.add(docs, "monday"))
    next(folder.rglob("*.parquet")).unlink()
    assert collect_sorted_by_id(index.add(docs, "monday")) == first_run_rows
    assert sum(map(len, read_stored_digests(folder))) == 8


def test_bucketed_index_join_shuffles_only_incoming_load(spark, folder):
    index = DigestIndex(spark, str(folder), buckets=4)
    digests_df = index.add(make_documents_df(spark, [*"abc"]), "monday").checkpoint()
    with index._as_table(4) as table_name:
        joined_df = digests_df.repartition(4, "digest").join(
            spark.table(table_name).hint("merge"), "digest", "left_anti"
        )
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange") == 1
        and "SortMergeJoin" in plan
        and "Bucketed: true" in plan
    )


def test_keeps_one_unchanged_row_per_text_with_null_ids_and_duplicate_rows(
    spark, folder
):
    docs = make_documents_df(
        spark,
        ["a", "a", "b", "b", "c", "c", None, ""],
        [1, 1, None, None, None, -5, 8, 7],
    )
    docs = with_conflicting_columns(docs, "digest", "kept", "identity", "row")
    deduplicated_df = DigestIndex(spark, str(folder), buckets=2).deduplicate(
        docs, "monday"
    )
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df,
        [
            (*row, *["extra"] * 5)
            for row in [(1, "a"), (None, "b"), (-5, "c"), (8, None)]
        ],
    )


def test_handles_skewed_text_distribution(spark, folder):
    docs = spark.range(90_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'same', string(id)) AS text"
    )
    result_df = DigestIndex(spark, str(folder), buckets=2).add(docs, "monday")
    counts_df = result_df.groupBy("group_size", "kept").count()
    assert_rows(
        counts_df, [(1, True, 60_000), (30_000, True, 1), (30_000, False, 29_999)]
    )


def test_incremental_deduplication_keeps_only_new_texts_and_is_idempotent(
    spark, folder
):
    index = DigestIndex(spark, str(folder), buckets=2)
    index.deduplicate(make_documents_df(spark, [*"abc"]), "monday")
    for _ in range(2):
        assert_rows(
            index.deduplicate(
                make_documents_df(spark, [*"abzz"], [0, 20, 21, 22]), "tuesday"
            ),
            [(22, "z")],
        )


def test_texts_are_shuffled_once_after_partial_aggregation(spark, folder, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = (
        spark.range(9_000)
        .selectExpr("if(id % 3 = 0, -1, id) AS doc_id")
        .selectExpr("*", "string(doc_id) AS text")
    )
    deduplicated_df = DigestIndex(spark, str(folder)).deduplicate(docs, "monday")
    plan_nodes = (
        deduplicated_df._jdf.queryExecution().executedPlan().toString().splitlines()
    )
    text_shuffle_input, digest_shuffle_input = (
        child for node, child in pairwise(plan_nodes) if "Exchange" in node
    )
    assert "partial_max_by" in text_shuffle_input and "row#" not in digest_shuffle_input
    assert deduplicated_df.count() == 6_001
