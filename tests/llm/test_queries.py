"""Tests for the built-in corpus queries and the corpus pipeline, using sample and empty tables."""

import os
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_rows
from tests.llm.corpus import split_words
from tests.llm.test_jaccard_join import brute_force_components
from tillwatch.llm import queries
from tillwatch.llm.jaccard_join import SimilarityConfig
from tillwatch.sources.sinks import store


@pytest.fixture(scope="module")
def empty_corpus(sample_data, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(Path(sample_data, name)).empty_table(), corpus_dir / name
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_rules, queries.QUALITY_MEASURES_SQL),
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
    ],
    ids=["quality_rules", "exact_duplicates"],
)
def test_query_matches_reference_sql(spark, sample_data, query, statement):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(sample_data, "documents.parquet"))
        )
        expected = connection.sql(statement)
        assert_rows(
            query(spark, sample_data).select(*expected.columns), expected.fetchall()
        )


@pytest.mark.parametrize(
    ("query", "fold", "truth", "is_right", "accuracy"),
    [
        (queries.quality_scores, (3, 1), "labels", "predicted = quality", 0.98),
        (queries.toxicity_scores, (3, 1), "labels", "predicted = toxic", 0.95),
        (queries.languages, (4, 2), "documents", "lang_pred = lang", 0.98),
    ],
)
def test_held_out_accuracy(spark, sample_data, query, fold, truth, is_right, accuracy):
    evaluation_df = query(spark, sample_data).join(
        queries.read_table(spark, sample_data, truth), "doc_id"
    )
    rows = evaluation_df.selectExpr(
        "doc_id", "held_out", f"{is_right} AS is_right"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1])
        for row in rows
    )
    held_out_results = [row.is_right for row in rows if row.held_out]
    assert sum(held_out_results) >= accuracy * len(held_out_results)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_rules,
        queries.source_mix,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.quality_scores,
        queries.token_round_trip,
        queries.language_model_scores,
        queries.languages,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert result_df.columns[0] == "doc_id" and result_df.collect() == []


def test_pipeline_stages_filter_deduplicate_mix_and_tokenize(
    spark, sample_data, tmp_path
):
    stage_dfs = [queries.read_table(spark, sample_data, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            store(stage(spark, stage_dfs[-1], sample_data), str(tmp_path / name))
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed = (
        sorted(df.collect()) for df in stage_dfs[:-1]
    )

    quality_labels = {
        row.doc_id: row.quality
        for row in queries.read_table(spark, sample_data, "labels").collect()
    }
    confusion_matrix = Counter(
        (quality_labels[row.doc_id], row in filtered)
        for row in raw
        if row.doc_id in quality_labels
    )
    assert (
        confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.01 * confusion_matrix.total()
    )
    assert exact_deduped == sorted({row.text: row for row in filtered}.values())
    components, _ = brute_force_components(
        [row.text for row in exact_deduped], SimilarityConfig()
    )
    assert (
        near_deduped
        == [
            exact_deduped[index]
            for index, _, component in components
            if index == component
        ]
        != exact_deduped
    )
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    word_counts = [
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.03)
    decoded = queries.load_default_tokenizer().decode(
        stage_dfs[-1].toArrow()["token_ids"].combine_chunks()
    )
    assert Counter(decoded.to_pylist()) == Counter(row.text.encode() for row in mixed)


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
def test_tokenize_stage_round_trips_text(spark, tmp_path):
    texts = ["plain words", "año 東京\n", "", None]
    docs = spark.createDataFrame(
        [(*row, "web") for row in enumerate(texts)],
        "doc_id long, text string, source string",
    )
    digests_df = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows(
        digests_df,
        [
            (doc_id, sha256((text or "").encode()).hexdigest())
            for doc_id, text in enumerate(texts)
        ],
    )
