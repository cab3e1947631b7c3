"""Queries that run the operators on a data directory, each as a function of ``(spark, data_dir)``.

The directory contains ``documents.parquet`` and, for the quality and toxicity models, ``labels.parquet``.
Where a result or its leading columns can be expressed in SQL, an equivalent DuckDB statement accompanies the query.
"""

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import bpe, mixing
from tillwatch.llm.digest_index import DigestIndex
from tillwatch.llm.jaccard_join import JaccardJoin
from tillwatch.llm.language_id import fit_language_identifier
from tillwatch.llm.language_model import LanguageModel
from tillwatch.llm.line_quality import apply_quality_rules, fit_line_model
from tillwatch.llm.quality_classifier import fit_quality_model
from tillwatch.llm.toxicity import fit_toxicity_model
from tillwatch.workspace import new_run_folder

SOURCE_WEIGHTS = (5, 2, 1)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7

# Each pair is (number of folds, index of the fold held out from training).
LABEL_FOLD = (3, 1)
LANGUAGE_FOLD = (4, 2)
NGRAM_FOLD = (7, 2)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(fold: tuple[int, int]) -> Column:
    n_folds, held_out_fold = fold
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == held_out_fold).alias(
        "held_out"
    )


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``) from the labels table, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(LABEL_FOLD))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def build_default_mix(docs: DataFrame) -> mixing.MixConfig:
    """Build a corpus-sized mix config that cycles weights 5, 2, 1 over the sources in name order."""
    return mixing.MixConfig(
        dict(zip(mixing.count_by_source(docs), cycle(SOURCE_WEIGHTS)))
    )


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


QUALITY_MEASURES_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS run FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE place >= 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place - back) AS n FROM repeated, range(5) AS steps(back) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content ratio, and whether it passes the rules."""
    docs = read_table(spark, data_dir, "documents")
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = apply_quality_rules(docs, fit_line_model(docs))
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "content_share"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, build_default_mix(docs)).drop("spans")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new digest index and return the deduplication result for each."""
    index = DigestIndex(spark, new_run_folder(spark, "digest-index"))
    results_df = index.add(read_table(spark, data_dir, "documents"), load="documents")
    return results_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with Jaccard similarity >= 0.8 over five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = fit_quality_model(
        docs, read_training_labels(spark, data_dir, "quality")
    ).score(docs)
    return scored_df.select(
        "doc_id", _is_held_out(LABEL_FOLD), "score", _predicted_label(QUALITY_THRESHOLD)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"),
        load_default_tokenizer(),
        decode_again=True,
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(
        docs.filter(~_is_held_out(NGRAM_FOLD)), new_run_folder(spark, "language-model")
    )
    scored_df = model.score(docs)
    return scored_df.select(
        "doc_id", _is_held_out(NGRAM_FOLD), *scored_df.drop("doc_id").columns
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag unreliable predictions, training on three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = fit_language_identifier(
        docs.filter(~_is_held_out(LANGUAGE_FOLD))
    ).identify(docs)
    output_cols = (
        F.col("best_language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "rejected",
    )
    return predictions_df.select("doc_id", _is_held_out(LANGUAGE_FOLD), *output_cols)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans (as JSON), training on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = fit_toxicity_model(
        docs, read_training_labels(spark, data_dir, "toxic")
    ).score(docs)
    spans_json = F.to_json("toxic_spans").alias("toxic_spans")
    return scored_df.select(
        "doc_id",
        _is_held_out(LABEL_FOLD),
        "score",
        _predicted_label(TOXICITY_THRESHOLD),
        spans_json,
    )
