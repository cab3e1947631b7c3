"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. All stages except the last preserve the columns of ``docs``, regardless of
column names or null values. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import bpe, mixing, queries
from tillwatch.llm.digest_index import DigestIndex
from tillwatch.llm.jaccard_join import drop_near_duplicates
from tillwatch.llm.quality_classifier import fit_quality_model
from tillwatch.sources.sinks import store
from tillwatch.workspace import new_run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    All rows are kept if there are no labels. Scores depend only on the text (null is treated as empty),
    so duplicate rows are kept or dropped together.
    """
    model = fit_quality_model(
        docs, queries.read_training_labels(spark, sf_dir, "quality")
    )
    return model.keep(docs, queries.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest ``doc_id``.

    Null text is treated as empty, and null IDs sort lowest.
    """
    return DigestIndex(spark, new_run_folder(spark, "digest-index")).deduplicate(
        docs, load="documents"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping all rows with the smallest ``doc_id`` in each cluster.

    Rows with a null ID or no words are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the target source weights.

    Null is treated as its own source. Duplicate rows are counted separately, and rows with no words are dropped.
    """
    return mixing.mix_documents(docs, queries.build_default_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, ``source``, ``n_tokens``, ``token_ids`` and ``decoded_sha256``.

    Null or empty text produces no tokens. ``decoded_sha256`` is the digest of the decoded token bytes and
    can be compared with the digest of the text to verify the round trip.
    """
    encoded_df = bpe.encode(docs, queries.load_default_tokenizer(), decode_again=True)
    return encoded_df.select(
        "doc_id",
        "source",
        "n_tokens",
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    run_dir = new_run_folder(spark, "corpus-pipeline")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs
