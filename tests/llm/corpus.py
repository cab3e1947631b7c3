"""Builders for small test corpora. Texts are synthetic, generated from random syllables."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = (
    "ba",
    "do",
    "fi",
    "gu",
    "ka",
    "lo",
    "me",
    "ni",
    "po",
    "ra",
    "su",
    "te",
    "vi",
    "wa",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  words\n",
    "no break here \x00 nul\x1f",
    "Ünï 語語 😀 ÜNÏ ünï\r\nÜnï 語語 😀 ÜNÏ ünï\r\n\n \n",
    "# * $ % & | < > 12 3.5",
    "a a a a a a",
    "x" * 70_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return split_words((text or "").encode().lower().decode())


def generate_words(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(
    rng: random.Random, n_sentences: int = 8, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate text with one sentence per line."""
    lines = (
        " ".join(generate_words(rng, rng.randint(8, 20), syllables))
        for _ in range(n_sentences)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def generate_junk_text(rng: random.Random) -> str:
    """Generate low-quality text: a navigation menu, all caps, repeated words or excessive symbols."""
    words = generate_words(rng, rng.randint(40, 120))
    return rng.choice(
        [
            " | ".join(words),
            " ".join(f"{word.upper()}!!" for word in words),
            " ".join(f"{word} {word}" for word in words),
            " ".join(word + rng.choice("#*$%&") * 3 for word in words),
        ]
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(3)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    doc_ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = enumerate(texts) if doc_ids is None else zip(doc_ids, texts, strict=True)
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name requires quoting."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*column_names, "odd.name")}
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
