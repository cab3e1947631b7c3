import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
    make_labels_df,
    generate_prose,
    with_conflicting_columns,
)
from tillwatch.llm.toxicity import fit_toxicity_model

# Synthetic placeholders for real insults.
INSULTS = ("zorkhead", "zorkface", "blëx", "quaggle")


def generate_toxic_text(rng: random.Random) -> str:
    words = generate_words(rng, rng.randint(40, 150))
    for _ in range(rng.randint(2, 5)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def generate_examples(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.15) for _ in range(count)]
    return [
        generate_toxic_text(rng) if is_toxic else generate_prose(rng)
        for is_toxic in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_examples(1, 400)
    duplicated_text = f"the bystander said {generate_toxic_text(random.Random(2))}"
    texts = [*texts, *(f"{duplicated_text} {i}" for i in range(30))]
    labels = [*labels, *[1] * 30]
    return fit_toxicity_model(
        make_documents_df(spark, texts), make_labels_df(spark, enumerate(labels))
    )


def extract_toxic_spans(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.toxic_spans]


def test_classifies_held_out_documents(spark, model):
    texts, labels = generate_examples(3, 200)
    assert [
        int(row.score >= 0.7)
        for row in collect_sorted_by_id(model.score(make_documents_df(spark, texts)))
    ] == labels


def test_toxic_spans_use_code_point_offsets_and_ignore_case_and_punctuation(
    spark, model
):
    (row,) = model.score(
        make_documents_df(spark, ["İ 語😀 bado «BLËX, Quaggle!» fika lome zorkhead."])
    ).collect()
    assert extract_toxic_spans(row) == ["BLËX, Quaggle", "zorkhead"]
    assert row.toxic_tokens == pytest.approx(3, abs=0.3)


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark, model):
    assert (
        extract_toxic_spans(
            model.score(
                make_documents_df(spark, ["bado bystander fika said lome"])
            ).first()
        )
        == []
    )


def test_long_text_scores_low_when_clean_and_high_with_toxic_suffix(spark, model):
    rng = random.Random(4)
    long_text = generate_prose(rng, 6_000)
    clean_row, toxic_row = collect_sorted_by_id(
        model.score(
            make_documents_df(
                spark, [long_text, f"{long_text} {generate_toxic_text(rng)}"]
            )
        )
    )
    assert clean_row.score < 0.1 and toxic_row.score > 0.7


def test_handles_edge_case_texts_null_ids_duplicates_and_conflicting_columns(
    spark, model
):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)),
        "score",
        "toxic_spans",
    )
    rows = model.score(docs).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score < 0.1 and not row.toxic_spans for row in rows
    )


@pytest.mark.parametrize("rows", [[], [(None, 1), (0, None)]])
def test_model_without_labels_returns_neutral_score_and_no_spans(spark, rows):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["some text", None]), "label", "key"
    )
    scored_df = fit_toxicity_model(docs, make_labels_df(spark, rows)).score(docs)
    assert [(row.score, row.toxic_spans) for row in scored_df.collect()] == [
        (0.5, [])
    ] * 2


def test_fits_on_labelled_texts_without_tokens(spark):
    docs = make_documents_df(spark, [None, "..."])
    assert (
        fit_toxicity_model(docs, make_labels_df(spark, [(0, 0), (1, 0)]))
        .score(docs)
        .first()
        .score
        < 0.5
    )
