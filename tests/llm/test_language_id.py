import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tillwatch.llm.language_id import fit_language_identifier, find_rejection_threshold

# Synthetic languages. The first two share half of their syllables, so single words can be ambiguous.
SYLLABLES = {
    "aa": ("ba", "do", "fi", "gu", "ka", "lo"),
    "bb": ("ba", "do", "fi", "sch", "ün", "tz"),
    "cc": ("да", "не", "ко", "ли", "ст", "ры"),
}


def make_labelled_df(spark, rows):
    return table(spark, rows, text=pa.string(), lang=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_prose(rng, 4, SYLLABLES[lang]), lang)
        for lang in ["aa"] * 90 + ["bb"] * 60 + ["cc"] * 20
    ]
    return fit_language_identifier(
        make_labelled_df(spark, [*rows, (generate_prose(rng), None), (None, "dd")]),
        steps=600,
    )


def test_identifies_held_out_texts_without_rejection(spark, model):
    rng, labels = random.Random(2), [*SYLLABLES] * 30
    rows = collect_sorted_by_id(
        model.identify(
            make_documents_df(
                spark,
                [generate_prose(rng, 2, SYLLABLES[lang]).upper() for lang in labels],
            )
        )
    )
    assert [row.language for row in rows] == labels


def test_single_word_confidence_is_calibrated_and_rejection_improves_accuracy(
    spark, model
):
    rng = random.Random(3)
    labels = np.array(["aa", "aa", "aa", "bb", "bb"] * 200)
    rows = collect_sorted_by_id(
        model.identify(
            make_documents_df(
                spark, [generate_words(rng, 1, SYLLABLES[lang])[0] for lang in labels]
            )
        )
    )
    is_correct = labels == [row.best_language for row in rows]
    is_rejected = np.array([row.rejected for row in rows])
    assert np.mean([row.confidence for row in rows]) == pytest.approx(
        is_correct.mean(), abs=0.06
    )
    assert (
        is_correct[~is_rejected].mean()
        > is_correct.mean()
        > is_correct[is_rejected].mean()
    )
    assert {row.language for row in rows if row.rejected} == {"und"}


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(4)
    text = generate_prose(rng, 1_000, SYLLABLES["aa"]) + generate_prose(
        rng, 5_000, SYLLABLES["cc"]
    )
    assert model.identify(make_documents_df(spark, [text])).first().language == "cc"


def test_best_language_is_undetermined_only_for_texts_without_letters(spark, model):
    texts = [*EDGE_CASE_TEXTS, "😀 … 12", "ª"] * 2
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "language", "confidence"
    )
    rows = model.identify(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.best_language in SYLLABLES and 0 < row.confidence <= 1
        else:
            assert (row.best_language, row.confidence, row.rejected) == ("und", 0, True)


@pytest.mark.parametrize(
    ("rows", "language"),
    [([], "und"), ([("", "aa"), ("do", None)], "und"), ([("do", "aa")], "aa")],
)
def test_handles_insufficient_training_data(spark, rows, language):
    model = fit_language_identifier(
        with_conflicting_columns(make_labelled_df(spark, rows), "label"), steps=5
    )
    assert (
        model.identify(make_documents_df(spark, ["bado"])).first().language == language
    )


def test_finds_lowest_rejection_threshold_meeting_target_precision():
    confidences = np.array([0.99, 0.9, 0.8, 0.7, 0.6])
    is_correct = np.array([1, 1, 0, 1, 0])
    assert [
        find_rejection_threshold(confidences, is_correct, precision)
        for precision in (1, 0.75)
    ] == [0.9, 0.7]
    assert find_rejection_threshold(confidences, 0 * is_correct, 0.9) == 1
