import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tillwatch.llm.line_quality import apply_quality_rules, fit_line_model


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    pages = [
        f"Home\nAbout\n{generate_prose(rng)}\nAll rights reserved." for _ in range(40)
    ]
    return fit_line_model(
        make_documents_df(
            spark,
            [
                *pages,
                *(generate_prose(rng) for _ in range(80)),
                *(generate_junk_text(rng) for _ in range(40)),
            ],
        )
    )


def plain_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 5 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_quality_metrics_match_python_reference(spark, model):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 6_000),
        *("".join(rng.choices("ab  \n", k=120)) for _ in range(200)),
    ]
    rows = collect_sorted_by_id(
        apply_quality_rules(make_documents_df(spark, texts), model)
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert [tuple(row[column] for column in metric_columns) for row in rows] == [
        *map(plain_measures, texts)
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_repeated_word_rule_fails_only_above_20_percent(spark, model):
    texts = [
        "a b c d e " * 2 + " ".join(f"w{i}" for i in range(n_unique))
        for n_unique in (40, 39)
    ]
    assert [
        row.base_failed
        for row in collect_sorted_by_id(
            apply_quality_rules(make_documents_df(spark, texts), model)
        )
    ] == [False, True]


def test_keeps_unseen_prose_and_rejects_unseen_junk(spark, model):
    rng = random.Random(3)
    texts = [
        *(generate_prose(rng) for _ in range(50)),
        *(generate_junk_text(rng) for _ in range(50)),
    ]
    rows = collect_sorted_by_id(
        apply_quality_rules(make_documents_df(spark, texts), model)
    )
    assert [row.kept for row in rows] == [True] * 50 + [False] * 50


def test_detects_boilerplate_spans_and_applies_min_content_share(spark, model):
    body = generate_prose(random.Random(4), 2).replace("a", "ä")
    text = f"Home\nContact\n{body}\nCopyright 2020 by nobody."
    (row,) = apply_quality_rules(make_documents_df(spark, [text]), model).collect()
    assert [text[span.start : span.end] for span in row.boilerplate] == [
        "Home\nContact",
        "Copyright 2020 by nobody.",
    ]
    assert (
        row.kept
        and row.content_share == len("".join(split_words(body))) / row.word_chars
    )
    assert (
        not apply_quality_rules(
            make_documents_df(spark, [text]), model, min_content_share=0.99
        )
        .first()
        .kept
    )


def test_handles_null_ids_duplicates_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [generate_prose(random.Random(5))] * 3, [7, 7, None]),
        "kept",
        "n_words",
        "label",
    )
    rows = collect_sorted_by_id(apply_quality_rules(docs, fit_line_model(docs)))
    assert [(row.doc_id, row.kept, row["odd.name"]) for row in rows] == [
        (doc_id, True, "extra") for doc_id in (7, 7, None)
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_lines_keeps_no_documents(spark, texts):
    docs = make_documents_df(spark, texts)
    assert [
        row.kept for row in apply_quality_rules(docs, fit_line_model(docs)).collect()
    ] == [False] * len(texts)
