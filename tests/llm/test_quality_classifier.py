import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_junk_text,
    make_labels_df,
    generate_prose,
    with_conflicting_columns,
)
from tillwatch.llm.quality_classifier import (
    FourierFeatures,
    compute_document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
)


def generate_examples(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.7) for _ in range(count)]
    return [
        generate_prose(rng, rng.randint(2, 12)) if label else generate_junk_text(rng)
        for label in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_examples(1, 240)
    return fit_quality_model(
        make_documents_df(spark, texts),
        make_labels_df(spark, enumerate(labels)),
        ridge=0.1,
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(scales, 20_000, seed=1)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=-1) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_regression_pools_adjacent_violators_and_preserves_plateaus():
    scores, positive_rates = fit_isotonic_curve(
        np.arange(5.0), np.array([0, 2, 1, 2, 2]), np.array([2, 2, 4, 2, 2])
    )
    assert scores == pytest.approx(
        [0, 10 / 6, 3, 4]
    ) and positive_rates == pytest.approx([0, 0.5, 1, 1])


def test_distributed_fit_matches_closed_form_ridge_solution(model):
    texts, labels = generate_examples(1, 240)
    features = model.features(compute_document_statistics(pa.array(texts)))
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(model.features.width), features.T @ labels
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)


def test_classifies_held_out_documents(spark, model):
    texts, labels = generate_examples(2, 200)
    accepted_ids = {
        row.doc_id for row in model.keep(make_documents_df(spark, texts)).collect()
    }
    assert (
        np.mean(
            [(doc_id in accepted_ids) == label for doc_id, label in enumerate(labels)]
        )
        >= 0.98
    )


def test_scores_are_calibrated_under_noisy_labels(spark):
    (texts, labels), rng = generate_examples(3, 1_500), random.Random(4)
    noisy_labels = [label ^ (rng.random() < 0.2) for label in labels]
    model = fit_quality_model(
        make_documents_df(spark, texts), make_labels_df(spark, enumerate(noisy_labels))
    )
    texts, labels = generate_examples(5, 200)
    scores = np.array(
        [
            row.score
            for row in collect_sorted_by_id(
                model.score(make_documents_df(spark, texts))
            )
        ]
    )
    is_positive = np.array(labels) == 1
    assert (scores[is_positive].mean(), scores[~is_positive].mean()) == pytest.approx(
        (0.8, 0.2), abs=0.07
    )


def test_scores_are_probabilities_null_matches_empty_and_long_prose_scores_high(
    spark, model
):
    scores = [
        row.score
        for row in collect_sorted_by_id(
            model.score(
                make_documents_df(
                    spark, [*EDGE_CASE_TEXTS, generate_prose(random.Random(6), 6_000)]
                )
            )
        )
    ]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[-1] > 0.9
    )


def test_filter_preserves_rows_with_null_ids_duplicates_and_conflicting_columns(
    spark, model
):
    docs = with_conflicting_columns(
        make_documents_df(spark, [generate_prose(random.Random(7))] * 3, [7, 7, None]),
        "score",
        "row",
        "label",
    )
    assert (
        collect_sorted_by_id(model.keep(docs)) == collect_sorted_by_id(docs)
        and model.keep(docs).columns == docs.columns
    )


@pytest.mark.parametrize(
    ("rows", "score"),
    [
        ([], 0.5),
        ([(None, 1), (0, None)], 0.5),
        ([(0, 0)], 0),
        ([(0, 0), (0, 1), (1, 1)], 1),
    ],
)
def test_handles_missing_null_and_conflicting_labels(spark, rows, score):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["some text", None]), "label", "statistics"
    )
    assert [
        row.score
        for row in fit_quality_model(docs, make_labels_df(spark, rows))
        .score(docs)
        .collect()
    ] == [score] * 2
