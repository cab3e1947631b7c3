import random
from itertools import combinations

import pytest

from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_lowercase_words,
    generate_words,
    with_conflicting_columns,
)
from tillwatch.llm.jaccard_join import (
    JaccardJoin,
    SimilarityConfig,
    drop_near_duplicates,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_components(
    texts: list, similarity: SimilarityConfig
) -> tuple[list[tuple], set[frozenset]]:
    """Compute the expected connected-component rows and similarity edges by comparing all pairs.

    Edges connect distinct shingle sets, each represented by the first document with that set.
    """
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    component_ids, edges = list(range(len(shingle_sets))), set()
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= similarity.percent * (
            len(left) + len(right) - overlap
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
            edges.add(frozenset((shingle_sets.index(left), shingle_sets.index(right))))
    return [
        *zip(
            range(len(shingle_sets)), map(len, shingle_sets), component_ids, strict=True
        )
    ], {edge for edge in edges if len(edge) == 2}


def generate_near_duplicates(rng: random.Random) -> list:
    """Generate texts of varying length by chaining small edits, so many pairs are near the similarity threshold."""
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "ünï",
        "Ünï",
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g",
    ]
    footer = generate_words(rng, 12)
    for length in [6, 9, 12, 16, 20, 30, 45, 60, 70, 90, 150, 400] * 2:
        variants = [generate_words(rng, length) + footer * rng.randint(0, 1)]
        for _ in range(12):
            words = list(rng.choice(variants))
            edit_index = rng.choice(
                [0, len(words) - 1, len(words), rng.randrange(len(words))]
            )
            words[edit_index : edit_index + rng.randint(0, 1)] = generate_words(
                rng, rng.randint(0, 1 + length // 10)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [
        (SimilarityConfig(), None),
        (SimilarityConfig(), 0),
        (SimilarityConfig(), 40),
        (SimilarityConfig(55, 2), 15),
    ],
)
def test_edges_and_components_match_brute_force_for_any_boundary(
    spark, similarity, boundary
):
    texts = generate_near_duplicates(random.Random(boundary or 1))
    expected_components, expected_edges = brute_force_components(texts, similarity)
    join = JaccardJoin(make_documents_df(spark, texts), similarity, boundary)
    actual_edges = [frozenset(row[:2]) for row in join.links().collect()]
    assert (
        len(actual_edges) == len(expected_edges) > 100
        and set(actual_edges) == expected_edges
    )
    assert_rows(join.components(), expected_components)


def test_large_near_duplicate_cluster_needs_linear_number_of_comparisons(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_words = generate_words(rng, 150)
    texts = [" ".join(original_words)] * 200
    for index in range(2_000):
        words = list(original_words)
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(150)] = f"edit{index}"
        texts.append(" ".join(words))

    candidate_dfs = []
    original_verify = JaccardJoin._verified
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda self, pairs: candidate_dfs.append(pairs) or original_verify(self, pairs),
    )
    components_df = JaccardJoin(make_documents_df(spark, texts[::-1])).components()
    assert_rows(components_df.groupBy("component_id").count(), [(0, len(texts))])
    assert sum(pairs.count() for pairs in candidate_dfs) < 2 * len(texts)


def test_selects_subset_strategy_for_small_sets_of_frequent_shingles(spark):
    rng = random.Random(3)
    texts = [" ".join(map(str, rng.sample(range(60), 8))) for _ in range(1_500)]
    long_text = " ".join(generate_words(rng, 60))
    assert (
        8
        <= JaccardJoin(
            make_documents_df(spark, [*texts, long_text, f"{long_text} x"]),
            SimilarityConfig(80, 1),
        ).boundary
        < 50
    )


def test_keeps_one_doc_id_per_cluster_with_null_ids_duplicates_and_conflicting_columns(
    spark,
):
    rng = random.Random(4)
    prefix, suffix, other_suffix = (
        " ".join(generate_words(rng, 40_000)) for _ in range(3)
    )
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {suffix}",
        f"{prefix} x {suffix}",
        f"{prefix} {other_suffix}",
        f"{prefix} {suffix}",
        "",
        "",
    ]
    docs = make_documents_df(spark, texts, [-3, -3, 2**62, 4, None, 5, 6])
    docs = with_conflicting_columns(docs, "size", "shingles", "component_id", "row")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"), [(-3,), (-3,), (4,), (None,), (5,), (6,)]
    )


def test_rejects_similarity_threshold_of_50_percent():
    with pytest.raises(ValueError, match="above 50"):
        SimilarityConfig(50)
