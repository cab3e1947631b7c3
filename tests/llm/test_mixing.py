import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_words,
    table,
    with_conflicting_columns,
    split_words,
)
from tillwatch.llm import mixing
from tillwatch.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    mix_documents,
    mix_passages,
    plan_mix,
    allocate_sainte_lague,
)

MIX = MixConfig({"huge": 1, "small": 5, "tiny": 2, None: 2})


def make_source_docs_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = (
        ["huge"] * 7_000
        + ["small"] * 2_500
        + [None] * 1_000
        + ["tiny"] * 3
        + ["unwanted"] * 20
    )
    texts = [" ".join(generate_words(rng, rng.randint(0, 30))) for _ in sources]
    return make_source_docs_df(
        spark, zip(range(len(texts)), texts, sources, strict=True)
    )


@pytest.fixture(scope="module")
def plan(docs):
    return collect_sorted_by_id(plan_mix(docs, MIX))


def count_words_by_source(rows) -> Counter:
    return sum(
        (Counter({row.source: len(split_words(row.text))}) for row in rows), Counter()
    )


@pytest.mark.parametrize("seed", range(3))
def test_sainte_lague_matches_sequential_allocation(seed):
    rng = random.Random(seed)
    for _ in range(200):
        weights = rng.choices([0, 1, 3, 3, 9, 50, 1_000], k=rng.randint(1, 6))
        total, caps, allocated = (
            rng.randint(0, 60),
            rng.choices([0, 4, 99, 99], k=len(weights)),
            [0] * len(weights),
        )
        for _ in range(total):
            if eligible := [
                i
                for i, weight in enumerate(weights)
                if weight and allocated[i] < caps[i]
            ]:
                allocated[
                    max(
                        eligible,
                        key=lambda i: Fraction(weights[i], 2 * allocated[i] + 1),
                    )
                ] += 1
        assert allocate_sainte_lague(total, weights, caps) == allocated


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    assert allocate_capped_shares(100, [5, 2, 1, 1, 0], [10, 30, 99, 99, 99]) == [
        10,
        30,
        30,
        30,
        0,
    ]


def test_plan_meets_source_targets_within_document_repeat_limits(plan):
    targets = {row.source: (row.target, row.source_size) for row in plan}
    assert sum(target for target, _ in targets.values()) == pytest.approx(
        sum(row.size for row in plan)
    )
    assert targets["tiny"][0] == 3 * targets["tiny"][1] and targets["unwanted"][0] == 0
    assert targets["small"][0] == pytest.approx(5 * targets["huge"][0])
    for source, (target, size) in targets.items():
        rows = [row for row in plan if row.source == source]
        assert sum(row.size for row in rows) == size
        assert sum(row.taken for row in rows) == pytest.approx(target, rel=0.005)
        assert all(
            target // size * row.size <= row.taken <= -(-target // size) * row.size
            for row in rows
        )


def test_sampled_word_counts_are_multiples_of_block_size(docs):
    totals_df = (
        plan_mix(
            docs, MixConfig({"huge": 3, "small": 1}, size_factor=0.5, block_words=64)
        )
        .groupBy("source")
        .sum("taken")
    )
    assert all(n_words % 64 == 0 for _, n_words in totals_df.collect())


def test_plan_depends_on_seed_but_not_partitioning(docs, plan):
    assert collect_sorted_by_id(plan_mix(docs.repartition(5), MIX)) == plan
    assert collect_sorted_by_id(plan_mix(docs, MixConfig(MIX.weights, seed=1))) != plan


def test_word_counts_match_plan_exactly_for_passages_and_approximately_for_documents(
    docs, plan
):
    planned_counts = sum((Counter({row.source: row.taken}) for row in plan), Counter())
    assert count_words_by_source(mix_passages(docs, MIX).collect()) == planned_counts
    document_rows = mix_documents(docs, MIX).collect()
    assert set(document_rows) <= set(docs.collect())
    assert count_words_by_source(document_rows) == pytest.approx(
        planned_counts, rel=0.005
    )


def test_handles_edge_case_texts_null_ids_duplicates_and_conflicting_columns(spark):
    rows = [
        (doc_id, text, None)
        for text in [*EDGE_CASE_TEXTS, "long " * 200_000]
        for doc_id in (None, 1, 1)
    ]
    docs = with_conflicting_columns(
        make_source_docs_df(spark, rows), "size", "taken", "carried", "shard"
    )
    assert all(
        row.taken == row.size
        for row in plan_mix(docs, MixConfig({None: 1}, block_words=1)).collect()
    )
    mixed_df = mix_documents(docs, MixConfig({None: 1}))
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.collect()) == Counter(
        row for row in docs.collect() if split_words(row.text)
    )


def test_source_without_words_has_zero_target(spark):
    (row,) = plan_mix(
        make_source_docs_df(spark, [(1, None, "a")]), MixConfig({"a": 1})
    ).collect()
    assert (row.size, row.source_size, row.target, row.taken) == (0, 0, 0, 0)


def test_rejects_negative_weights_and_too_many_sources(docs, monkeypatch):
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"a": -1})
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="sources at most"):
        plan_mix(docs, MIX)
