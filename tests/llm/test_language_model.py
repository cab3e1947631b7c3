import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    split_lowercase_words,
    with_conflicting_columns,
)
from tillwatch.llm import language_model, ngram_trie, parcels
from tillwatch.llm.elias_fano import EliasFano
from tillwatch.llm.language_model import LanguageModel, ShardingConfig
from tillwatch.llm.ngram_trie import COSTS_PER_DECADE, Trie, quantise_probabilities

END_TOKEN = None


@pytest.fixture(autouse=True)
def few_shards(monkeypatch):
    monkeypatch.setattr(parcels, "MIN_SHARDS", 5)


def tokenize(text: str | None) -> list:
    return [*split_lowercase_words(text), END_TOKEN]


def trigrams(text: str | None) -> list[tuple]:
    padded = [END_TOKEN, END_TOKEN, *tokenize(text)]
    return list(zip(padded, padded[1:], padded[2:], strict=False))


def generate_sentences(seed: int, count: int) -> list[str]:
    """Generate synthetic texts from fixed phrases and occasional rare words."""
    rng = random.Random(seed)
    phrases = [
        "the cat sat",
        "The dog ran off",
        "on the mat",
        "a cat ran",
        "and the dog sat on a mat",
    ]
    return [
        " ".join(
            rng.choices([*phrases, f"rare{rng.randrange(300)}"], k=rng.randint(1, 8))
        )
        for _ in range(count)
    ]


def compute_reference_scores(train_texts: list, texts: list) -> list[tuple]:
    """Compute each text's token counts, unigram score and Kneser-Ney score in pure Python."""
    unigrams = Counter(token for text in train_texts for token in tokenize(text))
    denominator = unigrams.total() + len(unigrams) + 1
    trigram_counts = defaultdict(Counter)
    continuation_counts = defaultdict(Counter)
    for (first, second, word), count in Counter(
        ngram for text in train_texts for ngram in trigrams(text)
    ).items():
        trigram_counts[first, second][word] = count
        continuation_counts[second][word] += 1

    def interpolate(
        next_counts: Counter,
        word: str | None,
        discounts: np.ndarray,
        lower_order_prob: float,
    ) -> float:
        if not next_counts:
            return lower_order_prob
        token_discounts = {
            token: discounts[min(count, 3) - 1] for token, count in next_counts.items()
        }
        return (
            next_counts[word]
            - token_discounts.get(word, 0)
            + sum(token_discounts.values()) * lower_order_prob
        ) / next_counts.total()

    def trigram_probability(
        first: str | None, second: str | None, word: str | None
    ) -> float:
        bigram_prob = interpolate(
            continuation_counts[second],
            word,
            ngram_trie.BIGRAM_DISCOUNTS,
            (unigrams[word] + 1) / denominator,
        )
        return interpolate(
            trigram_counts[first, second],
            word,
            ngram_trie.TRIGRAM_DISCOUNTS,
            bigram_prob,
        )

    return [
        (
            (
                len(tokenize(text)),
                sum(token in unigrams for token in tokenize(text)),
                unigrams.total(),
            ),
            sum(
                math.log10((unigrams[token] + 1) / denominator)
                for token in tokenize(text)
            ),
            sum(
                count * math.log10(trigram_probability(*ngram))
                for ngram, count in Counter(trigrams(text)).items()
            ),
        )
        for text in texts
    ]


@given(st.lists(st.integers(0, 40) | st.integers(0, 2**40), min_size=1, max_size=300))
@settings(deadline=None, database=None)
def test_elias_fano_access_and_successor_match_numpy(numbers):
    values = np.sort(numbers)
    sequence = EliasFano.of(values)
    targets = np.concatenate([values, values + 1, values // 2, [0, 2**50]])
    indices, is_exact = sequence.successor(targets)
    assert list(sequence[np.arange(len(values))]) == list(values)
    assert list(indices) == list(np.searchsorted(values, targets)) and list(
        is_exact
    ) == list(np.isin(targets, values))


def test_saved_trie_is_compact_memory_mapped_and_normalised_per_context(tmp_path):
    rng = np.random.default_rng(0)
    unigrams = np.full(200, 1 / 200)
    ids, counts = np.unique(
        rng.zipf(1.5, (3, 200_000)) % [[20], [200], [200]], axis=1, return_counts=True
    )
    path = tmp_path / "100% of a trie"
    Trie.build(ids, counts, 21, unigrams).save(f"file:{path}")
    trie = Trie.open(f"file:{path}")
    assert (
        path.stat().st_size < 2 * len(counts)
        and not trie.trigrams.values.highs.flags.writeable
    )
    for head_id, context_id in [(1, 1), (2, 77), (19, 199), (20, 0)]:
        costs = trie.costs(
            np.full(200, head_id),
            np.full(200, context_id),
            np.arange(200),
            quantise_probabilities(unigrams),
        )
        assert (10 ** (-costs / COSTS_PER_DECADE)).sum() == pytest.approx(1, abs=0.01)


def test_reloaded_model_matches_reference_kneser_ney_within_quantisation_error(
    spark, tmp_path
):
    train_texts = [*generate_sentences(1, 300), *EDGE_CASE_TEXTS]
    texts = [
        *train_texts[-60:],
        *generate_sentences(2, 50),
        "never seen words",
        "the cat sat " * 50_000,
    ]
    LanguageModel.fit(make_documents_df(spark, train_texts), str(tmp_path / "model"))
    rows = collect_sorted_by_id(
        LanguageModel.load(spark, str(tmp_path / "model")).score(
            make_documents_df(spark, texts)
        )
    )
    for row, (counts, base_score, score) in zip(
        rows, compute_reference_scores(train_texts, texts), strict=True
    ):
        assert (row.n_tokens, row.n_known, row.train_tokens) == counts
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
        assert row.score == pytest.approx(
            score, abs=1.5 * row.n_tokens / COSTS_PER_DECADE
        )


def test_hashed_and_salted_tokens_preserve_counts_and_word_order_sensitivity(
    spark, tmp_path
):
    train_texts = generate_sentences(3, 1_000)
    fluent_text = " ".join(generate_sentences(4, 30))
    texts = [
        fluent_text,
        " ".join(
            random.Random(5).sample(fluent_text.split(), len(fluent_text.split()))
        ),
    ]
    model = LanguageModel.fit(
        make_documents_df(spark, train_texts),
        str(tmp_path / "model"),
        ShardingConfig(20, tokens_per_head=500),
    )
    rows = collect_sorted_by_id(model.score(make_documents_df(spark, texts)))
    for row, (counts, base_score, _) in zip(
        rows, compute_reference_scores(train_texts, texts), strict=True
    ):
        assert (row.n_tokens, row.n_known, row.train_tokens) == counts
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
    assert rows[0].score > rows[0].base_score > rows[1].score


def assert_scores_independent_of_sharding(
    spark, model_dir, sharding: ShardingConfig
) -> None:
    train_texts = [
        *generate_sentences(6, 400),
        *["quince medlar sloe damson"] * 2,
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *train_texts[-60:],
        *generate_sentences(7, 60),
        "damson sloe quince medlar",
        "unseen the unseen cat the the quince",
    ]
    default_rows, rows = (
        collect_sorted_by_id(
            LanguageModel.fit(
                make_documents_df(spark, train_texts), str(model_dir / name), config
            ).score(make_documents_df(spark, texts))
        )
        for name, config in [("default", ShardingConfig()), ("other", sharding)]
    )
    for row, (counts, _, score) in zip(
        rows, compute_reference_scores(train_texts, texts), strict=True
    ):
        assert (row.n_tokens, row.n_known, row.train_tokens) == counts
        assert row.score == pytest.approx(
            score, abs=1.5 * row.n_tokens / COSTS_PER_DECADE
        )
    assert [row.score for row in rows] == [row.score for row in default_rows]


@pytest.mark.parametrize("tokens_per_head", [1, 100])
def test_salted_tokens_match_reference_kneser_ney_scores(
    spark, tmp_path, tokens_per_head
):
    assert_scores_independent_of_sharding(
        spark, tmp_path, ShardingConfig(tokens_per_head=tokens_per_head)
    )


@pytest.mark.parametrize(
    "layout",
    [
        ShardingConfig(listed_tokens=0),
        ShardingConfig(listed_tokens=6, tokens_per_head=100),
    ],
)
def test_hashed_tokens_keep_distinct_ngrams(spark, tmp_path, layout):
    assert_scores_independent_of_sharding(spark, tmp_path, layout)


def test_salted_token_bigrams_are_packed_into_few_rows(spark, tmp_path):
    docs = make_documents_df(spark, [" ".join(f"the word{i}" for i in range(3_000))])
    model = LanguageModel.fit(
        docs, str(tmp_path / "model"), ShardingConfig(tokens_per_head=1_000)
    )
    assert model._split_bigrams(docs).count() == 4


def test_ngram_aggregation_avoids_full_sort_per_batch(monkeypatch):
    input_sizes = []
    original_summed = language_model._summed

    def spy_summed(ids, counts):
        input_sizes.append(len(counts))
        return original_summed(ids, counts)

    monkeypatch.setattr(parcels, "RECORDS_PER_SHARD", 100)
    monkeypatch.setattr(language_model, "_summed", spy_summed)
    ones = np.ones(50, np.int64)
    batches = np.split(np.arange(10_000) % 2_000, 200)
    batch_fields = (
        np.stack(language_model._split_int64(ones, ones, word_ids, ones))
        for word_ids in batches
    )
    ids, counts = language_model._aggregate_ngram_counts(
        parcels.ShardBatch(0, fields, None, None) for fields in batch_fields
    )
    assert list(ids[2]) == list(range(2_000)) and set(counts) == {5}
    assert sum(input_sizes) <= 3 * 10_000 and max(input_sizes) <= 2 * 2_000 + 50


@given(
    st.lists(
        st.tuples(
            *[
                st.sampled_from([0, 1, 2**31 - 1, 2**31, -1])
                | st.integers(-(2**63), 2**63 - 1)
            ]
            * 3
        )
    )
)
@settings(deadline=None, database=None)
def test_ngrams_of_short_ids_and_hashes_are_counted_and_sorted_with_hashes_last(ngrams):
    ids, counts = language_model._summed(np.array(ngrams, np.int64).reshape(-1, 3).T)
    expected = sorted(
        Counter(ngrams).items(),
        key=lambda item: [token_id % 2**64 for token_id in item[0]],
    )
    assert list(zip(map(tuple, ids.T.tolist()), counts, strict=True)) == expected


def test_scores_are_summed_per_doc_id_and_conflicting_columns_are_ignored(
    spark, tmp_path
):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["a b"] * 4, [1, 2, 2, None]),
        "score",
        "token",
        "cost",
        "n_tokens",
    )
    unique_id_row, duplicate_id_row, null_id_row = collect_sorted_by_id(
        LanguageModel.fit(docs, str(tmp_path / "model")).score(docs)
    )
    assert (duplicate_id_row.n_tokens, duplicate_id_row.score) == (
        6,
        2 * unique_id_row.score,
    ) and null_id_row[1:] == unique_id_row[1:]


def test_model_fitted_on_empty_corpus_has_perplexity_one(spark, tmp_path):
    model = LanguageModel.fit(make_documents_df(spark, []), str(tmp_path / "model"))
    assert [
        tuple(row) for row in model.score(make_documents_df(spark, ["a b"])).collect()
    ] == [(0, 3, 0, 0, 0, 0, 1)]
