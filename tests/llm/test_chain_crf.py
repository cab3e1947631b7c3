from itertools import pairwise, product

import numpy as np
import pytest

from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.llm.chain_crf import UNLABELLED, ChainCrf, Sequences, fit_crf


def make_single_feature_sequences(
    features: np.ndarray, lengths: list[int]
) -> Sequences:
    return Sequences(
        features[:, None],
        np.ones((len(features), 1)),
        lengths_to_offsets(np.array(lengths)),
    )


@pytest.mark.parametrize("seed", range(10))
def test_marginals_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = [0, 1, 7, 0, 2, 9, 4, 0]
    sequences = make_single_feature_sequences(np.arange(sum(lengths)), lengths)
    crf = ChainCrf(rng.normal(0, 2, sum(lengths)), rng.normal(0, 2, (2, 2)))

    expected_marginals, expected_states = [], []
    for start, stop in pairwise(sequences.bounds):
        paths = np.array(list(product((0, 1), repeat=stop - start)), int)
        scores = paths @ crf.weights[start:stop] + crf.transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        expected_marginals.extend(np.exp(scores) @ paths / np.exp(scores).sum())
        expected_states.extend(paths[scores.argmax()])
    assert crf.marginals(sequences) == pytest.approx(expected_marginals)
    assert list(crf.viterbi(sequences)) == expected_states


def test_long_sequence_with_extreme_scores_is_numerically_stable():
    states = np.random.default_rng(0).integers(2, size=300_000)
    crf = ChainCrf(np.array([-900.0, 900.0]), np.eye(2) * 5)
    sequences = make_single_feature_sequences(states, [len(states)])
    assert np.allclose(crf.marginals(sequences), states)
    assert (crf.viterbi(sequences) == states).all()


def test_viterbi_returns_one_consistent_path_on_ties():
    alternating_crf = ChainCrf(np.zeros(1), 1 - np.eye(2))
    assert list(
        alternating_crf.viterbi(make_single_feature_sequences(np.zeros(4, int), [4]))
    ) == [1, 0, 1, 0]


def test_infers_state_from_neighbours_when_feature_is_uninformative():
    rng = np.random.default_rng(0)
    states = np.repeat(rng.integers(2, size=200), 10)
    is_masked = rng.random(len(states)) < 0.3
    labels = np.where(rng.random(len(states)) < 0.2, UNLABELLED, states)
    crf = fit_crf(
        make_single_feature_sequences(np.where(is_masked, 2, states), [50] * 40),
        labels,
        n_features=3,
    )
    assert list(
        crf.viterbi(make_single_feature_sequences(np.array([1, 2, 1, 0, 2, 0]), [6]))
    ) == [1, 1, 1, 0, 0, 0]
