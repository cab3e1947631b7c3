"""A batched linear-chain conditional random field (CRF) with two states, 0 and 1.

The sequences in a batch are concatenated into one chain whose state resets at each sequence start.
The recurrences are products of 2 x 2 matrices, which a prefix scan computes in a logarithmic number of
array operations, so one very long sequence costs no more than many short ones.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from tillwatch.llm import arrays

UNLABELLED = -1
# Large enough to force a state, but small enough that products of potentials do not overflow.
CLAMP_SCORE = 40.0
# Viterbi quantizes scores to this unit so that sums are exact and a path is independent of the rest of the batch.
SCORE_UNIT = 2.0**-12


@dataclass(frozen=True)
class Sequences:
    """A batch of sequences with offsets ``bounds``. Each position has a row of feature indices and values."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def _sum_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[0] + left[:, 1:] * right[1]
    return product * (1 / product[0, 0])


def _max_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(left[:, :1] + right[0], left[:, 1:] + right[1])


def _prefix_scan(
    matrices: np.ndarray, product: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the first row of the product of ``matrices[:, :, :t + 1]`` for each position ``t``."""
    rows = matrices[0].copy()
    if matrices.shape[-1] > 1:
        rows[:, 1::2] = _prefix_scan(
            product(matrices[..., :-1:2], matrices[..., 1::2]), product
        )
        rows[:, 2::2] = product(rows[None, :, 1:-1:2], matrices[..., 2::2])[0]
    return rows


def _first_positions(offsets: np.ndarray) -> np.ndarray:
    return offsets[:-1][np.diff(offsets) > 0]


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the potentials at each position and the unnormalized forward and backward messages."""
    potentials = np.repeat(np.exp(transitions)[..., None], len(scores), axis=-1)
    potentials[..., _first_positions(offsets)] = 1
    potentials[:, 1] *= np.exp(np.clip(scores, -CLAMP_SCORE, CLAMP_SCORE))
    backward_potentials = np.ones_like(potentials)
    backward_potentials[..., 1:] = potentials.transpose(1, 0, 2)[..., :0:-1]
    return (
        potentials,
        _prefix_scan(potentials, _sum_product),
        _prefix_scan(backward_potentials, _sum_product)[:, ::-1],
    )


def _compute_expectations(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of state 1 at each position and the expected transition counts."""
    potentials, forward, backward = _forward_backward(scores, transitions, offsets)
    pairwise = np.roll(forward, 1, axis=-1)[:, None] * potentials * backward
    pairwise /= pairwise.sum(axis=(0, 1))
    return pairwise[:, 1].sum(axis=0), pairwise.sum(axis=-1) - pairwise[
        ..., _first_positions(offsets)
    ].sum(axis=-1)


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF. ``weights`` are the feature weights for state 1; ``transitions[i, j]`` scores ``i`` -> ``j``."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, sequences: Sequences) -> np.ndarray:
        """Return the emission score for state 1 at each position."""
        return np.einsum("ij,ij->i", self.weights[sequences.features], sequences.values)

    def marginals(self, sequences: Sequences) -> np.ndarray:
        """Return the marginal probability of state 1 at each position, using the forward-backward algorithm."""
        _, forward, backward = _forward_backward(
            self.scores(sequences), self.transitions, sequences.bounds
        )
        belief_0, belief_1 = forward * backward
        return belief_1 / (belief_0 + belief_1)

    def viterbi(self, sequences: Sequences) -> np.ndarray:
        """Return each sequence's most probable path as a mask that is true for state 1. Ties resolve to state 0."""
        scores = self.scores(sequences)
        log_potentials = np.repeat(self.transitions[..., None], len(scores), axis=-1)
        log_potentials[..., _first_positions(sequences.bounds)] = 0
        log_potentials[:, 1] += scores
        log_potentials = np.rint(log_potentials / SCORE_UNIT)
        # Best state at each position given the next state; the last position wraps around to a sequence start.
        backpointers = (
            _prefix_scan(log_potentials, _max_sum)[:, None]
            + np.roll(log_potentials, -1, axis=-1)
        ).argmax(axis=0)
        backtrace = np.where(
            backpointers[:, None, ::-1] == np.arange(2)[:, None], 0, -np.inf
        )
        return _prefix_scan(backtrace, _max_sum)[1, ::-1] == 0


def _make_minibatch(
    sequences: Sequences, labels: np.ndarray, batch_slice: slice
) -> tuple[np.ndarray, Sequences, np.ndarray]:
    """Return a minibatch's distinct feature ids, its sequences reindexed to those features, and its labels."""
    offsets = sequences.bounds[batch_slice.start : batch_slice.stop + 1]
    rows = slice(offsets[0], offsets[-1])
    feature_ids, local_ids = np.unique(sequences.features[rows], return_inverse=True)
    return (
        feature_ids,
        Sequences(
            local_ids.astype(np.int32), sequences.values[rows], offsets - offsets[0]
        ),
        labels[rows],
    )


def fit_crf(
    sequences: Sequences,
    labels: np.ndarray,
    n_features: int,
    n_steps: int = 300,
    positions_per_step: int = 16_384,
    learning_rate: float = 1.0,
) -> ChainCrf:
    """Fit a CRF to ``labels`` by maximum likelihood using AdaGrad, marginalizing over UNLABELLED positions.

    If no positions are labelled, all weights remain 0.
    """
    weights = np.zeros(n_features)
    transitions = np.zeros((2, 2))
    weight_sq_grads = np.ones(n_features)
    transition_sq_grads = np.ones((2, 2))
    slices = arrays.iter_batch_slices(np.diff(sequences.bounds), positions_per_step)
    for feature_ids, batch, targets in islice(
        cycle(_make_minibatch(sequences, labels, s) for s in slices), n_steps
    ):
        scores = ChainCrf(weights[feature_ids], transitions).scores(batch)
        clamped_scores = np.select(
            [targets == 1, targets == 0], [CLAMP_SCORE, -CLAMP_SCORE], scores
        )
        expected_states, expected_transitions = _compute_expectations(
            scores, transitions, batch.bounds
        )
        observed_states, observed_transitions = _compute_expectations(
            clamped_scores, transitions, batch.bounds
        )

        gradient_terms = batch.values * (observed_states - expected_states)[:, None]
        gradient = np.bincount(
            batch.features.ravel(), gradient_terms.ravel(), len(feature_ids)
        )
        weight_sq_grads[feature_ids] += gradient**2
        weights[feature_ids] += (
            learning_rate * gradient / np.sqrt(weight_sq_grads[feature_ids])
        )
        transition_sq_grads += (observed_transitions - expected_transitions) ** 2
        transitions += (
            learning_rate
            * (observed_transitions - expected_transitions)
            / np.sqrt(transition_sq_grads)
        )
    return ChainCrf(weights, transitions)
