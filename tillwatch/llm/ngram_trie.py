"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, SIGIR 2017).

A trigram is ``(earlier, head, word)``. The trie is rooted at the head, the token immediately before the
predicted word. A head's children are its successor words and the earlier words that extend its context.
A context's children are its trigrams, each keyed by its word's rank among the head's successors, which
is much smaller than the word id. Probabilities are stored as *costs*: ``-log10`` in fixed-point units.
"""

import uuid
from dataclasses import asdict, dataclass, fields, is_dataclass
from pathlib import PurePosixPath
from typing import Any, NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tillwatch.llm import arrays
from tillwatch.llm.elias_fano import EliasFano, PackedInts

# Ids only need to be unique within a shard.
ID_BITS = 31
ID_MASK = 2**ID_BITS - 1
COST_BITS = 12
COSTS_PER_DECADE = 256

# Interpolated Kneser-Ney discounts for counts of 1, 2, and 3 or more. Singleton trigrams are fully discounted
# in favour of the bigrams, so they need no storage and the model does not simply memorise its training text.
BIGRAM_DISCOUNTS = np.array([0.9, 1.5, 2.0])
TRIGRAM_DISCOUNTS = np.array([1.0, 1.5, 2.0])


def quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Quantise probabilities to fixed-point costs, accurate to within 0.5%."""
    return np.clip(
        np.rint(-COSTS_PER_DECADE * np.log10(probabilities)), 0, 2**COST_BITS - 1
    ).astype(np.int16)


def pack_id_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack id pairs into int64 keys that preserve their sort order."""
    return first.astype(np.int64) << ID_BITS | second


def unpack_id_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split keys from :func:`pack_id_pairs` back into two id arrays."""
    return (keys >> ID_BITS).astype(np.int32), (keys & ID_MASK).astype(np.int32)


@dataclass(frozen=True)
class Level:
    """One trie level, grouped by parent index. ``pointers`` holds the start offset of each parent's children.

    A child is stored as its label plus 1 plus the previous parent's last value, so ``values`` is strictly
    increasing. The first value is a sentinel 0.
    """

    pointers: EliasFano
    values: EliasFano

    @classmethod
    def of(cls, parents: np.ndarray, labels: np.ndarray, n_parents: int) -> "Level":
        """Encode distinct children, which must be sorted by parent and label."""
        pointers = np.searchsorted(parents, np.arange(n_parents + 1))
        bases = arrays.lengths_to_offsets(
            arrays.reduce_segments(labels + 1, pointers, np.maximum)
        )
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(np.concatenate([[0], bases[parents] + labels + 1])),
        )

    def find(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each requested child's index (-1 if missing) and its rank among its siblings."""
        unique_keys, inverse = np.unique(
            pack_id_pairs(parents, labels), return_inverse=True
        )
        parents, labels = unpack_id_pairs(unique_keys)
        run_offsets = arrays.find_run_offsets(parents)
        unique_parents = parents[run_offsets[:-1]]
        run_indices = arrays.parent_indices(run_offsets)
        starts = self.pointers[unique_parents]
        ends = self.pointers[unique_parents + 1]
        positions, is_match = self.values.successor(
            self.values[starts][run_indices] + labels + 1
        )
        children = np.where(
            is_match & (positions <= ends[run_indices]), positions - 1, -1
        )
        return children[inverse], (children - starts[run_indices])[inverse]


class SplitHeadStats(NamedTuple):
    """Global bigram statistics for ``heads`` that hold only a subset of their token's trigrams.

    ``totals`` and ``taken`` are the per-head sums of continuation counts and discounts. ``pairs`` are the distinct
    ``pack_id_pairs(head, word)`` keys to store, with counts in ``continuations``. They cover every stored trigram.
    """

    heads: np.ndarray
    totals: np.ndarray
    taken: np.ndarray
    pairs: np.ndarray
    continuations: np.ndarray


NO_SPLIT_HEADS = SplitHeadStats(*np.zeros((5, 0), np.int64))


def get_discounts(counts: np.ndarray, discount_table: np.ndarray) -> np.ndarray:
    """Look up the smoothing discount for each count."""
    return discount_table[np.minimum(counts, len(discount_table)) - 1]


def is_stored(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the trigrams whose count is still positive after discounting."""
    return counts > TRIGRAM_DISCOUNTS[0]


def _smooth_bigrams(
    observed_pairs: np.ndarray,
    split_stats: SplitHeadStats,
    n_heads: int,
    unigram_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted pairs, their probabilities, and each head's back-off weight.

    ``observed_pairs`` contains each pair once per distinct earlier word.
    """
    pairs, inverse, continuations = np.unique(
        np.append(observed_pairs, split_stats.pairs),
        return_inverse=True,
        return_counts=True,
    )
    continuations[inverse[len(observed_pairs) :]] = split_stats.continuations
    (heads, words), discounts = unpack_id_pairs(pairs), get_discounts(
        continuations, BIGRAM_DISCOUNTS
    )
    totals, discount_sums = (
        np.bincount(heads, weights, n_heads).astype(float)
        for weights in (continuations, discounts)
    )
    totals[split_stats.heads], discount_sums[split_stats.heads] = (
        split_stats.totals,
        split_stats.taken,
    )
    backoffs = np.divide(discount_sums, totals, out=np.ones(n_heads), where=totals > 0)
    return (
        pairs,
        (continuations - discounts) / totals[heads]
        + backoffs[heads] * unigram_probs[words],
        backoffs,
    )


def _smooth(
    counts: np.ndarray,
    context_offsets: np.ndarray,
    discount_table: np.ndarray,
    lower_order: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed probability of each n-gram and the back-off weight of each context."""
    discounts = get_discounts(counts, discount_table)
    totals = arrays.reduce_segments(counts, context_offsets)
    sizes = np.diff(context_offsets)
    backoffs = arrays.reduce_segments(discounts, context_offsets) / totals
    return (counts - discounts) / np.repeat(totals, sizes) + np.repeat(
        backoffs, sizes
    ) * lower_order, backoffs


def _pack_costs(probabilities: np.ndarray) -> PackedInts:
    return PackedInts.of(quantise_probabilities(probabilities), COST_BITS)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))


def _deserialise_field(field_type: type, scalar: pa.Scalar) -> Any:
    if is_dataclass(field_type):
        return field_type(
            *(
                _deserialise_field(field.type, scalar[field.name])
                for field in fields(field_type)
            )
        )
    return scalar.values.to_numpy() if field_type is np.ndarray else scalar.as_py()


class ArrowSerialisable:
    """Mixin that adds Arrow file serialisation to a dataclass of arrays, numbers and nested dataclasses."""

    def save(self, uri: str) -> None:
        """Write an Arrow file atomically, so the task is safe to retry."""
        filesystem, path = _resolve_filesystem(uri)
        temp_path = str(PurePosixPath(path).with_name(f".{uuid.uuid4().hex}"))
        table = pa.table({"trie": [asdict(self)]})
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, table.schema
        ) as writer:
            writer.write_table(table)
        filesystem.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> Any:
        """Memory-map a local file or read a remote one. The data stays in its packed form."""
        filesystem, path = _resolve_filesystem(uri)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as source:
            return _deserialise_field(
                cls, pa.ipc.open_file(source).get_batch(0)["trie"][0]
            )


@dataclass(frozen=True)
class Trie(ArrowSerialisable):
    """Bigram, context and trigram levels with their node costs, plus the back-off cost of each head."""

    head_backoffs: PackedInts
    bigrams: Level
    bigram_costs: PackedInts
    contexts: Level
    context_backoffs: PackedInts
    trigrams: Level
    trigram_costs: PackedInts

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        counts: np.ndarray,
        n_heads: int,
        unigram_probs: np.ndarray,
        split_stats: SplitHeadStats = NO_SPLIT_HEADS,
    ) -> "Trie":
        """Build a trie from trigram ``counts``, smoothed towards ``unigram_probs``.

        Each column of ``ids`` is a ``(head, earlier, word)`` trigram. The columns must be sorted and distinct.
        """
        heads, earlier, words = ids
        observed_pairs = pack_id_pairs(heads, words)
        stored_mask = is_stored(counts)
        context_offsets = arrays.find_run_offsets(heads, earlier)
        pairs, bigram_probs, head_backoffs = _smooth_bigrams(
            observed_pairs[~np.isin(heads, split_stats.heads)],
            split_stats,
            n_heads,
            unigram_probs,
        )
        pair_heads, pair_words = unpack_id_pairs(pairs)
        bigram_indices = np.searchsorted(pairs, observed_pairs[stored_mask])
        lower_order = np.zeros(len(counts))
        lower_order[stored_mask] = bigram_probs[bigram_indices]
        trigram_probs, context_backoffs = _smooth(
            counts, context_offsets, TRIGRAM_DISCOUNTS, lower_order
        )

        contexts, parents = np.unique(
            arrays.parent_indices(context_offsets)[stored_mask], return_inverse=True
        )
        ranks = arrays.expand_ranges(0, arrays.find_run_offsets(pair_heads))[
            bigram_indices
        ]
        return cls(
            _pack_costs(head_backoffs),
            Level.of(pair_heads, pair_words, n_heads),
            _pack_costs(bigram_probs),
            Level.of(
                heads[context_offsets[contexts]],
                earlier[context_offsets[contexts]],
                n_heads,
            ),
            _pack_costs(context_backoffs[contexts]),
            Level.of(parents, ranks, len(contexts)),
            _pack_costs(trigram_probs[stored_mask]),
        )

    def costs(
        self,
        heads: np.ndarray,
        earlier: np.ndarray,
        words: np.ndarray,
        unigram_costs: np.ndarray,
    ) -> np.ndarray:
        """Return the cost of each word given its two preceding words, using the longest stored n-gram."""
        return self.costs_by_order(heads, earlier, words, unigram_costs)[1]

    def costs_by_order(
        self,
        heads: np.ndarray,
        earlier: np.ndarray,
        words: np.ndarray,
        unigram_costs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's bigram cost (given its head) and trigram cost (given both preceding words)."""
        bigram_costs = self.head_backoffs[heads] + unigram_costs[words]
        bigrams, ranks = self.bigrams.find(heads, words)
        bigram_costs[bigrams >= 0] = self.bigram_costs[bigrams[bigrams >= 0]]
        trigram_costs = bigram_costs.copy()
        contexts, _ = self.contexts.find(heads, earlier)
        trigram_costs[contexts >= 0] += self.context_backoffs[contexts[contexts >= 0]]
        candidates = np.flatnonzero((bigrams >= 0) & (contexts >= 0))
        trigrams, _ = self.trigrams.find(contexts[candidates], ranks[candidates])
        trigram_costs[candidates[trigrams >= 0]] = self.trigram_costs[
            trigrams[trigrams >= 0]
        ]
        return bigram_costs, trigram_costs
