"""Numpy helpers for the work inside a task.

A ragged list is kept as one flat array and its *bounds*: item ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Well-spread unsigned 64-bit hashes of integers; different integers never collide."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), MULTIPLIERS, strict=True):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of items with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs within which no column changes."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(edges)


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of its item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray | int, bounds: np.ndarray) -> np.ndarray:
    """For each element, its item's start plus its own place in the item."""
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], np.diff(bounds))


def reduce_segments(
    values: np.ndarray, bounds: np.ndarray, combine: np.ufunc = np.add
) -> np.ndarray:
    """The sum, or another reduction, of each item's values; 0 for an empty item."""
    filled = bounds[1:] > bounds[:-1]
    reduced = combine.reduceat(values, bounds[:-1][filled])
    result = np.zeros((len(filled), *values.shape[1:]), reduced.dtype)
    result[filled] = reduced
    return result


def duplicated(keys: np.ndarray, first_too: bool = False) -> np.ndarray:
    """Which keys occurred before; with ``first_too``, which occur anywhere else."""
    return pd.Index(keys).duplicated(keep=False if first_too else "first")


def safe_divide(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The quotient of two counts, 0 for nothing out of nothing."""
    return part / np.maximum(whole, 1)


def iter_batch_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into stretches that exceed ``budget`` by their last item at most."""
    for start, stop in pairwise(
        find_run_offsets(lengths_to_offsets(sizes)[:-1] // budget).tolist()
    ):
        yield slice(start, stop)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A ragged list in Arrow's form."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The values and bounds of Arrow lists. A null list is empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: bytes, bounds: np.ndarray) -> pa.BinaryArray:
    """Stretches of ``data`` as an Arrow array."""
    buffers = [None, pa.array(bounds, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def flatten_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes and bounds of Arrow strings or binaries without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


class Int64HashTable:
    """An open-addressing hash table that finds many 64-bit keys at once."""

    def __init__(self, keys: np.ndarray):
        bits = (3 * len(keys) + 1).bit_length()
        self._shift, self._mask = 64 - bits, 2**bits - 1
        self._keys = np.append(keys.astype(np.int64), 0)
        self._slots = np.full(2**bits, -1, np.int32)
        waiting = np.arange(len(keys))
        slots = self._home(self._keys[:-1])
        while len(waiting):
            free = self._slots[slots] < 0
            self._slots[slots[free]] = waiting[free]
            displaced = self._slots[slots] != waiting
            waiting = waiting[displaced]
            slots = (slots[displaced] + 1) & self._mask

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_RATIO) >> self._shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each int64 key among those that the table was made from, or -1."""
        slots = self._home(keys)
        places = self._slots[slots]
        probing = np.flatnonzero((places >= 0) & (self._keys[places] != keys))
        while len(probing):
            slots[probing] += 1
            met = places[probing] = self._slots[slots[probing] & self._mask]
            probing = probing[(met >= 0) & (self._keys[met] != keys[probing])]
        return places
