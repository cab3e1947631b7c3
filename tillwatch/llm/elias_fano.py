"""Compressed integer sequences that support vectorized random access without decompression."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Flattened lookup table: row ``byte``, column ``k`` is the position of the byte's ``k``-th set bit.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()


@dataclass(frozen=True)
class PackedInts:
    """A bit-packed array of non-negative integers, each ``width`` bits wide (at most 56)."""

    data: np.ndarray
    width: int

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> "PackedInts":
        """Pack the lowest ``width`` bits of each value."""
        value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        return cls(
            np.append(np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8)),
            width,
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        words = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        bit_offsets = indices.astype(np.int64, copy=False) * self.width
        return words[bit_offsets >> 3] >> (bit_offsets & 7) & 2**self.width - 1


class _SelectIndex:
    """An index for select queries on a bit vector, using a cumulative popcount per 64-bit word."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given zero-based ranks."""
        word_indices = np.searchsorted(self._before, ranks, "right") - 1
        words = self._words[word_indices]
        remaining = (ranks - self._before[word_indices]).astype(np.uint8)
        shift = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count((words >> shift).astype(half_dtype))
            in_upper_half = remaining >= lower_popcount
            remaining -= lower_popcount * in_upper_half
            shift += np.uint8(np.iinfo(half_dtype).bits) * in_upper_half
        return (
            64 * word_indices
            + shift
            + _SELECT_IN_BYTE[(words >> shift & 0xFF).view(np.int64) * 8 + remaining]
        )


@dataclass(frozen=True)
class EliasFano:
    """Elias-Fano encoding of ``n`` non-decreasing integers up to ``last``, in about ``2 + log2(last / n)`` bits each.

    ``lows`` stores the low bits of each value. The high bits determine its bucket and are unary-coded in
    ``highs``: a zero bit starts each bucket, followed by one set bit per value in that bucket.
    """

    lows: PackedInts
    highs: np.ndarray
    last: int

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing array."""
        last = int(values[-1])
        width = max((last // len(values)).bit_length() - 1, 0)
        bits = np.zeros(((last >> width) + len(values) + 2 + 63) // 64 * 64, bool)
        bits[(values >> width) + np.arange(1, len(values) + 1)] = True
        return cls(
            PackedInts.of(values, width),
            np.packbits(bits, bitorder="little").view("<u8"),
            last,
        )

    @cached_property
    def _values(self) -> _SelectIndex:
        return _SelectIndex(self.highs)

    @cached_property
    def _buckets(self) -> _SelectIndex:
        return _SelectIndex(~self.highs)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._values.select(indices) - indices - 1 << self.lows.width
            | self.lows[indices]
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (the sequence length if none) and an exact-match mask."""
        buckets = np.minimum(targets, self.last) >> self.lows.width
        target_lows = targets - (buckets << self.lows.width)
        indices = self._buckets.select(buckets) - buckets
        ends = self._buckets.select(buckets + 1) - buckets - 1
        active = np.flatnonzero(indices < ends)
        low, high = indices[active], ends[active]
        while len(active):
            middle = low + high >> 1
            below_target = self.lows[middle] < target_lows[active]
            low = np.where(below_target, middle + 1, low)
            high = np.where(below_target, high, middle)
            indices[active] = low
            unresolved = np.flatnonzero(low < high)
            active = active[unresolved]
            low = low[unresolved]
            high = high[unresolved]
        return indices, (indices < ends) & (self.lows[indices] == target_lows)
