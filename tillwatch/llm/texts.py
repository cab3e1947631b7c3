"""Vectorised word and line tokenisation over a single byte buffer, avoiding a Python object per token."""

import string
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm import arrays

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# UTF-8 prefix -> encoded length in bytes, for the Latin-1, general and CJK punctuation blocks.
PUNCTUATION_BLOCKS = {b"\xc2": 2, b"\xe2\x80": 3, b"\xe2\x81": 3, b"\xe3\x80": 3}

_BYTE_MASKS = np.array([256**length - 1 for length in range(9)], np.uint64)


class CharacterCounts(NamedTuple):
    """Code point counts per span, by character class. Whitespace is excluded."""

    lower: np.ndarray
    upper: np.ndarray
    non_ascii: np.ndarray
    digits: np.ndarray
    symbols: np.ndarray
    stops: np.ndarray
    other: np.ndarray

    @property
    def letters(self) -> np.ndarray:
        """The number of ASCII letters plus all non-ASCII code points."""
        return self.lower + self.upper + self.non_ascii

    @property
    def total(self) -> np.ndarray:
        """The number of non-whitespace code points."""
        return sum(self)


def _build_char_class_table() -> bytes:
    """Map each byte to its :class:`CharacterCounts` field index, or one past the last field if it is not counted."""
    letters = (
        string.ascii_lowercase.encode(),
        string.ascii_uppercase.encode(),
        bytes(range(0xC0, 0x100)),
    )
    table = np.full(256, CharacterCounts._fields.index("other"), np.uint8)
    for char_class, class_bytes in enumerate(
        (*letters, string.digits.encode(), SYMBOLS, b".,")
    ):
        table[list(class_bytes)] = char_class
    table[list(WHITE_SPACE + CONTINUATION_BYTES)] = len(CharacterCounts._fields)
    return table.tobytes()


_CHAR_CLASSES = _build_char_class_table()
_IS_WORD_BYTE = bytes(byte not in WHITE_SPACE for byte in range(256))
_IS_TERM_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


def pack_prefix_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack up to the first eight bytes of each span of ``data`` into a little-endian uint64."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    return uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a buffer, such as words or lines. ``bounds`` holds the offsets that group them by text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each span's full contents."""
        lengths = self.ends - self.starts
        sums = arrays.hash_int64(
            pack_prefix_bytes(self.data, self.starts, lengths)
        ) + lengths.view(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        offsets = arrays.lengths_to_offsets((lengths[long_idx] - 1) // 8)
        span_idx = long_idx[arrays.parent_indices(offsets)]
        byte_pos = 8 * arrays.expand_ranges(1, offsets)
        chunks = pack_prefix_bytes(
            self.data, self.starts[span_idx] + byte_pos, lengths[span_idx] - byte_pos
        )
        sums[long_idx] += arrays.reduce_segments(
            arrays.hash_int64(arrays.hash_int64(chunks) + byte_pos.view(np.uint64)),
            offsets,
        )
        return arrays.hash_int64(sums)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one span index per distinct value, and the inverse indices mapping every span to its value."""
        inverse, unique_hashes = pd.factorize(self.hashes)
        unique_idx = np.empty(len(unique_hashes), np.int64)
        unique_idx[inverse] = np.arange(len(inverse))
        return unique_idx, inverse

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all sliding windows of ``width`` spans, and per-text offsets.

        A text with fewer than ``width`` spans yields one window, or none if it has no spans.
        """
        counts = self.counts
        padded_offsets = arrays.lengths_to_offsets(counts + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[arrays.expand_ranges(padded_offsets[:-1], self.bounds)] = self.hashes
        rolling_hashes = padded[:-width].copy()
        for step in range(1, width):
            rolling_hashes *= arrays.GOLDEN_RATIO
            rolling_hashes += padded[step : step - width]
        offsets = arrays.lengths_to_offsets(np.maximum(counts - width + 1, counts > 0))
        return (
            rolling_hashes[arrays.expand_ranges(padded_offsets[:-1], offsets)],
            offsets,
        )

    def seen_before(self) -> np.ndarray:
        """Return a mask of the spans that duplicate an earlier span in the same text."""
        return arrays.duplicated(
            self.hashes + arrays.parent_indices(self.bounds).view(np.uint64)
        )

    def same_as_previous(self) -> np.ndarray:
        """Return a mask of the spans that equal the immediately preceding span in the same text."""
        return (self.hashes == np.roll(self.hashes, 1)) & (
            arrays.expand_ranges(0, self.bounds) > 0
        )

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the spans covered by a ``width``-span window that occurs more than once in its text."""
        hashes, offsets = self.windows(width)
        is_repeated = arrays.duplicated(
            hashes + arrays.parent_indices(offsets).view(np.uint64), first_too=True
        )
        window_starts = arrays.expand_ranges(self.bounds[:-1], offsets)[is_repeated]
        is_covered = np.zeros(len(self.starts), bool)
        is_covered[window_starts[:, None] + np.arange(width)] = True
        return is_covered

    def characters(self) -> CharacterCounts:
        """Count each span's code points by character class. Spans must be separated by whitespace only."""
        n_classes = len(CharacterCounts._fields) + 1
        edges = np.append(self.starts, len(self.data))
        bins = np.repeat(np.arange(len(self.starts)) * n_classes, np.diff(edges))
        bins += np.frombuffer(self.data.translate(_CHAR_CLASSES), np.uint8)[edges[0] :]
        return CharacterCounts(
            *np.bincount(bins, minlength=len(self.starts) * n_classes)
            .reshape(-1, n_classes)
            .T[:-1]
        )


class TextBuffer:
    """Concatenated UTF-8 texts, each newline-terminated so that no span crosses a text boundary."""

    def __init__(self, texts: pa.StringArray):
        self.data, self.bounds = arrays.flatten_bytes(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        self.codes = np.frombuffer(self.data, np.uint8)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def _runs(self, mask: np.ndarray) -> Spans:
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return self._spans(edges[0::2].copy(), edges[1::2].copy())

    @property
    def whole(self) -> Spans:
        """Each text as one span."""
        return self._spans(self.bounds[:-1], self.bounds[1:] - 1)

    @cached_property
    def words(self) -> Spans:
        """Tokens delimited by ASCII whitespace."""
        return self._runs(np.frombuffer(self.data.translate(_IS_WORD_BYTE), bool))

    @cached_property
    def terms(self) -> Spans:
        """Tokens delimited by whitespace or punctuation."""
        is_term_byte = np.frombuffer(self.data.translate(_IS_TERM_BYTE), bool).copy()
        lead_idx = np.flatnonzero(self.codes >= 0xC2)
        for prefix, length in PUNCTUATION_BLOCKS.items():
            punct_idx = lead_idx[
                pack_prefix_bytes(self.data, lead_idx, len(prefix))
                == int.from_bytes(prefix, "little")
            ]
            is_term_byte[punct_idx[:, None] + np.arange(length)] = False
        return self._runs(is_term_byte)

    @cached_property
    def lines(self) -> Spans:
        """Non-blank lines, excluding the trailing newline."""
        ends = np.flatnonzero(self.codes == ord("\n"))
        edges = np.concatenate([[0], ends + 1])
        has_words = np.diff(np.searchsorted(self.words.starts, edges)) > 0
        return self._spans(edges[:-1][has_words], ends[has_words])

    def marked_ranges(self, spans: Spans, mask: np.ndarray) -> pa.ListArray:
        """Return, per text, zero-based ``start`` and ``end`` code point offsets for each run of spans in ``mask``."""
        text_idx = arrays.parent_indices(spans.bounds)
        run_offsets = arrays.find_run_offsets(mask, text_idx)
        is_marked = mask[run_offsets[:-1]]
        first = run_offsets[:-1][is_marked]
        last = run_offsets[1:][is_marked] - 1
        continuation_idx = np.flatnonzero(self.codes >> 6 == 0b10)
        byte_offsets = np.stack(
            [self.bounds[text_idx[first]], spans.starts[first], spans.ends[last]]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_idx, byte_offsets
        )
        ranges = pa.StructArray.from_arrays(
            [start - text_start, end - text_start], ["start", "end"]
        )
        return arrays.to_list_array(ranges, np.searchsorted(first, spans.bounds))
