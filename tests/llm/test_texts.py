import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from tillwatch.llm import arrays
from tillwatch.llm.tasks import iter_text_batches
from tillwatch.llm.texts import Spans, TextBuffer

TEXT_LISTS = st.lists(st.text("ab \n\té語#", max_size=40), max_size=6)


def extract_span_texts(spans: Spans) -> list[list[str]]:
    span_texts = [
        spans.data[start:end].decode()
        for start, end in zip(spans.starts, spans.ends, strict=True)
    ]
    return [
        span_texts[start:stop]
        for start, stop in zip(spans.bounds, spans.bounds[1:], strict=False)
    ]


@given(TEXT_LISTS)
@settings(deadline=None, database=None)
def test_words_lines_and_character_counts_match_python_reference(strings):
    text_buffer = TextBuffer(pa.array(strings, pa.string()))
    assert extract_span_texts(text_buffer.words) == [
        split_words(text) for text in strings
    ]
    assert extract_span_texts(text_buffer.lines) == [
        [line for line in text.split("\n") if split_words(line)] for text in strings
    ]
    assert list(text_buffer.whole.characters().total) == [
        len("".join(split_words(text))) for text in strings
    ]


def test_hashes_depend_on_byte_values_positions_and_length():
    words = [
        "a",
        "a\x00",
        "abcdefgh",
        "abcdefghi",
        "A" * 8 + "B" * 8 + "C" * 8,
        "A" * 8 + "C" * 8 + "B" * 8,
    ]
    words += ["y" * position + "z" + "y" * (40 - position) for position in range(40)]
    hashes = TextBuffer(pa.array([" ".join(words)] * 2)).words.hashes
    assert len(set(hashes)) == len(words)
    assert list(hashes[: len(words)]) == list(hashes[len(words) :])


def test_terms_are_split_on_unicode_punctuation():
    assert extract_span_texts(TextBuffer(pa.array(["«été», it’s—語。ok_2"])).terms) == [
        ["été", "it", "s", "語", "ok", "2"]
    ]


def test_marked_ranges_use_code_point_offsets_and_respect_text_boundaries():
    text_buffer = TextBuffer(pa.array(["é 語 😀 d", "", "e f"]))
    ranges = text_buffer.marked_ranges(
        text_buffer.words, np.array([False, True, True, True, True, False])
    ).to_pylist()
    assert ranges == [[{"start": 2, "end": 7}], [], [{"start": 0, "end": 1}]]


def test_batching_keeps_texts_intact_and_in_order():
    strings = [text or "" for text in EDGE_CASE_TEXTS * 2]
    assert [
        text
        for batch in iter_text_batches(pa.array(strings), 16)
        for text in batch.to_pylist()
    ] == strings


def test_hash_table_finds_only_inserted_keys():
    keys = np.array([0, -1, *random.Random(1).sample(range(1, 2**62), 5_000)])
    assert list(arrays.Int64HashTable(keys[:3_000]).find(keys)) == [
        *range(3_000),
        *[-1] * 2_002,
    ]
    assert list(arrays.Int64HashTable(keys[:0]).find(keys[:2])) == [-1, -1]
