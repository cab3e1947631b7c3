import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tillwatch.llm import bpe
from tillwatch.llm.queries import RANKS_FILE, load_default_tokenizer

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "peer",
        pat_str=bpe.SPLIT_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def folder() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer(folder):
    return load_default_tokenizer(folder)


@pytest.fixture(scope="module")
def expected(folder):
    lines = map(bytes.split, Path(folder, RANKS_FILE).read_bytes().splitlines())
    return make_reference_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    ).encode_ordinary


@given(st.lists(st.text("ast'l1 \n\t\x1c\x85  　à語😀<|>", max_size=30), max_size=8))
@settings(deadline=None, database=None, max_examples=150)
def test_encode_matches_tiktoken_on_mixed_letters_and_whitespace(
    tokenizer, expected, texts
):
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == [
        *map(expected, texts)
    ]


def test_encode_matches_tiktoken_on_common_unicode_scripts(tokenizer, expected):
    texts = [
        f"a{c}'s {c}1{c} {c}"
        for c in map(chr, range(0x3100))
        if c.isprintable() or c.isspace()
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [*map(expected, texts)]


def test_encode_matches_tiktoken_on_pieces_up_to_and_above_max_matrix_width(
    tokenizer, expected
):
    rng = random.Random(1)
    lengths = [*range(1, 70), 127, 128, 129, 255, 256, 257, 5_000]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("a", "ethan", "=-", " ")
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [*map(expected, texts)]


def test_ties_merge_leftmost_and_in_vocabulary_pieces_skip_merging():
    ranks = BYTE_RANKS | {b"aa": 256, b"xyz": 257}
    texts = ["aaa", "xyz", "xyzx"]
    token_ids = bpe.Tokenizer(ranks).encode(pa.array(texts)).to_pylist()
    assert (
        token_ids
        == [[256, 97], [257], [*b"xyzx"]]
        == [*map(make_reference_encoding(ranks).encode_ordinary, texts)]
    )


def test_edge_case_and_long_texts_round_trip(spark, tokenizer, expected):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", generate_prose(random.Random(2), 6_000)]
    encoded_df = bpe.encode(make_documents_df(spark, texts), tokenizer)
    for row in collect_sorted_by_id(bpe.decode(encoded_df, tokenizer)):
        assert row.token_ids == expected(row.text or "") and row.n_tokens == len(
            row.token_ids
        )
        assert row.decoded == (row.text or "").encode()


def test_encode_handles_null_ids_duplicates_and_conflicting_columns(spark, tokenizer):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["ab c"] * 3, [7, 7, None]), "n_tokens", "decoded"
    )
    rows = collect_sorted_by_id(bpe.encode(docs, tokenizer, decode_again=True))
    assert [(row.doc_id, row.decoded) for row in rows] == [
        (7, b"ab c"),
        (7, b"ab c"),
        (None, b"ab c"),
    ]


def test_decode_handles_null_token_ids_and_partial_utf8_sequences(spark):
    token_ids_df = table(spark, [(None,), ([0xC3],)], token_ids=pa.list_(pa.int32()))
    assert [
        row.decoded
        for row in bpe.decode(token_ids_df, bpe.Tokenizer(BYTE_RANKS)).collect()
    ] == [b"", b"\xc3"]


@pytest.mark.parametrize("unknown", [-1, 256, 999, None])
def test_decode_raises_on_unknown_token_id(unknown):
    with pytest.raises(IndexError):
        bpe.Tokenizer(BYTE_RANKS | {b"ab": 300}).decode(
            pa.array([[unknown]], pa.list_(pa.int32()))
        )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})
