"""Byte-level byte pair encoding (BPE) and decoding using the merge ranks from a ``.tiktoken`` file.

Each task deduplicates the pre-tokenized pieces in a batch before encoding them. Pieces are bucketed by
length and padded into a matrix. Each iteration merges the leftmost lowest-rank pair in every row, until
no mergeable pairs remain.
"""

import base64
import heapq
from array import array
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import arrays
from tillwatch.llm.tasks import add_package_to_worker_path, with_text_metrics

# Pre-tokenization pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-row merge cost is quadratic in the matrix width, so longer pieces use a heap, which yields the same ids.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)
NO_MERGE = np.iinfo(np.int32).max
# Larger batches benefit more from deduplication, but intermediate arrays take about 25x the batch size.
BATCH_BYTES = 2**21

_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256), [c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()]
)


def _split_into_chunks(texts: pa.StringArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts before spaces that follow a non-whitespace character. No piece spans a chunk boundary."""
    data, text_offsets = arrays.flatten_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(byte_values == ord(" "))
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[spaces[~_MAY_END_WHITE_SPACE[byte_values[spaces - 1]]]] = is_boundary[
        text_offsets
    ] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _gather_and_concat(
    lists: pa.ListArray, indices: pa.Array, group_offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them within each group."""
    values, list_offsets = arrays.flatten_lists(lists.take(indices))
    return arrays.to_list_array(values, list_offsets[group_offsets])


class Tokenizer:
    """A byte-level BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pair_keys, merged_ids = np.array(merges, np.int64).reshape(-1, 2).T
        self._ranks = dict(ranks)
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = arrays.Int64HashTable(pair_keys)
        self._merged = np.append(merged_ids, NO_MERGE).astype(np.int32)

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a file with one Base64 token and its rank per line. Executors do not need access to the file."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or NO_MERGE. Padding (-1) never merges."""
        keys = left.astype(np.int64) << 32 | right
        return self._merged[self._pairs.find(keys.ravel())].reshape(keys.shape)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply all possible merges to each row of an id matrix padded with -1 on both sides."""
        result, active_rows = np.full_like(ids, -1), np.arange(len(ids))
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        while len(ids):
            cols = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), cols]
            can_merge = min_ranks != NO_MERGE
            result[active_rows[~can_merge], : ids.shape[1]] = ids[~can_merge]
            active_rows, ids, ranks, cols, min_ranks = (
                x[can_merge] for x in (active_rows, ids, ranks, cols, min_ranks)
            )

            rows = np.arange(len(ids))
            before_merge = np.arange(ids.shape[1] - 1) < cols[:, None]
            ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            ids[rows, cols] = min_ranks
            ranks[rows, cols - 1] = self._rank(ids[rows, cols - 1], min_ranks)
            ranks[rows, cols] = self._rank(min_ranks, ids[rows, cols + 1])
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply the same merges to a single long piece using a heap, in O(n log n) time.

        To save memory, tokens form a linked list backed by flat arrays, and each heap entry is one integer
        that sorts by rank, then start offset. A token merged into its left neighbour has end offset 0.
        """
        size = len(piece)
        end_of = array("i", range(1, size + 1))
        start_of = array("i", range(-1, size))

        def get_pair_key(start: int) -> int | None:
            if start < 0 or not 0 < end_of[start] < size:
                return None
            rank = self._ranks.get(piece[start : end_of[end_of[start]]])
            return None if rank is None else rank * size + start

        heap = sorted(key for key in map(get_pair_key, range(size)) if key is not None)
        while heap:
            key = heapq.heappop(heap)
            start = key % size
            if get_pair_key(start) == key:
                middle = end_of[start]
                end = end_of[middle]
                end_of[start], end_of[middle], start_of[end] = end, 0, start
                for new_key in (get_pair_key(start_of[start]), get_pair_key(start)):
                    if new_key is not None:
                        heapq.heappush(heap, new_key)
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(end_of) if end
        ]

    def _encode_bucket(self, pieces: pa.BinaryArray, width: int) -> pa.ListArray:
        data, offsets = arrays.flatten_bytes(pieces)
        ids = np.full((len(pieces), width + 2), -1, np.int32)
        ids[arrays.parent_indices(offsets), arrays.expand_ranges(1, offsets)] = (
            self._byte_ids[np.frombuffer(data, np.uint8)]
        )
        merged = self._merge_rows(ids)
        return arrays.to_list_array(
            merged[merged >= 0], arrays.lengths_to_offsets((merged >= 0).sum(axis=1))
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece. A piece in the vocabulary maps directly to its id, even if no merges produce it."""
        vocab_ids = pc.index_in(pieces, self._tokens)
        buckets = np.where(
            vocab_ids.is_valid(),
            -1,
            np.searchsorted(BUCKET_WIDTHS, pc.binary_length(pieces)),
        )
        order = np.argsort(buckets, kind="stable")
        encoded = [
            arrays.to_list_array(
                vocab_ids.drop_null(),
                np.arange(len(vocab_ids) - vocab_ids.null_count + 1),
            )
        ]
        bucket_offsets = np.searchsorted(
            buckets[order], np.arange(len(BUCKET_WIDTHS) + 1)
        )
        for width, (start, stop) in zip(
            BUCKET_WIDTHS, pairwise(bucket_offsets), strict=True
        ):
            encoded.append(self._encode_bucket(pieces.take(order[start:stop]), width))
        long_pieces = pieces.take(order[bucket_offsets[-1] :]).to_pylist()
        encoded.append(
            pa.array(map(self._merge_long, long_pieces), pa.list_(pa.int32()))
        )
        return pa.concat_arrays(encoded).take(np.argsort(order, kind="stable"))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token ids. Special token strings are treated as ordinary text."""
        chunks, text_offsets = _split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        distinct = chunks.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
        pieces, chunk_offsets = arrays.flatten_lists(
            pa.array(map(SPLIT_PATTERN.findall, distinct), pa.list_(pa.binary()))
        )
        pieces = pieces.dictionary_encode()
        chunk_token_ids = _gather_and_concat(
            self._encode_pieces(pieces.dictionary), pieces.indices, chunk_offsets
        )
        return _gather_and_concat(chunk_token_ids, chunks.indices, text_offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes. Raises an error on a null or out-of-vocabulary id."""
        ids, list_offsets = arrays.flatten_lists(id_lists)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("A token id is null or not in the vocabulary")
        data, token_offsets = arrays.flatten_bytes(tokens)
        return arrays.to_binary_array(data, token_offsets[list_offsets])


def encode(
    docs: DataFrame, tokenizer: Tokenizer, decode_again: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns for each text in a single pass with no shuffle.

    If ``decode_again`` is set, the same pass also adds ``decoded``, the ids decoded back to bytes.
    Null or empty text yields no ids. Duplicate rows are kept, and existing columns with these names are replaced.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.StringArray) -> dict:
        ids = broadcast_tokenizer.value.encode(texts)
        decoded = (
            {"decoded": broadcast_tokenizer.value.decode(ids)} if decode_again else {}
        )
        return {"n_tokens": ids.value_lengths(), "token_ids": ids} | decoded

    schema = "n_tokens long, token_ids array<int>" + (
        ", decoded binary" if decode_again else ""
    )
    return with_text_metrics(docs, encode_batch, schema, BATCH_BYTES)


def decode(encoded_docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded``, the bytes for ``token_ids``. It is empty for null and may not be valid UTF-8."""
    add_package_to_worker_path(encoded_docs.sparkSession)
    broadcast_tokenizer = encoded_docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(id_lists)

    return encoded_docs.withColumn("decoded", decode_ids("token_ids"))
