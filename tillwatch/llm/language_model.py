"""Text scoring with a distributed trigram language model that is trained on the full corpus and scales with it.

The model is sharded by the word preceding the predicted word, and each shard is a compact trie in its
own file (see :mod:`tillwatch.llm.ngram_trie`). No machine holds the whole model: a text's trigrams are
shuffled to their shards, and their costs (quantised negative log probabilities) are summed per document.

A text is tokenised into its ASCII-lowercased words, followed by one end-of-text token.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import arrays, parcels
from tillwatch.llm.ngram_trie import (
    BIGRAM_DISCOUNTS,
    COSTS_PER_DECADE,
    ID_MASK,
    SplitHeadStats,
    ArrowSerialisable,
    Trie,
    quantise_probabilities,
    get_discounts,
    is_stored,
    pack_id_pairs,
)
from tillwatch.llm.tasks import map_texts, iter_text_batches, with_text_metrics
from tillwatch.llm.texts import TextBuffer
from tillwatch.operators.joins import null_safe_join, union_all
from tillwatch.sources.storage import Location
from tillwatch.workspace import materialize, scratch_folder

# Hash and id of the end-of-text token, which also serves as the context for a text's first word.
END = 0
COUNT_COLUMNS = "token long, count long"
BIGRAM_COLUMNS = "shard long, head long, previous long, level long, total long, words array<long>, counts array<long>"


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for partitioning a model across the cluster.

    Neither setting affects scores. The most frequent tokens, up to ``listed_tokens``, get short ids, and
    only these listed tokens are broadcast. An unlisted token uses its hash as its id, and its count comes
    from a shuffle join. To avoid shard skew, a listed token that occurs at least ``tokens_per_head`` times
    is salted across several heads. Its trigrams are salted by the preceding word, and its bigrams, which
    are counted across all heads, by the following word.
    """

    listed_tokens: int = 2**20
    tokens_per_head: int = 2**19

    def __post_init__(self) -> None:
        if not 0 <= self.listed_tokens < ID_MASK or self.tokens_per_head < 1:
            raise ValueError(
                f"listed_tokens must be below {ID_MASK}, and tokens_per_head at least 1"
            )


def _tokens(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise texts and return the token hashes and per-text offsets."""
    hashes, lengths = [], []
    for batch in iter_text_batches(strings):
        words = TextBuffer(pc.ascii_lower(batch)).words
        hashes.append(np.insert(words.hashes.view(np.int64), words.bounds[1:], END))
        lengths.append(words.counts + 1)
    return np.concatenate(hashes), arrays.lengths_to_offsets(np.concatenate(lengths))


def _is_hash(ids: np.ndarray, max_short_id: int) -> np.ndarray:
    return ids.view(np.uint64) > max_short_id


def _unique_hashes(ids: np.ndarray, max_short_id: int) -> np.ndarray:
    return np.unique(ids[_is_hash(ids, max_short_id)].view(np.uint64))


def _to_dense_ids(
    ids: np.ndarray, max_short_id: int, hash_index: arrays.Int64HashTable
) -> np.ndarray:
    """Keep short ids and map the sorted hashes to the ids after them. Unknown hashes map to ``max_short_id``."""
    dense_ids = ids.astype(np.int32)
    is_hash = _is_hash(ids, max_short_id)
    dense_ids[is_hash] = max_short_id + 1 + hash_index.find(ids[is_hash])
    return dense_ids


class Vocabulary:
    """Ids of listed tokens: the end token first, then by descending count. Unlisted tokens use their hash."""

    def __init__(self, token_counts: DataFrame, layout: ShardingConfig):
        histogram = (
            token_counts.groupBy("count")
            .agg(F.count("*").alias("tokens"))
            .toArrow()
            .sort_by("count")
        )
        counts, tokens_per_count = (column.to_numpy() for column in histogram.columns)
        count_cutoff = counts[
            np.cumsum(tokens_per_count[::-1])[::-1] > layout.listed_tokens
        ].max(initial=0)
        listed = token_counts.filter(
            (F.col("count") > int(count_cutoff)) | (F.col("token") == END)
        ).toArrow()
        words = listed.filter(pc.field("token") != END).sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        n_end_tokens = (
            pc.sum(listed.filter(pc.field("token") == END)["count"]).as_py() or 0
        )

        self.n_tokens = int(counts @ tokens_per_count)
        self.n_distinct = int(tokens_per_count.sum())
        self.counts = np.append(n_end_tokens, words["count"].to_numpy())
        # Sentinel: the first id after the listed tokens. It pads the unused positions of lower-order n-grams.
        self.no_token = len(self.counts)
        # Add-one smoothing denominator: one extra count per distinct token, plus one shared by all unseen words.
        self.mass = self.n_tokens + self.n_distinct + 1
        self._ids = arrays.Int64HashTable(
            np.concatenate([[END], words["token"].to_numpy()])
        )
        self._heads = arrays.lengths_to_offsets(
            self.counts // layout.tokens_per_head + 1
        )
        self.n_shards = parcels.compute_shard_count(self.n_tokens)
        # Sentinel: the first head id that no shard needs for a listed token.
        self.no_head = int(self._heads[-1]) // self.n_shards + 1

    def unigrams(self, unlisted_counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for the listed tokens, an unseen token and the given unlisted tokens."""
        return (np.concatenate([self.counts, [0], unlisted_counts]) + 1) / self.mass

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Map token hashes to ids. A hash is no more likely to collide with a short id than with another hash."""
        indices = self._ids.find(hashes)
        return np.where(indices < 0, hashes, indices)

    def is_unlisted(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the ids that are hashes."""
        return _is_hash(ids, self.no_token)

    def trigrams(self, hashes: np.ndarray) -> np.ndarray:
        """Return one column of ids per token of complete texts, in the order ``(w[i-1], w[i-2], w[i])``."""
        words = self.ids(hashes)
        previous = np.roll(words, 1)
        return np.stack(
            [previous, np.where(previous == END, END, np.roll(words, 2)), words]
        )

    def is_split(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that are split across multiple heads."""
        return (
            self._heads.take(ids + 1, mode="clip") - self._heads.take(ids, mode="clip")
            > 1
        )

    def route(
        self, previous: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the head and shard of each ``previous`` token, using adjacent token ids as ``salts``.

        Heads of listed tokens are assigned round-robin and get shard-local ids. Unlisted tokens are hash-partitioned.
        """
        is_unlisted = self.is_unlisted(previous)
        listed_ids = np.where(is_unlisted, END, previous)
        first_head = self._heads[listed_ids]
        heads, shards = np.divmod(
            first_head + salts % (self._heads[listed_ids + 1] - first_head),
            self.n_shards,
        )
        heads[is_unlisted], shards[is_unlisted] = (
            previous[is_unlisted],
            previous[is_unlisted] % self.n_shards,
        )
        return heads, shards

    def split_heads(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the heads in a shard that belong to split tokens, and the ids of those tokens."""
        ids = (
            np.searchsorted(
                self._heads, np.arange(shard, self._heads[-1], self.n_shards), "right"
            )
            - 1
        )
        heads = np.flatnonzero(self.is_split(ids))
        return heads, ids[heads]


@dataclass(frozen=True)
class Shard(ArrowSerialisable):
    """A trie and the sorted hashes of its unlisted ``heads`` and ``words``, whose dense ids follow the listed ids."""

    trie: Trie
    heads: np.ndarray
    words: np.ndarray
    word_costs: np.ndarray

    @classmethod
    def build(
        cls,
        shard: int,
        batches: Iterator[parcels.ShardBatch],
        vocabulary: Vocabulary,
        bigram_sums: np.ndarray,
    ) -> "Shard":
        """Build a smoothed shard from batches of trigrams, split-head bigrams and unlisted word counts."""
        ids, counts = _aggregate_ngram_counts(batches)
        no_head = vocabulary.no_head
        no_token = vocabulary.no_token
        heads = _unique_hashes(ids[0], no_head)
        words = _unique_hashes(ids[1:], no_token)
        head_index = arrays.Int64HashTable(heads)
        word_index = arrays.Int64HashTable(words)
        ids = np.vstack(
            [
                _to_dense_ids(ids[0], no_head, head_index),
                _to_dense_ids(ids[1:], no_token, word_index),
            ]
        )
        is_unigram = ids[0] == no_head
        is_trigram = ids[1] != no_token
        is_bigram = ~is_unigram & ~is_trigram

        # Only counts above 1 are shuffled, so a predicted word with no count record occurs once.
        word_counts = np.ones(len(words), np.int64)
        word_counts[ids[2, is_unigram] - no_token - 1] = counts[is_unigram]
        unigrams = vocabulary.unigrams(word_counts)
        split_heads, split_tokens = vocabulary.split_heads(shard)
        bigram_keys = pack_id_pairs(ids[0, is_bigram], ids[2, is_bigram])
        split_stats = SplitHeadStats(
            split_heads, *bigram_sums[:, split_tokens], bigram_keys, counts[is_bigram]
        )
        trie = Trie.build(
            ids[:, is_trigram],
            counts[is_trigram],
            no_head + 1 + len(heads),
            unigrams,
            split_stats,
        )
        return cls(trie, heads, words, quantise_probabilities(unigrams[no_token + 1 :]))

    def costs(
        self, shard: int, batches: Iterator[parcels.ShardBatch], vocabulary: Vocabulary
    ) -> Iterator[pa.RecordBatch]:
        """Yield this shard's partial cost for each document.

        After a split token, the head that owns the bigram contributes the bigram cost, and the context's head
        contributes the difference between the trigram and bigram costs. The unigram cost of an unlisted word
        is excluded, because it is only available on shards that contain the word.
        """
        unigram_costs = np.append(
            quantise_probabilities(vocabulary.unigrams(np.zeros(0))), self.word_costs
        )
        split_heads, _ = vocabulary.split_heads(shard)
        head_index = arrays.Int64HashTable(self.heads)
        word_index = arrays.Int64HashTable(self.words)
        for batch in batches:
            ids = _combine_int64(batch.fields)
            heads = _to_dense_ids(ids[0], vocabulary.no_head, head_index)
            previous2, words = _to_dense_ids(ids[1:], vocabulary.no_token, word_index)
            bigram_costs, costs = self.trie.costs_by_order(
                heads, previous2, words, unigram_costs
            )
            is_split_trigram = np.isin(heads, split_heads) & (
                ids[1] != vocabulary.no_token
            )
            costs[is_split_trigram] -= bigram_costs[is_split_trigram]
            exclude_unigram = vocabulary.is_unlisted(ids[2]) & ~is_split_trigram
            costs[exclude_unigram] -= unigram_costs[words[exclude_unigram]]
            yield pa.record_batch(
                {
                    "doc_id": batch.doc_ids,
                    "cost": arrays.reduce_segments(costs, batch.bounds),
                }
            )


def _split_int64(*columns: np.ndarray) -> list[np.ndarray]:
    """Split each 64-bit column into low and high 32-bit fields for shuffle records."""
    return [
        half
        for column in columns
        for half in np.ascontiguousarray(column, "<i8").view("<u4").reshape(-1, 2).T
    ]


def _combine_int64(fields: np.ndarray) -> np.ndarray:
    return fields[1::2].astype(np.int64) << 32 | fields[::2]


def _trie_path(folder: str, shard: int) -> str:
    return f"{folder}/tries/{shard:07d}.arrow"


def _sort_keys(ids: np.ndarray) -> np.ndarray:
    """Pack each column of ``ids`` into one sort key, with hashes last. This is much faster than a multi-key sort."""
    keys = np.zeros(ids.shape[1], np.int64)
    for row in ids:
        is_hash = _is_hash(row, ID_MASK)
        ranks = np.where(is_hash, 0, row)
        ranks[is_hash] = (
            ranks.max(initial=0)
            + 1
            + np.unique(row[is_hash].view(np.uint64), return_inverse=True)[1]
        )
        radix = int(ranks.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= radix
        keys += ranks
    return keys


def _summed(
    ids: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of ``ids``, sorted with hashes last, and their summed ``counts`` (default 1 each)."""
    keys = _sort_keys(ids)
    order = np.argsort(keys)
    run_offsets = arrays.find_run_offsets(keys[order])
    sums = (
        np.diff(run_offsets)
        if counts is None
        else arrays.reduce_segments(counts[order], run_offsets)
    )
    return ids.take(order[run_offsets[:-1]], axis=1), sums


def _aggregate_ngram_counts(
    batches: Iterator[parcels.ShardBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's sorted distinct n-grams and their counts.

    The buffer is compacted once it reaches the target shard size and has doubled since the last compaction. This
    avoids quadratic sorting work and keeps memory proportional to the distinct n-grams rather than the input size.
    """
    buffer = [np.zeros((4, 0), np.int64)]
    capacity = parcels.RECORDS_PER_SHARD

    def flush_buffer() -> tuple[np.ndarray, np.ndarray]:
        records = np.hstack(buffer)
        buffer.clear()
        return _summed(records[:3], records[3])

    for batch in batches:
        if sum(records.shape[1] for records in buffer) >= capacity:
            buffer.append(np.vstack(flush_buffer()))
            capacity = max(capacity, 2 * buffer[0].shape[1])
        buffer.append(_combine_int64(batch.fields))
    return flush_buffer()


def _bigram_sums(bigrams: DataFrame) -> np.ndarray:
    """Return two rows indexed by split token id: total continuation counts and total discounts."""
    sums = (
        bigrams.filter(F.col("level") > 0)
        .groupBy("previous", "level")
        .agg(F.sum("total"), F.sum(F.size("counts")))
    )
    sorted_sums = sums.toDF("id", "level", "total", "pairs").toArrow().sort_by("level")
    ids, levels, totals, n_bigrams = (
        column.to_numpy() for column in sorted_sums.columns
    )
    discounts = n_bigrams * get_discounts(levels, BIGRAM_DISCOUNTS)
    return np.stack([np.bincount(ids, totals), np.bincount(ids, discounts)])


class LanguageModel:
    """A sharded trigram model stored in ``folder``, which executors must be able to access via :mod:`pyarrow.fs`."""

    def __init__(self, spark: SparkSession, folder: str, layout: ShardingConfig):
        self.folder = str(Location(spark, folder))
        self._token_counts = spark.read.schema(COUNT_COLUMNS).parquet(
            f"{folder}/tokens"
        )
        self._vocabulary = spark.sparkContext.broadcast(
            Vocabulary(self._token_counts, layout)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model saved by a completed :meth:`fit`."""
        return cls(
            spark,
            folder,
            ShardingConfig(**spark.read.parquet(f"{folder}/layout").first().asDict()),
        )

    @classmethod
    def fit(
        cls, docs: DataFrame, folder: str, layout: ShardingConfig = ShardingConfig()
    ) -> "LanguageModel":
        """Train on every ``text`` in ``docs``, including duplicates, and save the model to a new ``folder``."""

        def count_tokens(_: pa.Array, strings: pa.StringArray) -> pa.RecordBatch:
            return pa.record_batch(
                list(np.unique(_tokens(strings)[0], return_counts=True)),
                ["token", "count"],
            )

        spark = docs.sparkSession
        texts = docs.select(F.lit(None).alias("doc_id"), "text")
        partial_counts = map_texts(
            texts, count_tokens, COUNT_COLUMNS, parcels.TEXT_BYTES_PER_DEAL
        )
        partial_counts.groupBy("token").agg(
            F.sum("count").alias("count")
        ).write.parquet(f"{folder}/tokens")
        model = cls(spark, folder, layout)
        with scratch_folder(spark, "bigrams", folder) as scratch:
            model._split_bigrams(texts).write.parquet(f"{scratch}/split")
            model._write_tries(
                texts, spark.read.schema(BIGRAM_COLUMNS).parquet(f"{scratch}/split")
            )
        spark.createDataFrame(pa.Table.from_pylist([asdict(layout)])).write.parquet(
            f"{folder}/layout"
        )
        return model

    def _split_bigrams(self, texts: DataFrame) -> DataFrame:
        """Return the ``words`` that follow split tokens and their continuation ``counts``, as arrays per head.

        Each bigram is owned by the head selected by its second word, where it appears under its discount ``level``.
        It is replicated at level 0 to any other head that stores one of its trigrams. ``total`` sums a row's counts.
        """
        vocab_bc = self._vocabulary

        def count_split_trigrams(
            _: pa.Array, strings: pa.StringArray
        ) -> parcels.OutgoingRecords:
            trigrams = vocab_bc.value.trigrams(_tokens(strings)[0])
            (previous, words, previous2), counts = _summed(
                trigrams[:, vocab_bc.value.is_split(trigrams[0])][[0, 2, 1]]
            )
            return parcels.OutgoingRecords(
                vocab_bc.value.route(previous, words)[1],
                _split_int64(previous, words, previous2, counts),
            )

        def aggregate_bigrams(
            _: int, batches: Iterator[parcels.ShardBatch]
        ) -> Iterator[pa.RecordBatch]:
            (previous, words, previous2), counts = _aggregate_ngram_counts(batches)
            run_offsets = arrays.find_run_offsets(previous, words)
            stored_mask = is_stored(counts)
            previous = previous[run_offsets[:-1]]
            words = words[run_offsets[:-1]]
            bigram_idx = np.append(
                np.arange(len(words)), arrays.parent_indices(run_offsets)[stored_mask]
            )
            heads, shards = vocab_bc.value.route(
                previous[bigram_idx], np.append(words, previous2[stored_mask])
            )
            is_owner = np.arange(len(bigram_idx)) < len(words)
            (shards, heads, bigram_idx), owner_counts = _summed(
                np.stack([shards, heads, bigram_idx]), is_owner
            )
            continuations = np.diff(run_offsets)
            levels = np.where(
                owner_counts > 0,
                np.minimum(continuations[bigram_idx], len(BIGRAM_DISCOUNTS)),
                0,
            )
            (shards, heads, levels, bigram_idx), _ = _summed(
                np.stack([shards, heads, levels, bigram_idx])
            )
            row_offsets = arrays.find_run_offsets(shards, heads, levels)
            yield pa.record_batch(
                {
                    "shard": shards[row_offsets[:-1]],
                    "head": heads[row_offsets[:-1]],
                    "previous": previous[bigram_idx[row_offsets[:-1]]],
                    "level": levels[row_offsets[:-1]],
                    "total": arrays.reduce_segments(
                        continuations[bigram_idx], row_offsets
                    ),
                    "words": arrays.to_list_array(words[bigram_idx], row_offsets),
                    "counts": arrays.to_list_array(
                        continuations[bigram_idx], row_offsets
                    ),
                }
            )

        return parcels.deliver(
            parcels.shard_documents(
                texts, count_split_trigrams, 8, vocab_bc.value.n_shards
            ),
            8,
            aggregate_bigrams,
            BIGRAM_COLUMNS,
        )

    def _unlisted_counts(self, texts: DataFrame) -> DataFrame:
        """Return the ``count`` of each unlisted ``word``, if above 1, for every ``shard`` that predicts the word."""
        vocab_bc = self._vocabulary

        def find_shards(_: pa.Array, strings: pa.StringArray) -> pa.RecordBatch:
            trigrams = vocab_bc.value.trigrams(_tokens(strings)[0])
            previous, previous2, words = trigrams[
                :, vocab_bc.value.is_unlisted(trigrams[2])
            ]
            _, shards = vocab_bc.value.route(
                np.tile(previous, 2), np.append(previous2, words)
            )
            return pa.record_batch(
                list(_summed(np.stack([np.tile(words, 2), shards]))[0]),
                ["token", "shard"],
            )

        token_shards = map_texts(
            texts, find_shards, "token long, shard long", parcels.TEXT_BYTES_PER_DEAL
        )
        counts_df = token_shards.join(
            self._token_counts.filter(F.col("count") > 1), "token"
        )
        return counts_df.distinct().withColumnRenamed("token", "word")

    def _write_tries(self, texts: DataFrame, split_bigrams: DataFrame) -> None:
        spark = texts.sparkSession
        folder = self.folder
        vocab_bc = self._vocabulary
        n_shards = vocab_bc.value.n_shards
        no_token = vocab_bc.value.no_token
        bigram_sums_bc = spark.sparkContext.broadcast(_bigram_sums(split_bigrams))

        def count_trigrams(
            _: pa.Array, strings: pa.StringArray
        ) -> parcels.OutgoingRecords:
            (previous, previous2, words), counts = _summed(
                vocab_bc.value.trigrams(_tokens(strings)[0])
            )
            heads, shards = vocab_bc.value.route(previous, previous2)
            return parcels.OutgoingRecords(
                shards, _split_int64(heads, previous2, words, counts)
            )

        def encode_bigrams(batch: pa.RecordBatch) -> parcels.OutgoingRecords:
            (words, offsets), (counts, _) = arrays.flatten_lists(
                batch["words"]
            ), arrays.flatten_lists(batch["counts"])
            shards, heads = (
                np.repeat(batch[name].to_numpy(), np.diff(offsets))
                for name in ("shard", "head")
            )
            previous2 = np.full(len(words), no_token)
            return parcels.OutgoingRecords(
                shards,
                _split_int64(heads, previous2, words.to_numpy(), counts.to_numpy()),
            )

        def encode_unigrams(batch: pa.RecordBatch) -> parcels.OutgoingRecords:
            shards, words, counts = (
                batch[name].to_numpy() for name in ("shard", "word", "count")
            )
            heads = np.full(len(batch), vocab_bc.value.no_head)
            previous2 = np.full(len(batch), no_token)
            return parcels.OutgoingRecords(
                shards, _split_int64(heads, previous2, words, counts)
            )

        def write_shard(
            shard: int, batches: Iterator[parcels.ShardBatch]
        ) -> Iterator[pa.RecordBatch]:
            Shard.build(shard, batches, vocab_bc.value, bigram_sums_bc.value).save(
                _trie_path(folder, shard)
            )
            yield pa.record_batch({"shard": [shard]})

        Location(spark, f"{folder}/tries").make_folder()
        shard_blocks = union_all(
            parcels.shard_documents(texts, count_trigrams, 8, n_shards),
            parcels.shard_rows(split_bigrams, encode_bigrams, n_shards),
            parcels.shard_rows(self._unlisted_counts(texts), encode_unigrams, n_shards),
            # Write a file for every shard, so a missing file is an error and is never mistaken for an empty shard.
            parcels.create_empty_blocks(spark, n_shards),
        )
        parcels.deliver(shard_blocks, 8, write_shard, "shard long").write.format(
            "noop"
        ).mode("overwrite").save()

    def _ngram_costs(self, docs: DataFrame) -> DataFrame:
        """Return partial ``cost`` rows that sum to each ``doc_id``'s cost, excluding unlisted unigram costs."""
        folder, vocab_bc = self.folder, self._vocabulary

        def build_queries(
            doc_ids: pa.Array, strings: pa.StringArray
        ) -> parcels.OutgoingRecords:
            hashes, offsets = _tokens(strings)
            previous, previous2, words = vocab_bc.value.trigrams(hashes)
            split_idx = np.flatnonzero(vocab_bc.value.is_split(previous))
            previous = np.insert(previous, split_idx, previous[split_idx])
            heads, shards = vocab_bc.value.route(
                previous, np.insert(previous2, split_idx, words[split_idx])
            )
            previous2 = np.insert(previous2, split_idx, vocab_bc.value.no_token)
            words = np.insert(words, split_idx, words[split_idx])
            offsets += np.searchsorted(split_idx, offsets)
            return parcels.OutgoingRecords(
                shards, _split_int64(heads, previous2, words), doc_ids, offsets
            )

        def lookup_costs(
            shard: int, batches: Iterator[parcels.ShardBatch]
        ) -> Iterator[pa.RecordBatch]:
            return Shard.open(_trie_path(folder, shard)).costs(
                shard, batches, vocab_bc.value
            )

        queries = parcels.shard_documents(
            docs, build_queries, 6, vocab_bc.value.n_shards
        )
        return parcels.deliver(
            queries, 6, lookup_costs, "doc_id long, cost long", divisible=True
        )

    def _unigram_figures(self, docs: DataFrame) -> DataFrame:
        """Return per-document partial sums of token counts, ``log10(count + 1)`` and unlisted unigram costs."""
        vocab_bc = self._vocabulary

        def compute_metrics(strings: pa.StringArray) -> dict:
            hashes, offsets = _tokens(strings)
            ids = vocab_bc.value.ids(hashes)
            unlisted_idx = np.flatnonzero(vocab_bc.value.is_unlisted(ids))
            counts = vocab_bc.value.counts.take(ids, mode="clip")
            counts[unlisted_idx] = 0
            return {
                "n_tokens": np.diff(offsets),
                "n_known": arrays.reduce_segments(counts > 0, offsets),
                "listed_logs": arrays.reduce_segments(np.log10(counts + 1), offsets),
                "unlisted": arrays.to_list_array(
                    hashes[unlisted_idx], np.searchsorted(unlisted_idx, offsets)
                ),
            }

        schema = "n_tokens long, n_known long, listed_logs double, unlisted array<long>"
        metrics_df = materialize(
            with_text_metrics(docs, compute_metrics, schema).drop("text")
        )
        unlisted_df = metrics_df.select(
            "doc_id", F.explode("unlisted").alias("token")
        ).join(self._token_counts, "token")
        # Use decimals so the sum does not depend on aggregation order.
        log_counts = F.log10(F.col("count") + 1).cast("decimal(18, 14)")
        # Every unlisted token starts at the unseen cost; those seen in training are then corrected by the difference.
        unseen_cost = int(quantise_probabilities(1 / vocab_bc.value.mass))
        cost = F.rint(
            -COSTS_PER_DECADE * F.log10((F.col("count") + 1) / vocab_bc.value.mass)
        ).cast("long")
        correction_cols = (
            F.lit(1).alias("n_known"),
            log_counts.alias("unlisted_logs"),
            (cost - unseen_cost).alias("unlisted_cost"),
        )
        return union_all(
            metrics_df.withColumn(
                "unlisted_cost", F.size("unlisted").cast("long") * unseen_cost
            ).drop("unlisted"),
            unlisted_df.select("doc_id", *correction_cols),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id``, with the log10 probability of its text as ``score``.

        Also returns ``n_tokens``; ``n_known``, the number of those seen in training; ``train_tokens``;
        ``base_score``, the unigram log10 probability with add-one smoothing; and the per-token ``perplexity``.

        A null or empty text consists of only the end token. Rows that share a ``doc_id``, including null, are
        treated as parts of one document, and their metrics are summed. Other columns are ignored. A model
        trained on an empty corpus assigns probability 1 to every token.
        """
        docs = docs.select(F.col("doc_id").cast("long"), "text")
        vocabulary = self._vocabulary.value
        metrics_df = self._unigram_figures(docs)
        sum_cols = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in metrics_df.columns
            if name != "doc_id"
        )
        costs_df = (
            self._ngram_costs(docs).groupBy("doc_id").agg(F.sum("cost").alias("cost"))
        )
        totals_df = null_safe_join(
            metrics_df.groupBy("doc_id").agg(*sum_cols), costs_df, ["doc_id"]
        )

        unlisted_logs = F.col("unlisted_logs").cast("double")
        base_score = (
            F.col("listed_logs")
            + unlisted_logs
            - F.col("n_tokens") * np.log10(vocabulary.mass)
        )
        score = -(F.col("cost") + F.col("unlisted_cost")) / COSTS_PER_DECADE
        return totals_df.select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )
