"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Each source is hash-partitioned into similarly sized shards, so a large source is spread over many tasks.
Blocks are allocated to sources by highest quotient, then to each source's shards in the same way.
Each shard treats its documents as a circular sequence in seeded order and reads its quota of blocks from a
seeded offset, wrapping around to repeat data if needed. A contiguous range splits at most two documents per shard.
"""

import heapq
import math
import random
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillwatch.llm.tasks import text_column, with_text_metrics
from tillwatch.llm.texts import TextBuffer
from tillwatch.operators.joins import null_safe_join

# The shard count is at most MAX_SHARDS plus one per source, which bounds the data collected and broadcast.
MAX_SOURCES = 100_000
MAX_SHARDS = 65_536
MIN_SHARD_DOCUMENTS = 2_048
# The block size shrinks until the smallest target has this many blocks, keeping rounding error within about 0.5%.
MIN_BLOCKS_PER_SOURCE = 200

WORD_WITH_SPACING = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"

_SHARD_COUNTS = pa.schema({"source": pa.string(), "shards": pa.int64()})
_QUOTAS = pa.schema(
    {"source": pa.string(), "target": pa.float64()}
    | dict.fromkeys(
        ("shard", "source_size", "ring", "run_start", "run_end"), pa.int64()
    )
)


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings. Sources without a weight are excluded; the None key matches documents with a null source."""

    weights: Mapping[str | None, float]
    size_factor: float = 1.0
    max_repeats: int = 3
    block_words: int = 1_024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min([self.size_factor, *self.weights.values()]) < 0
            or min(self.max_repeats, self.block_words) < 1
        ):
            raise ValueError(
                "Weights and size_factor cannot be negative; max_repeats and block_words start at 1"
            )


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over a cap to the other entries."""
    shares = [0.0] * len(weights)
    order = sorted(
        (i for i, weight in enumerate(weights) if weight > 0),
        key=lambda i: caps[i] / weights[i],
    )
    remaining_weight = math.fsum(weights)
    for i in order:
        shares[i] = float(
            min(caps[i], total * weights[i] / max(remaining_weight, weights[i]))
        )
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def allocate_sainte_lague(
    total: int, weights: Sequence[float], caps: Sequence[int]
) -> list[int]:
    """Allocate each of ``total`` units to the entry below its cap with the highest ``weight / (2 * allocated + 1)``.

    Ties go to the first entry. An initial pass with a conservative divisor allocates all but about one unit per entry.
    """
    scale = max(total - len(weights) / 2, 0) / (sum(weights) or 1)
    allocated = [
        min(cap, math.ceil(weight * scale - 0.5))
        for weight, cap in zip(weights, caps, strict=True)
    ]
    heap = sorted(
        (-weight / (2 * allocated[i] + 1), i)
        for i, weight in enumerate(weights)
        if weight > 0
    )
    remaining = total - sum(allocated)
    while remaining > 0 and heap:
        _, i = heapq.heappop(heap)
        if allocated[i] < caps[i]:
            allocated[i], remaining = allocated[i] + 1, remaining - 1
            heapq.heappush(heap, (-weights[i] / (2 * allocated[i] + 1), i))
    return allocated


def count_by_source(docs: DataFrame) -> dict[str | None, int]:
    """Return the document count per source, ordered by source name (code point order) with None last."""
    rows = (
        docs.groupBy(F.col("source").cast("string"))
        .count()
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have {MAX_SOURCES} sources at most; group them first"
        )
    return dict(sorted(rows, key=lambda row: (row[0] is None, row[0])))


def _compute_shard_quotas(shard_sizes: Sequence[Row], config: MixConfig) -> list[dict]:
    """Compute the word range to sample from each shard. A range may wrap around the end of its shard."""
    by_source: dict[str | None, dict[int, int]] = defaultdict(dict)
    for source, shard, size in sorted(
        shard_sizes, key=lambda row: (row.source is None, row.source, row.shard)
    ):
        by_source[source][shard] = size
    sizes = [sum(shards.values()) for shards in by_source.values()]
    weights = [config.weights.get(source, 0) for source in by_source]
    targets = allocate_capped_shares(
        config.size_factor * sum(sizes),
        weights,
        [config.max_repeats * size for size in sizes],
    )
    min_target = min(filter(None, targets), default=0)
    block_size = max(
        1, min(config.block_words, int(min_target / MIN_BLOCKS_PER_SOURCE))
    )

    def get_max_blocks(size: int) -> int:
        return -(-config.max_repeats * size // block_size)

    source_blocks = allocate_sainte_lague(
        round(sum(targets) / block_size), targets, [*map(get_max_blocks, sizes)]
    )
    quotas = []
    for (source, shards), size, target, n_blocks in zip(
        by_source.items(), sizes, targets, source_blocks, strict=True
    ):
        shard_blocks = allocate_sainte_lague(
            n_blocks, [*shards.values()], [*map(get_max_blocks, shards.values())]
        )
        for (shard, n_words), quota in zip(shards.items(), shard_blocks, strict=True):
            start = block_size * int(
                random.Random(f"{config.seed}/{source}/{shard}").random()
                * (n_words // block_size)
            )
            word_range = {
                "ring": n_words,
                "run_start": start,
                "run_end": start
                + min(quota * block_size, config.max_repeats * n_words),
            }
            quotas.append(
                {
                    "source": source,
                    "shard": shard,
                    "source_size": size,
                    "target": target,
                }
                | word_range
            )
    return quotas


def _assign_shards(docs: DataFrame, passthrough: Column, seed: int) -> DataFrame:
    """Return each document's ``source``, ``size``, ``shard``, seeded sort key ``place`` and passthrough ``carried``."""
    counts = count_by_source(docs)
    docs_per_shard = max(MIN_SHARD_DOCUMENTS, sum(counts.values()) / MAX_SHARDS)
    shard_counts = [
        {"source": source, "shards": math.ceil(count / docs_per_shard)}
        for source, count in counts.items()
    ]
    shard_counts_df = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(shard_counts, _SHARD_COUNTS)
    )

    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    keyed_df = docs.select(
        "text",
        F.col("source").cast("string"),
        sort_key.alias("place"),
        passthrough.alias("carried"),
    )
    sized_df = with_text_metrics(
        keyed_df,
        lambda strings: {"size": TextBuffer(strings).words.counts},
        "size long",
    ).drop("text")
    return null_safe_join(
        sized_df, F.broadcast(shard_counts_df), ["source"]
    ).withColumn("shard", F.pmod("place", "shards"))


def _select_spans(docs: DataFrame, passthrough: Column, config: MixConfig) -> DataFrame:
    """Compute word offsets within each shard and intersect each document with the sampled range, once per pass."""
    sharded_df = _assign_shards(docs, passthrough, config.seed)
    shard_sizes = sharded_df.groupBy("source", "shard").agg(F.sum("size")).collect()
    quotas_df = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(_compute_shard_quotas(shard_sizes, config), _QUOTAS)
    )

    running_window = (
        Window.partitionBy("source", "shard")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = sharded_df.withColumn(
        "offset", F.sum("size").over(running_window) - F.col("size")
    )

    def get_overlap(pass_index: Column) -> Column:
        doc_start = F.col("offset") + pass_index * F.col("ring")
        start = F.greatest(F.col("run_start") - doc_start, F.lit(0))
        end = F.least(F.col("run_end") - doc_start, "size")
        return F.struct(start.alias("start"), (end - start).alias("length"))

    spans = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(config.max_repeats)), get_overlap),
        lambda span: span.length > 0,
    )
    n_sampled_words = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.length
    )
    joined_df = null_safe_join(offsets_df, F.broadcast(quotas_df), ["source", "shard"])
    return joined_df.withColumn("spans", spans).withColumn("taken", n_sampled_words)


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan for each row of ``docs``. Only ids and sizes are shuffled.

    The mix contains ``size_factor`` times the corpus word count. A source's ``target`` is its weighted
    share, capped at ``max_repeats`` times its size; the excess is redistributed to the other sources.

    Returns ``doc_id``, ``size`` and ``source_size`` in words, ``target``, ``taken`` (words sampled, including repeats),
    ``source`` and ``spans`` (the sampled word ranges, zero-based). Null and empty texts are never sampled.
    Each row is treated separately, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    The result is deterministic for the same rows and seed, regardless of partitioning.
    """
    plan_df = _select_spans(docs, F.col("doc_id"), config).withColumnRenamed(
        "carried", "doc_id"
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "spans"
    )


def mix_passages(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Sample at word level: return one row of ``docs`` per :func:`plan_mix` span, with its text trimmed to the span."""
    spans_df = _select_spans(docs, F.struct("*"), config).select(
        "carried", "carried.text", "size", F.inline("spans")
    )
    words = F.slice(
        F.regexp_extract_all(text_column(), F.lit(WORD_WITH_SPACING), 0),
        F.col("start") + 1,
        "length",
    )
    passage = F.when(F.col("length") == F.col("size"), F.col("text")).otherwise(
        F.array_join(words, "")
    )
    return spans_df.select(
        F.col("carried").withField("text", passage).alias("row")
    ).select("row.*")


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Sample whole documents: emit each row unchanged ``round(taken / size)`` times (see :func:`plan_mix`)."""
    n_copies = F.round(F.try_divide("taken", "size")).cast("int")
    plan_df = _select_spans(docs, F.struct("*"), config)
    return plan_df.select(
        "carried", F.explode(F.array_repeat(F.lit(0), n_copies))
    ).select("carried.*")
