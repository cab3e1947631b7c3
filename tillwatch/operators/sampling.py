"""Deterministic sampling that depends only on row values and a seed, not on row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.joins import lookup_join, null_safe_join
from tillwatch.settings import require_positive_int
from tillwatch.workspace import materialize

# Hash buckets per sampled row in each stratum, so at most one in this many rows is shuffled.
LOTS_PER_DRAW = 40

MANTISSA_BITS = 53


def _row_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a seeded hash of the columns. Spark's hash skips nulls, so null indicators are hashed as well."""
    return F.xxhash64(F.lit(seed), *columns, *(F.isnull(name) for name in columns))


def sample_by_hash(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return up to ``size`` rows with the lowest hashes. Duplicate rows share a hash and sort together."""
    require_positive_int(size, "size")
    hashed = df.withColumn("_key", _row_hash(df.columns, seed))
    return hashed.orderBy("_key", *df.columns).limit(size).drop("_key")


def _sample_without_replacement(
    item_counts: DataFrame,
    group_keys: Sequence[str],
    item_keys: Sequence[str],
    size: int,
    seed: int,
) -> DataFrame:
    """Sample ``size`` occurrences from each group without replacement, where an item occurs ``count`` times.

    Returns one row per sampled occurrence, numbered by ``_draw_no``. If every occurrence is assigned an
    exponential arrival time, the earliest ones form a uniform sample. An item's inter-arrival times are
    exponential with a rate equal to its number of remaining occurrences, so at most ``size`` rows need
    to be generated per item, even if it occurs billions of times.
    """

    def draw_interarrival_time(index: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(_row_hash([*group_keys, *item_keys], seed), index),
            64 - MANTISSA_BITS,
        )
        return -F.log((bits + 1) / 2**MANTISSA_BITS) / (F.col("count") - index)

    def select_earliest(df: DataFrame, arrival_time: Column) -> DataFrame:
        draw_rank = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy("_time", *item_keys)
        )
        return (
            df.withColumn("_time", arrival_time)
            .withColumn("_draw_no", draw_rank)
            .filter(F.col("_draw_no") <= size)
        )

    # An item can only be sampled if its first arrival is among the group's earliest `size` first arrivals.
    candidates = select_earliest(item_counts, draw_interarrival_time(F.lit(0)))
    max_index = F.least("count", F.lit(size)).cast("int") - 1
    occurrences = candidates.withColumn(
        "_ball", F.explode(F.sequence(F.lit(0), max_index))
    )
    return select_earliest(
        occurrences,
        F.sum(draw_interarrival_time(F.col("_ball"))).over(
            Window.partitionBy(*group_keys, *item_keys).orderBy("_ball")
        ),
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per stratum, or all rows of a smaller one, adding ``stratum_rows`` and ``sample_weight``.

    Every row in a stratum is equally likely to be sampled, including each duplicate. That requires
    counting duplicates, which would shuffle the whole input. Instead, rows are hashed into buckets,
    a first sampling stage sets each bucket's quota, and duplicates are counted only in the sampled buckets.
    """
    require_positive_int(size, "size")
    bucket_keys = [*strata, "_lot"]
    value_cols = [name for name in df.columns if name not in strata]
    bucketed = df.withColumn(
        "_lot", F.pmod(_row_hash(df.columns, seed), F.lit(size * LOTS_PER_DRAW))
    )

    bucket_counts = bucketed.groupBy(*bucket_keys).count()
    stratum_counts = bucket_counts.groupBy(*strata).agg(
        F.sum("count").alias("stratum_rows")
    )
    quotas = (
        _sample_without_replacement(bucket_counts, strata, ["_lot"], size, seed)
        .groupBy(*bucket_keys)
        .agg(F.count("*").alias("_quota"))
    )
    sampled_buckets = materialize(null_safe_join(quotas, stratum_counts, strata))

    grouped = lookup_join(bucketed, sampled_buckets, bucket_keys).groupBy(
        *bucket_keys, *value_cols
    )
    row_counts = grouped.agg(
        F.count("*").alias("count"),
        *(F.max(name).alias(name) for name in ("_quota", "stratum_rows"))
    )
    sample_weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return (
        _sample_without_replacement(row_counts, bucket_keys, value_cols, size, seed)
        .filter(F.col("_draw_no") <= F.col("_quota"))
        .select(*df.columns, "stratum_rows", sample_weight.alias("sample_weight"))
    )
