"""Join helpers that handle null keys, data skew and lookup tables too large to broadcast."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.workspace import fits_broadcast, materialize

# Keys are hashed into HASH_BINS bins. A bin is skewed if its row count exceeds both twice the mean and CROWDED_ROWS.
HASH_BINS = 2**16
CROWDED_ROWS = 10_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def _with_hash_bin(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn("_bin", F.pmod(F.xxhash64(*keys), F.lit(HASH_BINS)))


def _crowded_bins(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the skewed hash bins, with the number of salt values each one needs as ``_parts``.

    Counting by key would shuffle nearly every row. Bin counts are partially aggregated within each
    task, and the fixed number of bins also bounds the broadcast size.
    """
    bin_counts = _with_hash_bin(rows, keys).groupBy("_bin").count()
    skew_threshold = F.greatest(
        F.lit(CROWDED_ROWS), 2 * bin_counts.agg(F.sum("count")).scalar() / HASH_BINS
    )
    salt_counts = bin_counts.select(
        "_bin", F.ceil(F.col("count") / skew_threshold).cast("int").alias("_parts")
    )
    return F.broadcast(materialize(salt_counts.filter(F.col("_parts") > 1)))


def split_skewed_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (non-skewed, skewed). Keys that share a hash bin with a hot key also count as skewed."""
    binned = _with_hash_bin(rows, keys)
    skewed_bins = _crowded_bins(rows, keys)
    non_skewed, skewed = (
        binned.join(skewed_bins, "_bin", how).drop("_bin")
        for how in ("left_anti", "left_semi")
    )
    return non_skewed, skewed


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left :func:`null_safe_join`, salting the skewed keys of ``rows`` to spread them across tasks.

    Adaptive query execution (AQE) can miss skew in raw purchases: it relies on compressed size, and
    duplicate rows compress to almost nothing. Skew is therefore detected in a separate pass.

    The salt is derived from the input partition ID. This spreads out duplicates and, unlike a random
    salt, is stable across task retries. Only the skewed bins of ``lookup`` are replicated, which
    grows it by at most about 50%.
    """
    skewed_bins = _crowded_bins(rows, keys)
    num_salts = F.coalesce("_parts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            _with_hash_bin(df, keys)
            .join(skewed_bins, "_bin", "left")
            .select(*df.columns, salt.alias("_salt"))
        )

    # Align the join key types, since equal values of different types hash differently.
    lookup = lookup.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    salted_rows = add_salt(rows, F.spark_partition_id() % num_salts)
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return null_safe_join(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left :func:`null_safe_join`, broadcasting ``lookup`` if it fits and salting otherwise.

    ``lookup`` is read twice, so it should be stored or materialized.
    """
    if fits_broadcast(lookup):
        return null_safe_join(rows, F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to distinct rows, avoiding a window that would send each group to one task.

    AQE broadcasts the aggregates if they are small, and otherwise splits the skewed partitions. It can
    only split them if both sides are shuffled for the join itself. A null-safe join forces that
    shuffle, whereas a plain equi-join would reuse the aggregation's partitioning.
    """
    return null_safe_join(rows, rows.groupBy(*keys).agg(*agg_exprs), keys)
