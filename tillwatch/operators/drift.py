"""Measure distribution drift between a source and a baseline of known-good purchases.

Row-level validation cannot detect source-wide problems such as a missing column, amounts in cents
or timestamps in another time zone. These show up in the source's value distributions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import epoch_hour, hour_of_day
from tillwatch.functions.stats import amount_band
from tillwatch.operators.joins import union_all, with_group_aggregates
from tillwatch.schema import EVENT_TIME


def _value_counts(purchases: DataFrame, count_col: str) -> DataFrame:
    """Count rows per ``feature`` and ``value`` into ``count_col``. Null counts as a value."""
    features = purchases.select(
        "product_category",
        "region",
        "city",
        "transaction_status",
        amount_band().cast("string").alias("amount_band"),
        hour_of_day(epoch_hour(EVENT_TIME)).cast("string").alias("hour_of_day"),
    )
    return (
        features.unpivot([], None, "feature", "value")
        .groupBy("feature", "value")
        .agg(F.count("*").alias(count_col))
    )


def compute_source_drift(
    baseline: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the drift from the baseline distribution per source and feature. Each input is read once.

    ``distance`` is the total variation distance: the fraction of the source's rows that would have to
    change value for the distributions to match. ``most_shifted_value`` is the value whose share differs
    most, reported with both shares. Empty sources are omitted, and an empty baseline gives an empty result.
    """
    counts = (
        union_all(
            _value_counts(baseline, "expected").withColumn(
                "source", F.explode(F.lit(list(sources)))
            ),
            *(
                _value_counts(df, "found").withColumn("source", F.lit(name))
                for name, df in sources.items()
            ),
        )
        .groupBy("source", "feature", "value")
        .agg(F.sum("expected").alias("expected"), F.sum("found").alias("found"))
    )
    total_aggs = (
        F.sum("expected").alias("baseline_rows"),
        F.sum("found").alias("source_rows"),
    )
    baseline_share = F.coalesce("expected", F.lit(0)) / F.col("baseline_rows")
    source_share = F.coalesce("found", F.lit(0)) / F.col("source_rows")
    share_diff = F.abs(source_share - baseline_share)
    largest_diff_first = F.struct(
        (-share_diff).alias("order"),
        F.col("value").alias("most_shifted_value"),
        baseline_share.alias("baseline_share"),
        source_share.alias("source_share"),
    )
    return (
        with_group_aggregates(counts, ["source", "feature"], *total_aggs)
        .dropna(subset=["baseline_rows", "source_rows"])
        .groupBy("source", "feature", "source_rows")
        .agg(
            (F.sum(share_diff) / 2).alias("distance"),
            F.min(largest_diff_first).alias("largest"),
        )
        .select("source", "feature", "source_rows", "distance", "largest.*")
        .drop("order")
    )
