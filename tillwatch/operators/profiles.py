"""Side-by-side comparison of spike detection results across named settings profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import floor_div, interval_index
from tillwatch.functions.stats import QUANTILE_ACCURACY, TOLERANCE
from tillwatch.operators.failures import failed_ratio_by_region
from tillwatch.operators.intervals import filter_timestamped_failures
from tillwatch.schema import EVENT_TIME
from tillwatch.settings import DetectionSettings


def resolve_profile_settings(profiles: DataFrame) -> DataFrame:
    """Apply defaults and flag the profiles that are valid :class:`DetectionSettings` as ``accepted``."""
    defaults = {
        "spike_threshold": DetectionSettings.spike_threshold,
        "std_multiplier": DetectionSettings.std_multiplier,
        "spike_percentile": DetectionSettings.percentile,
        "interval_minutes": DetectionSettings.interval_minutes,
    }
    is_valid = (
        ~F.isnan("spike_threshold")
        & ~F.isnan("std_multiplier")
        & F.col("spike_percentile").between(0, 100)
        & (F.col("interval_minutes") >= 1)
    )
    resolved = profiles.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )
    return resolved.withColumn("accepted", is_valid)


def _count_interval_rows(purchases: DataFrame, valid_profiles: DataFrame) -> DataFrame:
    """Count the interval table's rows for each width in use. All widths can be rolled up from one-minute buckets."""
    interval_widths = valid_profiles.agg(F.collect_set("interval_minutes")).scalar()
    return (
        filter_timestamped_failures(purchases)
        .select("region", interval_index(EVENT_TIME, 1).alias("minute"))
        .distinct()
        .withColumn("widths", interval_widths)
        .select("region", "minute", F.explode("widths").alias("interval_minutes"))
        .select(
            "interval_minutes",
            "region",
            floor_div(F.col("minute"), F.col("interval_minutes")),
        )
        .distinct()
        .groupBy("interval_minutes")
        .agg(F.count("*").alias("intervals"))
    )


def compare_profiles(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each profile's effective settings, flagged region count per detector, and interval table row count.

    Counts are null for invalid profiles. Purchases are aggregated twice, once for the ratios and once
    for the intervals, regardless of the number of profiles. Ratios are rounded to four decimal places,
    so their histogram has at most 10,001 entries.
    """
    settings = resolve_profile_settings(profiles)
    ratios = failed_ratio_by_region(purchases)
    histogram = (
        ratios.groupBy("failed_ratio")
        .count()
        .agg(F.collect_list(F.struct("failed_ratio", "count")))
    )
    quantile_levels = [percentile / 100 for percentile in range(101)]
    summary = ratios.agg(
        F.struct(
            F.avg("failed_ratio").alias("mean"),
            F.coalesce(F.stddev_samp("failed_ratio"), F.lit(0.0)).alias("spread"),
            F.percentile_approx(
                "failed_ratio", quantile_levels, QUANTILE_ACCURACY
            ).alias("percentiles"),
        )
    )

    def count_flagged_regions(threshold: Column) -> Column:
        flagged = F.filter(
            "histogram", lambda entry: entry["failed_ratio"] >= threshold
        )
        return F.aggregate(
            flagged, F.lit(0).cast("bigint"), lambda acc, entry: acc + entry["count"]
        )

    stddev_threshold = F.col("summary.mean") + F.col("std_multiplier") * F.col(
        "summary.spread"
    )
    counts = {
        "threshold_spikes": count_flagged_regions(F.col("spike_threshold")),
        "stddev_spikes": count_flagged_regions(stddev_threshold - TOLERANCE),
        "percentile_spikes": count_flagged_regions(
            F.get("summary.percentiles", "spike_percentile")
        ),
        "interval_rows": F.coalesce("intervals", F.lit(0)),
    }
    return (
        settings.join(
            _count_interval_rows(purchases, settings.filter("accepted")),
            "interval_minutes",
            "left",
        )
        .withColumns({"histogram": histogram.scalar(), "summary": summary.scalar()})
        .select(
            *settings.columns,
            *(
                F.when(F.col("accepted"), count).alias(name)
                for name, count in counts.items()
            )
        )
    )
