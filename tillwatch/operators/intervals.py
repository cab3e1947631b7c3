"""Failure time series per region.

Intervals are aligned to the Unix epoch in UTC, with an inclusive start and an exclusive end. Rows
without an event time are skipped. Purchases are always aggregated per interval before any window
function is applied, so a region's window partition scales with the time range rather than with traffic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import (
    HOURS_PER_DAY,
    MICROS_PER_MINUTE,
    MINUTES_PER_HOUR,
    bucket_start,
    floor_div,
    epoch_hour,
    hour_of_day,
    hour_start,
    interval_index,
)
from tillwatch.functions.rules import is_failed
from tillwatch.functions.stats import rounded_ratio
from tillwatch.operators.failures import failure_count_aggs, with_failed_ratio
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.spikes import filter_above_threshold
from tillwatch.schema import EVENT_TIME
from tillwatch.settings import require_positive_int
from tillwatch.workspace import materialize

# Minimum row count for an hour to qualify as an outage.
MIN_ROWS_FOR_OUTAGE = 5


def filter_timestamped_failures(purchases: DataFrame) -> DataFrame:
    """Return the failed rows with a non-null event time."""
    return purchases.filter(is_failed() & F.col(EVENT_TIME).isNotNull())


def count_failures_by_interval(
    purchases: DataFrame, minutes: int = MINUTES_PER_HOUR
) -> DataFrame:
    """Compute ``failed_count`` per region and ``bucket_start``. Intervals without failures are omitted."""
    require_positive_int(minutes, "minutes")
    intervals = filter_timestamped_failures(purchases).groupBy(
        "region", bucket_start(EVENT_TIME, minutes).alias("bucket_start")
    )
    return intervals.agg(F.count("*").alias("failed_count"))


def lagged_count() -> Column:
    """Return ``failed_count`` from the region's previous row, regardless of the time gap; null for its first row."""
    return F.lag("failed_count").over(
        Window.partitionBy("region").orderBy("bucket_start")
    )


def failed_by_interval(
    purchases: DataFrame, minutes: int = MINUTES_PER_HOUR, *, ordered: bool = False
) -> DataFrame:
    """Return the result of :func:`count_failures_by_interval` with :func:`lagged_count` added.

    ``ordered`` sorts by region (nulls first) and time, at the cost of an extra shuffle.
    """
    series = count_failures_by_interval(purchases, minutes).select(
        "region",
        "failed_count",
        "bucket_start",
        lagged_count().alias("lagged_failed_count"),
    )
    return series.orderBy("region", "bucket_start") if ordered else series


def build_dense_hourly_series(purchases: DataFrame) -> DataFrame:
    """Return all 24 hours of every UTC day on which a region has data, with the previous clock hour's failure count.

    Gaps are filled only within active days, rather than from the first to the last row, so one purchase
    from a reset clock cannot add decades of empty hours.
    """
    hourly = (
        purchases.filter(F.col(EVENT_TIME).isNotNull())
        .groupBy("region", epoch_hour(EVENT_TIME).alias("hour"))
        .agg(*failure_count_aggs())
    )
    map_entry = F.struct("hour", F.struct("total_transactions", "failed_transactions"))
    midnight = F.col("hour") - hour_of_day(F.col("hour"))
    daily = (
        hourly.repartition("region")
        .groupBy("region", midnight.alias("midnight"))
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("busy_hours"))
    )
    counts = F.try_element_at("busy_hours", "hour")
    dense = daily.withColumn(
        "hour", F.explode(F.sequence("midnight", F.col("midnight") + HOURS_PER_DAY - 1))
    ).select(
        "region",
        "hour",
        F.coalesce(counts["total_transactions"], F.lit(0)).alias("total_transactions"),
        F.coalesce(counts["failed_transactions"], F.lit(0)).alias("failed_count"),
    )
    prev_hour_window = Window.partitionBy("region").orderBy("hour").rangeBetween(-1, -1)
    return dense.select(
        "region",
        hour_start(F.col("hour")).alias("bucket_start"),
        "total_transactions",
        "failed_count",
        rounded_ratio(F.col("failed_count"), F.col("total_transactions")).alias(
            "failed_ratio"
        ),
        F.coalesce(F.first("failed_count").over(prev_hour_window), F.lit(0)).alias(
            "previous_failed_count"
        ),
    )


def filter_outages(
    counts: DataFrame, threshold: float, min_rows: int = MIN_ROWS_FOR_OUTAGE
) -> DataFrame:
    """Return the periods with at least ``min_rows`` transactions and a failure ratio of at least ``threshold``."""
    return filter_above_threshold(
        with_failed_ratio(counts.filter(F.col("total_transactions") >= min_rows)),
        threshold,
    )


def find_failure_episodes(
    purchases: DataFrame, threshold: float, min_rows: int = MIN_ROWS_FOR_OUTAGE
) -> DataFrame:
    """Merge consecutive :func:`filter_outages` hours per non-null region, summing their counts and failed amount."""
    hourly = (
        purchases.dropna(subset=["region", EVENT_TIME])
        .groupBy("region", epoch_hour(EVENT_TIME).alias("hour"))
        .agg(
            *failure_count_aggs(),
            F.sum(F.when(is_failed(), F.col("purchase_amount"))).alias("failed_amount"),
        )
    )
    # Gaps and islands: hour minus row number is constant across consecutive hours, so it identifies the episode.
    episode_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("region").orderBy("hour")
    )
    return (
        filter_outages(hourly, threshold, min_rows)
        .withColumn("episode", episode_id)
        .groupBy("region", "episode")
        .agg(
            hour_start(F.min("hour")).alias("episode_start"),
            hour_start(F.max("hour") + 1).alias("episode_end"),
            *(
                F.sum(name).alias(name)
                for name in (
                    "total_transactions",
                    "failed_transactions",
                    "failed_amount",
                )
            ),
        )
        .drop("episode")
    )


def _find_candidate_minutes(failures: DataFrame, minutes: int) -> DataFrame:
    """Return the clock minutes in which a region's peak failure window could start.

    ``whole_minutes``, the failure count of a minute and those following it, is a lower bound for the window starting
    at that minute's first failure. Adding one more minute gives an upper bound for any window starting in that minute.
    """
    region_window = Window.partitionBy("region")
    ordered_window = region_window.orderBy("minute")
    bucket_window = Window.partitionBy("region", floor_div(F.col("minute"), minutes))
    return (
        failures.groupBy("region", "minute")
        .count()
        .repartition("region")
        .select(
            "region",
            F.col("minute").alias("start_minute"),
            F.sum("count")
            .over(ordered_window.rangeBetween(0, minutes - 1))
            .alias("whole_minutes"),
            F.sum("count")
            .over(ordered_window.rangeBetween(0, minutes))
            .alias("at_most"),
            F.sum("count").over(bucket_window).alias("bucket_count"),
        )
        .withColumn("to_beat", F.max("whole_minutes").over(region_window))
        .withColumn("best_bucket_count", F.max("bucket_count").over(region_window))
        .filter(F.col("at_most") >= F.col("to_beat"))
        .select("region", "start_minute", "whole_minutes", "best_bucket_count")
    )


def peak_failure_window(
    purchases: DataFrame, minutes: int = MINUTES_PER_HOUR
) -> DataFrame:
    """Find each region's sliding window of length ``minutes`` with the most failures; the earliest on ties.

    A window can start at any failure, with microsecond precision. ``best_bucket_count`` is the highest
    count in a tumbling window of the same length, which can split a spike in two.

    A sliding count over a region's failures would sort them all in one task. Instead, per-minute counts
    prune nearly all candidate starts. A second pass fetches only the first and last minute of the
    remaining windows: as the start moves through its minute, failures leave at one boundary and enter
    at the other.
    """
    require_positive_int(minutes, "minutes")
    failures = filter_timestamped_failures(purchases).select(
        "region",
        interval_index(EVENT_TIME, 1).alias("minute"),
        F.pmod(F.unix_micros(EVENT_TIME), F.lit(MICROS_PER_MINUTE)).alias("offset"),
    )
    candidates = _find_candidate_minutes(failures, minutes)
    boundaries = candidates.withColumn(
        "minute", F.explode(F.array("start_minute", F.col("start_minute") + minutes))
    )

    is_start_minute = F.col("minute") == F.col("start_minute")
    deltas = (
        lookup_join(failures, materialize(boundaries), ["region", "minute"])
        .groupBy(*candidates.columns, "offset")
        .agg(
            F.sum(F.when(is_start_minute, -1).otherwise(1)).alias("change"),
            F.max(is_start_minute).alias("starts_window"),
        )
    )
    preceding_rows = (
        Window.partitionBy("region", "start_minute")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    window_counts = deltas.select(
        "region",
        "best_bucket_count",
        "starts_window",
        F.timestamp_micros(
            F.col("start_minute") * MICROS_PER_MINUTE + F.col("offset")
        ).alias("window_start"),
        (
            F.col("whole_minutes")
            + F.coalesce(F.sum("change").over(preceding_rows), F.lit(0))
        ).alias("failures"),
    )
    return (
        window_counts.filter("starts_window")
        .groupBy("region")
        .agg(
            F.min_by(
                "window_start", F.struct(-F.col("failures"), "window_start")
            ).alias("window_start"),
            F.max("failures").alias("failed_count"),
            F.max("best_bucket_count").alias("best_bucket_count"),
        )
    )
