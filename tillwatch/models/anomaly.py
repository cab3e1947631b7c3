"""Anomaly detection that ranks each region's hours by their deviation from the regional baseline.

Each hour has five signals: volume, mean log amount, and the shares of failed, pending and rejected
rows. Each signal's deviation from the baseline is standardised by the noise expected for that region
and row count, so three failures at night don't outrank an outage at noon.
The anomaly score is the Euclidean norm of these deviations.

Purchases are aggregated by hour in one pass. Baselines are fitted per region on those aggregates,
excluding outlier hours so that they don't bias the estimates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import (
    HOURS_PER_DAY,
    day_of_week,
    epoch_hour,
    hour_of_day,
    hour_start,
)
from tillwatch.functions.rules import has_status, is_failed, is_rejected, is_valid
from tillwatch.functions.stats import variance_stabilised_count, is_finite
from tillwatch.operators.calendar import infer_span_from_counts
from tillwatch.schema import PENDING, EVENT_TIME
from tillwatch.workspace import materialize

# Output column for each signal that is computed as a mean over a subset of the hour's rows.
MEAN_SIGNAL_COLUMNS = {
    "amount": "mean_log_amount",
    "failed": "failed_share",
    "pending": "pending_share",
    "rejected": "rejected_share",
}
SIGNALS = ("volume", *MEAN_SIGNAL_COLUMNS)

# The norm of five independent standard normal deviations reaches this value about once in 7,000 hours.
ANOMALY_THRESHOLD = 5.0

# Converts the median absolute deviation (MAD) of normally distributed data to its standard deviation.
MAD_TO_SIGMA = 1.4826


def _aggregate_hourly_signals(purchases: DataFrame) -> DataFrame:
    """Compute the count, sum and sum of squares of each signal per region and hour.

    Missing traffic is also an anomaly, so within the data's inferred time span, gaps of any length after
    a region's first hour are zero-filled. Rows outside that span contribute only their own hours.
    """
    signal_exprs = {
        "amount": F.when(
            is_valid() & is_finite("purchase_amount"), F.log("purchase_amount")
        ),
        "failed": F.when(is_valid(), is_failed().cast("double")),
        "pending": F.when(is_valid(), has_status(PENDING).cast("double")),
        "rejected": F.when(is_rejected(), 1.0).otherwise(0.0),
    }
    aggs = {"input_rows": F.count("*")}
    for name in MEAN_SIGNAL_COLUMNS:
        value = F.col(name)
        aggs |= {
            f"{name}_n": F.count(value),
            f"{name}_sum": F.sum(value),
            f"{name}_squares": F.sum(value * value),
        }

    signals = purchases.filter(F.col(EVENT_TIME).isNotNull()).withColumns(signal_exprs)
    by_hour = signals.groupBy("region", epoch_hour(EVENT_TIME).alias("hour"))
    hourly = materialize(by_hour.agg(*(agg.alias(name) for name, agg in aggs.items())))
    span = infer_span_from_counts(hourly, "input_rows")

    active_hour = F.col("busy_hour")
    next_active = F.lead(active_hour).over(
        Window.partitionBy("region").orderBy(active_hour)
    )
    gap_end = F.when(
        active_hour.between(*span), F.least(next_active - 1, F.lit(span.last))
    ).otherwise(active_hour)
    return (
        hourly.withColumnRenamed("hour", "busy_hour")
        .withColumn("silent_until", gap_end)
        .withColumn("hour", F.explode(F.sequence(active_hour, "silent_until")))
        .select(
            "region",
            "hour",
            *(
                F.when(F.col("hour") == active_hour, F.col(name)).alias(name)
                for name in aggs
            ),
        )
        .fillna(0, list(aggs))
    )


def _with_scaled_deviations(
    hourly: DataFrame, deviations: dict[str, Column]
) -> DataFrame:
    """Add the deviations, each divided by its MAD-based standard deviation in the region, floored at 1."""
    by_region = Window.partitionBy("region")
    scales = {
        name: F.greatest(
            F.lit(1.0), MAD_TO_SIGMA * F.median(F.abs(name)).over(by_region)
        )
        for name in deviations
    }
    return hourly.withColumns(deviations).withColumns(
        {name: F.col(name) / scale for name, scale in scales.items()}
    )


def _with_volume_deviation(hourly: DataFrame) -> DataFrame:
    """Add the volume's deviation from the region's median for that hour of day, adjusted for the weekday."""
    volume = variance_stabilised_count(F.col("input_rows"))
    baseline = F.median(volume).over(
        Window.partitionBy("region", hour_of_day(F.col("hour")))
    )
    by_weekday = Window.partitionBy("region", day_of_week(F.col("hour")))
    ratio = volume / F.col("usual")
    # For a weekday observed fewer than three times, exclude outages so they are not mistaken for seasonality.
    fallback_factor = F.coalesce(
        F.median(F.when(ratio >= 0.5, ratio)).over(by_weekday), F.lit(1.0)
    )
    has_enough_history = F.count("*").over(by_weekday) >= 3 * HOURS_PER_DAY
    weekday_factor = F.when(
        has_enough_history, F.median(ratio).over(by_weekday)
    ).otherwise(fallback_factor)
    return _with_scaled_deviations(
        hourly.withColumn("usual", baseline),
        {"volume_deviation": volume - F.col("usual") * weekday_factor},
    )


def _with_mean_deviations(hourly: DataFrame, is_normal: Column) -> DataFrame:
    """Add the deviation of each mean signal's sum from its expected value, estimated from the ``is_normal`` hours."""

    def sum_normal_hours(name: str) -> Column:
        return F.sum(F.when(F.col("is_normal"), F.col(name)).otherwise(0)).over(
            Window.partitionBy("region")
        )

    deviations = {}
    for name in MEAN_SIGNAL_COLUMNS:
        n_rows = F.greatest(sum_normal_hours(f"{name}_n"), F.lit(1))
        mean = sum_normal_hours(f"{name}_sum") / n_rows
        variance = F.greatest(
            sum_normal_hours(f"{name}_squares") / n_rows - mean * mean, F.lit(0.0)
        )
        # Add 1 so that a single rare event in a low-volume hour does not produce a large deviation.
        stddev = F.sqrt(F.col(f"{name}_n") * variance + 1)
        deviations[f"{name}_deviation"] = (
            F.col(f"{name}_sum") - F.col(f"{name}_n") * mean
        ) / stddev
    return _with_scaled_deviations(
        hourly.withColumn("is_normal", is_normal), deviations
    )


def rank_anomalous_hours(
    purchases: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return one row per region and hour with its signals, deviations, anomaly score and rank within the region.

    Expects the raw input, since the rejected share is one of the signals. ``main_signal`` names the largest
    deviation, and ``is_anomaly`` is true when the score reaches ``threshold``. Scores are comparable
    across regions.
    """
    deviations = {name: F.col(f"{name}_deviation") for name in SIGNALS}
    score = F.sqrt(sum(deviation * deviation for deviation in deviations.values()))
    top_signal = F.greatest(
        *(
            F.struct(F.abs(deviations[name]), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    by_region = Window.partitionBy("region")

    hourly = _with_volume_deviation(_aggregate_hourly_signals(purchases))
    hourly = _with_mean_deviations(hourly, F.abs("volume_deviation") < threshold)
    hourly = _with_mean_deviations(
        hourly, score <= F.greatest(F.lit(threshold), F.median(score).over(by_region))
    )
    return hourly.select(
        "region",
        hour_start(F.col("hour")).alias("bucket_start"),
        "input_rows",
        *(
            F.try_divide(f"{name}_sum", f"{name}_n").alias(column)
            for name, column in MEAN_SIGNAL_COLUMNS.items()
        ),
        *deviations.values(),
        score.alias("anomaly_score"),
        top_signal["name"].alias("main_signal"),
        (score >= threshold).alias("is_anomaly"),
        F.row_number()
        .over(by_region.orderBy(score.desc(), "hour"))
        .alias("anomaly_rank"),
    )
