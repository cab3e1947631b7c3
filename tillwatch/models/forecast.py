"""A seasonal forecast of each region's hourly transactions and failures.

Expected hourly traffic is the product of the region's daily level, a weekday factor and the hour's share of
the region's daily profile, which reflects its own time zone. Expected failures are that traffic times
the region's failure rate, shrunk towards the global rate.

All history is used, with days downweighted by age and by distance from the median of the region's most
recent days. A spike or outage lasting a day or two is therefore not projected forward, while a new region
or a sustained level shift is picked up from its third day.

Purchases are counted per region and hour in one pass; the model is fitted to those counts.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    floor_div,
    epoch_hour,
    hour_of_day,
    hour_start,
)
from tillwatch.functions.stats import variance_stabilised_count
from tillwatch.operators.calendar import infer_span_from_counts
from tillwatch.operators.failures import failure_count_aggs
from tillwatch.schema import EVENT_TIME
from tillwatch.settings import require_positive_int
from tillwatch.workspace import materialize

SECONDS_PER_HOUR = 3600

# Weight half-lives in days: short for the fast-changing level, long for the daily profile and failure rate.
LEVEL_HALF_LIFE = 2
SHAPE_HALF_LIFE = 28
LATEST_DAYS = 5

# A day's weight is halved when its residual equals this many standard deviations plus this fraction of its level.
CHANCE_TOLERANCE = 3.0
LEVEL_TOLERANCE = 0.1

# Pseudo-counts that shrink a region's failure rate and weekday factors towards the global estimates.
PRIOR_ROWS = 20
PRIOR_WEEKDAY_ROWS = 500
# With fewer weeks, a median cannot distinguish weekly seasonality from a one-off event.
MIN_WEEKS = 3


def _build_daily_counts(hourly: DataFrame, min_age: int, max_age: int) -> DataFrame:
    """Count ``rows`` per region and ``age`` in days.

    Missing days are zero-filled down to ``min_age``, starting from the region's first active day within ``max_age``.
    """
    start_age = F.max(F.when(F.col("age") <= max_age, F.col("age"))).over(
        Window.partitionBy("region")
    )
    observed = (
        hourly.repartition("region")
        .groupBy("region", "age")
        .agg(F.sum("total_transactions").alias("rows"))
    )
    ages = F.sequence(
        F.lit(min_age).cast("bigint"), F.greatest(F.lit(min_age), "began")
    )
    spine = (
        observed.select("region", start_age.alias("began"))
        .distinct()
        .select("region", F.explode(ages), F.lit(0))
    )
    return (
        observed.union(spine)
        .repartition("region")
        .groupBy("region", "age")
        .agg(F.sum("rows").alias("rows"))
    )


def _with_weekday_ratios(daily: DataFrame) -> DataFrame:
    """Add each day's ``ratio`` to its week's median count, or null if the week is incomplete or its median is 0."""
    by_week = Window.partitionBy("region", floor_div(F.col("age"), DAYS_PER_WEEK))
    weekly_median = F.when(
        F.count("*").over(by_week) == DAYS_PER_WEEK, F.median("rows").over(by_week)
    )
    daily = daily.withColumns(
        {"weekday": F.col("age") % DAYS_PER_WEEK, "usual": weekly_median}
    )
    return daily.withColumn("ratio", F.try_divide("rows", "usual"))


def _global_weekday_factors(daily: DataFrame) -> Column:
    """Return an array of each weekday's traffic-weighted median ratio across all regions and weeks."""
    weighted_median = F.percentile("ratio", 0.5, F.ceil("usual"))
    weekdays = (
        daily.dropna(subset=["ratio"])
        .groupBy("weekday")
        .agg(weighted_median, F.count_distinct("age"))
    )
    # With only a few weeks of data, an extreme ratio is more likely a spike or an outage than seasonality.
    factors = {
        day: ratio
        for day, ratio, n_weeks in weekdays.collect()
        if n_weeks >= MIN_WEEKS or 0.5 <= ratio <= 2
    }
    return F.lit([factors.get(weekday, 1.0) for weekday in range(DAYS_PER_WEEK)])


def _with_day_weights(
    daily: DataFrame, global_factors: Column, min_age: int
) -> DataFrame:
    """Add each day's weekday ``factor`` and its weights for fitting the level and the daily profile."""
    by_region = Window.partitionBy("region")
    by_weekday = Window.partitionBy("region", "weekday")
    prior = global_factors[F.col("weekday")]
    n_rows = F.sum("usual").over(by_weekday)
    smoothed = (
        n_rows * F.median("ratio").over(by_weekday) + PRIOR_WEEKDAY_ROWS * prior
    ) / (n_rows + PRIOR_WEEKDAY_ROWS)
    daily = daily.withColumn(
        "factor",
        F.when(F.count("ratio").over(by_weekday) >= MIN_WEEKS, smoothed).otherwise(
            prior
        ),
    )

    lag_days = F.abs(F.col("age") - min_age)
    recent_level = F.when(
        F.col("age").between(min_age, min_age + LATEST_DAYS - 1),
        F.try_divide("rows", "factor"),
    )
    expected = variance_stabilised_count(
        F.coalesce(F.median(recent_level).over(by_region), F.lit(0.0)) * F.col("factor")
    )
    residual = (variance_stabilised_count(F.col("rows")) - expected) / (
        CHANCE_TOLERANCE + LEVEL_TOLERANCE * expected
    )
    robust_weight = 1 / (1 + F.pow(residual, 4))
    half_lives = {"level_weight": LEVEL_HALF_LIFE, "shape_weight": SHAPE_HALF_LIFE}
    return daily.withColumns(
        {
            name: robust_weight * F.pow(0.5, lag_days / half_life)
            for name, half_life in half_lives.items()
        }
    )


def _collect_map(key: str, value: Column | str) -> Column:
    return F.map_from_entries(F.collect_set(F.struct(key, value)))


def _fit_regional_models(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Return each region's ``level``, weekday ``factors``, and weighted counts (total, ``by_hour`` and failed)."""
    level = F.try_divide(
        F.sum(F.col("level_weight") * F.col("rows")),
        F.sum(F.col("level_weight") * F.col("factor")),
    )
    levels = daily.groupBy("region").agg(
        level.alias("level"), _collect_map("weekday", "factor").alias("factors")
    )
    return (
        hourly.join(daily, ["region", "age"])
        .groupBy("region", hour_of_day(F.col("hour")).alias("hour_of_day"))
        .agg(
            F.sum(F.col("shape_weight") * F.col("total_transactions")).alias("rows"),
            F.sum(F.col("shape_weight") * F.col("failed_transactions")).alias(
                "failures"
            ),
        )
        .groupBy("region")
        .agg(
            _collect_map("hour_of_day", "rows").alias("by_hour"),
            *(F.sum(c).alias(c) for c in ("rows", "failures")),
        )
        .join(levels, "region")
    )


def _to_epoch_hour(time: datetime, name: str) -> int:
    if time.tzinfo is None or time.timestamp() % SECONDS_PER_HOUR:
        raise ValueError(
            f"{name} must be a whole UTC hour and name its zone, got {time}"
        )
    return int(time.timestamp()) // SECONDS_PER_HOUR


def forecast_hourly_load(
    purchases: DataFrame, start: datetime, hours: int = 168
) -> DataFrame:
    """Forecast ``expected_transactions`` and ``expected_failures`` per known region for ``hours`` from ``start``.

    ``start`` must be timezone-aware and aligned to a UTC hour. The model is fitted on all earlier purchases.
    A region that has been inactive for days gets a near-zero forecast.
    """
    require_positive_int(hours, "hours")
    first_hour = _to_epoch_hour(start, "start")
    # Count days back from the forecast start so that the most recent day is complete.
    age = floor_div(first_hour - 1 - F.col("hour"), HOURS_PER_DAY)
    hourly = materialize(
        purchases.filter(
            F.col("region").isNotNull() & (F.col(EVENT_TIME) < F.lit(start))
        )
        .groupBy("region", epoch_hour(EVENT_TIME).alias("hour"))
        .agg(*failure_count_aggs())
        .withColumn("age", age)
    )
    max_age, min_age = (
        (first_hour - 1 - hour) // HOURS_PER_DAY
        for hour in infer_span_from_counts(hourly, "total_transactions")
    )
    daily = materialize(
        _with_weekday_ratios(_build_daily_counts(hourly, min_age, max_age))
    )
    global_factors = _global_weekday_factors(daily)
    regional_models = materialize(
        _fit_regional_models(hourly, _with_day_weights(daily, global_factors, min_age))
    )

    weekday = F.pmod(age, F.lit(DAYS_PER_WEEK))
    weekday_factor = F.coalesce(
        F.try_element_at("factors", weekday), global_factors[weekday]
    )
    hour_share = F.try_divide(
        F.try_element_at("by_hour", hour_of_day(F.col("hour"))), "rows"
    )
    traffic = F.round(F.col("level") * weekday_factor * hour_share, 9)
    global_rate = regional_models.agg(
        F.try_divide(F.sum("failures"), F.sum("rows"))
    ).scalar()
    failure_rate = (F.col("failures") + PRIOR_ROWS * global_rate) / (
        F.col("rows") + PRIOR_ROWS
    )
    horizon = F.sequence(
        F.lit(first_hour).cast("bigint"), F.lit(first_hour + hours - 1).cast("bigint")
    )
    return regional_models.withColumn("hour", F.explode(horizon)).select(
        "region",
        hour_start(F.col("hour")).alias("bucket_start"),
        F.coalesce(traffic, F.lit(0.0)).alias("expected_transactions"),
        F.coalesce(traffic * F.least(failure_rate, F.lit(1.0)), F.lit(0.0)).alias(
            "expected_failures"
        ),
    )


def detect_forecast_breaches(
    forecast: DataFrame,
    purchases: DataFrame,
    as_of: datetime | None = None,
    min_ratio: float = 2.0,
    min_z_score: float = 4.0,
) -> DataFrame:
    """Return the hours before ``as_of`` that deviate from the forecast, with actual counts and the ``breach`` type.

    The type is ``failures`` if failures far exceed the forecast, otherwise ``surge`` or ``slump`` based on traffic.
    Slumps catch what a failure rate cannot: a region whose purchases stop arriving. A breach must meet both
    ``min_ratio``, which dominates at high volume, and ``min_z_score``, which dominates at low volume.

    ``as_of`` defaults to the start of the last hour with normal overall traffic, as that hour may be
    incomplete. Pass the current time instead to also detect an outage across all regions.
    """

    def significantly_exceeds(high_col: str, low_col: str) -> Column:
        is_significant = (
            variance_stabilised_count(F.col(high_col))
            - variance_stabilised_count(F.col(low_col))
            >= min_z_score
        )
        return is_significant & (F.col(high_col) >= min_ratio * F.col(low_col))

    breach = (
        F.when(
            significantly_exceeds("failed_transactions", "expected_failures"),
            "failures",
        )
        .when(
            significantly_exceeds("total_transactions", "expected_transactions"),
            "surge",
        )
        .when(
            significantly_exceeds("expected_transactions", "total_transactions"),
            "slump",
        )
    )
    actuals = materialize(
        purchases.groupBy("region", epoch_hour(EVENT_TIME).alias("hour")).agg(
            *failure_count_aggs()
        )
    )
    cutoff_hour = (
        _to_epoch_hour(as_of, "as_of")
        if as_of
        else infer_span_from_counts(actuals, "total_transactions").last
    )
    return (
        forecast.filter(epoch_hour("bucket_start") < cutoff_hour)
        .join(
            actuals.withColumn("bucket_start", hour_start(F.col("hour"))),
            ["region", "bucket_start"],
            "left",
        )
        .drop("hour")
        .fillna(0, ["total_transactions", "failed_transactions"])
        .withColumn("breach", breach)
        .dropna(subset=["breach"])
    )
