"""Standard deviation spike detection on hourly failure counts per region, with three kinds of baseline.

All detectors take the hourly output of :func:`tillwatch.operators.intervals.count_failures_by_interval`,
so they can also run on the published hourly table without reading the purchases.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import HOURS_PER_DAY, epoch_hour
from tillwatch.functions.stats import is_at_least, stddev_bound
from tillwatch.operators.joins import null_safe_join
from tillwatch.operators.spikes import filter_above_stddev


def detect_spikes_overall(hourly: DataFrame, multiplier: float) -> DataFrame:
    """Return the hours that are high outliers among all of their region's hours with failures."""
    return filter_above_stddev(hourly, multiplier, "failed_count", within=["region"])


def detect_spikes_trailing(
    hourly: DataFrame, multiplier: float, hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Compare each hour with a trailing window of the preceding ``hours`` clock hours, as a live monitor would.

    Hours without failures count as 0, even before the data begins. They add nothing to the sum or
    the sum of squares, so no gap filling is needed. Both sums use decimals to keep the variance exact.
    """
    if hours < 2:
        raise ValueError("A deviation needs a baseline of at least two hours")
    baseline_window = (
        Window.partitionBy("region")
        .orderBy(epoch_hour("bucket_start"))
        .rangeBetween(-hours, -1)
    )
    count = F.col("failed_count").cast("decimal(15,0)")
    total, sum_squares = (
        F.coalesce(F.sum(term).over(baseline_window), F.lit(0))
        for term in (count, count * count)
    )
    variance = (hours * sum_squares - total * total).cast("double") / (
        hours * (hours - 1)
    )
    mean = total.cast("double") / hours
    with_bounds = hourly.withColumns(
        {"baseline_mean": mean, "upper_bound": mean + multiplier * F.sqrt(variance)}
    )
    return with_bounds.withColumn(
        "is_spike", is_at_least(F.col("failed_count"), F.col("upper_bound"))
    )


def _sigma_clip_step(state: Column, level: Column) -> Column:
    """Process the next lower count: skip it if the latest bound clips it, otherwise start a new pass or stop."""
    bounds = state["bounds"]
    clipped = F.coalesce(
        is_at_least(level["failed_count"], F.try_element_at(bounds, F.lit(-1))),
        F.lit(False),
    )
    flagged = is_at_least(level["failed_count"], level["bound"])
    new_bounds = F.when(flagged, F.array_append(bounds, level["bound"])).otherwise(
        bounds
    )
    return F.when(state["done"] | clipped, state).otherwise(
        F.struct(new_bounds.alias("bounds"), (~flagged).alias("done"))
    )


def detect_spikes_sigma_clipped(hourly: DataFrame, multiplier: float) -> DataFrame:
    """Detect spikes by iterative sigma clipping, so that large outages do not mask smaller ones.

    A region converges when a pass flags nothing or fewer than two distinct counts remain. Each
    flagged hour is returned with its pass number as ``round_no`` and that pass's ``upper_bound``.

    The hours remaining after any pass are all those up to some count. One running aggregate therefore gives
    the bound of every possible pass, and one fold over the region's distinct counts in descending order selects
    the passes that occur. This avoids a loop of Spark jobs, regardless of the number of passes.
    """
    running_window = Window.partitionBy("region").orderBy("failed_count")
    levels = hourly.select(
        "region",
        "failed_count",
        stddev_bound("failed_count", multiplier, running_window).alias("bound"),
        F.min("failed_count").over(running_window).alias("lowest"),
    ).filter(F.col("failed_count") > F.col("lowest"))

    levels_desc = F.sort_array(
        F.collect_set(F.struct("failed_count", "bound")), asc=False
    )
    initial_state = F.struct(
        F.array().cast("array<double>").alias("bounds"), F.lit(False).alias("done")
    )
    pass_bounds = levels.groupBy("region").agg(
        F.aggregate(levels_desc, initial_state, _sigma_clip_step)["bounds"].alias(
            "bounds"
        )
    )

    first_pass = F.array_position(
        F.transform("bounds", lambda bound: is_at_least(F.col("failed_count"), bound)),
        True,
    )
    return (
        null_safe_join(hourly, pass_bounds, ["region"])
        .withColumn("round_no", first_pass.cast("int"))
        .filter(F.col("round_no") > 0)
        .withColumn("upper_bound", F.element_at("bounds", F.col("round_no")))
        .drop("bounds")
    )
