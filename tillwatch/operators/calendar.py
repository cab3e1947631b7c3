"""Infer the operating time range of the data, ignoring outlier timestamps from clocks that can be decades off."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import DAYS_PER_WEEK, HOURS_PER_DAY, epoch_hour
from tillwatch.schema import EVENT_TIME

# An hour is regular if its row count is at least the typical hourly count divided by this value.
QUIET_HOUR_DIVISOR = 10
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY


class HourSpan(NamedTuple):
    """The first and last epoch hour of operation, inclusive. An empty span has ``last < first``."""

    first: int
    last: int


def _runs(hours: np.ndarray, max_step: int) -> np.ndarray:
    """Assign a run ID to each sorted hour, starting a new run after any step larger than ``max_step``."""
    return np.cumsum(np.diff(hours, prepend=hours[:1]) > max_step)


def _filter_sustained_hours(hours: np.ndarray) -> np.ndarray:
    """Filter sorted hours to runs that span more than a day, with at most a day between consecutive entries."""
    runs = _runs(hours, HOURS_PER_DAY)
    return hours[
        hours[np.searchsorted(runs, runs, "right") - 1]
        - hours[np.searchsorted(runs, runs)]
        > HOURS_PER_DAY
    ]


def infer_span_from_counts(counts: DataFrame, count_col: str) -> HourSpan:
    """Infer the operating span from the partial row counts in ``count_col`` for each epoch ``hour``.

    The typical hourly count is the median, weighted by the square root of the count so that neither many
    outlier hours nor a single burst can dominate it. An hour is steady if it is regular or belongs to a run
    of quieter hours, however low their volume, that lasts over a day. A run of steady hours may contain
    gaps of up to a week or up to the total number of steady hours, whichever is longer.

    The span is the run with the most regular hours. It is extended backwards through all traffic until a
    gap of over a week, but forwards only until the first empty hour, so that future-dated rows do not
    advance its end. Collects one row per non-empty hour to the driver.
    """
    hourly = (
        counts.dropna(subset=["hour"])
        .groupBy("hour")
        .agg(F.sum(count_col).alias("rows"))
    )
    median_count = hourly.agg(
        F.percentile("rows", 0.5, F.ceil(F.sqrt("rows")))
    ).scalar()
    collected = hourly.select(
        "hour", (QUIET_HOUR_DIVISOR * F.col("rows") >= median_count).alias("regular")
    ).toArrow()
    if not len(collected):
        return HourSpan(0, -1)
    hours, is_regular = (
        column.to_numpy() for column in collected.sort_by("hour").columns
    )
    steady_indices = np.flatnonzero(
        is_regular | np.isin(hours, _filter_sustained_hours(hours[~is_regular]))
    )
    runs = _runs(hours[steady_indices], max(HOURS_PER_WEEK, len(steady_indices)))
    regular_counts = np.bincount(runs, is_regular[steady_indices])
    first, last = steady_indices[
        runs == np.flatnonzero(regular_counts == regular_counts.max())[-1]
    ][[0, -1]]
    hour_runs = _runs(hours, 1)
    week_runs = _runs(hours, HOURS_PER_WEEK)
    return HourSpan(
        int(hours[week_runs == week_runs[first]][0]),
        int(hours[hour_runs == hour_runs[last]][-1]),
    )


def infer_operating_span(purchases: DataFrame) -> HourSpan:
    """Infer the operating span of unaggregated purchases using :func:`infer_span_from_counts`."""
    return infer_span_from_counts(
        purchases.select(epoch_hour(EVENT_TIME).alias("hour"), F.lit(1).alias("rows")),
        "rows",
    )
