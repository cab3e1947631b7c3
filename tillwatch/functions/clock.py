"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.schema import EVENT_TIME

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MINUTES_PER_HOUR = 60
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
MINUTES_PER_DAY = HOURS_PER_DAY * MINUTES_PER_HOUR


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity so that pre-1970 timestamps bucket correctly."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def interval_index(timestamp: Column | str, minutes: int) -> Column:
    """Return the index of the ``minutes``-long interval containing ``timestamp``, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), minutes * MICROS_PER_MINUTE)


def interval_start(index: Column, minutes: int) -> Column:
    """Return the start timestamp of the interval at ``index``."""
    return F.timestamp_micros(index * (minutes * MICROS_PER_MINUTE))


def bucket_start(timestamp: Column | str, minutes: int = MINUTES_PER_HOUR) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned interval."""
    return interval_start(interval_index(timestamp, minutes), minutes)


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to hours since the epoch, rounded down."""
    return interval_index(timestamp, MINUTES_PER_HOUR)


def hour_start(hour_index: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return interval_start(hour_index, MINUTES_PER_HOUR)


def epoch_day(hour_index: Column) -> Column:
    """Convert an epoch hour to days since the epoch, rounded down."""
    return floor_div(hour_index, HOURS_PER_DAY)


def hour_of_day(hour_index: Column) -> Column:
    """Return the UTC hour of day (0 to 23) for an epoch hour."""
    return F.pmod(hour_index, F.lit(HOURS_PER_DAY))


def day_of_week(hour_index: Column) -> Column:
    """Return the UTC day of week for an epoch hour, where 0 is Thursday (the weekday of the epoch)."""
    return F.pmod(epoch_day(hour_index), F.lit(DAYS_PER_WEEK))


def add_minutes(timestamp: Column | str, minutes: int) -> Column:
    """Add ``minutes`` of elapsed time to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + minutes * MICROS_PER_MINUTE)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return F.date_from_unix_date(interval_index(timestamp, MINUTES_PER_DAY).cast("int"))


def local_date(timestamp: Column | str, timezone: str) -> Column:
    """Return the calendar date of ``timestamp`` in ``timezone``, accounting for daylight saving time."""
    return utc_date(F.from_utc_timestamp(timestamp, timezone))


def purchase_date() -> Column:
    """Return the UTC date of the purchase, aliased as ``purchase_date``."""
    return utc_date(EVENT_TIME).alias("purchase_date")
