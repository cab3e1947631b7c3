"""Column expressions for counts, ratios and spike detection thresholds."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

RATIO_PLACES = 4

# Absolute tolerance for threshold comparisons. Without it, floating-point error in the mean
# would determine whether a set of equal values is flagged.
TOLERANCE = 1e-9

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def count_where(condition: Column) -> Column:
    """Count the rows in each group where ``condition`` is true.

    Avoids ``count_if`` because the optimiser reorders aggregates around it, which prevents shuffle
    exchange reuse between two uses of the same grouping. ``count(when(...))`` keeps their plans identical.
    """
    return F.count(F.when(condition, True))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded half up to four decimal places, or null if ``denominator`` is not positive."""
    return F.when(denominator > 0, F.round(numerator / denominator, RATIO_PLACES))


def is_finite(col_name: str) -> Column:
    """Check whether the value is not null, NaN or infinite."""
    return F.abs(col_name) < float("inf")


def finite_sum(col_name: str) -> Column:
    """Sum the finite values in each group, returning 0 if there are none."""
    return F.coalesce(
        F.sum(F.when(is_finite(col_name), F.col(col_name).cast("double"))), F.lit(0.0)
    )


def amount_band() -> Column:
    """Return the log2 bucket of a finite, positive amount, or null otherwise."""
    return F.when(is_finite("purchase_amount"), F.floor(F.log2("purchase_amount")))


def variance_stabilised_count(count: Column) -> Column:
    """Apply the Anscombe transform, which gives Poisson counts approximately unit variance."""
    return 2 * F.sqrt(count + 3 / 8)


def ratio_floor(count: Column, total: Column, z_score: float) -> Column:
    """Return the lower bound of the Wilson score interval for the proportion ``count / total``."""
    z_squared = z_score * z_score
    margin = z_score * F.sqrt(count * (1 - count / total) + z_squared / 4)
    return (count + z_squared / 2 - margin) / (total + z_squared)


def stddev_bound(
    col_name: str, multiplier: float, window: WindowSpec | None = None
) -> Column:
    """Return the mean plus ``multiplier`` sample standard deviations, per group or over ``window``.

    For a single value, the bound is the value itself.
    """
    mean = F.avg(col_name)
    stddev = F.stddev_samp(col_name)
    if window is not None:
        mean = mean.over(window)
        stddev = stddev.over(window)
    return mean + multiplier * F.coalesce(stddev, F.lit(0.0))


def percentile_bound(col_name: str, percentile: float) -> Column:
    """Return the approximate ``percentile`` (0 to 100) of each group. The result is always an observed value."""
    return F.percentile_approx(col_name, percentile / 100, QUANTILE_ACCURACY)


def is_at_least(value: Column, threshold: Column) -> Column:
    """Check whether ``value >= threshold`` within floating-point tolerance."""
    return value >= threshold - TOLERANCE
