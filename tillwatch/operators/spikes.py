"""Threshold, standard deviation and percentile spike detectors, and the reports built on them.

The detectors accept any DataFrame with a numeric column. Bounds are inclusive and nulls are never
flagged. Data-dependent bounds are computed in the query plan, so evaluation stays lazy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.stats import (
    TOLERANCE,
    is_finite,
    percentile_bound,
    ratio_floor,
    is_at_least,
    stddev_bound,
)
from tillwatch.operators.failures import failed_ratio_by
from tillwatch.operators.joins import lookup_join, with_group_aggregates
from tillwatch.settings import DetectionSettings, require_percentile
from tillwatch.workspace import materialize

# Minimum sample size for a meaningful per-product or per-user failure ratio.
MIN_ROWS_FOR_SPIKE = 10


def filter_above_threshold(
    df: DataFrame, threshold: float, column: str = "failed_ratio"
) -> DataFrame:
    """Return rows whose value is at or above a fixed threshold."""
    return df.filter(F.col(column) >= threshold)


def filter_above_stddev(
    df: DataFrame,
    multiplier: float,
    column: str = "failed_ratio",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return rows at or above mean + ``multiplier`` * sample stddev, adding that value as ``upper_bound``.

    ``within`` computes a separate bound per group. If all values are equal, or there is only one,
    the bound equals that value and every row is flagged. Otherwise the maximum z-score among n values
    is (n - 1) / sqrt(n), so a multiplier of 2.5 requires at least nine values.
    """
    bound = stddev_bound(column, multiplier).alias("upper_bound")
    if within:
        with_bound_df = with_group_aggregates(df, within, bound)
    else:
        with_bound_df = df.withColumn("upper_bound", df.agg(bound).scalar())
    return with_bound_df.filter(is_at_least(F.col(column), F.col("upper_bound")))


def filter_above_percentile(
    df: DataFrame, percentile: float, column: str = "failed_ratio"
) -> DataFrame:
    """Return rows at or above the approximate percentile (0 to 100), added as ``upper_bound``. Includes all ties."""
    require_percentile(percentile)
    with_bound_df = df.withColumn(
        "upper_bound", df.agg(percentile_bound(column, percentile)).scalar()
    )
    return with_bound_df.filter(F.col(column) >= F.col("upper_bound"))


def compare_detectors(ratios: DataFrame, detection: DetectionSettings) -> DataFrame:
    """Add the stddev and percentile bounds and one flag per detector to every row of ``ratios``."""
    bounds = F.struct(
        stddev_bound("failed_ratio", detection.std_multiplier).alias("stddev_bound"),
        percentile_bound("failed_ratio", detection.percentile).alias(
            "percentile_bound"
        ),
    )
    ratio = F.col("failed_ratio")
    return ratios.withColumn("bounds", ratios.agg(bounds).scalar()).select(
        *ratios.columns,
        "bounds.*",
        (ratio >= detection.spike_threshold).alias("by_threshold"),
        is_at_least(ratio, F.col("bounds.stddev_bound")).alias("by_stddev"),
        (ratio >= F.col("bounds.percentile_bound")).alias("by_percentile"),
    )


def detect_significant_spikes(
    ratios: DataFrame, factor: float = 1.5, z_score: float = 3.0
) -> DataFrame:
    """Return groups whose failure ratio is significantly above ``factor`` times the overall ratio.

    The three basic detectors ignore sample size, so they flag one failure out of one transaction. This
    compares the Wilson lower bound (``ratio_floor``), which falls further below the ratio for smaller groups.
    """
    failed = F.col("failed_transactions")
    total = F.col("total_transactions")
    baseline = ratios.agg(F.sum(failed) / F.sum(total)).scalar()
    scored_df = ratios.withColumns(
        {"ratio_floor": ratio_floor(failed, total, z_score), "overall_ratio": baseline}
    )
    return scored_df.filter(
        F.col("ratio_floor") > factor * F.col("overall_ratio") + TOLERANCE
    )


def product_failure_spikes(
    purchases: DataFrame, multiplier: float, min_rows: int = MIN_ROWS_FOR_SPIKE
) -> DataFrame:
    """Return products whose failure ratio is at or above the stddev bound for their category."""
    ratios = failed_ratio_by(purchases, ["product_category", "product_id"], min_rows)
    return filter_above_stddev(ratios, multiplier, within=["product_category"])


def detect_user_failure_spikes(
    purchases: DataFrame, percentile: float, min_rows: int = MIN_ROWS_FOR_SPIKE
) -> DataFrame:
    """Return users whose failure ratio is at or above the given percentile."""
    return filter_above_percentile(
        failed_ratio_by(purchases, ["user_id"], min_rows), percentile
    )


def amount_outliers(purchases: DataFrame, multiplier: float) -> DataFrame:
    """Return purchases with a finite amount at or above their category's stddev bound, added as ``upper_bound``.

    The bounds are materialized eagerly so the purchases can be filtered without a shuffle.
    Amounts have no fixed scale, so the tolerance is relative to the bound.
    """
    finite_df = purchases.filter(is_finite("purchase_amount"))
    bounds = finite_df.groupBy("product_category").agg(
        stddev_bound("purchase_amount", multiplier).alias("upper_bound")
    )
    with_bound_df = lookup_join(finite_df, materialize(bounds), ["product_category"])
    return with_bound_df.filter(
        F.col("purchase_amount")
        >= F.col("upper_bound") - TOLERANCE * F.abs("upper_bound")
    )
