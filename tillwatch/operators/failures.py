"""Failure ratios by region or by arbitrary grouping keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.rules import is_failed
from tillwatch.functions.stats import count_where, rounded_ratio
from tillwatch.operators.sales import total_sales


def failure_count_aggs(failed_condition: Column | None = None) -> list[Column]:
    """Return aggregate expressions for the total and failed transaction counts."""
    return [
        F.count("*").alias("total_transactions"),
        count_where(
            is_failed() if failed_condition is None else failed_condition
        ).alias("failed_transactions"),
    ]


def with_failed_ratio(counts: DataFrame) -> DataFrame:
    """Add ``failed_ratio``, rounded to four decimal places, from the :func:`failure_count_aggs` columns."""
    return counts.withColumn(
        "failed_ratio",
        rounded_ratio(F.col("failed_transactions"), F.col("total_transactions")),
    )


def failed_ratio_by(
    purchases: DataFrame, keys: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Compute the failure ratio of each group with at least ``min_rows`` rows and no null keys."""
    counts = (
        purchases.dropna(subset=list(keys)).groupBy(*keys).agg(*failure_count_aggs())
    )
    return with_failed_ratio(counts.filter(F.col("total_transactions") >= min_rows))


def compute_region_metrics(
    purchases: DataFrame, *, null_safe: bool = False
) -> DataFrame:
    """Compute sales and failure ratio per region in a single aggregation. Also supports streaming DataFrames.

    Rows with a null region form their own group. Its failures cannot be attributed to a region, so it reports
    0 failures and triggers no alerts. Set ``null_safe`` to count its failures like any others.
    """
    failed_condition = (
        is_failed() if null_safe else is_failed() & F.col("region").isNotNull()
    )
    return with_failed_ratio(
        purchases.groupBy("region").agg(
            total_sales(), *failure_count_aggs(failed_condition)
        )
    )


def failed_ratio_by_region(
    purchases: DataFrame, *, null_safe: bool = False
) -> DataFrame:
    """Return the result of :func:`compute_region_metrics` without ``total_sales``."""
    return compute_region_metrics(purchases, null_safe=null_safe).drop("total_sales")
