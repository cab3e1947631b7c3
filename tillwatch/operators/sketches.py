"""Approximate metrics from fixed-size, mergeable sketches, for cases where exact results would shuffle every row."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import purchase_date
from tillwatch.functions.rules import is_failed
from tillwatch.functions.stats import is_finite
from tillwatch.schema import EVENT_TIME

AMOUNT_QUANTILES = {"amount_p05": 0.05, "amount_p50": 0.5, "amount_p95": 0.95}

# 2 ** 14 HyperLogLog registers: 16 KB per sketch at most, and a standard error of 0.8%.
LOG2_REGISTERS = 14

# A frequent-items sketch tracking m items over n rows has a count error of at most this factor times n / m.
FREQUENT_ITEMS_ERROR_FACTOR = 3.5

# Per-partition sketches are first merged into this many groups, so that no single task merges them all.
MERGE_GROUPS = 512


def estimate_amount_quantiles(
    purchases: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the p05, p50 and p95 of finite amounts per category and status, each accurate to ``rank_error``."""
    quantiles = F.percentile_approx(
        "purchase_amount", list(AMOUNT_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        purchases.filter(is_finite("purchase_amount"))
        .groupBy("product_category", "transaction_status")
        .agg(
            F.count("*").alias("row_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(AMOUNT_QUANTILES)
            ),
        )
    )


def estimate_distinct_buyers(purchases: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users and users with a failure per region, by UTC day and over a rolling ``days`` window.

    The rolling estimates union the daily sketches, so they need no second pass over the data.
    """
    user_cols = {
        "buyers": F.col("user_id"),
        "failed_buyers": F.when(is_failed(), F.col("user_id")),
    }
    window = (
        Window.partitionBy("region")
        .orderBy(F.unix_date("purchase_date"))
        .rangeBetween(1 - days, 0)
    )
    daily_sketches = (
        purchases.dropna(subset=["user_id", EVENT_TIME])
        .groupBy("region", purchase_date())
        .agg(
            *(
                F.hll_sketch_agg(user_col, LOG2_REGISTERS).alias(name)
                for name, user_col in user_cols.items()
            )
        )
    )
    return daily_sketches.select(
        "region",
        "purchase_date",
        *(F.hll_sketch_estimate(name).alias(name) for name in user_cols),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(window)).alias(
                f"{name}_{days}d"
            )
            for name in user_cols
        ),
    )


def find_frequent_products(
    purchases: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find heavy-hitter products among the n rows with a non-null product ID, without counting every product.

    Every product with at least ``share * n`` rows is reported, and none with fewer than ``(share - error) * n``.
    ``estimated_units`` is within ``error * n`` of the true count, regardless of row order or skew.
    """
    if not 0 < error < share <= 1:
        raise ValueError(
            "error must lie above 0 and below share, and share must be at most 1"
        )
    max_items_tracked = F.lit(math.ceil(FREQUENT_ITEMS_ERROR_FACTOR / (error / 2)))
    top_k = F.lit(math.ceil(1 / (share - error / 2)) * 2)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        purchases.filter(F.col("product_id").isNotNull())
        .groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("product_id"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("units"),
        )
        # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
        .groupBy(F.lit(True).alias("all"))
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias(
                "products"
            ),
            F.sum("units").alias("total_units"),
        )
        .select(
            F.inline("products").alias("product_id", "estimated_units"), "total_units"
        )
        .filter(F.col("estimated_units") >= (share - error / 2) * F.col("total_units"))
    )
