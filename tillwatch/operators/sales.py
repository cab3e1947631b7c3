"""Sales metrics. Each input row counts as one unit sold, regardless of status.

Null keys form their own groups, strings are compared exactly, and a NaN amount propagates to its sum.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import local_date
from tillwatch.functions.rules import has_status, is_failed
from tillwatch.functions.stats import count_where, is_finite
from tillwatch.operators.joins import null_safe_join
from tillwatch.schema import (
    FAILED,
    PENDING,
    PRODUCT_KEYS,
    PURCHASE_COLUMNS,
    STATUSES,
    SUCCESS,
    EVENT_TIME,
)

TOP_PRODUCTS_LIMIT = 10


def total_sales() -> Column:
    """Return an aggregate expression for the unrounded sum of purchase amounts, aliased ``total_sales``."""
    return F.sum("purchase_amount").alias("total_sales")


def sales_by_region(purchases: DataFrame) -> DataFrame:
    """Return total sales per region."""
    return purchases.groupBy("region").agg(total_sales())


def grand_total(purchases: DataFrame) -> DataFrame:
    """Return a single row with the sum of all amounts, which is null for empty input."""
    return purchases.agg(total_sales().alias("total_amount"))


def status_share(purchases: DataFrame) -> DataFrame:
    """Return the fraction of rows (0 to 1) with each status, scanning the input once."""
    counts = purchases.groupBy("transaction_status").count()
    total_rows = counts.agg(F.sum("count")).scalar()
    return counts.select(
        "transaction_status", (F.col("count") / total_rows).alias("share")
    )


def compute_net_sales(purchases: DataFrame) -> DataFrame:
    """Break down each region's ``gross_sales`` into duplicate, failed, pending and net amounts.

    Unlike the other metrics, this excludes non-finite amounts so that the components sum to the total.
    """
    amount = F.col("purchase_amount")
    occurrences = F.col("count")
    components = {
        "failed_amount": FAILED,
        "pending_amount": PENDING,
        "net_sales": SUCCESS,
    }
    return (
        purchases.filter(is_finite("purchase_amount"))
        .groupBy(*PURCHASE_COLUMNS)
        .count()
        .groupBy("region")
        .agg(
            F.sum(amount * occurrences).alias("gross_sales"),
            F.sum(amount * (occurrences - 1)).alias("repeated_amount"),
            *(
                F.sum(F.when(has_status(status), amount).otherwise(0.0)).alias(name)
                for name, status in components.items()
            ),
        )
    )


def compute_product_totals(
    purchases: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Aggregate ``units_sold`` and ``revenue`` by product, category and any additional ``group_cols``."""
    units_sold = F.count("*").alias("units_sold")
    return purchases.groupBy(*group_cols, *PRODUCT_KEYS).agg(
        units_sold, total_sales().alias("revenue")
    )


def _sales_rank_order() -> list[Column]:
    """Order by units, then revenue (NaN highest), both descending. Product keys break ties deterministically."""
    return [
        F.desc("units_sold"),
        F.desc("revenue"),
        *map(F.asc_nulls_first, PRODUCT_KEYS),
    ]


def select_best_sellers(
    totals: DataFrame, limit: int = TOP_PRODUCTS_LIMIT
) -> DataFrame:
    """Return the top rows of :func:`compute_product_totals`. Each task keeps its local top N, avoiding a full sort."""
    return totals.orderBy(_sales_rank_order()).limit(limit)


def top_products(purchases: DataFrame, limit: int = TOP_PRODUCTS_LIMIT) -> DataFrame:
    """Return the best-selling products in rank order."""
    return select_best_sellers(compute_product_totals(purchases), limit)


def rank_products(
    totals: DataFrame, group_col: str, limit: int = TOP_PRODUCTS_LIMIT
) -> DataFrame:
    """Return the top rows of :func:`compute_product_totals` per group, numbered by ``sales_rank``.

    Spark applies the limit in each task before the shuffle, so the task that ranks a group
    receives only a few rows per upstream task rather than the group's whole catalogue.
    """
    sales_rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(_sales_rank_order())
    )
    ranked = totals.select(
        group_col,
        sales_rank.alias("sales_rank"),
        *PRODUCT_KEYS,
        "units_sold",
        "revenue",
    )
    return ranked.filter(F.col("sales_rank") <= limit)


def top_products_by_region(
    purchases: DataFrame, limit: int = TOP_PRODUCTS_LIMIT
) -> DataFrame:
    """Return each region's best-selling products with their share of the region's total sales."""
    best_sellers = rank_products(
        compute_product_totals(purchases, "region"), "region", limit
    )
    return (
        null_safe_join(best_sellers, sales_by_region(purchases), ["region"])
        .withColumn("revenue_share", F.try_divide("revenue", "total_sales"))
        .drop("total_sales")
    )


def sales_rollup(purchases: DataFrame) -> DataFrame:
    """Roll up sales and status shares by city, region and overall; ``grain`` distinguishes subtotals from null keys.

    The rollup runs on city-level aggregates to avoid expanding every purchase into three rows.
    """
    city_totals = purchases.groupBy("region", "city").agg(
        F.count("*").alias("rows"),
        total_sales().alias("sales"),
        *(count_where(has_status(status)).alias(status) for status in STATUSES),
    )
    grain = (
        F.when(F.grouping("region") == 1, "total")
        .when(F.grouping("city") == 1, "region")
        .otherwise("city")
    )
    shares = {
        f"{status.lower()}_share": F.sum(status) / F.sum("rows") for status in STATUSES
    }
    return (
        city_totals.rollup("region", "city")
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("total_transactions"),
            F.sum("sales").alias("total_sales"),
            *(share.alias(name) for name, share in shares.items()),
        )
        .select("grain", "region", "city", "total_transactions", "total_sales", *shares)
    )


def compute_local_day_sales(purchases: DataFrame, timezone: str) -> DataFrame:
    """Aggregate sales and failures by region and calendar day in ``timezone``, with the previous day's sales.

    ``previous_day_sales`` is null if the region has no rows on the preceding calendar day.
    """
    previous_day_window = (
        Window.partitionBy("region")
        .orderBy(F.unix_date("local_date"))
        .rangeBetween(-1, -1)
    )
    return (
        purchases.filter(F.col(EVENT_TIME).isNotNull())
        .groupBy("region", local_date(EVENT_TIME, timezone).alias("local_date"))
        .agg(
            F.count("*").alias("total_transactions"),
            count_where(is_failed()).alias("failed_transactions"),
            total_sales(),
        )
        .withColumn(
            "previous_day_sales", F.first("total_sales").over(previous_day_window)
        )
    )
