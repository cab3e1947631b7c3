"""Sales metrics computed from valid purchases."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import sales, sketches
from tillwatch.queries import sql_parts as sql
from tillwatch.sources.dataset import Dataset

BUSINESS_ZONE = "America/Chicago"


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per region."""
    return sales.sales_by_region(Dataset(spark, data_dir).valid_purchases())


SALES_BY_REGION_SQL = f"SELECT region, sum(purchase_amount) AS total_sales FROM {sql.VALID_PURCHASES} GROUP BY region"


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount of all valid purchases."""
    return sales.grand_total(Dataset(spark, data_dir).valid_purchases())


GRAND_TOTAL_SQL = (
    f"SELECT sum(purchase_amount) AS total_amount FROM {sql.VALID_PURCHASES}"
)


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of valid purchases in each transaction status."""
    return sales.status_share(Dataset(spark, data_dir).valid_purchases())


STATUS_SHARE_SQL = f"""
SELECT transaction_status, count(*) / (SELECT count(*) FROM {sql.VALID_PURCHASES}) AS share FROM {sql.VALID_PURCHASES} GROUP BY 1
"""


def net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per region, net of duplicate, failed and pending purchases."""
    return sales.compute_net_sales(Dataset(spark, data_dir).valid_purchases())


NET_SALES_SQL = f"""
SELECT region, sum(purchase_amount) AS gross_sales,
       coalesce(sum(purchase_amount) FILTER (kind = 'repeat'), 0) AS repeated_amount,
       coalesce(sum(purchase_amount) FILTER (kind = 'Failed'), 0) AS failed_amount,
       coalesce(sum(purchase_amount) FILTER (kind = 'Pending'), 0) AS pending_amount,
       coalesce(sum(purchase_amount) FILTER (kind = 'Success'), 0) AS net_sales
FROM (
    SELECT *, if(row_number() OVER (PARTITION BY {sql.COLUMNS}) = 1, transaction_status, 'repeat') AS kind
    FROM {sql.VALID_PURCHASES} WHERE isfinite(purchase_amount)
)
GROUP BY region
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products, ranked by units sold and then by revenue."""
    return sales.top_products(Dataset(spark, data_dir).valid_purchases())


TOP_PRODUCTS_SQL = f"""
SELECT product_id, product_category, count(*) AS units_sold, sum(purchase_amount) AS revenue
FROM {sql.VALID_PURCHASES} GROUP BY 1, 2 ORDER BY {sql.SALES_RANK_ORDER} LIMIT 10
"""


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per region, each with its share of the region's revenue."""
    return sales.top_products_by_region(Dataset(spark, data_dir).valid_purchases())


TOP_PRODUCTS_BY_REGION_SQL = f"""
SELECT region, row_number() OVER (PARTITION BY region ORDER BY {sql.SALES_RANK_ORDER})::INT AS sales_rank,
       product_id, product_category, units_sold, revenue,
       revenue / sum(revenue) OVER (PARTITION BY region) AS revenue_share
FROM (
    SELECT region, product_id, product_category, count(*) AS units_sold, sum(purchase_amount) AS revenue
    FROM {sql.VALID_PURCHASES} GROUP BY 1, 2, 3
)
QUALIFY sales_rank <= 10
"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and status shares at the city, region and grand total levels."""
    return sales.sales_rollup(Dataset(spark, data_dir).valid_purchases())


SALES_ROLLUP_SQL = f"""
SELECT CASE grouping(region, city) WHEN 0 THEN 'city' WHEN 1 THEN 'region' ELSE 'total' END AS grain,
       region, city, count(*) AS total_transactions, sum(purchase_amount) AS total_sales,
       avg((transaction_status = 'Success')::INT) AS success_share,
       avg((transaction_status = 'Failed')::INT) AS failed_share,
       avg((transaction_status = 'Pending')::INT) AS pending_share
FROM {sql.VALID_PURCHASES} GROUP BY ROLLUP (region, city) HAVING count(*) > 0
"""


def local_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and failures per region and local (Chicago) date, with the previous day's sales."""
    return sales.compute_local_day_sales(
        Dataset(spark, data_dir).valid_purchases(), BUSINESS_ZONE
    )


LOCAL_DAY_SALES_SQL = f"""
WITH days AS (
    SELECT region, timezone('{BUSINESS_ZONE}', transaction_datetime)::DATE AS local_date,
           count(*) AS total_transactions, {sql.FAILED_COUNT} AS failed_transactions, sum(purchase_amount) AS total_sales
    FROM {sql.VALID_PURCHASES} WHERE transaction_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT today.*, yesterday.total_sales AS previous_day_sales
FROM days today LEFT JOIN days yesterday
  ON yesterday.region IS NOT DISTINCT FROM today.region AND yesterday.local_date = today.local_date - 1
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount quantiles per category and status."""
    return sketches.estimate_amount_quantiles(
        Dataset(spark, data_dir).valid_purchases()
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and distinct users with a failure, per region, for each day and its trailing week."""
    return sketches.estimate_distinct_buyers(Dataset(spark, data_dir).valid_purchases())


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.5% of all units sold (heavy hitters) without counting every product."""
    return sketches.find_frequent_products(Dataset(spark, data_dir).valid_purchases())
