"""Check that approximate aggregates match exact results within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import run_sql, tuples
from tillwatch.operators import sketches
from tillwatch.queries import sales
from tillwatch.queries.sql_parts import IS_FAILED, VALID_PURCHASES

EXACT_BUYERS_SQL = f"""
WITH visits AS (
    SELECT *, transaction_datetime::DATE AS visited FROM {VALID_PURCHASES} WHERE user_id IS NOT NULL AND visited IS NOT NULL
)
SELECT days.region, today,
       count(DISTINCT user_id) FILTER (visited = today),
       count(DISTINCT user_id) FILTER (visited = today AND {IS_FAILED}),
       count(DISTINCT user_id), count(DISTINCT user_id) FILTER ({IS_FAILED})
FROM (SELECT DISTINCT region, visited AS today FROM visits) AS days
JOIN visits ON visits.region IS NOT DISTINCT FROM days.region AND visited BETWEEN today - 6 AND today
GROUP BY 1, 2
"""


def index_by_first_two_columns(table):
    return {row[:2]: row[2:] for row in tuples(table)}


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    statement = f"""
        SELECT product_category, transaction_status, list(purchase_amount ORDER BY purchase_amount)
        FROM {VALID_PURCHASES} WHERE isfinite(purchase_amount) GROUP BY 1, 2
    """
    exact = index_by_first_two_columns(run_sql(statement, data_dir))
    approx = index_by_first_two_columns(sales.approx_amount_quantiles(spark, data_dir))
    assert approx.keys() == exact.keys()
    for group, (row_count, *quantiles) in approx.items():
        (amounts,) = exact[group]
        assert row_count == len(amounts) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            min_rank = max(1, math.floor((probability - 0.01) * row_count))
            max_rank = math.ceil((probability + 0.01) * row_count)
            assert quantile in amounts[min_rank - 1 : max_rank]


def test_distinct_buyers_are_close_to_exact_counts(spark, data_dir):
    exact = index_by_first_two_columns(run_sql(EXACT_BUYERS_SQL, data_dir))
    approx = index_by_first_two_columns(sales.approx_distinct_buyers(spark, data_dir))
    assert approx.keys() == exact.keys()
    for group, estimates in approx.items():
        for estimate, exact_count in zip(estimates, exact[group], strict=True):
            assert abs(estimate - exact_count) <= (
                max(1, 0.05 * exact_count) if exact_count else 0
            )


def test_repeat_buyers_count_once_per_rolling_week_at_high_cardinality(spark):
    day = F.floor(F.col("id") / 100_000)
    purchases_df = spark.range(800_000).select(
        (F.col("id") - day * 50_000).alias("user_id"),
        F.timestamp_seconds(day * 86_400).alias("transaction_datetime"),
        F.lit("N").alias("region"),
        F.when(day == 0, "Failed").otherwise("Success").alias("transaction_status"),
    )
    daily_estimates = tuples(
        sketches.estimate_distinct_buyers(purchases_df).orderBy("purchase_date")
    )
    assert daily_estimates[6][2:] == pytest.approx(
        (100_000, 0, 400_000, 100_000), rel=0.03
    )
    assert daily_estimates[7][2:] == pytest.approx((100_000, 0, 400_000, 0), rel=0.03)


def assert_frequent(result_df, exact_counts: dict):
    total = sum(exact_counts.values())
    rows = tuples(result_df)
    assert {
        product for product, units in exact_counts.items() if units >= 0.005 * total
    } <= {row[0] for row in rows}
    for product, estimate, total_units in rows:
        assert total_units == total and exact_counts[product] >= 0.004 * total
        assert abs(estimate - exact_counts[product]) <= 0.001 * total


def test_frequent_products(spark, data_dir):
    exact_counts = run_sql(
        f"SELECT product_id, count(*) FROM {VALID_PURCHASES} WHERE product_id IS NOT NULL GROUP BY 1",
        data_dir,
    )
    assert_frequent(
        sales.approx_frequent_products(spark, data_dir), dict(tuples(exact_counts))
    )


@pytest.mark.parametrize("arrangement", ["id", "399999 - id", "id * 7919 % 400000"])
def test_frequent_products_when_cardinality_far_exceeds_sketch_size(spark, arrangement):
    position = F.expr(arrangement)
    product = (
        F.when(position < 2000, -1)
        .when(position < 3599, -2)
        .when(position < 137_000, -3)
        .otherwise(position)
    )
    purchases_df = spark.range(400_000, numPartitions=5).select(
        product.alias("product_id")
    )
    assert_frequent(
        sketches.find_frequent_products(purchases_df),
        dict(tuples(purchases_df.groupBy("product_id").count())),
    )
