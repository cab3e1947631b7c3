"""Delivery latency and settlement queries over valid feed messages."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import delivery
from tillwatch.queries import sql_parts as sql
from tillwatch.sources.dataset import Dataset


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from purchase to message arrival per daily load, to help choose a grace period."""
    return delivery.summarize_arrival_delays(Dataset(spark, data_dir).valid_messages())


ARRIVAL_DELAYS_SQL = f"""
SELECT batch_no, within_minutes, count(*) AS messages, {sql.FAILED_COUNT} AS failed_messages,
       sum(messages) OVER (PARTITION BY batch_no ORDER BY within_minutes NULLS LAST)
       / sum(messages) OVER (PARTITION BY batch_no) AS share_arrived
FROM (
    SELECT *, list_min([step FOR step IN [0, 1, 10, 60, 120, 360, 1440, 10080]
                        IF epoch_us(received_at) - epoch_us(transaction_datetime) <= 6e7 * step]) AS within_minutes
    FROM {sql.VALID_FEED} WHERE transaction_datetime IS NOT NULL
)
GROUP BY 1, 2
"""


def settlement_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes, settlement time and open amount per region for historical and new pending purchases."""
    dataset = Dataset(spark, data_dir)
    return delivery.settlement_outcomes(
        dataset.valid_purchases(), dataset.valid_messages()
    )


SETTLEMENT_OUTCOMES_SQL = f"""
WITH records AS (
    SELECT *, 'purchases' AS origin, transaction_datetime AS received_at FROM {sql.VALID_PURCHASES}
    UNION ALL BY NAME SELECT *, 'feed' AS origin FROM {sql.VALID_FEED}
), pending AS (
    SELECT * FROM records
    WHERE transaction_status = 'Pending'
      AND user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, product_id, transaction_datetime
        ORDER BY origin DESC, received_at, message_id, region NULLS FIRST, purchase_amount
    ) = 1
), settlements AS (
    SELECT user_id, product_id, transaction_datetime, min(received_at) AS settled_at,
           list(transaction_status ORDER BY origin DESC, received_at, message_id, transaction_status) AS verdicts
    FROM records WHERE transaction_status <> 'Pending' GROUP BY 1, 2, 3
)
SELECT region, origin, count(*) AS pending_purchases, count(*) FILTER (verdicts[-1] = 'Success') AS succeeded,
       count(*) FILTER (verdicts[-1] = 'Failed') AS failed, count(*) - count(verdicts) AS still_open,
       count(*) FILTER (list_unique(verdicts) = 2) AS overturned,
       avg(greatest(epoch_us(settled_at) - epoch_us(received_at), 0) / 1e6) FILTER (verdicts IS NOT NULL)
       AS mean_wait_seconds,
       {sql.finite_sum("(CASE WHEN verdicts IS NULL THEN purchase_amount END)")} AS open_amount
FROM pending LEFT JOIN settlements USING (user_id, product_id, transaction_datetime) GROUP BY region, origin
"""
