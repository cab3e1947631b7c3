"""Queries that run each streaming job until it has processed all available feed data."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.queries import sql_parts as sql
from tillwatch.sources.dataset import Dataset
from tillwatch.streaming.ingest import DistinctStream, SplitStream
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.metrics import (
    HourlyFailuresStream,
    RegionMetricsStream,
    SpikeAlertStream,
    TopProductsStream,
)
from tillwatch.streaming.timeouts import PendingTimeoutStream
from tillwatch.workspace import new_run_folder

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 256


def _run_stream_on_feed(
    job: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    max_files: int | None = FILES_PER_BATCH,
) -> DataFrame:
    return job(spark, new_run_folder(spark, "stream")).catch_up(
        Dataset(spark, data_dir).feed_stream(max_files)
    )


def stream_validate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming message and append it to the curated, rejected or indeterminate output."""
    return _run_stream_on_feed(SplitStream, spark, data_dir)


STREAM_VALIDATE_SPLIT_SQL = f"""
SELECT message_id,
       CASE WHEN {sql.IS_VALID} THEN 'curated' WHEN {sql.IS_REJECTED} THEN 'rejected'
            ELSE 'indeterminate' END AS outcome,
       {sql.COLUMNS}
FROM purchase_feed
"""


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid purchases in the feed, which may be delivered more than once."""
    return _run_stream_on_feed(DistinctStream, spark, data_dir)


STREAM_DROP_REPEATS_SQL = f"SELECT DISTINCT {sql.COLUMNS} FROM {sql.VALID_FEED}"


def stream_region_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sales total, failure ratio and threshold spike flag for each region."""
    return _run_stream_on_feed(RegionMetricsStream, spark, data_dir)


STREAM_REGION_METRICS_SQL = f"SELECT *, failed_ratio >= 0.85 AS is_spike FROM {sql.region_ratios(sql.VALID_FEED)}"


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running top ten products for each day."""
    return _run_stream_on_feed(TopProductsStream, spark, data_dir)


STREAM_TOP_PRODUCTS_SQL = f"""
SELECT purchase_date,
       row_number() OVER (PARTITION BY purchase_date ORDER BY {sql.SALES_RANK_ORDER})::INT AS sales_rank,
       product_id, product_category, units_sold, revenue
FROM (
    SELECT transaction_datetime::DATE AS purchase_date, product_id, product_category,
           count(*) AS units_sold, sum(purchase_amount) AS revenue
    FROM {sql.VALID_FEED} WHERE transaction_datetime IS NOT NULL GROUP BY 1, 2, 3
)
QUALIFY sales_rank <= 10
"""


def stream_failed_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per region and hour, with a separate count for arrivals after the two-hour grace period."""
    return _run_stream_on_feed(HourlyFailuresStream, spark, data_dir)


STREAM_FAILED_BY_INTERVAL_SQL = f"""
SELECT region, {sql.HOUR} AS bucket_start,
       count(*) FILTER (received_at < {sql.HOUR} + INTERVAL 3 HOUR) AS failed_count,
       count(*) - failed_count AS late_count
FROM {sql.VALID_FEED} WHERE {sql.IS_FAILED} AND transaction_datetime IS NOT NULL GROUP BY 1, 2
"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour windows, sliding every 15 minutes, in which a region's failure ratio is at least 0.85."""
    return _run_stream_on_feed(SpikeAlertStream, spark, data_dir)


STREAM_SPIKE_ALERTS_SQL = f"""
SELECT region, window_start, {sql.FAILURE_METRICS}
FROM (
    SELECT region, transaction_status,
           time_bucket(INTERVAL 15 MINUTE, transaction_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {sql.VALID_FEED} WHERE region IS NOT NULL AND transaction_datetime IS NOT NULL
)
GROUP BY 1, 2 HAVING count(*) >= 5 AND failed_ratio >= 0.85
"""


def stream_pending_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending purchases that did not receive a final status within one hour."""
    # Files may not be in arrival order, so read them in a single micro-batch, where order does not matter.
    return _run_stream_on_feed(PendingTimeoutStream, spark, data_dir, max_files=None)


STREAM_PENDING_TIMEOUTS_SQL = f"""
SELECT * FROM (
    SELECT user_id, product_id, transaction_datetime, min(received_at) AS pending_since,
           pending_since + INTERVAL 60 MINUTE AS deadline
    FROM {sql.VALID_FEED}
    WHERE transaction_status = 'Pending'
      AND user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_datetime IS NOT NULL
    GROUP BY 1, 2, 3
) AS waiting
WHERE deadline < (SELECT max(received_at) FROM purchase_feed) AND NOT EXISTS (
    SELECT 1 FROM {sql.VALID_FEED} AS message
    WHERE message.transaction_status <> 'Pending' AND message.received_at <= waiting.deadline
      AND message.user_id = waiting.user_id AND message.product_id = waiting.product_id
      AND message.transaction_datetime = waiting.transaction_datetime
)
"""
