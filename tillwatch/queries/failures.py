"""Failure analysis of valid purchases by region, time and user."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import causes, clusters, failures, intervals, labels, retries
from tillwatch.queries import sql_parts as sql
from tillwatch.queries.quality import LABEL_VARIANTS_SQL
from tillwatch.settings import DEFAULT_DETECTION
from tillwatch.sources.dataset import Dataset


def failed_ratio_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction failure ratio for each region."""
    return failures.failed_ratio_by_region(Dataset(spark, data_dir).valid_purchases())


FAILED_RATIO_BY_REGION_SQL = f"SELECT * FROM {sql.REGION_RATIOS}"


def unified_region_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales and failure ratio per region after normalizing region spellings."""
    valid_df = Dataset(spark, data_dir).valid_purchases()
    return failures.compute_region_metrics(
        labels.normalize_labels(
            valid_df, labels.find_label_variants(valid_df, ["region"]), ["region"]
        )
    )


UNIFIED_PURCHASES = f"""(
    SELECT coalesce(main_label, region) AS region, purchase_amount, transaction_status
    FROM {sql.VALID_PURCHASES} LEFT JOIN ({LABEL_VARIANTS_SQL}) ON column_name = 'region' AND label = region
)"""
UNIFIED_REGION_METRICS_SQL = f"SELECT * FROM {sql.region_ratios(UNIFIED_PURCHASES)}"


def failure_ratio_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the day-over-day change in the overall failure ratio into rate and mix effects per region."""
    return causes.decompose_failure_ratio_change(
        Dataset(spark, data_dir).valid_purchases()
    )


FAILURE_RATIO_CHANGE_SQL = f"""
WITH regions AS (
    SELECT transaction_datetime::DATE AS day, region, count(*) / sum(count(*)) OVER (PARTITION BY day) AS weight,
           {sql.FAILED_COUNT} / count(*) AS rate
    FROM {sql.VALID_PURCHASES} GROUP BY 1, 2
), days AS (
    SELECT transaction_datetime::DATE AS day, {sql.FAILED_COUNT} / count(*) AS rate FROM {sql.VALID_PURCHASES} GROUP BY 1
), grid AS (
    SELECT day, region FROM regions UNION SELECT day + 1, region FROM regions
)
SELECT grid.day AS purchase_date, grid.region,
       coalesce(latest.weight, 0) AS traffic_share, coalesce(earlier.weight, 0) AS previous_traffic_share,
       latest.rate AS failed_share, earlier.rate AS previous_failed_share,
       coalesce((latest.rate - earlier.rate) * (latest.weight + earlier.weight) / 2, 0) AS rate_effect,
       (traffic_share - previous_traffic_share) * (
           (coalesce(latest.rate, earlier.rate) + coalesce(earlier.rate, latest.rate)) / 2
           - (today.rate + yesterday.rate) / 2
       ) AS mix_effect,
       today.rate - yesterday.rate AS overall_change
FROM grid JOIN days today ON today.day = grid.day JOIN days yesterday ON yesterday.day = grid.day - 1
LEFT JOIN regions latest ON latest.day = today.day AND latest.region IS NOT DISTINCT FROM grid.region
LEFT JOIN regions earlier ON earlier.day = yesterday.day AND earlier.region IS NOT DISTINCT FROM grid.region
"""


def failed_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sorted failure counts per region and hour, each with the count from the region's previous row."""
    valid_df = Dataset(spark, data_dir).valid_purchases()
    return intervals.failed_by_interval(
        valid_df, DEFAULT_DETECTION.interval_minutes, ordered=True
    )


FAILED_BY_INTERVAL_SQL = f"SELECT * FROM {sql.hourly_failures(sql.VALID_PURCHASES)} ORDER BY region NULLS FIRST, bucket_start"


def failed_by_interval_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series of traffic and failures per region, with the previous hour's failure count."""
    return intervals.build_dense_hourly_series(
        Dataset(spark, data_dir).valid_purchases()
    )


FAILED_BY_INTERVAL_DENSE_SQL = f"""
WITH busy AS (
    SELECT region, {sql.HOUR} AS bucket_start, {sql.FAILURE_METRICS}
    FROM {sql.VALID_PURCHASES} WHERE transaction_datetime IS NOT NULL GROUP BY 1, 2
), grid AS (
    SELECT region, midnight + to_hours(unnest(range(24))) AS bucket_start
    FROM (SELECT DISTINCT region, date_trunc('day', bucket_start) AS midnight FROM busy)
)
SELECT grid.*, coalesce(busy.total_transactions, 0) AS total_transactions,
       coalesce(busy.failed_transactions, 0) AS failed_count, busy.failed_ratio,
       coalesce(earlier.failed_transactions, 0) AS previous_failed_count
FROM grid
LEFT JOIN busy ON busy.region IS NOT DISTINCT FROM grid.region AND busy.bucket_start = grid.bucket_start
LEFT JOIN busy earlier
  ON earlier.region IS NOT DISTINCT FROM grid.region AND earlier.bucket_start = grid.bucket_start - INTERVAL 1 HOUR
"""


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive hours that reach the failure threshold into episodes, with the total failed amount."""
    return intervals.find_failure_episodes(
        Dataset(spark, data_dir).valid_purchases(), DEFAULT_DETECTION.spike_threshold
    )


FAILURE_EPISODES_SQL = f"""
WITH bad AS (
    SELECT region, {sql.HOUR} AS began, {sql.FAILURE_METRICS}, sum(purchase_amount) FILTER ({sql.IS_FAILED}) AS amount
    FROM {sql.VALID_PURCHASES} WHERE region IS NOT NULL AND transaction_datetime IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 5 AND failed_ratio >= 0.85
), starts AS (
    SELECT region, began AS episode_start FROM bad EXCEPT SELECT region, began + INTERVAL 1 HOUR FROM bad
)
SELECT bad.region, episode_start, max(began) + INTERVAL 1 HOUR AS episode_end,
       sum(total_transactions)::BIGINT AS total_transactions, sum(failed_transactions)::BIGINT AS failed_transactions,
       sum(amount) AS failed_amount
FROM bad ASOF JOIN starts ON bad.region = starts.region AND began >= episode_start GROUP BY 1, 2
"""


def episode_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the city, category, product and user with the most failures per episode, with lift over their baseline share."""
    return causes.episode_causes(
        Dataset(spark, data_dir).valid_purchases(), failure_episodes(spark, data_dir)
    )


EPISODE_CAUSES_SQL = f"""
WITH cells AS (
    SELECT region, transaction_datetime, transaction_status,
           unnest(['city', 'product_category', 'product_id', 'user_id']) AS column_name,
           unnest([city, product_category, product_id::VARCHAR, user_id::VARCHAR]) AS cell
    FROM {sql.VALID_PURCHASES}
), shared AS (
    SELECT *, count(*) OVER (PARTITION BY region, column_name, cell)
              / count(*) OVER (PARTITION BY region, column_name) AS usual_share
    FROM cells
)
SELECT region, episode_start, episode_end, column_name, count(*) OVER suspect AS distinct_values,
       cell AS top_value, count(*) AS top_failures, top_failures / sum(top_failures) OVER suspect AS top_share,
       usual_share, top_share / usual_share AS lift
FROM ({FAILURE_EPISODES_SQL}) JOIN shared USING (region)
WHERE {sql.IS_FAILED} AND transaction_datetime >= episode_start AND transaction_datetime < episode_end
GROUP BY region, episode_start, episode_end, column_name, cell, usual_share
WINDOW suspect AS (PARTITION BY region, episode_start, column_name)
QUALIFY row_number() OVER (suspect ORDER BY top_failures DESC, cell NULLS FIRST) = 1
"""


def peak_failure_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute sliding window with the most failures in each region."""
    return intervals.peak_failure_window(Dataset(spark, data_dir).valid_purchases())


PEAK_FAILURE_WINDOW_SQL = f"""
SELECT region, window_start, failed_count, max(bucket_count) OVER (PARTITION BY region) AS best_bucket_count
FROM (
    SELECT region, transaction_datetime AS window_start,
           count(*) OVER (
               PARTITION BY region ORDER BY epoch_us(transaction_datetime)
               RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
           ) AS failed_count,
           count(*) OVER (PARTITION BY region, {sql.HOUR}) AS bucket_count
    FROM {sql.FAILURES}
)
QUALIFY row_number() OVER (PARTITION BY region ORDER BY failed_count DESC, window_start) = 1
"""


def failed_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures recovered by a retry within an hour, and the unrecovered amount, per region."""
    return retries.retry_recovery(Dataset(spark, data_dir).valid_purchases())


FAILED_RETRY_RECOVERY_SQL = f"""
WITH waits AS (
    SELECT region, purchase_amount, (
        SELECT min(epoch_us(retry.transaction_datetime) - epoch_us(failure.transaction_datetime))
        FROM {sql.VALID_PURCHASES} AS retry
        WHERE retry.transaction_status = 'Success'
          AND retry.user_id = failure.user_id AND retry.product_id = failure.product_id
          AND epoch_us(retry.transaction_datetime) - epoch_us(failure.transaction_datetime) BETWEEN 1 AND 3600000000
    ) AS micros
    FROM {sql.FAILURES} AS failure WHERE user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT region, count(*) AS failed_transactions, count(micros) AS recovered_transactions,
       avg(micros) / 1e6 AS mean_recovery_seconds,
       coalesce(sum(purchase_amount) FILTER (micros IS NULL), 0) AS unrecovered_amount
FROM waits GROUP BY region
"""


def return_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seven-day retention between buyers with and without failed purchases."""
    return retries.compute_retention_after_failure(
        Dataset(spark, data_dir).valid_purchases()
    )


RETURN_AFTER_FAILURE_SQL = f"""
WITH visits AS (
    SELECT user_id, transaction_datetime::DATE AS purchase_date,
           CASE {sql.FAILED_COUNT} WHEN 0 THEN 'none_failed' WHEN count(*) THEN 'all_failed'
                ELSE 'some_failed' END AS experience
    FROM {sql.VALID_PURCHASES} WHERE transaction_status <> 'Pending' AND user_id IS NOT NULL GROUP BY 1, 2
)
SELECT purchase_date, experience, count(*) AS buyers, count(*) FILTER (returned) AS returned_buyers,
       {sql.ratio("returned_buyers", "buyers")} AS return_ratio
FROM (
    SELECT *, EXISTS (
        FROM visits later
        WHERE later.user_id = visits.user_id AND later.purchase_date - visits.purchase_date BETWEEN 1 AND 7
    ) AS returned
    FROM visits
), {sql.OPERATING_SPAN}
WHERE purchase_date BETWEEN first_hour::DATE AND last_hour::DATE - 7 GROUP BY 1, 2
"""


def user_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of failures from a single user, which can be mistaken for a regional spike."""
    return retries.find_failure_bursts(Dataset(spark, data_dir).valid_purchases())


USER_FAILURE_BURSTS_SQL = f"""
WITH gaps AS (
    SELECT *, transaction_datetime > lag(transaction_datetime) OVER timeline + INTERVAL 10 MINUTE AS after_pause
    FROM {sql.FAILURES} WHERE user_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY transaction_datetime)
)
SELECT user_id, min(transaction_datetime) AS burst_start, max(transaction_datetime) AS burst_end,
       count(*) AS failed_count, count(DISTINCT product_id) AS product_count, sum(purchase_amount) AS failed_amount
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY transaction_datetime) AS burst FROM gaps
)
GROUP BY user_id, burst HAVING count(*) >= 3
"""


def failure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by the products they repeatedly fail to buy, to separate shared causes from isolated failures."""
    return clusters.find_failure_clusters(Dataset(spark, data_dir).valid_purchases())


FAILURE_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT user_id, product_id FROM {sql.VALID_PURCHASES} WHERE user_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY 1, 2 HAVING {sql.FAILED_COUNT} >= 3 AND count(*) FILTER (transaction_status = 'Success') = 0
), reached(origin, product_id) AS (
    SELECT min(user_id), product_id FROM links GROUP BY product_id
    UNION
    SELECT origin, onward.product_id
    FROM reached JOIN links USING (product_id) JOIN links onward ON onward.user_id = links.user_id
    WHERE origin <= links.user_id
), labelled AS (
    SELECT * FROM links JOIN (SELECT product_id, min(origin) AS cluster_id FROM reached GROUP BY 1) USING (product_id)
)
SELECT DISTINCT user_id, cluster_id, count(DISTINCT user_id) OVER (PARTITION BY cluster_id) AS cluster_users,
       count(DISTINCT product_id) OVER (PARTITION BY cluster_id) AS cluster_products
FROM labelled
"""
