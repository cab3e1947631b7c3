"""Spike detection by region, city, hour, product and user, using the ``DEFAULT_DETECTION`` settings."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import hourly_spikes, spikes
from tillwatch.operators.failures import failed_ratio_by, failed_ratio_by_region
from tillwatch.operators.intervals import count_failures_by_interval
from tillwatch.operators.profiles import compare_profiles
from tillwatch.queries import sql_parts as sql
from tillwatch.settings import DEFAULT_DETECTION
from tillwatch.sources.dataset import Dataset


def _region_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return failed_ratio_by_region(Dataset(spark, data_dir).valid_purchases())


def _city_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return failed_ratio_by(
        Dataset(spark, data_dir).valid_purchases(), ["region", "city"]
    )


def _hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_failures_by_interval(Dataset(spark, data_dir).valid_purchases())


def spikes_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions whose failure ratio is at least 0.85."""
    return spikes.filter_above_threshold(
        _region_ratios(spark, data_dir), DEFAULT_DETECTION.spike_threshold
    )


SPIKES_THRESHOLD_SQL = f"SELECT * FROM {sql.REGION_RATIOS} WHERE failed_ratio >= 0.85"


def spikes_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions whose failure ratio is at least 2.5 standard deviations above the mean of all regions."""
    return spikes.filter_above_stddev(
        _region_ratios(spark, data_dir), DEFAULT_DETECTION.std_multiplier
    ).drop("upper_bound")


SPIKES_STDDEV_SQL = f"""
SELECT * FROM {sql.REGION_RATIOS} QUALIFY failed_ratio >= {sql.stddev_bound("failed_ratio", "OVER ()")} - 1e-9
"""


def spikes_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions whose failure ratio is at or above the 95th percentile of all regions."""
    return spikes.filter_above_percentile(
        _region_ratios(spark, data_dir), DEFAULT_DETECTION.percentile
    ).drop("upper_bound")


SPIKES_PERCENTILE_SQL = f"""
SELECT * FROM {sql.REGION_RATIOS} QUALIFY failed_ratio >= quantile_disc(failed_ratio, 0.95) OVER ()
"""


def city_spike_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's failure ratio with the bounds and flags from all three detectors."""
    return spikes.compare_detectors(_city_ratios(spark, data_dir), DEFAULT_DETECTION)


CITY_SPIKE_COMPARISON_SQL = f"""
SELECT *, {sql.stddev_bound("failed_ratio", "OVER ()")} AS stddev_bound,
       quantile_disc(failed_ratio, 0.95) OVER () AS percentile_bound, failed_ratio >= 0.85 AS by_threshold,
       failed_ratio >= stddev_bound - 1e-9 AS by_stddev, failed_ratio >= percentile_bound AS by_percentile
FROM {sql.CITY_RATIOS}
"""


def city_spikes_significant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities where the Wilson lower bound of the failure ratio exceeds 1.5 times the overall ratio."""
    return spikes.detect_significant_spikes(_city_ratios(spark, data_dir))


CITY_SPIKES_SIGNIFICANT_SQL = f"""
SELECT * EXCLUDE (n, p), (p + 4.5 / n - 3 * sqrt(p * (1 - p) / n + 2.25 / n / n)) / (1 + 9 / n) AS ratio_floor,
       sum(failed_transactions) OVER () / sum(n) OVER () AS overall_ratio
FROM (SELECT *, total_transactions AS n, failed_transactions / n AS p FROM {sql.CITY_RATIOS})
QUALIFY ratio_floor > 1.5 * overall_ratio + 1e-9
"""


def configured_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each settings profile with defaults applied and the number of spikes it would flag."""
    dataset = Dataset(spark, data_dir)
    return compare_profiles(dataset.profiles(), dataset.valid_purchases())


CONFIGURED_RUNS_SQL = f"""
WITH ratios AS {sql.REGION_RATIOS},
ranked AS (SELECT failed_ratio, row_number() OVER (ORDER BY failed_ratio) AS place, count(*) OVER () AS n FROM ratios),
filled AS (
    SELECT profile_name, coalesce(spike_threshold, 0.9) AS spike_threshold,
           coalesce(std_multiplier, 2.0) AS std_multiplier, coalesce(spike_percentile, 95) AS spike_percentile,
           coalesce(interval_minutes, 60) AS interval_minutes
    FROM run_settings
),
settings AS (
    SELECT *, NOT isnan(spike_threshold) AND NOT isnan(std_multiplier)
              AND spike_percentile BETWEEN 0 AND 100 AND interval_minutes >= 1 AS accepted
    FROM filled
),
counts AS (
    SELECT profile_name,
           (SELECT count(*) FROM ratios WHERE failed_ratio >= spike_threshold) AS threshold_spikes,
           (SELECT count(*) FROM ratios WHERE failed_ratio + 1e-9 >= (
               SELECT {sql.stddev_bound("failed_ratio", multiplier="std_multiplier")} FROM ratios
           )) AS stddev_spikes,
           (SELECT count(*) FROM ratios WHERE failed_ratio >= (
               SELECT min(failed_ratio) FROM ranked WHERE 100 * place >= n * spike_percentile
           )) AS percentile_spikes,
           (SELECT count(DISTINCT (region, floor(epoch_us(transaction_datetime) / (6e7 * interval_minutes))))
            FROM {sql.FAILURES}) AS interval_rows
    FROM settings WHERE accepted
)
SELECT * FROM settings LEFT JOIN counts USING (profile_name)
"""


def interval_spikes_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly failure spikes, using all of the region's hourly counts as the baseline."""
    return hourly_spikes.detect_spikes_overall(
        _hourly_counts(spark, data_dir), DEFAULT_DETECTION.std_multiplier
    )


INTERVAL_SPIKES_STDDEV_SQL = f"""
SELECT *, {sql.stddev_bound("failed_count", "OVER (PARTITION BY region)")} AS upper_bound
FROM {sql.HOURLY_COUNTS} QUALIFY failed_count >= upper_bound - 1e-9
"""


def interval_spikes_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hour with failures, flagging spikes against the region's trailing 24-hour baseline."""
    return hourly_spikes.detect_spikes_trailing(
        _hourly_counts(spark, data_dir), DEFAULT_DETECTION.std_multiplier
    )


INTERVAL_SPIKES_TRAILING_SQL = f"""
WITH hours AS {sql.HOURLY_COUNTS},
baselines AS (
    SELECT judged.region, judged.bucket_start, judged.failed_count, coalesce(earlier.failed_count, 0) AS baseline
    FROM (SELECT *, bucket_start - to_hours(unnest(range(1, 25))) AS earlier_start FROM hours) AS judged
    LEFT JOIN hours earlier
      ON earlier.region IS NOT DISTINCT FROM judged.region AND earlier.bucket_start = judged.earlier_start
)
SELECT region, bucket_start, failed_count, avg(baseline) AS baseline_mean,
       {sql.stddev_bound("baseline")} AS upper_bound, failed_count >= upper_bound - 1e-9 AS is_spike
FROM baselines GROUP BY 1, 2, 3
"""


def interval_spikes_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly failure spikes per region, using iterative sigma clipping to find those masked by larger ones."""
    return hourly_spikes.detect_spikes_sigma_clipped(
        _hourly_counts(spark, data_dir), DEFAULT_DETECTION.std_multiplier
    )


INTERVAL_SPIKES_CLIPPED_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT *, 0 AS round_no, NULL::DOUBLE AS upper_bound, false AS flagged FROM {sql.HOURLY_COUNTS}
    UNION ALL
    SELECT region, bucket_start, failed_count, round_no + 1, bound, failed_count >= bound - 1e-9
    FROM (
        SELECT *, {sql.stddev_bound("failed_count", "OVER remaining")} AS bound,
               min(failed_count) OVER remaining AS lowest, max(failed_count) OVER remaining AS highest
        FROM passes WHERE NOT flagged WINDOW remaining AS (PARTITION BY region)
    )
    WHERE lowest < highest AND highest >= bound - 1e-9
)
SELECT * EXCLUDE (flagged) FROM passes WHERE flagged
"""


def product_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose failure ratio is a high outlier within their category."""
    return spikes.product_failure_spikes(
        Dataset(spark, data_dir).valid_purchases(), DEFAULT_DETECTION.std_multiplier
    )


PRODUCT_FAILURE_SPIKES_SQL = f"""
SELECT *, {sql.stddev_bound("failed_ratio", "OVER (PARTITION BY product_category)")} AS upper_bound
FROM (
    SELECT product_category, product_id, {sql.FAILURE_METRICS}
    FROM {sql.VALID_PURCHASES} WHERE product_category IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10
)
QUALIFY failed_ratio >= upper_bound - 1e-9
"""


def user_spikes_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among users with at least ten purchases, return those with a failure ratio at or above the 95th percentile."""
    return spikes.detect_user_failure_spikes(
        Dataset(spark, data_dir).valid_purchases(), DEFAULT_DETECTION.percentile
    )


USER_SPIKES_PERCENTILE_SQL = f"""
SELECT *, quantile_disc(failed_ratio, 0.95) OVER () AS upper_bound
FROM (SELECT user_id, {sql.FAILURE_METRICS} FROM {sql.VALID_PURCHASES} WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 10)
QUALIFY failed_ratio >= upper_bound
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose amount passes validation but is a high outlier within their category."""
    return spikes.amount_outliers(
        Dataset(spark, data_dir).valid_purchases(), DEFAULT_DETECTION.std_multiplier
    )


AMOUNT_OUTLIERS_SQL = f"""
SELECT {sql.COLUMNS}, {sql.stddev_bound("purchase_amount", "OVER (PARTITION BY product_category)")} AS upper_bound
FROM {sql.VALID_PURCHASES} WHERE isfinite(purchase_amount) QUALIFY purchase_amount >= upper_bound * (1 - 1e-9)
"""
