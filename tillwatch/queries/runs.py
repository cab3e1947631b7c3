"""End-to-end runs of the batch job and the incremental merges. Each query reads back the persisted output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.batch import BatchRun, run_batch
from tillwatch.plans.consolidation import ConsolidatedHistory
from tillwatch.plans.curated_log import CuratedLog
from tillwatch.plans.daily_close import DailyClose
from tillwatch.plans.hourly_failures import HourlyFailures
from tillwatch.plans.product_totals import ProductTotals
from tillwatch.plans.published import (
    compute_control_totals,
    read_metrics_by_region,
    read_output,
)
from tillwatch.plans.status_upsert import CuratedPurchases
from tillwatch.queries import sql_parts as sql
from tillwatch.queries.inputs import (
    LEGACY_CONFORM_SQL,
    PARQUET_INPUTS,
    PARQUET_READ_BY_NAME_SQL,
)
from tillwatch.queries.quality import QUALITY_REPORT_SQL
from tillwatch.queries.sales import (
    SALES_BY_REGION_SQL,
    STATUS_SHARE_SQL,
    TOP_PRODUCTS_SQL,
)
from tillwatch.queries.spikes import (
    SPIKES_PERCENTILE_SQL,
    SPIKES_STDDEV_SQL,
    SPIKES_THRESHOLD_SQL,
)
from tillwatch.settings import DEFAULT_DETECTION, Paths, Settings
from tillwatch.sources.dataset import Dataset
from tillwatch.workspace import new_run_folder


def parquet_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the Parquet purchases and return a control total for each of its six output tables."""
    paths = Paths.under(
        new_run_folder(spark, "batch"),
        parquet_input=Dataset(spark, data_dir).path("purchases"),
    )
    run_batch(spark, Settings(paths, DEFAULT_DETECTION))
    return compute_control_totals(spark, paths)


PARQUET_BATCH_RUN_SQL = f"""
SELECT 'curated' AS output_name, count(*) AS row_count, {sql.finite_sum("purchase_amount")} AS control_total
FROM {sql.VALID_PURCHASES}
UNION ALL SELECT 'rejected', count(*), {sql.finite_sum("purchase_amount")} FROM purchases WHERE {sql.IS_REJECTED}
UNION ALL SELECT 'sales_by_region', count(*), {sql.finite_sum("total_sales")} FROM ({SALES_BY_REGION_SQL})
UNION ALL SELECT 'top_products', count(*), {sql.finite_sum("units_sold")} FROM ({TOP_PRODUCTS_SQL})
UNION ALL SELECT 'failed_ratio', count(*), {sql.finite_sum("failed_ratio")} FROM {sql.REGION_RATIOS}
UNION ALL SELECT 'failed_by_interval', count(*), {sql.finite_sum("failed_count")} FROM {sql.HOURLY_COUNTS}
"""


def stored_run_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job and return its persisted findings: quality report, grand total, status shares and spikes."""
    run_dir = new_run_folder(spark, "batch")
    paths = Paths.under(
        run_dir, parquet_input=Dataset(spark, data_dir).path("purchases")
    )
    paths = replace(paths, findings_output=f"{run_dir}/findings")
    run_batch(spark, Settings(paths, DEFAULT_DETECTION))
    return read_output(spark, paths, "findings")


STORED_RUN_FINDINGS_SQL = f"""
SELECT 'null_count' AS finding, column_name AS subject, null_count::DOUBLE AS figure FROM ({QUALITY_REPORT_SQL})
UNION ALL SELECT 'type_matches', column_name, matches::INT FROM ({QUALITY_REPORT_SQL})
UNION ALL SELECT 'grand_total', NULL, sum(purchase_amount) FROM {sql.VALID_PURCHASES}
UNION ALL SELECT 'status_share', transaction_status, share FROM ({STATUS_SHARE_SQL})
UNION ALL SELECT 'spike_threshold', region, failed_ratio FROM ({SPIKES_THRESHOLD_SQL})
UNION ALL SELECT 'spike_stddev', region, failed_ratio FROM ({SPIKES_STDDEV_SQL})
UNION ALL SELECT 'spike_percentile', region, failed_ratio FROM ({SPIKES_PERCENTILE_SQL})
"""


def batch_rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from an interrupted batch run and return the metrics for each region.

    A complete run on the reseller purchases populates the outputs first. A run on the main purchases
    then stops after writing the curated table, leaving a mix of stale and new tables, and is restarted.
    """
    dataset = Dataset(spark, data_dir)
    paths = Paths.under(
        new_run_folder(spark, "rerun"), parquet_input=dataset.path("purchases")
    )
    run_batch(
        spark,
        Settings(
            replace(paths, parquet_input=dataset.path("purchases_reseller")),
            DEFAULT_DETECTION,
        ),
    )

    settings = Settings(paths, DEFAULT_DETECTION)
    with BatchRun(spark, settings).write_curated():
        pass
    run_batch(spark, settings)
    return read_metrics_by_region(spark, paths).drop("failed_ratio")


BATCH_RERUN_AFTER_STOP_SQL = f"""
SELECT region, count(*) FILTER ({sql.IS_VALID}) AS curated_rows, count(*) FILTER ({sql.IS_REJECTED}) AS rejected_rows,
       sum(purchase_amount) FILTER ({sql.IS_VALID}) AS total_sales,
       count(transaction_datetime) FILTER ({sql.IS_VALID} AND {sql.IS_FAILED}) AS interval_failures
FROM purchases WHERE {sql.IS_VALID} OR {sql.IS_REJECTED} GROUP BY region
"""


def incremental_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize product totals from the purchases, then merge in the feed one daily load at a time."""
    dataset = Dataset(spark, data_dir)
    totals = ProductTotals(spark, f"{new_run_folder(spark, 'merge')}/product_totals")
    totals.start_from(dataset.purchases())
    totals.catch_up(dataset.feed())
    return totals.read()


INCREMENTAL_PRODUCT_MERGE_SQL = f"""
SELECT product_id, product_category, count(*) AS units_sold, sum(purchase_amount) AS revenue,
       max(batch_no) AS last_batch_no
FROM ({sql.VALID_PURCHASES} UNION ALL BY NAME {sql.VALID_FEED}) GROUP BY 1, 2
"""


def late_failures_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly failure counts, backfill late-arriving failures from the feed, and label each row's change."""
    dataset = Dataset(spark, data_dir)
    hourly_failures = HourlyFailures(
        spark, f"{new_run_folder(spark, 'merge')}/hourly_failures"
    )
    hourly_failures.start_from(dataset.purchases())
    hourly_failures.merge("feed", dataset.feed())
    return hourly_failures.read()


LATE_FAILURES_BACKFILL_SQL = f"""
SELECT merged.*,
       CASE WHEN published.failed_count IS NULL THEN 'inserted'
            WHEN published.failed_count <> merged.failed_count THEN 'recounted'
            WHEN published.lagged_failed_count IS DISTINCT FROM merged.lagged_failed_count THEN 'relinked'
            ELSE 'unchanged' END AS change_kind
FROM {sql.hourly_failures(f"({sql.VALID_PURCHASES} UNION ALL BY NAME {sql.VALID_FEED})")} AS merged
LEFT JOIN {sql.hourly_failures(sql.VALID_PURCHASES)} AS published
  ON published.region IS NOT DISTINCT FROM merged.region AND published.bucket_start = merged.bucket_start
"""


def status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the curated table from the purchases, then upsert the feed messages into it."""
    dataset = Dataset(spark, data_dir)
    curated = CuratedPurchases(spark, f"{new_run_folder(spark, 'merge')}/curated")
    curated.start_from(dataset.purchases())
    curated.merge("feed", dataset.feed())
    return curated.read()


STATUS_UPSERT_SQL = f"""
WITH winners AS (
    SELECT * FROM {sql.VALID_FEED}
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, product_id, transaction_datetime
        ORDER BY transaction_status = 'Pending', received_at DESC, message_id DESC
    ) = 1
), applied AS (
    SELECT * FROM winners WHERE transaction_status <> 'Pending'
    UNION ALL
    SELECT * FROM (FROM winners WHERE transaction_status = 'Pending')
    ANTI JOIN (FROM {sql.VALID_PURCHASES} WHERE transaction_status <> 'Pending') USING (user_id, product_id, transaction_datetime)
)
SELECT {sql.COLUMNS}, message_id FROM applied
UNION ALL
SELECT {sql.COLUMNS}, NULL FROM {sql.VALID_PURCHASES} ANTI JOIN applied USING (user_id, product_id, transaction_datetime)
"""


def daily_close_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each daily load to the curated table and the four analytics tables, then return the analytics."""
    dataset = Dataset(spark, data_dir)
    daily_close = DailyClose(spark, new_run_folder(spark, "daily-close"))
    daily_close.start_from(dataset.purchases())
    daily_close.catch_up(dataset.feed())
    return daily_close.read_analytics()


DAILY_CLOSE_RUN_SQL = f"""
WITH curated AS ({STATUS_UPSERT_SQL})
SELECT output_name, region, product_id, product_category, bucket_start, row_count, figure FROM (
    SELECT 'sales_by_region' AS output_name, region, total_sales AS figure FROM {sql.region_ratios("curated")}
    UNION ALL BY NAME
    SELECT 'failed_ratio' AS output_name, region, total_transactions AS row_count, failed_ratio AS figure
    FROM {sql.region_ratios("curated")}
    UNION ALL BY NAME
    SELECT 'top_products' AS output_name, product_id, product_category, units_sold AS row_count, revenue AS figure
    FROM (
        SELECT product_id, product_category, count(*) AS units_sold, sum(purchase_amount) AS revenue
        FROM curated GROUP BY 1, 2 ORDER BY {sql.SALES_RANK_ORDER} LIMIT 10
    )
    UNION ALL BY NAME
    SELECT 'failed_by_interval' AS output_name, region, bucket_start, failed_count AS row_count,
           lagged_failed_count AS figure
    FROM {sql.hourly_failures("curated")}
)
"""


def history_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the three Parquet inputs into one history and summarize it by source and date."""
    history = ConsolidatedHistory(spark, new_run_folder(spark, "history"))
    history.build(
        {table: Dataset(spark, data_dir).path(table) for table in PARQUET_INPUTS}
    )
    return history.summary()


HISTORY_CONSOLIDATION_SQL = f"""
SELECT source_table, transaction_datetime::DATE AS purchase_date, count(*) FILTER ({sql.IS_VALID}) AS curated_rows,
       count(*) FILTER ({sql.IS_REJECTED}) AS rejected_rows,
       count(*) FILTER ({sql.IS_INDETERMINATE}) AS indeterminate_rows,
       {sql.finite_sum(f"(CASE WHEN {sql.IS_VALID} THEN purchase_amount END)")} AS curated_amount
FROM (
    SELECT 'purchases' AS source_table, {sql.COLUMNS} FROM purchases
    UNION ALL SELECT 'purchases_reseller', {sql.COLUMNS} FROM ({PARQUET_READ_BY_NAME_SQL})
    UNION ALL SELECT 'purchases_legacy', {sql.COLUMNS} FROM ({LEGACY_CONFORM_SQL})
)
GROUP BY 1, 2
"""


def curated_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the purchases and daily loads to a date-partitioned table, compact it, and return per-date stats."""
    dataset = Dataset(spark, data_dir)
    curated = CuratedLog(spark, new_run_folder(spark, "curated-log"))
    curated.start_from(dataset.purchases())
    curated.catch_up(dataset.feed())
    return curated.compact()
