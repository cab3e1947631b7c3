"""Data quality, validation and reconciliation queries over the raw purchases."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import labels, quality, reconcile, sampling, validation
from tillwatch.queries import sql_parts as sql
from tillwatch.schema import PURCHASE_COLUMNS
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.sinks import overwrite, store, store_shared
from tillwatch.workspace import new_run_folder

ROWS_PER_STRATUM = 25

OUTCOME_COUNTS = f"""
    count(*) AS input_rows, count(*) FILTER ({sql.IS_VALID}) AS valid_rows,
    count(*) FILTER ({sql.IS_REJECTED}) AS rejected_rows, count(*) FILTER ({sql.IS_INDETERMINATE}) AS indeterminate_rows
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count and type conformance of every column, before any filtering."""
    return quality.quality_report(Dataset(spark, data_dir).purchases())


QUALITY_REPORT_SQL = f"""
SELECT column_name, total_rows, total_rows - filled AS null_count,
       expected_type, actual_type, expected_type = actual_type AS matches
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM purchases)
UNPIVOT (filled FOR column_name IN ({sql.COLUMNS}))
JOIN {sql.EXPECTED_TYPES} USING (column_name)
JOIN {sql.STORED_TYPES} USING (column_name)
WHERE source_table = 'purchases'
"""


def split_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows by validation outcome: valid, rejected or indeterminate."""
    return validation.count_validation_outcomes(Dataset(spark, data_dir).purchases())


SPLIT_ROW_COUNTS_SQL = f"SELECT {OUTCOME_COUNTS} FROM purchases"


def curated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that pass the status and amount rules as the curated data."""
    return store_shared(
        validation.split(Dataset(spark, data_dir).purchases()).valid, "curated"
    )


CURATED_PURCHASES_SQL = f"SELECT {sql.COLUMNS} FROM purchases WHERE {sql.IS_VALID}"


def rejected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that fail the status rule or the amount rule."""
    return store_shared(
        validation.split(Dataset(spark, data_dir).purchases()).rejected, "rejected"
    )


REJECTED_PURCHASES_SQL = f"SELECT {sql.COLUMNS} FROM purchases WHERE {sql.IS_REJECTED}"


def indeterminate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that are neither curated nor rejected because their only issue is a null status."""
    return validation.split(Dataset(spark, data_dir).purchases()).indeterminate


INDETERMINATE_PURCHASES_SQL = (
    f"SELECT {sql.COLUMNS} FROM purchases WHERE {sql.IS_INDETERMINATE}"
)


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected rows by raw status and amount error type."""
    return validation.count_rejection_reasons(Dataset(spark, data_dir).purchases())


REJECTION_REASONS_SQL = f"""
SELECT transaction_status,
       CASE WHEN purchase_amount > 0 THEN 'none' WHEN purchase_amount = 0 THEN 'zero'
            WHEN purchase_amount < 0 THEN 'negative' ELSE 'missing' END AS amount_fault,
       (transaction_status NOT IN ('Success', 'Failed', 'Pending')) IS TRUE AS status_fault,
       count(*) AS rejected_rows
FROM purchases WHERE {sql.IS_REJECTED} GROUP BY ALL
"""


def rejected_status_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rows rejected only for status casing or padding, and write them to a separate output."""
    run_dir = new_run_folder(spark, "repair")
    rejected_df = store(
        validation.split(Dataset(spark, data_dir).purchases()).rejected,
        f"{run_dir}/rejected",
    )
    repair_result = validation.repair_statuses(rejected_df)
    overwrite(repair_result.still_rejected, f"{run_dir}/still_rejected")
    return store(repair_result.repaired, f"{run_dir}/repaired")


REJECTED_STATUS_REPAIR_SQL = """
SELECT purchases.* REPLACE (allowed AS transaction_status), purchases.transaction_status AS original_status
FROM purchases JOIN (VALUES ('Success'), ('Failed'), ('Pending')) AS statuses(allowed)
  ON lower(regexp_extract(transaction_status, '^ *([A-Za-z]+) *$', 1)) = lower(allowed)
WHERE purchase_amount > 0 AND purchases.transaction_status <> allowed
"""


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values and rejected rows per day."""
    return quality.compute_daily_quality_trend(Dataset(spark, data_dir).purchases())


DAILY_QUALITY_TREND_SQL = f"""
SELECT transaction_datetime::DATE AS purchase_date, {OUTCOME_COUNTS},
       count(*) FILTER (gaps > 0) AS rows_with_nulls, sum(gaps)::BIGINT AS null_cells,
       {sql.ratio("rejected_rows", "input_rows")} AS rejected_ratio
FROM (SELECT *, {" + ".join(f"({name} IS NULL)::INT" for name in PURCHASE_COLUMNS)} AS gaps FROM purchases) GROUP BY 1
"""


def repeated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate valid rows and the amount by which they overstate sales."""
    return quality.repeated_purchases(Dataset(spark, data_dir).valid_purchases())


REPEATED_PURCHASES_SQL = f"""
SELECT {sql.COLUMNS}, count(*) AS copies, purchase_amount * (count(*) - 1) AS overstated_amount
FROM {sql.VALID_PURCHASES} GROUP BY {sql.COLUMNS} HAVING count(*) >= 2
"""


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products assigned to multiple categories, which splits their sales in the best-seller ranking."""
    return quality.find_category_conflicts(Dataset(spark, data_dir).valid_purchases())


PRODUCT_CATEGORY_CONFLICTS_SQL = f"""
SELECT product_id, count(*) OVER product AS category_count, (sum(units) OVER product)::BIGINT AS units_sold,
       product_category AS main_category, units AS main_units
FROM (
    SELECT product_id, product_category, count(*) AS units FROM {sql.VALID_PURCHASES} WHERE product_id IS NOT NULL GROUP BY 1, 2
)
WINDOW product AS (PARTITION BY product_id)
QUALIFY category_count >= 2 AND row_number() OVER (product ORDER BY units DESC, product_category NULLS FIRST) = 1
"""


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region, city and category labels that are spelling variants of a more common label."""
    return labels.find_label_variants(Dataset(spark, data_dir).valid_purchases())


LABEL_VARIANTS_SQL = f"""
SELECT *, first(label) OVER spellings AS main_label, first(label_rows) OVER spellings AS main_rows
FROM (
    SELECT column_name, label, count(*) AS label_rows
    FROM {sql.VALID_PURCHASES} UNPIVOT (label FOR column_name IN (product_category, region, city)) GROUP BY 1, 2
)
WINDOW spellings AS (PARTITION BY column_name, lower(nfc_normalize(trim(label, ' '))) ORDER BY label_rows DESC, label)
QUALIFY label <> main_label
"""


def missing_label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing regions from city and categories from product, returning only the valid rows that were filled."""
    return labels.fill_missing_labels(Dataset(spark, data_dir).valid_purchases())


MISSING_LABEL_REPAIR_SQL = f"""
WITH regions AS (
    SELECT city, region AS usual_region FROM {sql.VALID_PURCHASES} WHERE region IS NOT NULL
    GROUP BY 1, 2 QUALIFY 10 * count(*) >= 9 * sum(count(*)) OVER (PARTITION BY city)
), categories AS (
    SELECT product_id, product_category AS usual_category FROM {sql.VALID_PURCHASES} WHERE product_category IS NOT NULL
    GROUP BY 1, 2 QUALIFY 10 * count(*) >= 9 * sum(count(*)) OVER (PARTITION BY product_id)
)
SELECT user_id, product_id, coalesce(product_category, usual_category) AS product_category, transaction_datetime,
       purchase_amount, coalesce(region, usual_region) AS region, city, transaction_status,
       raw.region IS NULL AND usual_region IS NOT NULL AS region_filled,
       raw.product_category IS NULL AND usual_category IS NOT NULL AS product_category_filled
FROM {sql.VALID_PURCHASES} AS raw LEFT JOIN regions USING (city) LEFT JOIN categories USING (product_id)
WHERE region_filled OR product_category_filled
"""


def totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each region's floating-point total against an exact total in cents."""
    return reconcile.reconcile_totals(Dataset(spark, data_dir).valid_purchases())


TOTALS_RECONCILE_SQL = f"""
SELECT region, count(*) AS row_count, sum(purchase_amount) AS total_double,
       count(*) FILTER (purchase_amount >= 1e16) AS unusable_rows,
       sum((CASE WHEN purchase_amount BETWEEN 1e-3 AND 9999999999999998 THEN purchase_amount ELSE 0 END)
           ::VARCHAR::DECIMAL(38, 20)::DECIMAL(18, 2))::DECIMAL(28, 2) AS total_exact,
       unusable_rows = 0 AND abs(total_double - total_exact) <= 0.005 * row_count + 1e-9 * total_double AS matches
FROM {sql.VALID_PURCHASES} GROUP BY region
"""


def sample_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1000 valid rows, with its total computed in two ways."""
    return reconcile.sample_cross_check(Dataset(spark, data_dir).valid_purchases())


def stratified_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted stratified sample with 25 rows per region and status."""
    valid_df = Dataset(spark, data_dir).valid_purchases()
    return sampling.stratified_sample(
        valid_df, ["region", "transaction_status"], ROWS_PER_STRATUM
    )
