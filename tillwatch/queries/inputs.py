"""Queries that read, audit and convert the purchase input formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.stats import finite_sum
from tillwatch.operators import csv_audit, drift, quality, reconcile
from tillwatch.operators.joins import union_all
from tillwatch.queries import sql_parts as sql
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.layouts import check_layouts
from tillwatch.sources.readers import read_purchases
from tillwatch.sources.sinks import store_shared, write_slices
from tillwatch.workspace import new_run_folder

PARQUET_INPUTS = ("purchases", "purchases_reseller", "purchases_legacy")
SLICES = 16


def parquet_read_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reseller's Parquet input into the purchase schema, handling schema drift."""
    return read_purchases(spark, Dataset(spark, data_dir).path("purchases_reseller"))


PARQUET_READ_BY_NAME_SQL = f"SELECT {sql.COLUMNS} FROM (SELECT *, NULL::VARCHAR AS city FROM purchases_reseller)"


def type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each Parquet input's column types against the purchase schema, using the footers of all its files."""
    dataset = Dataset(spark, data_dir)
    reports = {
        table: quality.build_type_report(spark, check_layouts(dataset.layouts(table)))
        for table in PARQUET_INPUTS
    }
    return union_all(
        *(
            report.select(F.lit(table).alias("source_table"), "*")
            for table, report in reports.items()
        )
    )


TYPE_CONFORMANCE_SQL = f"""
SELECT source_table, column_name, expected_type, actual_type, expected_type IS NOT DISTINCT FROM actual_type AS matches
FROM (SELECT unnest({list(PARQUET_INPUTS)}) AS source_table, * FROM {sql.EXPECTED_TYPES})
LEFT JOIN {sql.STORED_TYPES} USING (source_table, column_name)
"""


def legacy_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the legacy archive to Parquet with the batch job's schema, counting values lost in conversion."""
    layouts = Dataset(spark, data_dir).layouts("purchases_legacy")
    return store_shared(quality.conform_layouts(spark, layouts), "conformed")


LEGACY_CONFORM_SQL = f"""
SELECT id AS user_id, product_id, product_category, instant AS transaction_datetime,
       purchase_amount::VARCHAR::DOUBLE AS purchase_amount, region, city, transaction_status,
       ((archive.user_id <> '' AND id IS NULL) IS TRUE)::INT
       + ((archive.transaction_datetime <> '' AND instant IS NULL) IS TRUE)::INT AS lost_cells
FROM (
    SELECT *, {sql.parse_id("user_id")} AS id, {sql.parse_timestamp("transaction_datetime")} AS instant
    FROM purchases_legacy
) AS archive
"""


def rebalanced_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchases to 16 balanced partitions and return each one's row count and sum of finite amounts."""
    partitioned_df = write_slices(
        Dataset(spark, data_dir).purchases(), new_run_folder(spark, "slices"), SLICES
    )
    partition_stats = partitioned_df.groupBy("slice_no").agg(
        F.count("*").alias("row_count"),
        finite_sum("purchase_amount").alias("amount_total"),
    )
    partition_ids = spark.range(SLICES, numPartitions=1).select(
        F.col("id").cast("int").alias("slice_no")
    )
    return partition_ids.join(partition_stats, "slice_no", "left").fillna(0)


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the CSV lines that a permissive read would alter, with their location and error details."""
    return store_shared(
        csv_audit.malformed_lines(Dataset(spark, data_dir).csv_lines()), "quarantine"
    )


CSV_MALFORMED_LINES_SQL = f"""
SELECT file_name, line_no, line_text, len(cells)::INT AS cell_count,
       concat_ws(',',
           CASE WHEN cells[1] IS NOT NULL AND {sql.parse_id("cells[1]")} IS NULL THEN 'user_id' END,
           CASE WHEN cells[2] IS NOT NULL AND {sql.parse_id("cells[2]")} IS NULL THEN 'product_id' END,
           CASE WHEN cells[4] IS NOT NULL AND {sql.parse_timestamp("cells[4]")} IS NULL THEN 'transaction_datetime' END,
           CASE WHEN cells[5] IS NOT NULL AND {sql.parse_amount("cells[5]")} IS NULL THEN 'purchase_amount' END
       ) AS bad_columns
FROM {sql.CSV_DATA_LINES} WHERE cell_count <> 8 OR bad_columns <> ''
"""


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each CSV file's header as ok, reordered or missing."""
    return csv_audit.audit_headers(Dataset(spark, data_dir).csv_lines())


CSV_HEADER_AUDIT_SQL = f"""
WITH files AS (
    SELECT file_name, list(line_text ORDER BY line_no) FILTER (NOT regexp_full_match(line_text, ' *')) AS lines
    FROM purchase_csv_lines GROUP BY file_name
), headers AS (
    SELECT *, string_split('{sql.COLUMNS}', ', ') AS wanted,
           CASE WHEN strlen(lines[1]) = length(lines[1]) THEN {sql.split_csv_line("lower(lines[1])")} END AS cells
    FROM files
)
SELECT file_name, lines[1] AS header_text,
       CASE WHEN cells = wanted THEN 'ok' WHEN list_sort(cells) = list_sort(wanted) THEN 'reordered'
            ELSE 'missing' END AS header_state,
       coalesce(len(lines) - 1, 0) AS data_lines
FROM headers
"""


def csv_parquet_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV and Parquet purchases, counting matched and unmatched rows per day."""
    dataset = Dataset(spark, data_dir)
    csv_df = store_shared(csv_audit.parse_lines(dataset.csv_lines()), "exported")
    return reconcile.compare_sources(csv_df, dataset.purchases())


CSV_PARQUET_RECONCILE_SQL = f"""
WITH from_csv AS (SELECT {sql.COLUMNS} FROM {sql.CSV_PURCHASES}),
from_parquet AS (
    SELECT user_id, product_id, nullif(product_category, ''), transaction_datetime, purchase_amount,
           nullif(region, ''), nullif(city, ''), nullif(transaction_status, '')
    FROM purchases
),
tagged AS (
    SELECT 'csv' AS side, transaction_datetime FROM from_csv
    UNION ALL SELECT 'parquet', transaction_datetime FROM from_parquet
    UNION ALL SELECT 'both', transaction_datetime FROM (FROM from_csv INTERSECT ALL FROM from_parquet)
)
SELECT transaction_datetime::DATE AS purchase_date, count(*) FILTER (side = 'csv') AS csv_rows,
       count(*) FILTER (side = 'parquet') AS parquet_rows, count(*) FILTER (side = 'both') AS matched_rows,
       csv_rows - matched_rows AS csv_only_rows, parquet_rows - matched_rows AS parquet_only_rows
FROM tagged GROUP BY 1
"""


def source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each source's distribution drift from the purchases by location, category, status, amount and hour."""
    dataset = Dataset(spark, data_dir)
    sources = {
        "purchase_feed": dataset.feed(),
        "purchase_csv_lines": csv_audit.parse_lines(dataset.csv_lines()),
        "purchases_reseller": parquet_read_by_name(spark, data_dir),
        "purchases_legacy": quality.conform_layouts(
            spark, dataset.layouts("purchases_legacy")
        ),
    }
    return drift.compute_source_drift(dataset.purchases(), sources)


SOURCE_DRIFT_SQL = f"""
WITH inputs AS (
    SELECT 'purchases' AS source, {sql.COLUMNS} FROM purchases
    UNION ALL SELECT 'purchase_feed', {sql.COLUMNS} FROM purchase_feed
    UNION ALL SELECT 'purchase_csv_lines', {sql.COLUMNS} FROM {sql.CSV_PURCHASES}
    UNION ALL SELECT 'purchases_reseller', {sql.COLUMNS} FROM ({PARQUET_READ_BY_NAME_SQL})
    UNION ALL SELECT 'purchases_legacy', {sql.COLUMNS} FROM ({LEGACY_CONFORM_SQL})
), cells AS (
    SELECT source,
           unnest(['product_category', 'region', 'city', 'transaction_status', 'amount_band', 'hour_of_day'])
           AS feature,
           unnest([
               product_category, region, city, transaction_status,
               CASE WHEN purchase_amount > 0 AND isfinite(purchase_amount)
                    THEN floor(ln(purchase_amount) / ln(2))::INT::VARCHAR END,
               hour(transaction_datetime)::VARCHAR
           ]) AS cell
    FROM inputs
), shares AS (
    SELECT *, (sum(count(*)) OVER (PARTITION BY source, feature))::BIGINT AS total, count(*) / total AS share
    FROM cells GROUP BY source, feature, cell
), compared AS (
    SELECT other.source, feature, other.total AS source_rows, cell,
           coalesce(max(share) FILTER (shares.source = 'purchases'), 0) AS baseline_share,
           coalesce(max(share) FILTER (shares.source = other.source), 0) AS source_share
    FROM (SELECT DISTINCT source, total FROM shares WHERE source <> 'purchases') AS other
    JOIN shares ON shares.source IN (other.source, 'purchases')
    WHERE EXISTS (FROM purchases) GROUP BY 1, 2, 3, 4
)
SELECT source, feature, source_rows, sum(abs(source_share - baseline_share)) OVER mix / 2 AS distance,
       cell AS most_shifted_value, baseline_share, source_share
FROM compared WINDOW mix AS (PARTITION BY source, feature)
QUALIFY row_number() OVER (mix ORDER BY abs(source_share - baseline_share) DESC, cell NULLS FIRST) = 1
"""
