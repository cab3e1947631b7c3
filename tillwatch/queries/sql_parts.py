"""Shared SQL fragments. The queries built from them assume a UTC session time zone."""

COLUMNS = "user_id, product_id, product_category, transaction_datetime, purchase_amount, region, city, transaction_status"

# DuckDB treats NaN as greater than every number.
IS_VALID = (
    "(transaction_status IN ('Success', 'Failed', 'Pending') AND purchase_amount > 0)"
)
IS_INDETERMINATE = "(transaction_status IS NULL AND purchase_amount > 0)"
IS_REJECTED = """(
    transaction_status NOT IN ('Success', 'Failed', 'Pending') OR purchase_amount IS NULL OR purchase_amount <= 0
)"""
IS_FAILED = "transaction_status = 'Failed'"

VALID_PURCHASES = f"(SELECT * FROM purchases WHERE {IS_VALID})"
VALID_FEED = f"(SELECT * FROM purchase_feed WHERE {IS_VALID})"
FAILURES = f"(SELECT * FROM {VALID_PURCHASES} WHERE {IS_FAILED} AND transaction_datetime IS NOT NULL)"

FAILED_COUNT = f"count(*) FILTER ({IS_FAILED})"
HOUR = "date_trunc('hour', transaction_datetime)"
SALES_RANK_ORDER = "units_sold DESC, revenue DESC, product_id NULLS FIRST, product_category NULLS FIRST"

EXPECTED_TYPES = """(
    VALUES ('user_id', 'bigint'), ('product_id', 'bigint'), ('product_category', 'string'),
           ('transaction_datetime', 'timestamp'), ('purchase_amount', 'double'),
           ('region', 'string'), ('city', 'string'), ('transaction_status', 'string')
) AS expected(column_name, expected_type)"""

STORED_TYPES = """(
    SELECT table_name AS source_table, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                ELSE lower(data_type) END AS actual_type
    FROM information_schema.columns
)"""


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio rounded half up to four decimal places using integer arithmetic."""
    return f"((20000 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0) / 1e4)"


def stddev_bound(column: str, over_clause: str = "", multiplier: str = "2.5") -> str:
    """Return SQL for the mean plus ``multiplier`` sample standard deviations, as an aggregate or over a window."""
    return f"(avg({column}) {over_clause} + {multiplier} * coalesce(stddev_samp({column}) {over_clause}, 0))"


def finite_sum(column: str) -> str:
    """Return SQL for the sum of a column's finite values, or 0 if there are none."""
    return f"coalesce(sum({column}::DOUBLE) FILTER (isfinite({column}::DOUBLE)), 0)"


def hourly_failures(valid_relation: str) -> str:
    """Return a subquery of failure counts per region and hour, with the count from the region's previous row."""
    return f"""(
        SELECT region, count(*) AS failed_count, {HOUR} AS bucket_start,
               lag(failed_count) OVER (PARTITION BY region ORDER BY bucket_start) AS lagged_failed_count
        FROM {valid_relation} WHERE {IS_FAILED} AND transaction_datetime IS NOT NULL
        GROUP BY region, bucket_start
    )"""


def region_ratios(valid_relation: str) -> str:
    """Return a subquery of sales and failure ratio per region.

    The join is not null-safe, so the null region always reports zero failures.
    """
    return f"""(
        SELECT region, total_sales, total_transactions, coalesce(failed, 0) AS failed_transactions,
               {ratio("failed_transactions", "total_transactions")} AS failed_ratio
        FROM (
            SELECT region, sum(purchase_amount) AS total_sales, count(*) AS total_transactions FROM {valid_relation} GROUP BY 1
        )
        LEFT JOIN (SELECT region, {FAILED_COUNT} AS failed FROM {valid_relation} GROUP BY 1) USING (region)
    )"""


FAILURE_METRICS = f"""
    count(*) AS total_transactions, {FAILED_COUNT} AS failed_transactions,
    {ratio(FAILED_COUNT, "count(*)")} AS failed_ratio
"""
REGION_RATIOS = (
    f"(SELECT * EXCLUDE (total_sales) FROM {region_ratios(VALID_PURCHASES)})"
)
CITY_RATIOS = f"""(
    SELECT region, city, {FAILURE_METRICS} FROM {VALID_PURCHASES} WHERE region IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2
)"""
HOURLY_COUNTS = f"(SELECT region, bucket_start, failed_count FROM {hourly_failures(VALID_PURCHASES)})"

OPERATING_SPAN = f"""(
    WITH hours AS (
        SELECT {HOUR} AS hour, count(*) AS n FROM {VALID_PURCHASES} WHERE transaction_datetime IS NOT NULL GROUP BY 1
    ), steps AS (
        SELECT hour, date_diff('hour', lag(hour) OVER (ORDER BY hour), hour) AS step,
               10 * n >= (SELECT median(n) FROM (SELECT n, unnest(range(ceil(sqrt(n))::INT)) FROM hours)) AS regular
        FROM hours
    ), busy AS (
        SELECT hour, regular, count(*) FILTER (step > 1) OVER (ORDER BY hour) AS hourly,
               count(*) FILTER (step > 168) OVER (ORDER BY hour) AS weekly,
               hour > lag(hour) OVER (PARTITION BY regular ORDER BY hour) + to_hours(24) AS after_pause
        FROM steps
    ), lasting AS (
        FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY regular ORDER BY hour) AS daily FROM busy)
        WINDOW stretch AS (PARTITION BY regular, daily)
        QUALIFY regular OR max(hour) OVER stretch > min(hour) OVER stretch + to_hours(24)
    ), steady AS (
        SELECT *, hour > lag(hour) OVER (ORDER BY hour) + to_hours(greatest(168, count(*) OVER ())) AS after_break
        FROM lasting
    ), longest AS (
        SELECT min(weekly) AS opening, max(hourly) AS closing
        FROM (SELECT *, count(*) FILTER (after_break) OVER (ORDER BY hour) AS run FROM steady)
        GROUP BY run ORDER BY count(*) FILTER (regular) DESC, run DESC LIMIT 1
    )
    SELECT min(hour) FILTER (weekly = opening) AS first_hour, max(hour) FILTER (hourly = closing) AS last_hour
    FROM busy, longest
)"""


def parse_id(expr: str) -> str:
    """Return SQL that parses an optionally signed 64-bit integer, yielding null for invalid input."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def parse_amount(expr: str) -> str:
    """Return SQL that parses a decimal number or NaN, yielding null for invalid input."""
    pattern = "[+-]?[0-9.]+([eE][+-]?[0-9]+)?|NaN"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO timestamp, yielding null for invalid input."""
    pattern = (
        r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMPTZ) END"


def split_csv_line(line: str) -> str:
    """Return SQL that splits a CSV line into a list of unquoted fields, with empty fields as null."""
    return f"""[nullif(trim(cell, '"'), '') FOR cell IN regexp_extract_all({line} || ',', '("[^"]*"|[^,]*),', 1)]"""


CSV_DATA_LINES = f"""(
    SELECT *, {split_csv_line("line_text")} AS cells
    FROM purchase_csv_lines WHERE NOT regexp_full_match(line_text, ' *')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
)"""

CSV_PURCHASES = f"""(
    SELECT file_name, {parse_id("cells[1]")} AS user_id, {parse_id("cells[2]")} AS product_id,
           cells[3] AS product_category, {parse_timestamp("cells[4]")} AS transaction_datetime,
           {parse_amount("cells[5]")} AS purchase_amount,
           cells[6] AS region, cells[7] AS city, cells[8] AS transaction_status
    FROM {CSV_DATA_LINES}
)"""
