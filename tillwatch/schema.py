"""Input and output schemas. Readers apply them explicitly and never infer a schema from the data."""

from typing import NamedTuple

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# Valid transaction statuses. Values must match exactly.
SUCCESS = "Success"
FAILED = "Failed"
PENDING = "Pending"
STATUSES = (SUCCESS, FAILED, PENDING)

# One row per purchase attempt. All columns are nullable, and there is no transaction ID.
PURCHASE_SCHEMA = (
    StructType()
    .add("user_id", LongType())
    .add("product_id", LongType())
    .add("product_category", StringType())
    .add("transaction_datetime", TimestampType())
    .add("purchase_amount", DoubleType())
    .add("region", StringType())
    .add("city", StringType())
    .add("transaction_status", StringType())
)
PURCHASE_COLUMNS = tuple(PURCHASE_SCHEMA.fieldNames())
PURCHASE_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in PURCHASE_SCHEMA
)

# Event-time column: when the purchase was attempted.
EVENT_TIME = "transaction_datetime"

# Composite key that joins a later status message to its purchase.
PURCHASE_KEYS = ("user_id", "product_id", EVENT_TIME)

# A product is ranked separately for each category it appears in.
PRODUCT_KEYS = ("product_id", "product_category")

# One row per delivery of a purchase on the message feed.
FEED_SCHEMA = StructType(
    StructType()
    .add("message_id", LongType())
    .add("batch_no", IntegerType())
    .add("received_at", TimestampType())
    .fields
    + PURCHASE_SCHEMA.fields
)

# One row per raw line of a CSV export. Line numbers are 1-based within each file.
CSV_LINE_SCHEMA = (
    StructType()
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("line_text", StringType())
)

# One row per named profile of detection settings; null means "use the default".
PROFILE_SCHEMA = (
    StructType()
    .add("profile_name", StringType())
    .add("spike_threshold", DoubleType())
    .add("std_multiplier", DoubleType())
    .add("spike_percentile", IntegerType())
    .add("interval_minutes", IntegerType())
)

# Schemas of the tables that the batch job publishes to its analytics directory.
ANALYTICS_SCHEMAS = {
    "sales_by_region": "region string, total_sales double",
    "top_products": "product_id bigint, product_category string, units_sold bigint, revenue double",
    "failed_ratio": "region string, total_transactions bigint, failed_transactions bigint, failed_ratio double",
    "failed_by_interval": "region string, failed_count bigint, bucket_start timestamp, lagged_failed_count bigint",
}

# Findings of a batch run, one metric per row.
FINDINGS_SCHEMA = "finding string, subject string, figure double"


class TypeCheck(NamedTuple):
    """Expected and actual type of a column, matched by exact name. ``actual_type`` is ``None`` for a missing column."""

    column_name: str
    expected_type: str
    actual_type: str | None

    @property
    def matches(self) -> bool:
        """Whether the types match exactly. A castable type does not count as a match."""
        return self.actual_type == self.expected_type


def check_types(
    actual: StructType, expected: StructType = PURCHASE_SCHEMA
) -> list[TypeCheck]:
    """Compare two schemas column by column, ignoring column order and extra columns."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    return [
        TypeCheck(
            field.name, field.dataType.simpleString(), actual_types.get(field.name)
        )
        for field in expected
    ]
