"""Data quality reports on nulls, column types, duplicates and inconsistent master data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions.clock import purchase_date
from tillwatch.functions.parsing import PARSERS, is_unparseable
from tillwatch.functions.stats import count_where, rounded_ratio
from tillwatch.operators.joins import union_all
from tillwatch.operators.validation import outcome_count_aggs
from tillwatch.schema import (
    PRODUCT_KEYS,
    PURCHASE_COLUMNS,
    PURCHASE_SCHEMA,
    TypeCheck,
    check_types,
)
from tillwatch.sources.layouts import Layout
from tillwatch.workspace import materialize

_TEXTS = ("product_category", "region", "city", "transaction_status")
# 40-bit hash keys. With 100,000 distinct string combinations, the probability of any collision is below 0.5%.
TEXT_KEYS = 2**40


def null_counts(columns: Sequence[str]) -> Column:
    """Aggregate the null count of each column into an array. Empty strings and NaN do not count as null."""
    return F.array(*(count_where(F.col(name).isNull()) for name in columns))


def _type_columns(check: TypeCheck) -> list[Column]:
    return [
        F.lit(check.expected_type).alias("expected_type"),
        F.lit(check.actual_type).cast("string").alias("actual_type"),
        F.lit(check.matches).alias("matches"),
    ]


def build_type_report(spark: SparkSession, checks: Sequence[TypeCheck]) -> DataFrame:
    """Return one row per expected column, showing whether its stored type matches exactly."""
    report_rows = (
        F.struct(F.lit(check.column_name).alias("column_name"), *_type_columns(check))
        for check in checks
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*report_rows)))


def quality_report(
    df: DataFrame, expected_schema: StructType = PURCHASE_SCHEMA
) -> DataFrame:
    """Return the null count and type check for each expected column, computed in a single pass.

    A missing column counts as entirely null, matching what a reader would return.
    """
    checks = check_types(df.schema, expected_schema)
    missing_columns = {
        check.column_name: F.lit(None) for check in checks if check.actual_type is None
    }
    totals = df.withColumns(missing_columns).agg(
        F.count("*").alias("total_rows"),
        null_counts(expected_schema.fieldNames()).alias("nulls"),
    )
    report_rows = (
        F.struct(
            F.lit(check.column_name).alias("column_name"),
            "total_rows",
            F.col("nulls")[index].alias("null_count"),
            *_type_columns(check),
        )
        for index, check in enumerate(checks)
    )
    return totals.select(F.inline(F.array(*report_rows)))


def compute_daily_quality_trend(purchases: DataFrame) -> DataFrame:
    """Count validation outcomes and nulls per UTC day to show when a source degraded. Null dates form one group."""
    nulls_per_row = sum(F.col(name).isNull().cast("int") for name in PURCHASE_COLUMNS)
    return (
        purchases.groupBy(purchase_date())
        .agg(
            *outcome_count_aggs(),
            count_where(nulls_per_row > 0).alias("rows_with_nulls"),
            F.sum(nulls_per_row).alias("null_cells"),
        )
        .withColumn(
            "rejected_ratio", rounded_ratio(F.col("rejected_rows"), F.col("input_rows"))
        )
    )


def _find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def _with_text_key(rows: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return rows.withColumn(
        "text_key",
        F.pmod(F.xxhash64(*_TEXTS, *map(F.isnull, _TEXTS)), F.lit(TEXT_KEYS)),
    )


def repeated_purchases(purchases: DataFrame) -> DataFrame:
    """Return duplicated rows with their occurrence count (``copies``) and the amount by which they overstate sales.

    The string columns make up half of a row but have low cardinality, so they are replaced by a hash key
    for the shuffle and joined back only onto the duplicates. A first pass collects the distinct
    combinations; if it finds a hash collision, full rows are compared instead.
    """
    text_lookup = materialize(_with_text_key(purchases.select(*_TEXTS).distinct()))
    if _find_duplicate_keys(text_lookup, ["text_key"]).isEmpty():
        non_text_cols = [name for name in PURCHASE_COLUMNS if name not in _TEXTS]
        duplicates = _find_duplicate_keys(
            _with_text_key(purchases), [*non_text_cols, "text_key"]
        ).join(text_lookup, "text_key")
    else:
        duplicates = _find_duplicate_keys(purchases, PURCHASE_COLUMNS)
    overstated_amount = F.col("purchase_amount") * (F.col("copies") - 1)
    return duplicates.select(
        *PURCHASE_COLUMNS, "copies", overstated_amount.alias("overstated_amount")
    )


def find_category_conflicts(purchases: DataFrame) -> DataFrame:
    """Return products with multiple categories (counting null as one), along with their most frequent category.

    Ties for ``main_category`` are broken in ascending string order, nulls first.
    """
    top_category = F.min(
        F.struct((-F.col("units")).alias("most_first"), "product_category")
    )
    return (
        purchases.filter(F.col("product_id").isNotNull())
        .groupBy(*PRODUCT_KEYS)
        .agg(F.count("*").alias("units"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("category_count"),
            F.sum("units").alias("units_sold"),
            top_category["product_category"].alias("main_category"),
            F.max("units").alias("main_units"),
        )
        .filter(F.col("category_count") > 1)
    )


def conform(df: DataFrame) -> DataFrame:
    """Convert a DataFrame that fails the type check to the purchase schema, preserving every row.

    String IDs, timestamps and amounts are parsed like CSV fields, ``timestamp_ntz`` values are treated as UTC,
    other types are cast, and missing columns are null. ``lost_cells`` counts the values nulled by the conversion.
    """
    columns, failure_flags = [], []
    for name, expected_type, actual_type in check_types(df.schema):
        if actual_type is None:
            value = F.lit(None).cast(expected_type)
        elif actual_type == expected_type:
            value = F.col(name)
        elif actual_type == "string":
            value = PARSERS[name](F.col(name))
            failure_flags.append(is_unparseable(name))
        elif actual_type == "timestamp_ntz":
            value = F.concat(F.col(name).cast("string"), F.lit("Z")).try_cast(
                expected_type
            )
        else:
            value = F.col(name).try_cast(expected_type)
            failure_flags.append(F.col(name).isNotNull() & value.isNull())
        columns.append(value.alias(name))
    failed_conversions = sum((flag.cast("int") for flag in failure_flags), F.lit(0))
    return df.select(*columns, failed_conversions.alias("lost_cells"))


def conform_layouts(spark: SparkSession, layouts: Sequence[Layout]) -> DataFrame:
    """Read each layout with its own schema, apply :func:`conform` and union the results."""
    return union_all(*(conform(layout.read(spark)) for layout in layouts))
