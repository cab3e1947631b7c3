"""Reconciliation checks that compute a metric in two ways or compare the same data across formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import interval_index, purchase_date
from tillwatch.functions.rules import is_failed
from tillwatch.functions.stats import TOLERANCE, count_where
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.sampling import sample_by_hash
from tillwatch.schema import PURCHASE_COLUMNS, EVENT_TIME
from tillwatch.workspace import materialize

SAMPLE_ROWS = 1000

# Decimal type with cent precision, and the smallest magnitude that overflows it.
MONEY_DECIMAL_TYPE = "decimal(18,2)"
MONEY_DECIMAL_LIMIT = 1e16
HALF_A_CENT = 0.005


class ReconciliationError(RuntimeError):
    """Raised when two computations of the same metric disagree, so the output cannot be trusted."""


def sample_cross_check(purchases: DataFrame, size: int = SAMPLE_ROWS) -> DataFrame:
    """Return a sample of ``size`` rows, each with the sample total computed in two ways and a ``matches`` flag.

    ``total_double`` is Spark's sum. ``total_check`` adds the returned rows' amounts sequentially in
    ascending order. Both come from a single evaluation of the sample, which is deterministic.
    """
    sample = sample_by_hash(purchases, size)
    rows = F.collect_list(F.struct(*purchases.columns))
    sorted_amounts = F.array_sort(F.array_compact(rows["purchase_amount"]))
    metrics = {
        "sample_count": F.count("*"),
        "total_double": F.sum("purchase_amount"),
        "total_check": F.aggregate(
            sorted_amounts, F.lit(0.0), lambda acc, amount: acc + amount
        ),
        "failed_ratio": F.try_divide(count_where(is_failed()), F.count("*")),
    }
    spark_total = F.col("total_double")
    sequential_total = F.col("total_check")
    return sample.agg(
        rows.alias("rows"), *(metric.alias(name) for name, metric in metrics.items())
    ).select(
        F.inline("rows"),
        *metrics,
        totals_agree(spark_total, sequential_total).alias("matches")
    )


def totals_agree(left: Column, right: Column) -> Column:
    """Check whether two sums are equal within floating-point tolerance, both NaN, or the same infinity."""
    is_close = F.abs(left - right) <= TOLERANCE * F.least(F.abs(left), F.abs(right))
    return (left == right) | (is_close & ~F.isnan(left - right))


def reconcile_totals(purchases: DataFrame) -> DataFrame:
    """Compare each region's floating-point total with an exact decimal total that is independent of row order.

    NaN and amounts that overflow the decimal type count as ``unusable_rows``. ``matches`` requires that
    there are none, and tolerates half a cent per row plus floating-point error.
    """
    amount = F.col("purchase_amount")
    fits_decimal = F.abs(amount) < MONEY_DECIMAL_LIMIT
    decimal_amount = (
        F.when(fits_decimal, amount).otherwise(0.0).cast(MONEY_DECIMAL_TYPE)
    )
    difference = F.abs(F.col("total_double") - F.col("total_exact").cast("double"))
    max_difference = HALF_A_CENT * F.col("row_count") + TOLERANCE * F.abs(
        "total_double"
    )
    return (
        purchases.groupBy("region")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(amount).alias("total_double"),
            count_where(~fits_decimal).alias("unusable_rows"),
            F.sum(decimal_amount).alias("total_exact"),
        )
        .withColumn(
            "matches", (F.col("unusable_rows") == 0) & (difference <= max_difference)
        )
    )


def _normalize_for_comparison(purchases: DataFrame, in_csv: bool) -> DataFrame:
    """Convert empty strings to null, since CSV cannot distinguish them, and add the date and source flag."""
    dtypes = dict(purchases.dtypes)
    cols = (
        F.nullif(name, F.lit("")).alias(name) if dtypes[name] == "string" else name
        for name in PURCHASE_COLUMNS
    )
    return purchases.select(purchase_date(), *cols, F.lit(in_csv).alias("in_csv"))


def compare_sources(csv_df: DataFrame, parquet_df: DataFrame) -> DataFrame:
    """Count the total, matched and unmatched rows of the CSV and Parquet sources per UTC day.

    Rows match if all their columns do. A row that occurs a times in one source and b times in the other
    matches min(a, b) times. The sources are unioned and aggregated together, so duplicates are counted
    before the shuffle and cannot cause join fan-out.

    A CSV export covers a small part of the history. Parquet rows from minutes absent from the export cannot
    match, so their columns are nulled out and they are only counted. This reads ``csv_df`` twice.
    """
    minute = interval_index(EVENT_TIME, 1).alias("minute")
    exported_minutes = materialize(
        csv_df.select(minute, F.lit(True).alias("can_match")).distinct()
    )
    masked_parquet = lookup_join(
        _normalize_for_comparison(parquet_df, in_csv=False).select("*", minute),
        exported_minutes,
        ["minute"],
        "left",
    ).withColumns(
        {name: F.when(F.col("can_match"), F.col(name)) for name in PURCHASE_COLUMNS}
    )

    count_cols = ("csv_rows", "parquet_rows")
    return (
        _normalize_for_comparison(csv_df, in_csv=True)
        .unionByName(masked_parquet.drop("minute", "can_match"))
        .groupBy("purchase_date", *PURCHASE_COLUMNS)
        .agg(
            count_where(F.col("in_csv")).alias("csv_rows"),
            count_where(~F.col("in_csv")).alias("parquet_rows"),
        )
        .groupBy("purchase_date")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.sum(F.least(*count_cols)).alias("matched_rows")
        )
        .withColumn("csv_only_rows", F.col("csv_rows") - F.col("matched_rows"))
        .withColumn("parquet_only_rows", F.col("parquet_rows") - F.col("matched_rows"))
    )
