"""Daily close: apply each load to the curated table and the four analytics tables atomically.

The analytics are derived from running totals. Each load adds its inserted rows and subtracts the rows they
replace. Subtraction cannot restore a floating-point sum after a NaN, an infinity, or an amount large enough
to absorb the others. Totals are therefore bucketed by the amount's magnitude (``size_class``) with a row
count, and a size class is dropped when its count reaches zero.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import bucket_start
from tillwatch.functions.rules import is_failed
from tillwatch.functions.stats import is_finite
from tillwatch.operators.failures import with_failed_ratio
from tillwatch.operators.intervals import lagged_count, filter_timestamped_failures
from tillwatch.operators.joins import union_all
from tillwatch.operators.sales import select_best_sellers
from tillwatch.plans.status_upsert import CuratedPurchases, UpsertPlan
from tillwatch.schema import ANALYTICS_SCHEMAS, PRODUCT_KEYS, EVENT_TIME
from tillwatch.sources.sinks import store
from tillwatch.sources.versioned import FileChangeSet, DataFile
from tillwatch.workspace import scratch_folder, run_concurrently

# Amounts within a size class differ by a factor of at most 2 ** SIZE_CLASS_BITS.
SIZE_CLASS_BITS = 8

_TOTALS_DDL = "size_class double, rows bigint, failures bigint, amount double"
# These tables grow only with the number of regions and the time range, so every load rewrites them in full.
_REWRITTEN_TABLES = ("region_totals", *ANALYTICS_SCHEMAS)


def _sum_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("rows", "failures", "amount")]


def _sum_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals.groupBy(*keys, "size_class").agg(*_sum_aggs())


def _compute_deltas(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute running-total deltas from rows with a ``sign`` of 1 or -1. NaN and infinity get their own size classes."""
    amount = F.col("purchase_amount")
    is_finite_amount = is_finite("purchase_amount")
    sign = F.col("sign")
    return changes.select(
        *keys,
        F.when(is_finite_amount, F.floor(F.log2(amount) / SIZE_CLASS_BITS))
        .otherwise(amount)
        .alias("size_class"),
        sign.alias("rows"),
        F.when(is_failed(), sign).otherwise(0).alias("failures"),
        F.when(is_finite_amount, sign * amount).otherwise(0.0).alias("amount"),
    )


def _collapse_size_classes(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``rows``, ``failures`` and ``amount`` across size classes for each key that has rows."""
    amount = F.when(is_finite("size_class"), F.col("amount")).otherwise(
        F.col("size_class")
    )
    class_totals = (
        _sum_totals(totals.repartition(*keys), keys)
        .filter(F.col("rows") > 0)
        .withColumn("amount", amount)
    )
    return class_totals.groupBy(*keys).agg(*_sum_aggs())


def _compute_regional_sums(region_totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the updated region totals (``is_total``) and the hourly deltas in a single pass.

    Only failures are bucketed by hour, so the result grows only with the number of regions and the time range.
    """
    total_keys = ("region", "size_class")
    hourly_keys = ("region", "transaction_status", EVENT_TIME)
    hourly_changes = changes.withColumn(
        EVENT_TIME, F.when(is_failed(), bucket_start(EVENT_TIME))
    )
    return (
        union_all(region_totals, _compute_deltas(hourly_changes, hourly_keys))
        .groupingSets([total_keys, hourly_keys], *hourly_keys, "size_class")
        .agg(*_sum_aggs(), (F.grouping("size_class") == 0).alias("is_total"))
    )


def _update_hourly_failures(
    published_df: DataFrame, regional_sums: DataFrame
) -> DataFrame:
    keys = ("region", "bucket_start")
    deltas = (
        filter_timestamped_failures(regional_sums)
        .select("region", EVENT_TIME, "failures")
        .toDF(*keys, "failed_count")
    )
    counts = (
        union_all(published_df, deltas)
        .groupBy(*keys)
        .agg(F.sum("failed_count").alias("failed_count"))
    )
    return counts.filter(F.col("failed_count") > 0).withColumn(
        "lagged_failed_count", lagged_count()
    )


def _with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn("sign", F.lit(sign))


class DailyClose(CuratedPurchases):
    """:class:`CuratedPurchases` plus the batch job's four analytics tables, kept consistent with the curated data."""

    schemas = {
        **CuratedPurchases.schemas,
        **ANALYTICS_SCHEMAS,
        "region_totals": f"region string, {_TOTALS_DDL}",
        "product_totals": f"product_id bigint, product_category string, {_TOTALS_DDL}",
    }

    def _write_analytics(self, changes: DataFrame) -> list[DataFile]:
        tables, region_keys = self.tables, ["region"]
        with scratch_folder(tables.spark, "analytics") as scratch_path:
            regional_sums = store(
                _compute_regional_sums(tables.read("region_totals"), changes),
                f"{scratch_path}/regional",
            )
            totals_files = tables.write(
                region_totals=regional_sums.filter("is_total"),
                product_totals=_sum_totals(
                    _compute_deltas(changes, PRODUCT_KEYS), PRODUCT_KEYS
                ),
                failed_by_interval=_update_hourly_failures(
                    tables.read("failed_by_interval"), regional_sums
                ),
            )
        region_metrics = _collapse_size_classes(
            tables.read("region_totals", totals_files), region_keys
        ).select(
            "region",
            F.col("amount").alias("total_sales"),
            F.col("rows").alias("total_transactions"),
            F.when(F.col("region").isNull(), 0)
            .otherwise(F.col("failures"))
            .alias("failed_transactions"),
        )
        product_metrics = _collapse_size_classes(
            tables.read(
                "product_totals", tables.files("product_totals") + totals_files
            ),
            PRODUCT_KEYS,
        )
        return totals_files + tables.write(
            sales_by_region=region_metrics,
            failed_ratio=with_failed_ratio(region_metrics),
            top_products=select_best_sellers(
                product_metrics.withColumnsRenamed(
                    {"rows": "units_sold", "amount": "revenue"}
                )
            ),
        )

    def write_history(self, purchases: DataFrame) -> list[DataFile]:
        curated_files = super().write_history(purchases)
        return curated_files + self._write_analytics(
            _with_sign(self.tables.read("curated", curated_files), 1)
        )

    def write_upsert(self, upsert: UpsertPlan) -> FileChangeSet:
        changes = _with_sign(upsert.inserted, 1).unionByName(
            _with_sign(upsert.removed, -1)
        )
        curated_change_set, analytics_files = run_concurrently(
            self.tables.spark,
            partial(super().write_upsert, upsert),
            partial(self._write_analytics, changes),
        )
        stale_files = [
            file
            for file in self.tables.version().files
            if file.table in _REWRITTEN_TABLES
        ]
        return FileChangeSet(
            [*curated_change_set.added, *analytics_files],
            [*curated_change_set.replaced, *stale_files],
        )

    def tidy(self) -> None:
        super().tidy()
        self.tables.fold(
            "product_totals",
            lambda totals: _sum_totals(totals, PRODUCT_KEYS).filter(F.col("rows") > 0),
        )

    def read_analytics(self) -> DataFrame:
        """Union the four analytics tables, tagged by ``output_name``, with common ``row_count`` and ``figure`` columns."""

        def read_tagged_table(
            name: str, row_count: Column, metric_column: str
        ) -> DataFrame:
            columns = {
                "output_name": F.lit(name),
                "row_count": row_count,
                "figure": F.col(metric_column).cast("double"),
            }
            return self.tables.read(name).withColumns(columns)

        return union_all(
            read_tagged_table("sales_by_region", F.lit(None), "total_sales"),
            read_tagged_table(
                "failed_ratio", F.col("total_transactions"), "failed_ratio"
            ),
            read_tagged_table("top_products", F.col("units_sold"), "revenue"),
            read_tagged_table(
                "failed_by_interval", F.col("failed_count"), "lagged_failed_count"
            ),
        ).select(
            "output_name",
            "region",
            *PRODUCT_KEYS,
            "bucket_start",
            "row_count",
            "figure",
        )
