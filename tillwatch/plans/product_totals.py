"""Incrementally maintain the per-product totals for the best-seller ranking without rescanning history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.rules import is_valid
from tillwatch.operators.sales import compute_product_totals
from tillwatch.plans.merge_job import MergeJob
from tillwatch.schema import ANALYTICS_SCHEMAS, PRODUCT_KEYS
from tillwatch.sources.versioned import FileChangeSet, DataFile


def _sum_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*PRODUCT_KEYS).agg(
        F.sum("units_sold").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
        F.max("last_batch_no").alias("last_batch_no"),
    )


class ProductTotals(MergeJob):
    """Units sold and revenue per product and category. Matches a full recompute over all loads.

    Every valid message counts as one unit, including duplicates and settlements. ``last_batch_no`` is the
    highest batch number that contributed to a row, or null if no daily load did.

    Each load appends its own partial aggregates without reading existing data. They are merged on read
    and periodically compacted into one set of files.
    """

    schemas = {"totals": f"{ANALYTICS_SCHEMAS['top_products']}, last_batch_no int"}

    def write_history(self, purchases: DataFrame) -> list[DataFile]:
        totals = compute_product_totals(purchases.filter(is_valid()))
        return self.tables.write(
            totals=totals.withColumn("last_batch_no", F.lit(None).cast("int"))
        )

    def write_load(self, messages: DataFrame) -> FileChangeSet:
        totals = compute_product_totals(
            messages.filter(is_valid()), F.col("batch_no").alias("last_batch_no")
        )
        return FileChangeSet(self.tables.write(totals=totals))

    def tidy(self) -> None:
        self.tables.fold("totals", _sum_totals)

    def read(self) -> DataFrame:
        return _sum_totals(self.tables.read("totals"))
