"""Read the outputs of a batch run for sign-off or comparison with another run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.stats import finite_sum
from tillwatch.operators.joins import union_all
from tillwatch.schema import ANALYTICS_SCHEMAS, FINDINGS_SCHEMA, PURCHASE_SCHEMA
from tillwatch.settings import Paths
from tillwatch.sources.readers import read_parquet

# Maps each table to the column summed for its control total.
CONTROL_MEASURES = {
    "curated": "purchase_amount",
    "rejected": "purchase_amount",
    "sales_by_region": "total_sales",
    "top_products": "units_sold",
    "failed_ratio": "failed_ratio",
    "failed_by_interval": "failed_count",
}


def read_output(spark: SparkSession, paths: Paths, name: str) -> DataFrame:
    """Read an output table by its name in :meth:`Paths.outputs`."""
    schema = (ANALYTICS_SCHEMAS | {"findings": FINDINGS_SCHEMA}).get(
        name, PURCHASE_SCHEMA
    )
    return read_parquet(spark, paths.outputs().get(name), schema)


def compute_control_totals(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return one row per table with its ``row_count`` and the sum of its control measure's finite values."""
    totals = (
        read_output(spark, paths, name).agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            finite_sum(measure).alias("control_total"),
        )
        for name, measure in CONTROL_MEASURES.items()
    )
    return union_all(*totals)


def read_metrics_by_region(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return one row per region with each table's metrics. Missing counts are 0; other missing metrics are null."""
    read = partial(read_output, spark, paths)
    metric_dfs = [
        read("curated").select("region", F.lit(1).alias("curated_rows")),
        read("rejected").select("region", F.lit(1).alias("rejected_rows")),
        read("sales_by_region"),
        read("failed_ratio").select("region", "failed_ratio"),
        read("failed_by_interval").select(
            "region", F.col("failed_count").alias("interval_failures")
        ),
    ]
    metric_columns = (
        "curated_rows",
        "rejected_rows",
        "total_sales",
        "failed_ratio",
        "interval_failures",
    )
    return (
        union_all(*metric_dfs)
        .groupBy("region")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
        .fillna(0, ["curated_rows", "rejected_rows", "interval_failures"])
    )
