"""Streaming jobs that maintain sales and failure metrics. Duplicate and late messages are all counted."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.clock import (
    MINUTES_PER_HOUR,
    bucket_start,
    add_minutes,
    purchase_date,
    utc_date,
)
from tillwatch.functions.rules import is_failed, is_valid
from tillwatch.functions.stats import count_where
from tillwatch.operators.failures import failure_count_aggs, compute_region_metrics
from tillwatch.operators.intervals import MIN_ROWS_FOR_OUTAGE, filter_outages
from tillwatch.operators.joins import null_safe_join
from tillwatch.operators.sales import (
    TOP_PRODUCTS_LIMIT,
    compute_product_totals,
    rank_products,
)
from tillwatch.schema import ANALYTICS_SCHEMAS, PRODUCT_KEYS, EVENT_TIME
from tillwatch.settings import DEFAULT_DETECTION
from tillwatch.sources.tables import DAY, Table, by_day, days_of
from tillwatch.sources.versioned import FileChangeSet
from tillwatch.streaming.job import StreamJob, VersionedStream
from tillwatch.workspace import fits_broadcast

FAILURE_METRICS_DDL = (
    "total_transactions bigint, failed_transactions bigint, failed_ratio double"
)


class RegionMetricsStream(StreamJob):
    """Maintains ``regions``: cumulative sales, failure ratio and a spike flag per region.

    The table only ever has one row per region, so each micro-batch overwrites it in full.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        threshold: float = DEFAULT_DETECTION.spike_threshold,
    ):
        super().__init__(spark, root)
        self._threshold = threshold
        self._regions = Table(
            spark,
            f"{root}/regions",
            f"region string, total_sales double, {FAILURE_METRICS_DDL}, is_spike boolean",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return compute_region_metrics(stream_df.filter(is_valid())).withColumn(
            "is_spike", F.col("failed_ratio") >= self._threshold
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._regions.replace(batch_df)

    def read(self) -> DataFrame:
        return self._regions.read()


def _sum_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy(DAY, *PRODUCT_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("units_sold", "revenue"))
    )


class TopProductsStream(VersionedStream):
    """Maintains ``ranking``: the top products per UTC day. Late messages count towards their event date.

    The query is stateless. Each micro-batch appends partial aggregates to ``totals``, which are merged periodically.
    Totals only increase, so a top product is either already ranked or in the current micro-batch. Only those
    candidates are ranked, rather than all of the day's products.
    """

    schemas = {
        "totals": f"{DAY} date, {ANALYTICS_SCHEMAS['top_products']}",
        "ranking": f"{DAY} date, sales_rank int, {ANALYTICS_SCHEMAS['top_products']}",
    }

    def __init__(self, spark: SparkSession, root: str, limit: int = TOP_PRODUCTS_LIMIT):
        super().__init__(spark, root)
        self._limit = limit

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_valid() & F.col(EVENT_TIME).isNotNull()).select(
            purchase_date(), *PRODUCT_KEYS, "purchase_amount"
        )

    def write_change(self, batch_df: DataFrame) -> FileChangeSet:
        tables = self.tables
        join_keys = (DAY, *PRODUCT_KEYS)
        new_totals_files = tables.write(
            totals=by_day(compute_product_totals(batch_df, DAY))
        )
        affected_days = {file.day for file in new_totals_files}
        old_ranking_files = tables.files("ranking", affected_days)
        candidates_df = (
            tables.read("totals", new_totals_files)
            .select(*join_keys)
            .union(tables.read("ranking", old_ranking_files).select(*join_keys))
        )
        candidates_df = (
            F.broadcast(candidates_df)
            if fits_broadcast(candidates_df)
            else candidates_df
        )
        affected_totals_df = tables.read(
            "totals", tables.files("totals", affected_days) + new_totals_files
        )
        candidate_totals_df = null_safe_join(
            affected_totals_df, candidates_df, join_keys, "left_semi"
        )
        return FileChangeSet(
            new_totals_files
            + tables.write(
                ranking=rank_products(
                    _sum_totals(candidate_totals_df), DAY, self._limit
                )
            ),
            old_ranking_files,
        )

    def tidy(self) -> None:
        self.tables.fold("totals", lambda totals_df: by_day(_sum_totals(totals_df)))

    def read(self) -> DataFrame:
        return self.tables.read("ranking")


class WindowedStream(VersionedStream):
    """An aggregation by region and event-time window. Each micro-batch rewrites the affected day partitions."""

    output_mode = "update"
    keys: tuple[str, ...]

    @abstractmethod
    def totals(self, messages_df: DataFrame) -> DataFrame:
        """Aggregate valid messages with a non-null event time by ``window``, returning one row per ``keys``."""

    def listed(self, updates_df: DataFrame) -> DataFrame:
        """Select the updated aggregates to keep in the table. Defaults to all of them."""
        return updates_df

    def transform(self, stream_df: DataFrame) -> DataFrame:
        totals_df = self.totals(
            stream_df.filter(is_valid() & F.col(EVENT_TIME).isNotNull())
        )
        return totals_df.withColumn(DAY, utc_date("window.start")).drop("window")

    def write_change(self, batch_df: DataFrame) -> FileChangeSet:
        (table,) = self.schemas
        replaced_files = self.tables.files(table, days_of(batch_df))
        unchanged_df = null_safe_join(
            self.tables.read(table, replaced_files), batch_df, self.keys, "left_anti"
        )
        return FileChangeSet(
            self.tables.write(
                **{table: by_day(unchanged_df.unionByName(self.listed(batch_df)))}
            ),
            replaced_files,
        )

    def read(self) -> DataFrame:
        return self.tables.read(*self.schemas).drop(DAY)


class HourlyFailuresStream(WindowedStream):
    """Maintains ``hours``: failure counts per region and UTC hour, with late arrivals counted separately.

    A window closes ``grace_minutes`` after it ends. Lateness is based on each message's ``received_at``
    rather than stream progress, so batch sizes and replays cannot change the counts.
    """

    schemas = {
        "hours": f"region string, bucket_start timestamp, failed_count bigint, late_count bigint, {DAY} date"
    }
    keys = ("region", "bucket_start")

    def __init__(self, spark: SparkSession, root: str, grace_minutes: int = 120):
        super().__init__(spark, root)
        self._grace_minutes = grace_minutes

    def totals(self, messages_df: DataFrame) -> DataFrame:
        is_late = F.col("received_at") >= add_minutes(
            bucket_start(EVENT_TIME), MINUTES_PER_HOUR + self._grace_minutes
        )
        return (
            messages_df.filter(is_failed())
            .groupBy("region", F.window(EVENT_TIME, "1 hour"))
            .agg(
                count_where(~is_late).alias("failed_count"),
                count_where(is_late).alias("late_count"),
            )
            .withColumn("bucket_start", F.col("window.start"))
        )


class SpikeAlertStream(WindowedStream):
    """Maintains ``alerts``: the sliding windows in which a non-null region's failure ratio reaches the threshold.

    Every updated window is re-evaluated, so an alert is retracted if later messages bring it below the threshold.
    """

    schemas = {
        "alerts": f"region string, window_start timestamp, {FAILURE_METRICS_DDL}, {DAY} date"
    }
    keys = ("region", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        threshold: float = DEFAULT_DETECTION.spike_threshold,
        min_rows: int = MIN_ROWS_FOR_OUTAGE,
        window: str = "60 minutes",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, root)
        self._threshold = threshold
        self._min_rows = min_rows
        self._windows = F.window(EVENT_TIME, window, slide)

    def totals(self, messages_df: DataFrame) -> DataFrame:
        window_counts_df = (
            messages_df.dropna(subset=["region"])
            .groupBy("region", self._windows)
            .agg(*failure_count_aggs())
        )
        return window_counts_df.withColumn("window_start", F.col("window.start"))

    def listed(self, updates_df: DataFrame) -> DataFrame:
        return filter_outages(updates_df, self._threshold, self._min_rows)
