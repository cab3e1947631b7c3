"""Main batch job: validate and split the input, publish the analytics tables and detect failure spikes.

Nothing is cached. A single pass over the input writes the valid rows, separates the rest and collects
all global metrics. The curated output is reconciled against those metrics, and the analytics then read
only the columns they need from it. Independent steps run concurrently.

The job is idempotent: every output is overwritten from the input alone, so an interrupted run can be retried.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.rules import has_status, is_valid
from tillwatch.functions.stats import TOLERANCE, count_where
from tillwatch.operators.failures import compute_region_metrics
from tillwatch.operators.intervals import failed_by_interval
from tillwatch.operators.quality import null_counts
from tillwatch.operators.reconcile import ReconciliationError, sample_cross_check
from tillwatch.operators.sales import top_products
from tillwatch.operators.spikes import compare_detectors
from tillwatch.operators.validation import outcome_count_aggs, split
from tillwatch.schema import FINDINGS_SCHEMA, PURCHASE_COLUMNS, STATUSES, TypeCheck
from tillwatch.settings import Settings
from tillwatch.sources.readers import open_input, read_parquet
from tillwatch.sources.sinks import (
    overwrite,
    overwrite_where,
    require_safe_outputs,
    store,
)
from tillwatch.workspace import materialize, shared_folder, run_concurrently

log = logging.getLogger(__name__)

DETECTORS = ("threshold", "stddev", "percentile")


@dataclass(frozen=True)
class InputProfile:
    """Metrics from a single pass over the input. The total amount and status shares cover valid rows only."""

    row_counts: dict[str, int]
    null_counts: dict[str, int]
    type_checks: list[TypeCheck]
    total_amount: float | None
    status_shares: dict[str, float]


@dataclass(frozen=True)
class RunReport:
    """Results of a batch run.

    ``tables`` holds the four analytics tables by name, even if they were not written. ``spikes`` holds
    the regions flagged by any detector, with one flag per detector. ``cross_check`` holds the sample's
    reconciliation metrics, and is empty if there are no valid rows.
    """

    profile: InputProfile
    tables: dict[str, DataFrame]
    spikes: DataFrame
    cross_check: dict[str, float]

    def lines(self) -> Iterator[str]:
        """Yield the report as lines of text."""
        for name, row_count in self.profile.row_counts.items():
            yield f"{name}: {row_count}"
        for check in self.profile.type_checks:
            check_result = (
                "as expected" if check.matches else f"expected {check.expected_type}"
            )
            null_count = self.profile.null_counts[check.column_name]
            yield f"column {check.column_name}: {check.actual_type or 'absent'} ({check_result}), {null_count} nulls"
        yield f"total_amount: {self.profile.total_amount}"
        for status, share in self.profile.status_shares.items():
            yield f"share of {status}: {share:.4f}"
        for spike in self.spikes.toLocalIterator():
            detectors = ", ".join(name for name in DETECTORS if spike[f"by_{name}"])
            yield f"spike in region {spike.region!r}: failed_ratio {spike.failed_ratio} (by {detectors})"
        for name, value in self.cross_check.items():
            yield f"cross-check {name}: {value}"

    def findings(self) -> DataFrame:
        """Return the quality checks, total, status shares and spikes as (``finding``, ``subject``, ``figure``) rows."""
        profile = self.profile
        global_findings = [
            *(
                ("null_count", name, null_count)
                for name, null_count in profile.null_counts.items()
            ),
            *(
                ("type_matches", check.column_name, check.matches)
                for check in profile.type_checks
            ),
            ("grand_total", None, profile.total_amount),
            *(
                ("status_share", status, share)
                for status, share in profile.status_shares.items()
            ),
        ]
        structs = (
            F.struct(*map(F.lit, row)).cast(f"struct<{FINDINGS_SCHEMA}>")
            for row in global_findings
        )
        findings_df = self.spikes.sparkSession.range(1, numPartitions=1).select(
            F.inline(F.array(*structs))
        )
        for name in DETECTORS:
            flagged_df = self.spikes.filter(f"by_{name}")
            findings_df = findings_df.union(
                flagged_df.select(F.lit(f"spike_{name}"), "region", "failed_ratio")
            )
        return findings_df


def _require_reconciled(
    profile: InputProfile, region_metrics: DataFrame, cross_check: dict[str, float]
) -> None:
    """Raise unless the curated row count and total match the input profile and the sample cross-check passes."""
    row_count, total = region_metrics.agg(
        F.sum("total_transactions"), F.sum("total_sales")
    ).first()
    actual = total or 0.0
    expected = profile.total_amount or 0.0
    totals_match = math.isclose(actual, expected, rel_tol=TOLERANCE) or (
        math.isnan(actual) and math.isnan(expected)
    )
    if (row_count or 0) != profile.row_counts["valid_rows"] or not totals_match:
        raise ReconciliationError(
            f"The curated folder has {row_count} rows worth {total}, but the input showed {profile}"
        )
    if cross_check and not cross_check["matches"]:
        raise ReconciliationError(f"The two totals of the sample differ: {cross_check}")


class BatchRun:
    """A single job run. Construction fails before any write on invalid settings or a cluster with no shared folder."""

    def __init__(
        self, spark: SparkSession, settings: Settings, source_format: str = "parquet"
    ):
        self._spark = spark
        self._paths = paths = settings.paths
        self._detection = settings.detection
        source_path = paths.csv_input if source_format == "csv" else paths.parquet_input
        self._purchases, self._type_checks = open_input(
            spark, source_path, source_format, settings.input_partitions
        )
        require_safe_outputs(spark, paths.outputs(), [source_path])
        shared_folder(spark)

    @contextmanager
    def write_curated(self) -> Iterator[tuple[InputProfile, DataFrame]]:
        """Overwrite the curated output with valid rows; yield the profile and remaining rows for use in the context."""
        observation = Observation()
        observed_df = self._purchases.observe(
            observation,
            *outcome_count_aggs(),
            null_counts(PURCHASE_COLUMNS).alias("nulls"),
            F.sum(F.when(is_valid(), F.col("purchase_amount"))).alias("total_amount"),
            *(
                count_where(is_valid() & has_status(status)).alias(status)
                for status in STATUSES
            ),
        )
        with overwrite_where(
            observed_df, is_valid(), self._paths.curated_output
        ) as excluded_df:
            yield self._profile(observation.get), excluded_df

    def _profile(self, metrics: dict) -> InputProfile:
        return InputProfile(
            row_counts={
                name: value for name, value in metrics.items() if name.endswith("_rows")
            },
            null_counts=dict(zip(PURCHASE_COLUMNS, metrics["nulls"], strict=True)),
            type_checks=self._type_checks,
            total_amount=metrics["total_amount"],
            status_shares={
                status: metrics[status] / metrics["valid_rows"]
                for status in STATUSES
                if metrics[status]
            },
        )

    def _write_rejected(self, excluded_df: DataFrame) -> None:
        """Overwrite the rejected output and, if configured, the indeterminate output."""
        overwrite(split(excluded_df).rejected, self._paths.rejected_output)
        if self._paths.indeterminate_output:
            overwrite(
                split(excluded_df).indeterminate, self._paths.indeterminate_output
            )

    def run(self) -> RunReport:
        """Run all steps, then log and return the report. A reconciliation failure aborts before the analytics."""
        with self.write_curated() as (profile, excluded_df):
            curated_df = read_parquet(self._spark, self._paths.curated_output)
            region_metrics, sample, _ = run_concurrently(
                self._spark,
                lambda: materialize(compute_region_metrics(curated_df)),
                lambda: sample_cross_check(curated_df).drop(*PURCHASE_COLUMNS).first(),
                lambda: self._write_rejected(excluded_df),
            )
        cross_check = sample.asDict() if sample else {}
        _require_reconciled(profile, region_metrics, cross_check)

        ratios = region_metrics.drop("total_sales")
        analytics = {
            "sales_by_region": region_metrics.select("region", "total_sales"),
            "top_products": top_products(curated_df),
            "failed_ratio": ratios,
            "failed_by_interval": failed_by_interval(
                curated_df, self._detection.interval_minutes
            ),
        }
        is_flagged = F.greatest(*(f"by_{name}" for name in DETECTORS))
        spikes, *tables = run_concurrently(
            self._spark,
            lambda: materialize(
                compare_detectors(ratios, self._detection).filter(is_flagged)
            ),
            *(partial(self._publish, name, table) for name, table in analytics.items()),
        )

        report = RunReport(
            profile, dict(zip(analytics, tables, strict=True)), spikes, cross_check
        )
        if self._paths.findings_output:
            overwrite(report.findings().hint("rebalance"), self._paths.findings_output)
        if log.isEnabledFor(logging.INFO):
            for line in report.lines():
                log.info("%s", line)
        return report

    def _publish(self, name: str, table: DataFrame) -> DataFrame:
        return (
            store(table, self._paths.outputs()[name])
            if self._paths.analytics_output
            else table
        )


def run_batch(
    spark: SparkSession, settings: Settings, source_format: str = "parquet"
) -> RunReport:
    """Run the batch job on the configured ``parquet`` or ``csv`` input."""
    return BatchRun(spark, settings, source_format).run()
