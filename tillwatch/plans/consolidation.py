"""Consolidate Parquet sources with different schemas into one history, published only after reconciliation."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.clock import purchase_date
from tillwatch.functions.rules import (
    CURATED,
    INDETERMINATE,
    REJECTED,
    is_valid,
    validation_outcome,
)
from tillwatch.functions.stats import count_where, finite_sum
from tillwatch.operators.joins import union_all
from tillwatch.operators.quality import conform
from tillwatch.operators.reconcile import ReconciliationError, totals_agree
from tillwatch.schema import PURCHASE_COLUMNS, PURCHASE_DDL, check_types
from tillwatch.sources.layouts import Layout
from tillwatch.sources.readers import WIDENING_SOURCE_TYPES, read_layouts
from tillwatch.sources.sinks import require_safe_outputs
from tillwatch.sources.tables import DAY, by_day
from tillwatch.sources.versioned import DataFile, VersionedTables
from tillwatch.workspace import materialize

log = logging.getLogger(__name__)

OUTPUTS = (CURATED, REJECTED, INDETERMINATE)

# Maps each target type in the purchase schema to the other source types that can be cast to it unambiguously.
CONVERTS_TO = {
    "bigint": (*WIDENING_SOURCE_TYPES["bigint"], "string"),
    "double": (*WIDENING_SOURCE_TYPES["double"], "bigint", "decimal", "string"),
    "timestamp": (*WIDENING_SOURCE_TYPES["timestamp"], "string"),
    "string": (),
}


class LayoutReport(NamedTuple):
    """Differences between one source layout and the purchase schema.

    ``files`` is the number of files with this layout. ``converted`` maps each cast column to its source type.
    """

    source_table: str
    files: int
    absent: list[str]
    surplus: list[str]
    converted: dict[str, str]


def _build_layout_report(source_table: str, layout: Layout) -> LayoutReport:
    """Report a layout's missing, extra and cast columns. Raise ``ValueError`` if a column cannot be cast."""
    checks = check_types(layout.schema)
    converted = {
        name: actual
        for name, expected, actual in checks
        if actual not in (None, expected)
    }
    for name, expected, actual in checks:
        if name in converted and actual.partition("(")[0] not in CONVERTS_TO[expected]:
            raise ValueError(
                f"{name} is stored as {actual}, which cannot become {expected}, in {layout.files[0]}"
            )
    missing_columns = [
        check.column_name for check in checks if check.actual_type is None
    ]
    extra_columns = [
        name for name in layout.schema.names if name not in PURCHASE_COLUMNS
    ]
    return LayoutReport(
        source_table, len(layout.files), missing_columns, extra_columns, converted
    )


def _compute_control_totals(rows: DataFrame, alias: str) -> DataFrame:
    """Compute the row count and the sum of finite amounts per source and outcome.

    Amounts are summed as absolute values so that positive and negative values do not cancel out.
    """
    abs_amount_df = rows.withColumn("size", F.abs("purchase_amount"))
    totals = F.struct(F.count("*").alias("rows"), finite_sum("size").alias("amount"))
    return abs_amount_df.groupBy("source_table", "outcome").agg(totals.alias(alias))


class ConsolidatedHistory:
    """Versioned curated, rejected and indeterminate tables under ``path``, with each row tagged by source."""

    def __init__(self, spark: SparkSession, path: str):
        ddl = f"source_table string, {PURCHASE_DDL}"
        self.tables = VersionedTables(
            spark,
            path,
            {CURATED: f"{ddl}, {DAY} date", REJECTED: ddl, INDETERMINATE: ddl},
        )

    def build(self, sources: Mapping[str, str]) -> list[LayoutReport]:
        """Overwrite the history from ``sources`` (a name-to-path mapping) and return a report for each layout.

        Every file's column types are validated before writing. Before publishing, the output is reconciled
        against control totals computed separately from the input. A run that is rejected, fails or is
        interrupted leaves the previously published version intact.
        """
        spark = self.tables.spark
        require_safe_outputs(spark, {"the history": self.tables.path}, sources.values())
        layouts = [
            (name, layout)
            for name, path in sources.items()
            for layout in read_layouts(spark, path)
        ]
        reports = [_build_layout_report(name, layout) for name, layout in layouts]
        for report in reports:
            log.info("%s", report)

        dfs = (
            conform(layout.read(spark)).withColumn("source_table", F.lit(name))
            for name, layout in layouts
        )
        df = (
            union_all(*dfs)
            .drop("lost_cells")
            .withColumn("outcome", validation_outcome())
        )
        quarantined_df = materialize(df.filter(F.col("outcome") != CURATED))
        files = self.tables.write(
            curated=by_day(df.filter(is_valid()).select("*", purchase_date())),
            rejected=quarantined_df.filter(F.col("outcome") == REJECTED).hint(
                "rebalance"
            ),
            indeterminate=quarantined_df.filter(F.col("outcome") == INDETERMINATE).hint(
                "rebalance"
            ),
        )

        expected = _compute_control_totals(df, "given")
        actual = _compute_control_totals(self.read(files), "written")
        row_counts_match = F.col("given.rows").eqNullSafe(F.col("written.rows"))
        is_reconciled = row_counts_match & totals_agree(
            F.col("given.amount"), F.col("written.amount")
        )
        if (
            mismatches := expected.join(actual, ["source_table", "outcome"], "full")
            .filter(~is_reconciled)
            .collect()
        ):
            raise ReconciliationError(
                f"The written history differs from its input: {mismatches}"
            )
        self.tables.publish(files, self.tables.version().files)
        return reports

    def read(self, files: list[DataFile] | None = None) -> DataFrame:
        """Union the three output tables with an ``outcome`` column. ``files`` defaults to the published version."""
        files = self.tables.version().files if files is None else files
        outputs = (
            self.tables.read(name, files).drop(DAY).withColumn("outcome", F.lit(name))
            for name in OUTPUTS
        )
        return union_all(*outputs)

    def summary(self) -> DataFrame:
        """Return published row counts by outcome and the sum of finite curated amounts, per source and UTC day."""

        def has_outcome(outcome: str) -> Column:
            return F.col("outcome") == outcome

        df = self.read().withColumn(
            "curated_amount", F.when(has_outcome(CURATED), F.col("purchase_amount"))
        )
        counts = (
            count_where(has_outcome(outcome)).alias(f"{outcome}_rows")
            for outcome in OUTPUTS
        )
        amount = finite_sum("curated_amount").alias("curated_amount")
        return df.groupBy("source_table", purchase_date()).agg(*counts, amount)
