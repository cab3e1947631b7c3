"""Split the input by validation outcome, report rejection reasons and repair rejected rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.parsing import ascii_lower
from tillwatch.functions.rules import (
    has_status,
    has_valid_amount,
    is_indeterminate,
    is_rejected,
    is_valid,
)
from tillwatch.functions.stats import count_where
from tillwatch.schema import STATUSES


class ValidationSplit(NamedTuple):
    """Rows by validation outcome. Each input row is in exactly one DataFrame, and duplicates are preserved."""

    valid: DataFrame
    rejected: DataFrame
    indeterminate: DataFrame


class RepairResult(NamedTuple):
    """Result of a status repair. Each rejected row is in exactly one DataFrame."""

    repaired: DataFrame
    still_rejected: DataFrame


def split(purchases: DataFrame) -> ValidationSplit:
    """Split rows by the rules in :mod:`tillwatch.functions.rules` without modifying them."""
    return ValidationSplit(
        purchases.filter(is_valid()),
        purchases.filter(is_rejected()),
        purchases.filter(is_indeterminate()),
    )


def outcome_count_aggs() -> list[Column]:
    """Return aggregate expressions for the input row count and the three outcome counts that sum to it."""
    return [
        F.count("*").alias("input_rows"),
        count_where(is_valid()).alias("valid_rows"),
        count_where(is_rejected()).alias("rejected_rows"),
        count_where(is_indeterminate()).alias("indeterminate_rows"),
    ]


def count_validation_outcomes(purchases: DataFrame) -> DataFrame:
    """Return one row with the total and per-outcome row counts, computed in a single pass."""
    return purchases.agg(*outcome_count_aggs())


def count_rejection_reasons(purchases: DataFrame) -> DataFrame:
    """Count rejected rows by raw status and type of amount fault."""
    amount = F.col("purchase_amount")
    amount_fault = (
        F.when(amount.isNull(), "missing")
        .when(amount == 0, "zero")
        .when(amount < 0, "negative")
        .otherwise("none")
    )
    status_fault = F.coalesce(~has_status(*STATUSES), F.lit(False))
    return (
        purchases.filter(is_rejected())
        .groupBy("transaction_status", amount_fault.alias("amount_fault"))
        .agg(status_fault.alias("status_fault"), F.count("*").alias("rejected_rows"))
    )


def repair_statuses(purchases: DataFrame) -> RepairResult:
    """Repair rows rejected only because of the ASCII case or space padding of their status.

    Repaired rows get the canonical status and keep the raw value as ``original_status``. Other
    whitespace, homoglyphs and unknown statuses are left unchanged because they need manual review.
    """
    status = F.col("transaction_status")
    status_map = F.create_map(
        *(F.lit(text) for allowed in STATUSES for text in (allowed.lower(), allowed))
    )
    canonical_status = F.when(
        has_valid_amount(), F.try_element_at(status_map, ascii_lower(F.trim(status)))
    )
    rejected_df = purchases.filter(is_rejected())
    repaired_df = rejected_df.filter(canonical_status.isNotNull()).withColumn(
        "original_status", status
    )
    return RepairResult(
        repaired_df.withColumn("transaction_status", canonical_status),
        rejected_df.filter(canonical_status.isNull()),
    )
