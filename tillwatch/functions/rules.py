"""Validation rules that classify a purchase row as valid, rejected or indeterminate.

==================  =================  =============
status              amount             outcome
==================  =================  =============
allowed             > 0, or NaN        valid
any other string    any                rejected
any, or null        null, or <= 0      rejected
null                > 0, or NaN        indeterminate
==================  =================  =============

No other column is validated. The predicates are intended for ``filter`` and ``when``: they may
evaluate to null rather than false for non-matching rows.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.schema import FAILED, PURCHASE_KEYS, STATUSES, SUCCESS

CURATED = "curated"
REJECTED = "rejected"
INDETERMINATE = "indeterminate"


def has_status(*statuses: str) -> Column:
    """Check whether the status exactly matches one of ``statuses``."""
    return F.col("transaction_status").isin(*statuses)


def is_failed() -> Column:
    """Check whether the transaction failed."""
    return has_status(FAILED)


def is_settled() -> Column:
    """Check whether the transaction has a terminal status (succeeded or failed)."""
    return has_status(SUCCESS, FAILED)


def has_valid_amount() -> Column:
    """Check whether the amount is positive or NaN."""
    amount = F.col("purchase_amount")
    # Spark orders NaN above 0, but Parquet statistics exclude NaN. With "> 0" alone, predicate
    # pushdown would skip a row group whose non-NaN amounts are all negative.
    return (amount > 0) | F.isnan(amount)


def has_purchase_key() -> Column:
    """Check whether user, product and timestamp are all non-null, so other rows can reference this purchase."""
    return reduce(and_, (F.col(col_name).isNotNull() for col_name in PURCHASE_KEYS))


def is_valid() -> Column:
    """Check whether the row passes validation and belongs in the curated output."""
    return has_status(*STATUSES) & has_valid_amount()


def is_rejected() -> Column:
    """Check whether the row violates the status rule or the amount rule."""
    # Reference the amount only once, because a CSV filter reparses it for every reference.
    return ~has_status(*STATUSES) | (F.coalesce("purchase_amount", F.lit(0.0)) <= 0)


def is_indeterminate() -> Column:
    """Check whether the row has a valid amount but a null status."""
    return F.col("transaction_status").isNull() & has_valid_amount()


def validation_outcome() -> Column:
    """Classify the row as curated, indeterminate or rejected."""
    return (
        F.when(is_valid(), CURATED)
        .when(is_indeterminate(), INDETERMINATE)
        .otherwise(REJECTED)
    )
