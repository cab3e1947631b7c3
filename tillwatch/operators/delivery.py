"""Feed delivery reports: message arrival delays and settlement outcomes of pending purchases.

The streaming jobs wait a fixed time for late data and for settlements. Use these reports to tune that time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import MICROS_PER_SECOND, add_minutes
from tillwatch.functions.rules import (
    has_purchase_key,
    has_status,
    is_failed,
    is_settled,
)
from tillwatch.functions.stats import count_where, finite_sum
from tillwatch.operators.joins import lookup_join, union_all
from tillwatch.schema import PURCHASE_KEYS, PENDING, SUCCESS, EVENT_TIME
from tillwatch.workspace import materialize

# Upper bounds of the arrival delay buckets, in minutes, from zero to one week.
DELAY_BUCKET_MINUTES = (0, 1, 10, 60, 120, 360, 1440, 10080)


def summarize_arrival_delays(
    messages: DataFrame, bounds: Sequence[int] = DELAY_BUCKET_MINUTES
) -> DataFrame:
    """Count messages per daily batch and arrival delay bucket, with the cumulative share received.

    ``within_minutes`` is the smallest bound that covers the delay: 0 if the event time is at or after the
    arrival time, and null if the delay exceeds every bound. Messages without an event time are skipped.
    """
    bucket = F.coalesce(
        *(
            F.when(F.col("received_at") <= add_minutes(EVENT_TIME, bound), bound)
            for bound in sorted(bounds)
        )
    )
    batch_window = Window.partitionBy("batch_no")
    cumulative_count = F.sum("messages").over(
        batch_window.orderBy(F.asc_nulls_last("within_minutes"))
    )
    return (
        messages.filter(F.col(EVENT_TIME).isNotNull())
        .groupBy("batch_no", bucket.alias("within_minutes"))
        .agg(
            F.count("*").alias("messages"),
            count_where(is_failed()).alias("failed_messages"),
        )
        .withColumn(
            "share_arrived", cumulative_count / F.sum("messages").over(batch_window)
        )
    )


def _build_status_history(purchases: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the messages with historical purchases that were ever pending, treated as received at their event time."""
    history = purchases.withColumns(
        {"from_feed": F.lit(False), "received_at": F.col(EVENT_TIME)}
    )
    feed = messages.withColumn("from_feed", F.lit(True))
    pending_keys = (
        union_all(history, feed)
        .filter(has_status(PENDING) & has_purchase_key())
        .select(*PURCHASE_KEYS)
    )
    return union_all(
        lookup_join(
            history, materialize(pending_keys.distinct()), PURCHASE_KEYS, "left_semi"
        ),
        feed,
    )


def _resolve_pending_purchases(status_history: DataFrame) -> DataFrame:
    """Return each purchase's first pending record with its latest settlement status, or null if unsettled."""
    arrival_order = ("from_feed", "received_at", "message_id")
    first_pending = F.min(
        F.when(
            has_status(PENDING), F.struct(*arrival_order, "region", "purchase_amount")
        )
    )
    last_settlement = F.max(
        F.when(is_settled(), F.struct(*arrival_order, "transaction_status"))
    )
    return (
        status_history.filter(has_purchase_key())
        .groupBy(*PURCHASE_KEYS)
        .agg(
            first_pending.alias("pending"),
            last_settlement["transaction_status"].alias("transaction_status"),
            F.min(F.when(is_settled(), F.col("received_at"))).alias("settled_at"),
            (F.bool_or(is_failed()) & F.bool_or(has_status(SUCCESS))).alias(
                "overturned"
            ),
        )
        .filter(F.col("pending").isNotNull())
        .select("pending.*", "transaction_status", "settled_at", "overturned")
    )


def settlement_outcomes(purchases: DataFrame, messages: DataFrame) -> DataFrame:
    """Summarise outcomes, wait time and open amount per region for purchases that were ever pending.

    ``origin`` is where a purchase was first pending: the historical ``purchases`` or the ``feed``. Rows
    without a user, product or event time are excluded because they can never match a settlement.
    The latest settlement determines the outcome; a purchase that both failed and succeeded is also ``overturned``.
    Wait time is measured to the first settlement, and is 0 if that arrived before the pending message.
    """
    is_open = F.col("settled_at").isNull()
    wait_seconds = (
        F.greatest(F.unix_micros("settled_at") - F.unix_micros("received_at"), F.lit(0))
        / MICROS_PER_SECOND
    )
    return (
        _resolve_pending_purchases(_build_status_history(purchases, messages))
        .withColumn("open_amount", F.when(is_open, F.col("purchase_amount")))
        .groupBy(
            "region",
            F.when(F.col("from_feed"), "feed").otherwise("purchases").alias("origin"),
        )
        .agg(
            F.count("*").alias("pending_purchases"),
            count_where(has_status(SUCCESS)).alias("succeeded"),
            count_where(is_failed()).alias("failed"),
            count_where(is_open).alias("still_open"),
            count_where(F.col("overturned")).alias("overturned"),
            F.avg(F.when(~is_open, wait_seconds)).alias("mean_wait_seconds"),
            finite_sum("open_amount").alias("open_amount"),
        )
    )
