"""User behaviour after a failed transaction: retry recovery, failure bursts and retention.

A single user, such as the guest checkout or a bot, can be a hot key. To avoid sorting all of that
user's rows in one task, these operators split them into time buckets and process each separately.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import (
    HOURS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    interval_index,
    add_minutes,
    purchase_date,
)
from tillwatch.functions.rules import (
    has_purchase_key,
    has_status,
    is_failed,
    is_settled,
)
from tillwatch.functions.stats import count_where, rounded_ratio
from tillwatch.operators.calendar import infer_operating_span
from tillwatch.operators.intervals import filter_timestamped_failures
from tillwatch.operators.joins import split_skewed_keys, union_all
from tillwatch.schema import SUCCESS, EVENT_TIME
from tillwatch.settings import require_positive_int
from tillwatch.workspace import fits_broadcast, materialize

USER_PRODUCT_KEYS = ("user_id", "product_id")


def _bucket_attempts_by_minute(attempts: DataFrame) -> DataFrame:
    """Split the attempts of skewed keys into independent one-minute buckets, aggregating duplicates.

    A bucket depends on later buckets only for their earliest success, so that success is copied into it.
    """
    failed = F.col("failed")
    bucketed_attempts = (
        attempts.groupBy(*USER_PRODUCT_KEYS, EVENT_TIME, "failed", "region")
        .agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount"))
        .withColumn("slice", interval_index(EVENT_TIME, 1))
    )
    lookahead_window = (
        Window.partitionBy(*USER_PRODUCT_KEYS)
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_successes = (
        attempts.groupBy(
            *USER_PRODUCT_KEYS, interval_index(EVENT_TIME, 1).alias("slice")
        )
        .agg(F.min(F.when(~failed, F.col(EVENT_TIME))).alias("first_success"))
        .select(
            *USER_PRODUCT_KEYS,
            "slice",
            F.min("first_success").over(lookahead_window).alias(EVENT_TIME),
            F.lit(False).alias("failed")
        )
    )
    return bucketed_attempts.unionByName(next_successes, allowMissingColumns=True)


def _select_candidate_attempts(purchases: DataFrame, within_minutes: int) -> DataFrame:
    """Select the failures and the successes that could be their retries, using one scan for each.

    With time buckets of ``within_minutes``, a candidate success falls in the same bucket as a failure
    for the same user and product, or in the next one.
    """
    keyed_purchases = purchases.filter(has_purchase_key())
    bucket = interval_index(EVENT_TIME, within_minutes)
    amount = F.col("purchase_amount").alias("amount")
    failures = materialize(
        keyed_purchases.filter(is_failed()).select(
            *USER_PRODUCT_KEYS, EVENT_TIME, "region", amount
        )
    )
    retry_keys = failures.select(
        F.explode(
            F.array(
                F.xxhash64(*USER_PRODUCT_KEYS, bucket),
                F.xxhash64(*USER_PRODUCT_KEYS, bucket + 1),
            )
        ).alias("key")
    )
    if fits_broadcast(retry_keys):
        retry_keys = F.broadcast(retry_keys)
    else:
        # AQE can split a skewed partition only if this side is reshuffled for the join.
        retry_keys = retry_keys.distinct().hint("rebalance")
    successes = keyed_purchases.filter(has_status(SUCCESS)).select(
        *USER_PRODUCT_KEYS, EVENT_TIME
    )
    retries = materialize(
        successes.join(
            retry_keys,
            F.xxhash64(*USER_PRODUCT_KEYS, bucket) == F.col("key"),
            "left_semi",
        )
    )
    attempts = union_all(
        failures.withColumn("failed", F.lit(True)),
        retries.withColumn("failed", F.lit(False)),
    )
    return attempts.withColumn("rows", F.lit(1))


def _compute_time_to_success(attempts: DataFrame) -> DataFrame:
    """Return failures as ``region``, ``rows``, ``amount`` and ``wait``, the microseconds until the next success."""
    failed = F.col("failed")
    non_skewed, skewed = split_skewed_keys(attempts, USER_PRODUCT_KEYS)
    # Sort by descending time, failures first on ties, so a failure's frame only holds strictly later successes.
    lookahead_window = (
        Window.partitionBy(*USER_PRODUCT_KEYS, "slice")
        .orderBy(F.desc(EVENT_TIME), F.desc("failed"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        non_skewed.unionByName(
            _bucket_attempts_by_minute(skewed), allowMissingColumns=True
        )
        .withColumn(
            "next_success",
            F.min(F.when(~failed, F.col(EVENT_TIME))).over(lookahead_window),
        )
        .filter(failed)
        .select(
            "region",
            "rows",
            "amount",
            (F.unix_micros("next_success") - F.unix_micros(EVENT_TIME)).alias("wait"),
        )
    )


def retry_recovery(purchases: DataFrame, within_minutes: int = 60) -> DataFrame:
    """Return failed and recovered counts, mean recovery time and unrecovered amount by region of the failure.

    A failure is recovered by a success for the same user and product, in any region, that is strictly
    later by at most ``within_minutes``. One success can recover multiple failures.
    """
    require_positive_int(within_minutes, "within_minutes")
    is_recovered = F.col("wait") <= within_minutes * MICROS_PER_MINUTE
    recovered_count = F.sum(F.when(is_recovered, F.col("rows")).otherwise(0))
    total_recovery_seconds = F.sum(
        F.when(is_recovered, F.col("wait") / MICROS_PER_SECOND * F.col("rows"))
    )
    return (
        _compute_time_to_success(_select_candidate_attempts(purchases, within_minutes))
        .groupBy("region")
        .agg(
            F.sum("rows").alias("failed_transactions"),
            recovered_count.alias("recovered_transactions"),
            F.try_divide(total_recovery_seconds, recovered_count).alias(
                "mean_recovery_seconds"
            ),
            F.sum(F.when(is_recovered, 0.0).otherwise(F.col("amount"))).alias(
                "unrecovered_amount"
            ),
        )
    )


def find_failure_bursts(
    purchases: DataFrame, gap_minutes: int = 10, min_failures: int = 3
) -> DataFrame:
    """Sessionize each user's failures into bursts of at least ``min_failures``, with gaps of at most ``gap_minutes``.

    Failures in the same ``gap_minutes`` time bucket always belong to the same burst, so each bucket is
    pre-aggregated and only those aggregates are sessionized. Distinct product counts are not additive
    across buckets, so they are computed after each bucket has been assigned to a burst.
    """
    require_positive_int(gap_minutes, "gap_minutes")
    failures = (
        filter_timestamped_failures(purchases)
        .filter(F.col("user_id").isNotNull())
        .withColumn("slice", interval_index(EVENT_TIME, gap_minutes))
    )
    bucket_stats = failures.groupBy("user_id", "slice").agg(
        F.min(EVENT_TIME).alias("first"),
        F.max(EVENT_TIME).alias("last"),
        F.count("*").alias("rows"),
        F.sum("purchase_amount").alias("amount"),
    )

    user_window = Window.partitionBy("user_id").orderBy("slice")
    continues_burst = F.col("first") <= add_minutes(
        F.lag("last").over(user_window), gap_minutes
    )
    burst_window = Window.partitionBy("user_id", "burst_start")
    burst_buckets = (
        bucket_stats.withColumn(
            "opened_at", F.when(continues_burst, None).otherwise(F.col("first"))
        )
        .withColumn("burst_start", F.max("opened_at").over(user_window))
        .select(
            "user_id",
            "slice",
            "burst_start",
            F.max("last").over(burst_window).alias("burst_end"),
            F.sum("rows").over(burst_window).alias("failed_count"),
            F.sum("amount").over(burst_window).alias("failed_amount"),
        )
        .filter(F.col("failed_count") >= min_failures)
    )
    return (
        failures.select("user_id", "slice", "product_id")
        .distinct()
        .join(burst_buckets, ["user_id", "slice"])
        .groupBy("user_id", "burst_start", "burst_end", "failed_count")
        .agg(
            F.count_distinct("product_id").alias("product_count"),
            F.max("failed_amount").alias("failed_amount"),
        )
    )


def compute_retention_after_failure(
    purchases: DataFrame, within_days: int = 7, as_of: date | None = None
) -> DataFrame:
    """Count the buyers who returned within ``within_days``, in cohorts by UTC day and failure experience.

    ``experience`` is ``none_failed``, ``some_failed`` or ``all_failed``; pending attempts are ignored.
    The last ``within_days`` up to ``as_of`` are excluded because their retention window is still open.
    ``as_of`` defaults to the last day with normal traffic. Days before the first such day are also
    excluded, since they can only come from incorrect clocks.
    """
    require_positive_int(within_days, "within_days")
    failed = is_failed()
    experience = F.when(F.bool_and(failed), "all_failed").when(
        F.bool_or(failed), "some_failed"
    )
    next_purchase_date = F.lead("purchase_date").over(
        Window.partitionBy("user_id").orderBy("purchase_date")
    )
    cohorts = materialize(
        purchases.filter(is_settled())
        .dropna(subset=["user_id", EVENT_TIME])
        .groupBy("user_id", purchase_date())
        .agg(experience.otherwise("none_failed").alias("experience"))
        .withColumn(
            "returned", F.datediff(next_purchase_date, "purchase_date") <= within_days
        )
        .groupBy("purchase_date", "experience")
        .agg(
            F.count("*").alias("buyers"),
            count_where(F.col("returned")).alias("returned_buyers"),
        )
    )
    first_day, last_day = (
        F.date_from_unix_date(F.lit(hour // HOURS_PER_DAY))
        for hour in infer_operating_span(purchases)
    )
    cutoff_date = F.date_sub(F.lit(as_of) if as_of else last_day, within_days)
    mature_cohorts = cohorts.filter(
        F.col("purchase_date").between(first_day, cutoff_date)
    )
    return mature_cohorts.withColumn(
        "return_ratio", rounded_ratio(F.col("returned_buyers"), F.col("buyers"))
    )
