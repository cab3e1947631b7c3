"""Root cause analysis for detected outages and for changes in the overall failure ratio."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import epoch_hour, purchase_date
from tillwatch.operators.failures import failure_count_aggs
from tillwatch.operators.intervals import filter_timestamped_failures
from tillwatch.operators.joins import lookup_join, null_safe_join, with_group_aggregates
from tillwatch.schema import EVENT_TIME
from tillwatch.settings import require_positive_int
from tillwatch.workspace import materialize

CAUSE_COLUMNS = ("city", "product_category", "product_id", "user_id")


def _unpivot_cause_columns(
    df: DataFrame, keys: list[str], cause_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``cause_cols`` into rows of ``keys``, ``column_name`` and a string ``value``."""
    stringified = df.select(*keys, *(F.col(name).cast("string") for name in cause_cols))
    return stringified.unpivot(keys, list(cause_cols), "column_name", "value")


def _with_lift(
    causes: DataFrame, purchases: DataFrame, cause_cols: Sequence[str]
) -> DataFrame:
    """Add each top value's share of its region's purchases and its lift. Other values are counted as one group."""
    keys = ["region", "column_name", "top_value"]
    unpivoted = _unpivot_cause_columns(
        purchases, ["region"], cause_cols
    ).withColumnRenamed("value", "top_value")
    top_values = materialize(
        causes.select(*keys, F.lit(True).alias("named")).distinct()
    )
    counts = (
        lookup_join(unpivoted, top_values, keys, "left")
        .groupBy(
            "region",
            "column_name",
            "named",
            F.when(F.col("named"), F.col("top_value")).alias("top_value"),
        )
        .count()
    )
    total_rows = F.sum("count").over(Window.partitionBy("region", "column_name"))
    shares = (
        counts.withColumn("usual_share", F.col("count") / total_rows)
        .filter("named")
        .select(*keys, "usual_share")
    )
    return null_safe_join(causes, shares, keys).withColumn(
        "lift", F.col("top_share") / F.col("usual_share")
    )


def episode_causes(
    purchases: DataFrame, episodes: DataFrame, cause_cols: Sequence[str] = CAUSE_COLUMNS
) -> DataFrame:
    """Return the value with the most failures, as a string, and its failure share per outage and cause column.

    ``episodes`` comes from :func:`tillwatch.operators.intervals.find_failure_episodes`. ``usual_share`` is the
    value's share of all purchases in the region, and ``lift`` is ``top_share / usual_share``. A high share with
    a high lift indicates a likely cause. A lift near 1 only reflects normal traffic and suggests a region-wide issue.
    Null counts as a value. Ties are broken by ascending string order, nulls first.
    """
    episode_keys = ["region", "episode_start", "episode_end"]
    hours = F.explode(
        F.sequence(epoch_hour("episode_start"), epoch_hour("episode_end") - 1)
    )
    failures = filter_timestamped_failures(purchases).withColumn(
        "hour", epoch_hour(EVENT_TIME)
    )
    episode_failures = lookup_join(
        failures,
        materialize(episodes.select(*episode_keys, hours.alias("hour"))),
        ["region", "hour"],
    )
    causes = materialize(
        _unpivot_cause_columns(episode_failures, episode_keys, cause_cols)
        .groupBy(*episode_keys, "column_name", "value")
        .count()
        .groupBy(*episode_keys, "column_name")
        .agg(
            F.count("*").alias("distinct_values"),
            F.min(F.struct((-F.col("count")).alias("most_first"), "value"))[
                "value"
            ].alias("top_value"),
            F.max("count").alias("top_failures"),
            (F.max("count") / F.sum("count")).alias("top_share"),
        )
    )
    return _with_lift(causes, purchases, cause_cols)


def _pair_daily_counts(purchases: DataFrame, days_back: int) -> DataFrame:
    """Pair each region's daily ``rows`` and ``failures`` with those ``days_back`` days earlier; null if absent."""
    shift = F.col("shift")
    counts = {
        "rows": F.col("total_transactions"),
        "failures": F.col("failed_transactions"),
    }
    return (
        purchases.filter(F.col(EVENT_TIME).isNotNull())
        .groupBy(purchase_date(), "region")
        .agg(*failure_count_aggs())
        .withColumn("shift", F.explode(F.lit([0, days_back])))
        .groupBy(F.date_add("purchase_date", shift).alias("purchase_date"), "region")
        .agg(
            *(
                F.sum(F.when(shift == 0, count)).alias(name)
                for name, count in counts.items()
            ),
            *(
                F.sum(F.when(shift > 0, count)).alias(f"{name}_before")
                for name, count in counts.items()
            ),
        )
    )


def decompose_failure_ratio_change(
    purchases: DataFrame, days_back: int = 1
) -> DataFrame:
    """Decompose the change in the overall failure ratio over ``days_back`` UTC days into per-region effects.

    The ratio can rise because regional failure rates rose (``rate_effect``) or because traffic shifted to
    regions with high failure rates (``mix_effect``). Summed over a day's regions, the two effects equal its
    ``overall_change``. A day is omitted if either it or its comparison day has no purchases.
    """
    require_positive_int(days_back, "days_back")
    total_aggs = (
        F.sum(name).alias(f"all_{name}")
        for name in ("rows", "failures", "rows_before", "failures_before")
    )
    daily_counts = with_group_aggregates(
        _pair_daily_counts(purchases, days_back), ["purchase_date"], *total_aggs
    )

    suffixes = ("", "_before")
    weight, prev_weight = (
        F.coalesce(F.col(f"rows{suffix}") / F.col(f"all_rows{suffix}"), F.lit(0.0))
        for suffix in suffixes
    )
    rate, prev_rate = (
        F.col(f"failures{suffix}") / F.col(f"rows{suffix}") for suffix in suffixes
    )
    overall, prev_overall = (
        F.col(f"all_failures{suffix}") / F.col(f"all_rows{suffix}")
        for suffix in suffixes
    )
    # If a region is absent on one of the two days, use its rate from the other day.
    mean_rate = F.coalesce((rate + prev_rate) / 2, rate, prev_rate)
    return daily_counts.dropna(subset=["all_rows", "all_rows_before"]).select(
        "purchase_date",
        "region",
        weight.alias("traffic_share"),
        prev_weight.alias("previous_traffic_share"),
        rate.alias("failed_share"),
        prev_rate.alias("previous_failed_share"),
        (F.coalesce(rate - prev_rate, F.lit(0.0)) * (weight + prev_weight) / 2).alias(
            "rate_effect"
        ),
        ((weight - prev_weight) * (mean_rate - (overall + prev_overall) / 2)).alias(
            "mix_effect"
        ),
        (overall - prev_overall).alias("overall_change"),
    )
