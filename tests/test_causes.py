"""Tests for root cause analysis of failure episodes, failure ratio decomposition and source drift."""

import pytest

from tests.builders import (
    timestamp_at,
    make_edge_case_purchases,
    failed_purchase,
    make_df,
    purchase,
)
from tests.compare import assert_rows, tuples
from tillwatch.operators.causes import episode_causes, decompose_failure_ratio_change
from tillwatch.operators.drift import compute_source_drift
from tillwatch.operators.intervals import find_failure_episodes


def test_identifies_user_failing_on_many_products_as_cause(spark):
    user_failures = [
        failed_purchase(timestamp_at(10 * product), user=7, product=product, city=None)
        for product in range(9)
    ]
    df = make_df(
        spark,
        [
            *user_failures,
            failed_purchase(timestamp_at(119), user=8),
            failed_purchase(timestamp_at(61), user=9),
            failed_purchase(timestamp_at(120), user=7),
        ],
    )
    causes = episode_causes(df, find_failure_episodes(df, 0.85))
    assert tuples(
        causes.select("region", "episode_start", "episode_end").distinct()
    ) == [("N", timestamp_at(0), timestamp_at(120))]
    assert_rows(
        causes.drop("region", "episode_start", "episode_end"),
        [
            ("city", 2, None, 9, 9 / 11, 9 / 12, 12 / 11),
            ("product_category", 1, "Books", 11, 1.0, 1.0, 1.0),
            ("product_id", 9, "1", 3, 3 / 11, 4 / 12, 9 / 11),
            ("user_id", 3, "7", 9, 9 / 11, 10 / 12, 54 / 55),
        ],
    )


def test_lift_distinguishes_cause_from_frequent_user(spark):
    baseline_rows = [
        purchase(time=timestamp_at(days=-1), user=i % 2 * i, product=i + 100)
        for i in range(90)
    ]
    df = make_df(
        spark,
        baseline_rows + [failed_purchase(user=i % 2 * i, product=5) for i in range(10)],
    )
    causes = episode_causes(
        df, find_failure_episodes(df, 0.85), ["user_id", "product_id"]
    )
    assert_rows(
        causes.select("column_name", "top_value", "lift"),
        [("user_id", "0", 1.0), ("product_id", "5", 10.0)],
    )


def test_decomposition_separates_mix_effect_from_rate_effect(spark):
    def make_daily_purchases(day, region, indices, failed_count):
        return [
            purchase(
                "Failed" if i < failed_count else "Success",
                1.0,
                timestamp_at(days=day),
                region=region,
            )
            for i in indices
        ]

    rows = make_daily_purchases(0, "good", range(30), 0) + make_daily_purchases(
        0, "bad", range(10), 5
    )
    rows += make_daily_purchases(1, "good", range(10), 0) + make_daily_purchases(
        1, "bad", range(30), 15
    )
    rows += make_daily_purchases(2, "good", range(10), 4) + make_daily_purchases(
        2, "bad", range(30), 15
    )
    effects = (
        decompose_failure_ratio_change(make_df(spark, rows))
        .groupBy("purchase_date")
        .sum("rate_effect", "mix_effect")
    )
    assert_rows(
        effects,
        [
            (timestamp_at(days=1).date(), 0.0, 0.25),
            (timestamp_at(days=2).date(), 0.1, 0.0),
        ],
    )


@pytest.mark.parametrize("days_back", [1, 2])
def test_effects_sum_to_overall_change_when_regions_differ_between_days(
    spark, days_back
):
    changes = (
        decompose_failure_ratio_change(
            make_df(spark, make_edge_case_purchases(150, seed=4)), days_back
        )
        .toArrow()
        .to_pandas()
    )
    assert (
        changes.failed_share.isna().any() or changes.previous_failed_share.isna().any()
    )
    for _, day in changes.groupby("purchase_date"):
        assert day.rate_effect.sum() + day.mix_effect.sum() == pytest.approx(
            day.overall_change.iloc[0]
        )


def test_drift_is_detected_only_in_affected_feature(spark):
    baseline_rows = [
        purchase(amount=2.5 + i % 4, time=timestamp_at(hours=i % 3), city="AB"[i % 2])
        for i in range(12)
    ]
    sources = {
        "same mix": baseline_rows * 2,
        "in cents": [
            row | {"purchase_amount": 100 * row["purchase_amount"]}
            for row in baseline_rows
        ],
        "half without city": baseline_rows
        + [row | {"city": None} for row in baseline_rows],
        "empty": [],
    }
    drift = compute_source_drift(
        make_df(spark, baseline_rows),
        {name: make_df(spark, rows) for name, rows in sources.items()},
    ).toArrow()
    assert drift.num_rows == 3 * 6
    assert {row[:2]: row[2:] for row in tuples(drift) if row[3] > 0} == {
        ("in cents", "amount_band"): (12, 1.0, "1", 0.5, 0.0),
        ("half without city", "city"): (24, 0.5, None, 0.0, 0.5),
    }
