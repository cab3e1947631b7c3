"""Tests for feed arrival delays and settlement outcomes."""

from tests.builders import (
    FEED_ARROW_SCHEMA,
    NAN,
    timestamp_at,
    failed_purchase,
    make_df,
    feed_message,
    purchase,
)
from tests.compare import assert_rows
from tillwatch.operators.delivery import summarize_arrival_delays, settlement_outcomes


def feed(spark, deliveries):
    return make_df(
        spark,
        [
            feed_message(message_id, *delivery)
            for message_id, delivery in enumerate(deliveries)
        ],
        FEED_ARROW_SCHEMA,
    )


def test_delay_is_assigned_to_smallest_matching_bucket(spark):
    deliveries = [
        (timestamp_at(-1), purchase()),
        (timestamp_at(10), failed_purchase()),
        (timestamp_at(10, microseconds=1), purchase()),
    ]
    deliveries += [
        (timestamp_at(days=30), failed_purchase()),
        (timestamp_at(5), purchase(time=None)),
    ]
    assert_rows(
        summarize_arrival_delays(feed(spark, deliveries), [60, 0, 10]),
        [
            (1, 0, 1, 0, 0.25),
            (1, 10, 1, 1, 0.5),
            (1, 60, 1, 0, 0.75),
            (1, None, 1, 1, 1.0),
        ],
    )


def test_pending_purchases_are_counted_once_by_latest_settlement(spark):
    status_histories = [
        [(0, "Pending"), (5, "Pending"), (10, "Success"), (20, "Pending")],
        [(0, "Pending"), (20, "Success"), (20, "Failed")],
        [(0, "Success"), (5, "Pending")],
        [(0, "Pending")],
        [(0, "Failed")],
    ]
    deliveries = [
        (timestamp_at(minute), purchase(status, user=user))
        for user, events in enumerate(status_histories)
        for minute, status in events
    ]
    deliveries += [
        (timestamp_at(0), purchase("Pending", user=None)),
        (timestamp_at(0), purchase("Pending", NAN, user=9, region=None)),
    ]
    assert_rows(
        settlement_outcomes(make_df(spark, []), feed(spark, deliveries)),
        [
            ("N", "feed", 4, 2, 1, 1, 1, 600.0, 10.0),
            (None, "feed", 1, 0, 0, 1, 0, None, 0.0),
        ],
    )


def test_settlements_match_across_history_and_feed_in_both_directions(spark):
    history_rows = [purchase("Pending", user=1)] * 2 + [
        purchase("Pending", 7.0, user=2),
        purchase(user=3),
        purchase(user=4),
    ]
    deliveries = [
        (timestamp_at(5), purchase("Pending", user=1)),
        (timestamp_at(10), failed_purchase(user=1)),
        (timestamp_at(9), purchase("Pending", user=3)),
    ]
    assert_rows(
        settlement_outcomes(make_df(spark, history_rows), feed(spark, deliveries)),
        [
            ("N", "purchases", 2, 0, 1, 1, 0, 600.0, 7.0),
            ("N", "feed", 1, 1, 0, 0, 0, 0.0, 0.0),
        ],
    )
