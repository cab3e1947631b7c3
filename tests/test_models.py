"""Evaluate the models on held-out data and on synthetic purchases with injected effects."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import timestamp_at, failed_purchase, make_df, purchase
from tests.compare import assert_rows, run_sql, tuples
from tillwatch.models.anomaly import rank_anomalous_hours
from tillwatch.models.forecast import detect_forecast_breaches, forecast_hourly_load
from tillwatch.models.risk import RiskModel
from tillwatch.queries import models
from tillwatch.queries.sql_parts import (
    FAILED_COUNT,
    HOUR,
    IS_FAILED,
    VALID_PURCHASES,
    VALID_FEED,
)
from tillwatch.sources.dataset import Dataset

WEEK = timedelta(days=7)


def log_loss(failed, probability):
    return -np.mean(np.where(failed, np.log(probability), np.log(1 - probability)))


def area_under_roc(failed, score):
    positives = failed.sum()
    negatives = (~failed).sum()
    return (score.rank()[failed].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def load_settled_purchases(table: str, data_dir: str) -> pd.DataFrame:
    predicate = "transaction_status <> 'Pending' AND isfinite(purchase_amount)"
    return run_sql(
        f"SELECT *, {IS_FAILED} AS failed FROM {table} WHERE {predicate}", data_dir
    ).to_pandas()


def test_risk_model_beats_global_and_regional_baselines_on_feed(spark, sample_data):
    history = load_settled_purchases(VALID_PURCHASES, sample_data)
    feed = load_settled_purchases(VALID_FEED, sample_data)
    predicted = feed.message_id.map(
        dict(tuples(models.failure_risk_model(spark, sample_data)))
    )
    regional_baseline = feed.region.map(history.groupby("region").failed.mean()).fillna(
        history.failed.mean()
    )
    assert log_loss(feed.failed, predicted) < 0.85 * log_loss(
        feed.failed, history.failed.mean()
    )
    assert (
        area_under_roc(feed.failed, predicted)
        > area_under_roc(feed.failed, regional_baseline) + 0.05
    )


def test_saved_model_scores_all_eligible_messages_regardless_of_status(
    spark, awkward_data, tmp_path
):
    dataset = Dataset(spark, awkward_data)
    model = RiskModel.train(dataset.purchases(), str(tmp_path))
    scores = tuples(
        model.score(dataset.feed()).select("message_id", "failure_probability")
    )
    eligible_ids = run_sql(
        f"SELECT message_id FROM {VALID_FEED} WHERE isfinite(purchase_amount)",
        awkward_data,
    )
    assert_rows(eligible_ids, [(message_id,) for message_id, _ in scores])
    assert all(0 < probability < 1 for _, probability in scores)

    relabeled_df = dataset.feed().replace(
        {"Failed": "Pending", "Pending": "Success", "Success": "Failed"}
    )
    assert_rows(
        RiskModel.load(spark, str(tmp_path))
        .score(relabeled_df)
        .select("message_id", "failure_probability"),
        scores,
    )


def test_risk_model_identifies_high_risk_product_and_user(spark, tmp_path):
    history = [
        purchase(
            "Failed" if 0 in (user, product) else "Success", user=user, product=product
        )
        for user in range(30)
        for product in range(30)
    ]
    rows_to_score = [
        purchase(user=user, product=product)
        for user, product in [(1, 1), (99, None), (0, 1), (1, 0)]
    ]
    scored_df = RiskModel.train(make_df(spark, history), str(tmp_path)).score(
        make_df(spark, rows_to_score)
    )
    risk = {
        (user, product): probability
        for user, product, *_, probability in tuples(scored_df)
    }
    assert risk[1, 1] < risk[99, None] < 0.1 and min(risk[0, 1], risk[1, 0]) > 0.5


@pytest.mark.parametrize("history", [[], [failed_purchase()] * 50])
def test_risk_model_handles_empty_or_single_class_history(spark, tmp_path, history):
    model = RiskModel.train(make_df(spark, history), str(tmp_path))
    [(*_, probability)] = tuples(model.score(make_df(spark, [purchase()])))
    assert 0.5 <= probability < 1


def test_forecast_beats_seasonal_naive_and_mean_baselines_on_holdout_week(
    spark, sample_data
):
    hourly = tuples(
        run_sql(
            f"SELECT region, {HOUR}, count(*), {FAILED_COUNT} FROM {VALID_PURCHASES} GROUP BY 1, 2",
            sample_data,
        )
    )
    total_counts = Counter({(region, hour): total for region, hour, total, _ in hourly})
    failed_counts = Counter(
        {(region, hour): failures for region, hour, _, failures in hourly}
    )
    hourly_mean = Counter()
    for (region, hour), total in total_counts.items():
        if hour and models.FORECAST_START - 4 * WEEK <= hour < models.FORECAST_START:
            hourly_mean[region] += total / 672

    forecast = {
        row[:2]: row[2:]
        for row in tuples(models.hourly_load_forecast(spark, sample_data))
    }

    def squared_error(predict):
        return sum(
            (predict(region, hour) - total_counts[region, hour]) ** 2
            for region, hour in forecast
        )

    error = squared_error(lambda region, hour: forecast[region, hour][0])
    assert error < 0.5 * squared_error(
        lambda region, hour: total_counts[region, hour - WEEK]
    )
    assert error < 0.75 * squared_error(lambda region, hour: hourly_mean[region])
    predicted_failures = sum(failures for _, failures in forecast.values())
    assert predicted_failures == pytest.approx(
        sum(failed_counts[key] for key in forecast), rel=0.2
    )


def test_forecast_has_valid_row_for_every_known_region_and_hour(spark, data_dir):
    statement = f"SELECT DISTINCT region FROM {VALID_PURCHASES} WHERE region IS NOT NULL AND transaction_datetime < '2024-03-25'"
    hours = [models.FORECAST_START + timedelta(hours=hour) for hour in range(168)]
    forecast = models.hourly_load_forecast(spark, data_dir).toArrow()
    regions = tuples(run_sql(statement, data_dir))
    assert_rows(
        forecast.select([0, 1]),
        [(*region, hour) for region in regions for hour in hours],
    )
    assert all(
        0 <= failures <= transactions < np.inf
        for *_, transactions, failures in tuples(forecast)
    )


def test_forecast_learns_weekly_seasonality_and_ignores_future_rows_and_outliers(spark):
    start = timestamp_at(days=28)
    history = [
        purchase(time=timestamp_at(days=day, hours=9))
        for day in range(28)
        for _ in range(30 if day % 7 == 0 else 20)
    ]
    stale_row = purchase(time=timestamp_at(days=-900), region="Closed")

    def forecast_active_hours(rows):
        forecast_df = forecast_hourly_load(make_df(spark, rows), start).filter(
            F.col("expected_transactions") > 0
        )
        return {hour: transactions for _, hour, transactions, _ in tuples(forecast_df)}

    expected = {
        timestamp_at(days=28 + day, hours=9): 30 if day == 0 else 20 for day in range(7)
    }
    assert forecast_active_hours(
        [
            *history,
            stale_row,
            failed_purchase(start),
            failed_purchase(start, region="New"),
        ]
    ) == pytest.approx(expected)
    assert forecast_active_hours(history + [history[-1]] * 5000) == pytest.approx(
        expected, rel=0.01
    )


def make_steady_traffic(spark, rates_by_region: dict[str, str], days: int):
    """Generate purchases from midnight with 20% failures. Hourly rates are SQL expressions over ``day`` and ``hour``."""
    hours_df = spark.range(24 * days).selectExpr("id AS hour", "id DIV 24 AS day")
    rates = F.array(
        *(
            F.expr(f"struct('{region}' AS region, int({rate}) AS n)")
            for region, rate in rates_by_region.items()
        )
    )
    exploded_df = hours_df.select("hour", F.inline(rates)).select(
        "*", F.posexplode(F.array_repeat(F.lit(0), F.col("n")))
    )
    return exploded_df.select(
        "region",
        F.timestamp_seconds(
            int(timestamp_at().timestamp()) + 3600 * F.col("hour")
        ).alias("transaction_datetime"),
        F.when(F.col("pos") % 5 == 0, "Failed")
        .otherwise("Success")
        .alias("transaction_status"),
        F.lit(10.0).alias("purchase_amount"),
    )


def test_forecast_tracks_level_shifts_and_seasonality_but_ignores_transient_anomalies(
    spark,
):
    rates = {
        "steady": "50",
        "a week old": "if(day >= 21, 200, 0)",
        "three days old": "if(day >= 25, 100, 0)",
        "tripled": "if(day >= 18, 150, 50)",
        "flooded": "if(hour = 24 * 27 + 9, 50000, 50)",
        "blacked out": "if(day = 26, 0, 50)",
        "market day": "if(day % 7 = 2, 200, 50)",
        "shut down": "if(day < 20, 50, 0)",
    }
    purchases_df = make_steady_traffic(spark, rates, days=35)
    start = timestamp_at(days=28)
    actual = Counter(
        tuples(
            purchases_df.filter(F.col("transaction_datetime") >= start).select(
                purchases_df.columns[:2]
            )
        )
    )
    forecast = tuples(forecast_hourly_load(purchases_df, start))
    assert len(forecast) == 168 * len(rates)
    for region, hour, transactions, failures in forecast:
        expected = (actual[region, hour], actual[region, hour] / 5)
        assert (transactions, failures) == pytest.approx(
            expected, rel=0.08, abs=0.01
        ), region


def test_forecast_uses_history_older_than_four_weeks(spark):
    forecast_df = forecast_hourly_load(
        make_steady_traffic(spark, {"N": "20"}, days=14), timestamp_at(days=70)
    )
    assert [row[2] for row in tuples(forecast_df)] == pytest.approx([20] * 168)


def test_future_dated_rows_do_not_trigger_slump_breaches(spark):
    purchases_df = make_steady_traffic(spark, {"N": "50"}, days=30)
    start = timestamp_at(days=28)
    forecast_df = forecast_hourly_load(purchases_df, start)
    holdout_df = purchases_df.filter(F.col("transaction_datetime") >= start)
    future_df = make_df(
        spark, [purchase(time=timestamp_at(days=days)) for days in (30.5, 33, 900)]
    ).select(*holdout_df.columns)
    assert (
        tuples(detect_forecast_breaches(forecast_df, holdout_df.union(future_df))) == []
    )
    assert (
        tuples(
            detect_forecast_breaches(
                forecast_df, holdout_df, as_of=timestamp_at(days=31)
            ).select("breach")
        )
        == [("slump",)] * 24
    )


@pytest.mark.parametrize(
    ("days", "others", "dark"),
    [(28, {"S": "100"}, (300, 329)), (28, {"S": "100"}, (662, 671)), (7, {}, (48, 77))],
)
def test_outage_is_flagged_regardless_of_duration(spark, days, others, dark):
    purchases_df = make_steady_traffic(
        spark,
        {"N": f"if(hour BETWEEN {dark[0]} AND {dark[1]}, 0, 100)", **others},
        days,
    )
    out_of_range_df = make_df(
        spark,
        [purchase(time=timestamp_at(days=-8_800))] * 100
        + [purchase(time=timestamp_at(days=40), region="X")],
    )
    ranked = (
        rank_anomalous_hours(
            purchases_df.union(out_of_range_df.select(*purchases_df.columns))
        )
        .toArrow()
        .to_pandas()
    )
    flagged = ranked[ranked.is_anomaly & (ranked.bucket_start >= timestamp_at())]
    assert sorted(flagged.bucket_start) == [
        timestamp_at(hours=hour) for hour in range(dark[0], dark[1] + 1)
    ]
    assert len(ranked) == 24 * days * (1 + len(others)) + 2


def test_outage_is_flagged_despite_later_twentyfold_traffic_growth(spark):
    purchases_df = make_steady_traffic(
        spark,
        {"N": "if(hour BETWEEN 100 AND 109, 0, 50)", "S": "if(day < 14, 0, 950)"},
        28,
    )
    ranked = rank_anomalous_hours(purchases_df).toArrow().to_pandas()
    assert sorted(ranked[ranked.is_anomaly].bucket_start) == [
        timestamp_at(hours=hour) for hour in range(100, 110)
    ]
    assert len(ranked) == 24 * (28 + 14)


@pytest.mark.parametrize("start", [datetime(2024, 3, 25), timestamp_at(30)])
def test_forecast_must_start_on_a_utc_hour(spark, start):
    with pytest.raises(ValueError, match="whole UTC hour"):
        forecast_hourly_load(make_df(spark, []), start)


def test_detects_injected_breaches_and_skips_incomplete_hours(spark):
    def make_morning_rows(day, total=40, failed=8):
        return [
            purchase(
                "Failed" if i < failed else "Success",
                time=timestamp_at(days=day, hours=9),
            )
            for i in range(total)
        ]

    history = [row for day in range(28) for row in make_morning_rows(day)]
    holdout = (
        make_morning_rows(28, failed=36)
        + make_morning_rows(29, total=120)
        + make_morning_rows(31, 55, 14)
        + make_morning_rows(32, 1, 0)
    )
    holdout += [failed_purchase(timestamp_at(days=29, hours=3))] * 2
    breaches_df = detect_forecast_breaches(
        forecast_hourly_load(make_df(spark, history), timestamp_at(days=28)),
        make_df(spark, holdout),
    )
    assert_rows(
        breaches_df.select(
            "bucket_start", "total_transactions", "failed_transactions", "breach"
        ),
        [
            (timestamp_at(days=28, hours=9), 40, 36, "failures"),
            (timestamp_at(days=29, hours=9), 120, 8, "surge"),
            (timestamp_at(days=30, hours=9), 0, 0, "slump"),
        ],
    )


def test_breaches_are_rare_and_report_actual_counts(spark, data_dir):
    hourly = tuples(
        run_sql(
            f"SELECT region, {HOUR}, count(*), {FAILED_COUNT} FROM {VALID_PURCHASES} GROUP BY 1, 2",
            data_dir,
        )
    )
    actual = {row[:2]: row[2:] for row in hourly}
    breaches = tuples(models.forecast_breaches(spark, data_dir))
    assert len(breaches) <= 0.01 * len(actual)
    assert all(row[4:6] == actual.get(row[:2], (0, 0)) for row in breaches)


def test_injected_anomalies_rank_first_with_correct_main_signal(spark):
    rng = random.Random(11)
    injected = {
        40: ("failed", {"failed": 0.9}),
        85: ("rejected", {"rejected": 0.5}),
        130: ("pending", {"pending": 0.7}),
        180: ("amount", {"scale": 0.02}),
        220: ("volume", {"volume": 100}),
        279: ("volume", {"volume": 0}),
    }

    def make_hour_rows(
        hour, volume=1, scale=1.0, failed=0.2, pending=0.05, rejected=0.03
    ):
        weights = {
            "Failed": failed,
            "Pending": pending,
            "oops": rejected,
            "Success": 1 - failed - pending - rejected,
        }
        row_count = volume * sum(
            rng.random() < 0.1 for _ in range(600 if hour % 24 >= 8 else 150)
        )
        statuses = rng.choices(list(weights), list(weights.values()), k=row_count)
        return [
            purchase(status, scale * rng.lognormvariate(3, 1), timestamp_at(hours=hour))
            for status in statuses
        ]

    rows = [
        row
        for hour in range(336)
        for row in make_hour_rows(hour, **injected.get(hour, ("", {}))[1])
    ]
    high_failure_rows = [
        row | {"region": None}
        for hour in range(336)
        for row in make_hour_rows(hour, failed=0.9)
    ]
    ranked = (
        rank_anomalous_hours(make_df(spark, rows + high_failure_rows))
        .toArrow()
        .to_pandas()
    )

    top_anomalies = ranked[
        (ranked.region == "N") & (ranked.anomaly_rank <= len(injected))
    ]
    assert dict(
        zip(top_anomalies.bucket_start, top_anomalies.main_signal, strict=True)
    ) == {timestamp_at(hours=hour): signal for hour, (signal, _) in injected.items()}
    assert (
        top_anomalies.is_anomaly.all() and ranked.is_anomaly.sum() <= len(injected) + 2
    )


def test_every_timestamped_row_is_counted_in_one_ranked_hour(spark, data_dir):
    ranked = models.interval_anomaly_model(spark, data_dir).toArrow().to_pandas()
    [(timestamped_count,)] = tuples(
        run_sql("SELECT count(transaction_datetime) FROM purchases", data_dir)
    )
    assert ranked.input_rows.sum() == timestamped_count
    assert (
        np.isfinite(ranked.anomaly_score).all()
        and not ranked.duplicated(["region", "bucket_start"]).any()
    )
    for _, hours in ranked.sort_values("anomaly_rank").groupby("region", dropna=False):
        assert list(hours.anomaly_rank) == list(range(1, len(hours) + 1))
        assert hours.anomaly_score.is_monotonic_decreasing
