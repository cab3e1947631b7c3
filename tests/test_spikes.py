"""Tests for the spike detectors."""

import random
from statistics import mean, stdev

import pyarrow as pa
import pytest

from tests.builders import INF, NAN, timestamp_at, make_df, purchase
from tests.compare import assert_rows, tuples
from tillwatch.operators import hourly_spikes, spikes


def make_ratios_df(spark, values):
    return spark.createDataFrame(
        pa.table({"failed_ratio": pa.array(values, pa.float64())})
    )


def collect_flagged_ratios(result_df):
    return sorted(ratio for (ratio,) in tuples(result_df.select("failed_ratio")))


def make_hourly_counts_df(spark, counts_by_region: dict):
    rows = [
        {
            "region": region,
            "bucket_start": timestamp_at(hours=hour),
            "failed_count": failed,
        }
        for region, counts in counts_by_region.items()
        for hour, failed in enumerate(counts)
        if failed
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_threshold_is_inclusive_and_excludes_nulls(spark):
    assert collect_flagged_ratios(
        spikes.filter_above_threshold(make_ratios_df(spark, [0.8499, 0.85, None]), 0.85)
    ) == [0.85]


@pytest.mark.parametrize(
    ("values", "multiplier", "expected"),
    [
        ([0.1, 0.2, 0.3, 0.9, None], 1.4, [0.9]),
        ([0.1, 0.2, 0.3, 0.9], 1.5, []),
        ([0.1, 0.2, 0.3], 1.0, [0.3]),
        ([0.1, 0.1, 0.1], 2.5, [0.1, 0.1, 0.1]),
        ([0.4], 2.5, [0.4]),
        ([None], 0.0, []),
        ([], 2.5, []),
    ],
)
def test_stddev_detector(spark, values, multiplier, expected):
    assert (
        collect_flagged_ratios(
            spikes.filter_above_stddev(make_ratios_df(spark, values), multiplier)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("percentile", "expected"),
    [(0, [0.1, 0.3, 0.3, 0.9]), (75, [0.3, 0.3, 0.9]), (100, [0.9])],
)
def test_percentile_detector_flags_ties_together(spark, percentile, expected):
    assert (
        collect_flagged_ratios(
            spikes.filter_above_percentile(
                make_ratios_df(spark, [0.3, 0.9, None, 0.1, 0.3]), percentile
            )
        )
        == expected
    )


def test_percentile_rank_error_is_bounded_on_large_input(spark):
    df = spark.range(1_000_000, numPartitions=16).withColumnRenamed(
        "id", "failed_ratio"
    )
    assert spikes.filter_above_percentile(df, 95).count() == pytest.approx(
        50_000, abs=1000
    )


@pytest.mark.parametrize("percentile", [-1, 100.5, NAN])
def test_out_of_range_percentile_is_rejected(spark, percentile):
    with pytest.raises(ValueError, match="percentile"):
        spikes.filter_above_percentile(make_ratios_df(spark, [0.5]), percentile)


def test_amount_outliers_include_all_large_equal_amounts_and_exclude_non_finite(spark):
    rows = [
        purchase(amount=amount, category=None)
        for amount in [123456789012.1] * 7 + [NAN, INF]
    ]
    outliers_df = spikes.amount_outliers(make_df(spark, rows), 2.5)
    assert_rows(
        outliers_df.select("purchase_amount", "upper_bound"),
        [(123456789012.1, 123456789012.1)] * 7,
    )


def test_trailing_baseline_zero_fills_missing_hours_and_stays_exact_for_large_counts(
    spark,
):
    counts = {
        None: [5, *[0] * 23, 1, 1],
        "busy": [10**11 + hour % 2 for hour in range(30)],
    }
    expected = []
    for region, series in counts.items():
        for hour, failed in enumerate(series):
            baseline = ([0] * 24 + series[:hour])[-24:]
            upper_bound = mean(baseline) + 2.5 * stdev(baseline)
            if failed:
                expected.append(
                    (
                        region,
                        timestamp_at(hours=hour),
                        failed,
                        float(mean(baseline)),
                        upper_bound,
                        failed >= upper_bound,
                    )
                )
    assert_rows(
        hourly_spikes.detect_spikes_trailing(make_hourly_counts_df(spark, counts), 2.5),
        expected,
    )


def reference_sigma_clip(region, counts):
    remaining = dict(enumerate(counts))
    iteration = 0
    while len(set(remaining.values())) > 1:
        iteration += 1
        upper_bound = mean(remaining.values()) + 2.5 * stdev(remaining.values())
        spike_hours = [
            hour for hour, failed in remaining.items() if failed >= upper_bound - 1e-9
        ]
        if not spike_hours:
            return
        for hour in spike_hours:
            yield region, timestamp_at(hours=hour), remaining.pop(
                hour
            ), iteration, upper_bound


def test_sigma_clipping_matches_iterative_reference(spark):
    rng = random.Random(5)
    counts = {
        f"random {i}": [int(rng.paretovariate(0.8)) for _ in range(80)]
        for i in range(20)
    }
    counts[None] = [1] * 30 + [3**power for power in range(1, 30)]
    counts |= {"flat": [4] * 20, "single": [9], "calm": [1, 2, 3]}
    expected = [
        row
        for region, series in counts.items()
        for row in reference_sigma_clip(region, series)
    ]
    assert max(iteration for *_, iteration, _ in expected) > 20
    assert_rows(
        hourly_spikes.detect_spikes_sigma_clipped(
            make_hourly_counts_df(spark, counts), 2.5
        ),
        expected,
    )


def test_significant_spike_requires_high_ratio_and_sufficient_sample_size(spark):
    def collect_significant_spikes(counts):
        failed, total = zip(*counts.values(), strict=True)
        groups = pa.table(
            {
                "city": list(counts),
                "failed_transactions": failed,
                "total_transactions": total,
            }
        )
        return tuples(
            spikes.detect_significant_spikes(spark.createDataFrame(groups)).select(
                "city", "ratio_floor"
            )
        )

    counts = {
        "usual": (20_000, 100_000),
        "slightly worse": (2500, 10_000),
        "tiny": (2, 2),
        "down": (27, 27),
    }
    assert collect_significant_spikes(counts) == [("down", 0.75)]
    assert collect_significant_spikes({"never fails": (0, 10)}) == []
