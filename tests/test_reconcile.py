"""Tests for sampling and reconciliation."""

import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import INF, NAN, make_df, purchase
from tests.compare import assert_rows, run_sql, tuples
from tillwatch.operators import reconcile
from tillwatch.operators.sampling import sample_by_hash, stratified_sample
from tillwatch.queries import quality
from tillwatch.sources.dataset import Dataset

STRATA = ["region", "transaction_status"]


def count_occurrences(rows) -> Counter:
    """Count occurrences of each purchase, keyed by ``repr`` so that NaN values compare equal."""
    return Counter(
        repr(row[:3] + (row[3] and row[3].isoformat(),) + row[4:8]) for row in rows
    )


def test_cross_check_metrics_match_returned_rows(spark, data_dir):
    valid_rows = tuples(run_sql(quality.CURATED_PURCHASES_SQL, data_dir))
    result = quality.sample_cross_check(spark, data_dir).toArrow()
    sample = tuples(result)
    assert len(sample) == min(1000, len(valid_rows)) and count_occurrences(
        sample
    ) <= count_occurrences(valid_rows)

    total = math.fsum(row[4] for row in sample)
    failed = sum(row[7] == "Failed" for row in sample)
    assert_rows(
        result.select(range(8, 13)),
        [(len(sample), total, total, failed / len(sample), True) for _ in sample],
    )


@pytest.mark.parametrize("amount", [0.1, 5e-324, 1e300, INF, NAN])
def test_sample_totals_match_for_extreme_amounts(spark, amount):
    sample_df = reconcile.sample_cross_check(
        make_df(spark, [purchase("Failed", amount)] * 5), size=2
    )
    assert repr(sample_df.first()[8:]) == repr((2, 2 * amount, 2 * amount, 1.0, True))


@pytest.mark.parametrize(
    ("first", "second", "agree"),
    [
        (1e9, 1e9 + 0.5, True),
        (1e9, 1e9 + 2, False),
        (NAN, NAN, True),
        (INF, INF, True),
        (NAN, 1.0, False),
        (1.0, INF, False),
    ],
)
def test_totals_agree_handles_tolerance_and_non_finite_values(
    spark, first, second, agree
):
    assert tuples(
        spark.range(1).select(reconcile.totals_agree(F.lit(first), F.lit(second)))
    ) == [(agree,)]


def test_exact_total_uses_decimal_representation_of_each_amount(spark):
    amounts = {"N": [1.005, 2.675, 0.004], "huge": [1e16, 1.0], None: [NAN]}
    rows = [
        purchase(amount=amount, region=region)
        for region, values in amounts.items()
        for amount in values
    ]
    assert_rows(
        reconcile.reconcile_totals(make_df(spark, rows)).drop("total_double"),
        [
            ("N", 3, 0, Decimal("3.69"), True),
            ("huge", 2, 1, Decimal(1), False),
            (None, 1, 1, Decimal(0), False),
        ],
    )


def test_compare_sources_matches_duplicates_one_to_one(spark):
    csv_df = make_df(spark, [purchase(amount=NAN, city=None, time=None)] * 3)
    parquet_df = make_df(
        spark,
        [purchase(amount=NAN, city=city, time=None) for city in ("", None, " ", "A")],
    )
    assert tuples(reconcile.compare_sources(csv_df, parquet_df)) == [
        (None, 3, 4, 2, 1, 2)
    ]


def test_stratified_sample_covers_all_strata_and_weights_sum_to_stratum_size(
    spark, data_dir
):
    valid_rows = tuples(run_sql(quality.CURATED_PURCHASES_SQL, data_dir))
    sample = tuples(quality.stratified_check_sample(spark, data_dir))
    stratum_sizes = Counter((row[5], row[7]) for row in valid_rows)
    assert count_occurrences(sample) <= count_occurrences(valid_rows)
    assert Counter((row[5], row[7], *row[8:]) for row in sample) == {
        (*stratum, size, size / min(25, size)): min(25, size)
        for stratum, size in stratum_sizes.items()
    }


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: stratified_sample(df, STRATA, 5, seed),
        lambda df, seed: sample_by_hash(df, 50, seed),
    ],
)
def test_sample_depends_on_seed_but_not_row_order(spark, awkward_data, draw):
    valid_df = Dataset(spark, awkward_data).valid_purchases()
    sample = count_occurrences(tuples(draw(valid_df, 1)))
    assert (
        count_occurrences(
            tuples(
                draw(valid_df.repartition(7).sortWithinPartitions(F.desc("user_id")), 1)
            )
        )
        == sample
    )
    assert count_occurrences(tuples(draw(valid_df, 2))) != sample


@pytest.mark.parametrize("stratum_rows", [12, 600])
def test_sampling_is_uniform_over_rows_including_duplicates(spark, stratum_rows):
    """One third of each stratum is duplicates of one row. The number sampled must follow a hypergeometric distribution."""
    num_strata = 3000
    sample_size = 4
    num_duplicates = stratum_rows // 3
    position = F.col("id") % stratum_rows
    df = spark.range(num_strata * stratum_rows).select(
        F.floor(F.col("id") / stratum_rows).alias("stratum"),
        F.when(position >= num_duplicates, position).alias("value"),
    )
    sample = tuples(stratified_sample(df, ["stratum"], sample_size))
    sampled_duplicates = Counter(
        stratum for stratum, value, *_ in sample if value is None
    )
    observed = Counter(sampled_duplicates[stratum] for stratum in range(num_strata))
    for k in range(sample_size + 1):
        combinations = math.comb(num_duplicates, k) * math.comb(
            stratum_rows - num_duplicates, sample_size - k
        )
        expected = num_strata * combinations / math.comb(stratum_rows, sample_size)
        assert abs(observed[k] - expected) < 4 * math.sqrt(expected)

    expected = num_strata * sample_size / stratum_rows
    unique_row_counts = Counter(value for _, value, *_ in sample if value is not None)
    assert all(
        abs(unique_row_counts[value] - expected) < 5 * math.sqrt(expected)
        for value in range(num_duplicates, stratum_rows)
    )
