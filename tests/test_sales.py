"""Check sales metrics and failure ratios against hand-calculated results."""

from datetime import date

from tests.builders import NAN, timestamp_at, failed_purchase, make_df, purchase
from tests.compare import assert_rows, tuples
from tillwatch.operators import failures, sales


def test_null_and_empty_regions_are_separate_groups_and_nan_propagates(spark):
    df = make_df(
        spark,
        [
            purchase(region=None),
            failed_purchase(region=""),
            purchase(),
            purchase(amount=NAN),
        ],
    )
    assert_rows(sales.sales_by_region(df), [(None, 10.0), ("", 10.0), ("N", NAN)])
    assert_rows(sales.grand_total(df), [(NAN,)])


def test_status_share_includes_null_status_for_unvalidated_rows(spark):
    df = make_df(spark, [purchase(None), *[purchase()] * 3])
    assert_rows(sales.status_share(df), [(None, 0.25), ("Success", 0.75)])


def test_top_products_rank_by_units_then_revenue_then_product(spark):
    rows = [purchase(product=1, category=name) for name in ("b", "B", None)]
    rows += [
        purchase(product=None),
        purchase(product=5, amount=NAN),
        purchase(product=6, amount=99.0),
    ]
    rows += [purchase(product=9, amount=1.0)] * 2
    top_df = sales.top_products(make_df(spark, rows), limit=6).select(
        "product_id", "product_category"
    )
    assert tuples(top_df) == [
        (9, "Books"),
        (5, "Books"),
        (6, "Books"),
        (None, "Books"),
        (1, None),
        (1, "B"),
    ]


def test_revenue_share_denominator_includes_all_regional_sales(spark):
    rows = [purchase(region=None, product=product) for product in (1, 1, 1, 2)]
    assert tuples(sales.top_products_by_region(make_df(spark, rows), limit=1)) == [
        (None, 1, 1, "Books", 3, 30.0, 0.75)
    ]


def test_grain_distinguishes_null_groups_from_subtotals(spark):
    rollup_df = sales.sales_rollup(
        make_df(spark, [failed_purchase(region=None, city=None)])
    )
    assert_rows(
        rollup_df,
        [
            (grain, None, None, 1, 10.0, 0.0, 1.0, 0.0)
            for grain in ("city", "region", "total")
        ],
    )


def test_local_day_spans_23_hours_at_dst_start(spark):
    start = timestamp_at(days=1, hours=6)
    end = timestamp_at(days=2, hours=5)
    times = [
        start - start.resolution,
        start,
        end - end.resolution,
        end,
        timestamp_at(days=4, hours=12),
        None,
    ]
    daily_df = sales.compute_local_day_sales(
        make_df(spark, [purchase(time=time) for time in times]), "America/Chicago"
    )
    assert_rows(
        daily_df.select("local_date", "total_sales", "previous_day_sales"),
        [
            (date(2024, 3, 9), 10.0, None),
            (date(2024, 3, 10), 20.0, 10.0),
            (date(2024, 3, 11), 10.0, 20.0),
            (date(2024, 3, 13), 10.0, None),
        ],
    )


def test_failed_ratio_rounds_half_up(spark):
    df = make_df(spark, [failed_purchase()] * 57 + [purchase()] * 743)
    assert tuples(failures.failed_ratio_by_region(df)) == [("N", 800, 57, 0.0713)]


def test_null_region_reports_failures_only_when_null_safe(spark):
    df = make_df(
        spark, [failed_purchase(region=None), purchase(region=None), purchase()]
    )
    assert_rows(
        failures.failed_ratio_by_region(df), [(None, 2, 0, 0.0), ("N", 1, 0, 0.0)]
    )
    assert_rows(
        failures.failed_ratio_by_region(df, null_safe=True),
        [(None, 2, 1, 0.5), ("N", 1, 0, 0.0)],
    )


def test_net_sales_deduct_each_row_at_most_once(spark):
    rows = (
        [purchase(amount=1.0)] * 3
        + [purchase("Failed", 10.0)] * 2
        + [purchase("Pending", 100.0)]
    )
    assert tuples(
        sales.compute_net_sales(make_df(spark, [*rows, purchase(amount=NAN)]))
    ) == [("N", 123, 12, 10, 100, 1)]
