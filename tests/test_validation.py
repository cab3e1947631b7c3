"""Tests for validation rules and data quality reports, using hand-computed expected results."""

from datetime import date

import pyarrow as pa
import pytest

from tests.builders import INF, NAN, timestamp_at, make_df, purchase, write_parquet
from tests.compare import assert_rows, tuples
from tillwatch.functions.rules import validation_outcome
from tillwatch.operators import quality, validation
from tillwatch.schema import check_types
from tillwatch.sources.readers import read_parquet

OUTCOME_CASES = [
    ("Success", 0.01, "curated"),
    ("Failed", NAN, "curated"),
    ("Pending", INF, "curated"),
    ("Success", 0.0, "rejected"),
    ("Success", -0.0, "rejected"),
    ("Success", -INF, "rejected"),
    ("Success", None, "rejected"),
    ("failed", 5.0, "rejected"),
    ("Failed ", NAN, "rejected"),
    ("", 5.0, "rejected"),
    ("Timeout", -1.0, "rejected"),
    (None, 0.0, "rejected"),
    (None, None, "rejected"),
    (None, 5.0, "indeterminate"),
    (None, NAN, "indeterminate"),
]


def test_split_routes_each_row_to_exactly_one_output(spark):
    df = make_df(
        spark, [purchase(status, amount) for status, amount, _ in OUTCOME_CASES]
    )
    assert_rows(
        df.select("transaction_status", "purchase_amount", validation_outcome()),
        OUTCOME_CASES,
    )
    for name, split_df in zip(
        ("curated", "rejected", "indeterminate"), validation.split(df), strict=True
    ):
        expected = [
            (status, amount)
            for status, amount, outcome in OUTCOME_CASES
            if outcome == name
        ]
        assert_rows(split_df.select("transaction_status", "purchase_amount"), expected)
    assert tuples(validation.count_validation_outcomes(df)) == [(15, 3, 10, 2)]


def test_only_status_and_amount_are_validated(spark):
    sparse_row = purchase(
        time=None, user=None, product=None, category=None, region=None, city=None
    )
    assert validation.split(make_df(spark, [sparse_row, sparse_row])).valid.count() == 2


def test_predicate_pushdown_keeps_nan_when_row_group_statistics_are_negative(
    spark, tmp_path
):
    path = write_parquet(
        tmp_path / "in.parquet",
        [purchase(amount=-1.0), purchase(amount=NAN), purchase(None, NAN)],
    )
    splits = validation.split(read_parquet(spark, path))
    assert [split_df.count() for split_df in splits] == [1, 1, 1]


def test_rejection_reasons_report_status_and_amount_violations(spark):
    rows = [
        purchase("oops", NAN),
        purchase("oops", -2.0),
        purchase(None, None),
        purchase(amount=0.0),
    ]
    assert_rows(
        validation.count_rejection_reasons(
            make_df(spark, [*rows, purchase(amount=-0.0), purchase()])
        ),
        [
            ("oops", "none", True, 1),
            ("oops", "negative", True, 1),
            (None, "missing", False, 1),
            ("Success", "zero", False, 2),
        ],
    )


def test_only_ascii_case_and_spaces_are_repaired(spark):
    # Synthetic corrupt values: a no-break space, a tab, a Cyrillic i, and letters that uppercase to S and I.
    unrepairable = [
        "Success\u00a0",
        "\tFailed",
        "Fa\u0456led",
        "\u017fuccess",
        "Pend\u0131ng",
        "OK",
        "",
    ]
    rows = [
        *map(purchase, [" fAILED  ", "PENDING", "Success", None, *unrepairable]),
        purchase("failed", 0.0),
    ]
    result = validation.repair_statuses(make_df(spark, rows))
    assert_rows(
        result.repaired.select("transaction_status", "original_status"),
        [("Failed", " fAILED  "), ("Pending", "PENDING")],
    )
    assert_rows(
        result.still_rejected.select("transaction_status"),
        [(status,) for status in [*unrepairable, "failed"]],
    )


def test_quality_report_detects_schema_drift_in_dataframe_built_without_reader(spark):
    drifted_df = spark.createDataFrame(
        pa.table(
            {"user_id": ["", None], "purchase_amount": [NAN, 1.0], "extra": [1, 2]}
        )
    )
    report = {
        name: tuple(rest) for name, *rest in tuples(quality.quality_report(drifted_df))
    }
    assert len(report) == 8
    assert report["user_id"] == (2, 1, "bigint", "string", False)
    assert report["purchase_amount"] == (2, 0, "double", "double", True)
    assert report["city"] == (2, 2, "string", None, False)


def test_daily_quality_trend_groups_by_utc_date(spark):
    rows = [
        purchase(time=timestamp_at(microseconds=-1), city=None, region=None),
        purchase("x"),
        purchase(None, time=None),
    ]
    assert_rows(
        quality.compute_daily_quality_trend(make_df(spark, rows)),
        [
            (date(2024, 3, 8), 1, 1, 0, 0, 1, 2, 0.0),
            (date(2024, 3, 9), 1, 0, 1, 0, 0, 0, 1.0),
            (None, 1, 0, 0, 1, 1, 2, 0.0),
        ],
    )


def test_duplicate_detection_is_null_safe_and_nan_safe(spark):
    rows = (
        [purchase(amount=NAN, city=None)] * 2
        + [purchase()] * 3
        + [purchase(time=timestamp_at(microseconds=1))]
    )
    duplicates_df = quality.repeated_purchases(make_df(spark, rows))
    assert_rows(
        duplicates_df.select("copies", "overstated_amount"), [(2, NAN), (3, 20.0)]
    )


@pytest.mark.parametrize("shared_keys", [False, True])
def test_duplicate_detection_distinguishes_and_preserves_similar_strings(
    spark, monkeypatch, shared_keys
):
    if shared_keys:
        monkeypatch.setattr(quality, "TEXT_KEYS", 2)
    locations = [
        ("ab", None),
        (None, "ab"),
        ("ab", ""),
        ("a", "b"),
        ("A", "b"),
        ("a ", "b"),
        (None, None),
    ]
    locations += [("\u00e9", "b"), ("e\u0301", "b")]
    duplicates = [purchase(region=region, city=city) for region, city in locations]
    duplicates += [purchase(None, time=None, user=None, product=None, category=None)]
    unique_rows = [
        purchase("Failed", region="a", city="b"),
        purchase(category="Toys", region="a", city="b"),
    ]
    assert_rows(
        quality.repeated_purchases(make_df(spark, duplicates * 3 + unique_rows)),
        [(*row.values(), 3, 20.0) for row in duplicates],
    )
    assert_rows(quality.repeated_purchases(make_df(spark, [])), [])


def test_main_category_breaks_ties_in_ascending_order_with_nulls_first(spark):
    categories_by_product = {
        1: ["b", None],
        2: ["b", "B", "a"],
        3: [None, "z", "z"],
        4: ["only", "only"],
        None: ["a", "b"],
    }
    rows = [
        purchase(product=product, category=name)
        for product, names in categories_by_product.items()
        for name in names
    ]
    assert_rows(
        quality.find_category_conflicts(make_df(spark, rows)),
        [(1, 2, 2, None, 1), (2, 3, 3, "B", 1), (3, 2, 3, "z", 2)],
    )


def test_conform_casts_mismatched_types_and_adds_missing_columns(spark):
    archive = pa.table(
        {
            "user_id": ["007", "x", ""],
            "product_id": [3.0, 1e30, None],
            "purchase_amount": ["1e2", "$1", None],
        }
    )
    conformed_df = quality.conform(spark.createDataFrame(archive))
    assert all(
        matches
        for *_, matches in tuples(
            quality.build_type_report(spark, check_types(conformed_df.schema))
        )
    )
    assert_rows(
        conformed_df.select(
            "user_id", "product_id", "purchase_amount", "city", "lost_cells"
        ),
        [
            (7, 3, 100.0, None, 0),
            (None, None, None, None, 3),
            (None, None, None, None, 0),
        ],
    )
