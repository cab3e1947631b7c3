"""Tests for label imputation and normalization. The place names are fictional."""

from tests.builders import make_df, purchase
from tests.compare import assert_rows, tuples
from tillwatch.operators.labels import (
    fill_missing_labels,
    find_label_variants,
    normalize_labels,
)

CANONICAL_LABEL = "B\u00e9lmar"
VARIANTS = ["Be\u0301lmar", "B\u00c9LMAR", " B\u00e9lmar  "]
OTHER_LABELS = ["Belmar", "B\u00e9l mar", "", None]


def test_variant_matching_ignores_case_unicode_form_and_padding_but_not_accents_or_inner_spaces(
    spark,
):
    rows = [
        purchase(region=region)
        for region in [CANONICAL_LABEL, CANONICAL_LABEL, *VARIANTS, *OTHER_LABELS]
    ] + [purchase(city=CANONICAL_LABEL.lower())]
    assert_rows(
        find_label_variants(make_df(spark, rows)),
        [("region", label, 1, CANONICAL_LABEL, 2) for label in VARIANTS],
    )


def test_normalization_replaces_all_variants_and_preserves_other_labels(spark):
    unchanged_rows = [
        purchase(region=region)
        for region in [CANONICAL_LABEL, CANONICAL_LABEL, *OTHER_LABELS]
    ]
    df = make_df(
        spark,
        unchanged_rows
        + [purchase(region=region, city="a", category="BOOKS") for region in VARIANTS],
    )
    normalized_df = normalize_labels(df, find_label_variants(df))
    assert_rows(
        normalized_df,
        [
            row.values()
            for row in unchanged_rows
            + [purchase(region=CANONICAL_LABEL)] * len(VARIANTS)
        ],
    )
    assert tuples(find_label_variants(normalized_df)) == []


def test_fills_missing_labels_only_when_mapping_is_unambiguous(spark):
    labeled_rows = [purchase()] * 9 + [purchase(region="S", category="Toys")]
    labeled_rows += [
        purchase(product=2, city="Border", region=region, category=region)
        for region in "NS"
    ]
    incomplete_rows = [
        purchase(user=1, region=None, category=None),
        purchase(user=2, region=None, category=None, city="Border"),
        purchase(user=3, region="S", category=None, product=2),
        purchase(user=4, region=None, category=None, city=None, product=None),
    ]
    assert_rows(
        fill_missing_labels(make_df(spark, labeled_rows + incomplete_rows), 0.8),
        [
            (*purchase(user=1).values(), True, True),
            (*purchase(user=2, region=None, city="Border").values(), False, True),
        ],
    )
