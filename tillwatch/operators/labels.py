"""Normalization and imputation of region, city and category labels.

All reports compare strings exactly, so ``Lakeside`` and ``LAKESIDE`` count as two regions and split
the sales between them. Detecting and replacing variants are separate steps, so that the mapping can
be reviewed or manually extended before it is applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import lookup_join, with_group_aggregates
from tillwatch.workspace import materialize

LABEL_COLUMNS = ("product_category", "region", "city")

# Ignores case (in any script) and Unicode normalization form, but is accent-sensitive.
LABEL_COLLATION = "UNICODE_CI"

# Maps each imputable label column to the key column it is inferred from.
IMPUTATION_KEYS = {"region": "city", "product_category": "product_id"}


def find_label_variants(
    purchases: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Return labels that differ from their ``main_label`` only in case, Unicode form or surrounding spaces.

    The canonical ``main_label`` is the most frequent spelling, with ties broken in ascending string order.
    """
    label_counts = materialize(
        purchases.unpivot([], list(columns), "column_name", "label")
        .dropna(subset=["label"])
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("label_rows"))
        .withColumn("meaning", F.collate(F.trim("label"), LABEL_COLLATION))
    )
    canonical = F.min(F.struct((-F.col("label_rows")).alias("most_first"), "label"))[
        "label"
    ]
    return (
        with_group_aggregates(
            label_counts,
            ["column_name", "meaning"],
            canonical.alias("main_label"),
            F.max("label_rows").alias("main_rows"),
        )
        .filter(F.col("label") != F.col("main_label"))
        .drop("meaning")
    )


def normalize_labels(
    purchases: DataFrame, variants: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Replace each variant from :func:`find_label_variants` with its canonical label. Variants must be unique."""
    variants = materialize(variants)
    for name in columns:
        replacements = variants.filter(F.col("column_name") == name).select(
            F.col("label").alias(name), "main_label"
        )
        purchases = (
            lookup_join(purchases, replacements, [name], "left")
            .withColumn(name, F.coalesce("main_label", name))
            .drop("main_label")
        )
    return purchases


def _find_dominant_labels(
    purchases: DataFrame, label_col: str, min_share: float
) -> DataFrame:
    """Return imputation keys whose most frequent label (``usual``) has at least ``min_share`` of the labelled rows."""
    is_dominant = F.max("count") / F.sum("count") >= min_share
    return (
        purchases.dropna(subset=[IMPUTATION_KEYS[label_col], label_col])
        .groupBy(IMPUTATION_KEYS[label_col], label_col)
        .count()
        .groupBy(IMPUTATION_KEYS[label_col])
        .agg(F.when(is_dominant, F.max_by(label_col, "count")).alias("usual"))
        .dropna(subset=["usual"])
    )


def fill_missing_labels(purchases: DataFrame, min_share: float = 0.9) -> DataFrame:
    """Impute null regions from the city and null categories from the product, returning only the imputed rows.

    ``region_filled`` and ``product_category_filled`` flag the imputed columns. If a city or product maps to
    several labels, nothing is imputed unless one has at least ``min_share`` of its labelled rows.
    """
    if not 0.5 < min_share <= 1:
        raise ValueError(
            f"min_share must lie above 0.5 and at most at 1, got {min_share!r}"
        )
    incomplete_rows = materialize(
        purchases.filter(F.greatest(*map(F.isnull, IMPUTATION_KEYS)))
    )
    for name, key in IMPUTATION_KEYS.items():
        incomplete_rows = (
            lookup_join(
                incomplete_rows,
                materialize(_find_dominant_labels(purchases, name, min_share)),
                [key],
                "left",
            )
            .withColumn(f"{name}_filled", F.isnull(name) & F.isnotnull("usual"))
            .withColumn(name, F.coalesce(name, "usual"))
            .drop("usual")
        )
    return incomplete_rows.filter(
        F.greatest(*(f"{name}_filled" for name in IMPUTATION_KEYS))
    )
