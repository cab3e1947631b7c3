"""A quality classifier: kernel ridge regression on document statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size linear
model. The normal equations are aggregated per partition, so training uses every labelled document and only
one small matrix is collected to the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import arrays
from tillwatch.llm.arrays import reduce_segments, safe_divide
from tillwatch.llm.tasks import with_text_metrics
from tillwatch.llm.texts import TextBuffer
from tillwatch.llm.training import join_labels
from tillwatch.workspace import materialize

N_STATISTICS = 12
# The length feature saturates beyond roughly this many words, so length alone does not make a long text an outlier.
SHORT_TEXT_WORDS = 50
# Floor the standard deviation so a statistic that is near-constant in training does not dominate kernel distances.
MIN_STDDEV = 0.05
# Histogram bin width for calibration. Ridge scores are clipped to [-1, 2] before binning.
BIN_WIDTH = 0.005
MATMUL_BATCH_ROWS = 2_048


def compute_document_statistics(strings: pa.StringArray) -> np.ndarray:
    """Return N_STATISTICS features per text: length measures and character, word and line ratios."""
    texts = TextBuffer(strings)
    words = texts.words
    lines = texts.lines
    chars = texts.whole.characters()
    word_masks = (
        words.same_as_previous(),
        words.in_repeated_window(5),
        words.ends - words.starts <= 3,
    )
    char_counts = (
        chars.upper,
        chars.non_ascii,
        chars.digits,
        chars.symbols,
        chars.stops,
        chars.other,
    )
    return np.column_stack(
        [
            words.counts / (words.counts + SHORT_TEXT_WORDS),
            np.log1p(safe_divide(chars.total, words.counts)),
            *(safe_divide(count, chars.total) for count in char_counts),
            *(
                safe_divide(reduce_segments(mask, words.bounds), words.counts)
                for mask in word_masks
            ),
            safe_divide(
                reduce_segments(lines.seen_before(), lines.bounds), lines.counts
            ),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel, plus a constant intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random features for a kernel with the given per-dimension ``length_scales``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    @property
    def width(self) -> int:
        """The number of output features, including the intercept."""
        return len(self.phases) + 1

    def __call__(self, points: np.ndarray) -> np.ndarray:
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )
        return np.column_stack([cosine_features, np.ones(len(points))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over ``features``, with an isotonic calibration curve from ridge score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed from the text alone.

        Null and empty texts are scored with all-zero statistics. Duplicate rows are preserved, and an
        existing ``score`` column is overwritten.
        """

        def compute_scores(strings: pa.StringArray) -> dict:
            ridge_scores = (
                self.features(compute_document_statistics(strings)) @ self.weights
            )
            return {
                "score": np.interp(ridge_scores, self.knots, self.probabilities).round(
                    8
                )
            }

        return with_text_metrics(docs, compute_scores, "score double")

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows scoring at least ``threshold``, with their columns unchanged."""
        scored_df = self.score(docs.select("text", F.struct("*").alias("row")))
        return scored_df.filter(F.col("score") >= threshold).select("row.*")


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on bins sorted by score. Return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positives, counts = np.transpose(pools)
    return score_sums / counts, positives / counts


def _iter_feature_batches(
    batches: Iterable[pa.RecordBatch], feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), MATMUL_BATCH_ROWS):
            rows = batch.slice(start, MATMUL_BATCH_ROWS)
            yield feature_map(_to_matrix(rows["statistics"], N_STATISTICS)), rows[
                "label"
            ].to_numpy()


def _to_matrix(rows: pa.ListArray, width: int) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, width)


def _rows(matrix: np.ndarray) -> pa.ListArray:
    return arrays.to_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _compute_normal_equations(
    training_df: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Return ``Z'Z`` with ``Z'y`` as the last column. Partial sums are merged by matrix row on the executors."""
    shape = (feature_map.width, feature_map.width + 1)
    schema = "row long, cells array<double>"

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            features.T @ np.column_stack([features, labels])
            for features, labels in _iter_feature_batches(batches, feature_map)
        )
        if np.any(total):
            yield pa.record_batch({"row": np.arange(shape[0]), "cells": _rows(total)})

    def merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            np.add.at(
                total, batch["row"].to_numpy(), _to_matrix(batch["cells"], shape[1])
            )
        return total

    def sum_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = merge_partial_sums(batches)
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {"row": nonzero_rows, "cells": _rows(total[nonzero_rows])}
        )

    sums_df = (
        training_df.mapInArrow(sum_partition, schema)
        .repartition("row")
        .mapInArrow(sum_rows, schema)
    )
    return merge_partial_sums(sums_df.toArrow().to_batches())


def _fit_calibration(
    training_df: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve to leave-one-out scores, which have a closed form for ridge regression.

    This lets every example be used for both training and calibration without label leakage.
    """

    def score_leave_one_out(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for features, labels in _iter_feature_batches(batches, feature_map):
            leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
            scores = (features @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch(
                {"bin": np.rint(np.clip(scores, -1, 2) / BIN_WIDTH), "label": labels}
            )

    binned_df = training_df.mapInArrow(score_leave_one_out, "bin double, label int")
    bins, positives, counts = np.transpose(
        sorted(binned_df.groupBy("bin").agg(F.sum("label"), F.count("*")).collect())
    )
    return fit_isotonic_curve(bins * BIN_WIDTH, positives, counts)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Train on all ``docs`` whose ``doc_id`` has a ``label`` in ``labels`` (1 for good, 0 for bad).

    The kernel ``bandwidth`` is measured in standard deviations of each statistic. With no labels, every
    score is 0.5; with only one class, every score equals that class's label.
    """

    def compute_statistics(strings: pa.StringArray) -> dict:
        return {"statistics": _rows(compute_document_statistics(strings))}

    statistics_df = with_text_metrics(
        join_labels(docs, labels), compute_statistics, "statistics array<double>"
    )
    training_df = materialize(statistics_df.drop("text").hint("rebalance"))
    stddev_exprs = (F.stddev_pop(F.col("statistics")[i]) for i in range(N_STATISTICS))
    count, *stddevs = training_df.agg(
        F.count("*"), *(F.greatest(expr, F.lit(MIN_STDDEV)) for expr in stddev_exprs)
    ).first()
    feature_map = FourierFeatures.draw(
        bandwidth * np.round(stddevs, 6), n_features, seed
    )
    if not count:
        return QualityModel(
            feature_map, np.zeros(feature_map.width), np.zeros(1), np.full(1, 0.5)
        )

    equations = _compute_normal_equations(training_df, feature_map)
    # A plain inverse uses threaded LU, which can hang in OpenBLAS once the process has forked to start Spark.
    gram_inverse = np.linalg.pinv(
        equations[:, :-1] + ridge * np.eye(feature_map.width), hermitian=True
    )
    weights = gram_inverse @ equations[:, -1]
    return QualityModel(
        feature_map,
        weights,
        *_fit_calibration(training_df, feature_map, weights, gram_inverse),
    )
