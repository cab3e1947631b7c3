"""Language identification by averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017).

The model is trained with SGD on short snippets, since long texts are easy to classify. Snippets from a
holdout set are then used to calibrate the softmax temperature and the confidence threshold for rejection.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import arrays
from tillwatch.llm.arrays import reduce_segments
from tillwatch.llm.tasks import with_text_metrics
from tillwatch.llm.texts import TextBuffer, pack_prefix_bytes
from tillwatch.llm.training import SampleLimit, draw_sample

UNDETERMINED = "und"
LANGUAGE_SAMPLE_LIMIT = SampleLimit(texts=8_000, text_bytes=4 * 2**20)

SUBWORD_BYTES = (2, 3, 4, 6)
BUCKET_BITS = 17
DIMENSIONS = 16

MAX_SNIPPET_WORDS = 32
SNIPPETS_PER_STEP = 32
LEARNING_RATE = 4.0
# Every Nth text of each language is held out, and the calibration snippets are sampled from that holdout set.
HOLDOUT_MODULUS = 8
CALIBRATION_SNIPPETS = 4_000

OUTPUT_SCHEMA = "best_language string, confidence double, rejected boolean"


@dataclass(frozen=True)
class Bags:
    """Bag-of-subwords features: texts as sequences of word ids (``words``), plus each word's subword hash ``buckets``.

    ``buckets`` has one row per subword length and one column per byte position in each distinct word.
    """

    words: np.ndarray
    text_bounds: np.ndarray
    buckets: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.StringArray) -> "Bags":
        """Build bags from strings. Subwords are the byte n-grams of a lowercased word padded with spaces."""
        texts = TextBuffer(pc.utf8_lower(strings))
        unique_idx, word_ids = texts.terms.distinct()
        starts = texts.terms.starts[unique_idx]
        lengths = (texts.terms.ends - texts.terms.starts)[unique_idx]
        offsets = arrays.lengths_to_offsets(lengths + 1)
        padded = np.append(
            texts.codes[arrays.expand_ranges(starts - 1, offsets)], np.uint8(0)
        )
        padded[offsets] = ord(" ")
        positions = np.arange(offsets[-1])
        prefixes = pack_prefix_bytes(
            padded.tobytes(),
            positions,
            np.repeat(offsets[1:] + 1, lengths + 1) - positions,
        )
        buckets = [
            (prefixes & 256**size - 1) * arrays.GOLDEN_RATIO >> 64 - BUCKET_BITS
            for size in SUBWORD_BYTES
        ]
        return cls(
            word_ids, texts.terms.bounds, np.stack(buckets).view(np.int64), offsets
        )

    def snippets(self, text_idx: np.ndarray, rng: np.random.Generator) -> "Bags":
        """Sample a random span of words from each selected text, favouring short spans."""
        n_words = self.text_bounds[text_idx + 1] - self.text_bounds[text_idx]
        lengths = np.minimum(
            np.rint(MAX_SNIPPET_WORDS ** rng.random(len(text_idx))).astype(int), n_words
        )
        offsets = arrays.lengths_to_offsets(lengths)
        starts = self.text_bounds[text_idx] + rng.integers(n_words - lengths + 1)
        return Bags(
            self.words[arrays.expand_ranges(starts, offsets)],
            offsets,
            self.buckets,
            self.word_bounds,
        )

    def averages(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the mean subword embedding of each text. ``embeddings`` has one row per dimension."""
        word_sums = (
            reduce_segments(row.take(self.buckets).sum(axis=0), self.word_bounds)
            for row in embeddings
        )
        text_sums = [
            reduce_segments(row[self.words].astype(float), self.text_bounds)
            for row in word_sums
        ]
        n_subwords = len(self.buckets) * reduce_segments(
            np.diff(self.word_bounds)[self.words], self.text_bounds
        )
        return arrays.safe_divide(np.column_stack(text_sums), n_subwords[:, None])

    def frequencies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the active buckets of a small batch and their relative frequencies in each text."""
        offsets = arrays.lengths_to_offsets(
            self.word_bounds[self.words + 1] - self.word_bounds[self.words]
        )
        buckets = self.buckets[
            :, arrays.expand_ranges(self.word_bounds[self.words], offsets)
        ]
        active, columns = np.unique(buckets, return_inverse=True)
        flat_idx = (
            arrays.parent_indices(offsets[self.text_bounds]) * len(active) + columns
        )
        counts = np.bincount(
            flat_idx.ravel(), minlength=(len(self.text_bounds) - 1) * len(active)
        ).reshape(-1, len(active))
        return active, (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class TemperatureScaling:
    """Calibration that multiplies logits by ``scale * n_words ** power``, as averages over fewer words are noisier."""

    scale: float = 1.0
    power: float = 0.0

    def probabilities(self, logits: np.ndarray, bags: Bags) -> np.ndarray:
        """Return the calibrated probability of each language for each text."""
        n_words = np.clip(np.diff(bags.text_bounds), 1, MAX_SNIPPET_WORDS)
        return _softmax(logits * (self.scale * n_words**self.power)[:, None])


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained classifier: bucket ``embeddings``, an ``output`` layer over ``languages``, and its calibration."""

    languages: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    temperature: TemperatureScaling
    min_confidence: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add four language columns derived only from the text, in one pass without a shuffle.

        ``best_language`` is the most likely trained language, with ties broken by code point order, and
        ``confidence`` is its probability. ``rejected`` flags a confidence below the threshold, in which case
        ``language`` is ``und``. Null texts and texts without letters are rejected, with ``best_language``
        ``und`` and confidence 0. Duplicate rows are preserved, and input columns with these names are replaced.
        """

        def predict(strings: pa.StringArray) -> dict:
            bags = Bags.of(strings)
            probabilities = self.temperature.probabilities(
                bags.averages(self.embeddings) @ self.output, bags
            )
            has_letter = pc.match_substring_regex(strings, r"\pL").to_numpy(
                zero_copy_only=False
            )
            best = np.where(
                has_letter, self.languages[probabilities.argmax(axis=1)], UNDETERMINED
            )
            confidence = np.where(
                best == UNDETERMINED, 0, probabilities.max(axis=1).round(8)
            )
            return {
                "best_language": best,
                "confidence": confidence,
                "rejected": confidence < self.min_confidence,
            }

        language = F.when(F.col("rejected"), UNDETERMINED).otherwise(
            F.col("best_language")
        )
        return with_text_metrics(
            docs, predict, OUTPUT_SCHEMA, budget=2**20
        ).withColumn("language", language)


def _train_sgd(
    bags: Bags,
    labels: np.ndarray,
    train_idx: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embeddings and output layer with mini-batch SGD on snippets of the selected texts."""
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    output = rng.normal(size=(DIMENSIONS, labels.max() + 1)).astype(np.float32)
    for step in range(steps):
        batch_idx = rng.choice(train_idx, SNIPPETS_PER_STEP)
        active_buckets, frequencies = bags.snippets(batch_idx, rng).frequencies()
        hidden = frequencies @ embeddings[active_buckets]
        errors = _softmax(hidden @ output)
        errors[np.arange(len(batch_idx)), labels[batch_idx]] -= 1
        errors *= LEARNING_RATE * (1 - step / steps)
        embeddings[active_buckets] -= (
            frequencies.T @ (errors @ output.T) / np.sqrt(DIMENSIONS)
        )
        output -= hidden.T @ errors / len(batch_idx)
    # With fewer languages than dimensions, only a subspace of the embeddings affects the output, so project onto it.
    basis, output = np.linalg.qr(output)
    return np.ascontiguousarray((embeddings @ basis).T), output


def _fit_temperature(
    logits: np.ndarray, snippets: Bags, labels: np.ndarray
) -> TemperatureScaling:
    def log_loss(temperature: TemperatureScaling) -> float:
        # The probability floor stops a few mislabelled snippets from making the model underconfident on the rest.
        return -np.log(
            temperature.probabilities(logits, snippets)[np.arange(len(labels)), labels]
            + 1e-3
        ).sum()

    grid = product(np.geomspace(0.125, 4, 16), (0.0, 0.25, 0.5, 0.75))
    return min(
        (TemperatureScaling(scale, power) for scale, power in grid), key=log_loss
    )


def find_rejection_threshold(
    confidences: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    """Return the lowest confidence threshold that achieves ``precision``, floored at 0.5, or 1 if none does."""
    order = np.argsort(-confidences, kind="stable")
    meets_precision = np.cumsum(is_correct[order]) >= precision * np.arange(
        1, len(order) + 1
    )
    return max(0.5, confidences[order][meets_precision].min(initial=1.0))


def fit_language_identifier(
    docs: DataFrame,
    precision: float = 0.98,
    limit: SampleLimit = LANGUAGE_SAMPLE_LIMIT,
    steps: int = 1_500,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang`` from a sample of ``docs``, ignoring rows with no language or no words.

    The rejection threshold is chosen so that accepted predictions on holdout snippets achieve ``precision``.
    With no usable training data, the model always predicts ``und``.
    """
    sample = draw_sample(
        docs.select("text", F.col("lang").cast("string").alias("label")), limit
    )
    sample = sample.filter(TextBuffer(sample["text"]).terms.counts > 0)
    if not len(sample):
        zeros = np.zeros((1, 2**BUCKET_BITS), np.float32)
        return LanguageIdentifier(
            np.array([UNDETERMINED], object),
            zeros,
            np.zeros((1, 1)),
            TemperatureScaling(),
            1.0,
        )

    bags = Bags.of(sample["text"])
    rng = np.random.default_rng(seed)
    languages, labels, counts = np.unique(
        sample["label"].to_pandas(), return_inverse=True, return_counts=True
    )
    label_order = np.argsort(labels, kind="stable")
    is_holdout = (
        arrays.expand_ranges(1, arrays.lengths_to_offsets(counts)) % HOLDOUT_MODULUS
        == 0
    )
    embeddings, output = _train_sgd(bags, labels, label_order[~is_holdout], steps, rng)

    calibration_idx = rng.choice(
        label_order[is_holdout] if is_holdout.any() else label_order,
        CALIBRATION_SNIPPETS,
    )
    snippets = bags.snippets(calibration_idx, rng)
    logits = snippets.averages(embeddings) @ output
    temperature = _fit_temperature(logits, snippets, labels[calibration_idx])
    confidences = temperature.probabilities(logits, snippets).max(axis=1)
    min_confidence = find_rejection_threshold(
        confidences, logits.argmax(axis=1) == labels[calibration_idx], precision
    )
    return LanguageIdentifier(
        languages, embeddings, output, temperature, min_confidence
    )
