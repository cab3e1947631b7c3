"""Toxicity scoring from the token marginals of a linear-chain conditional random field (CRF).

Labels are per document, so token labels are inferred by weak supervision. A *cue* is a word or prefix
that is significantly overrepresented in toxic documents. Tokens with a cue in a toxic document are labelled
toxic. Other tokens are labelled non-toxic if they occur in a clean document, and are otherwise unlabelled.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.llm import arrays
from tillwatch.llm.chain_crf import UNLABELLED, ChainCrf, Sequences, fit_crf
from tillwatch.llm.tasks import iter_text_batches, with_text_metrics
from tillwatch.llm.texts import Spans, TextBuffer, pack_prefix_bytes
from tillwatch.llm.training import SampleLimit, draw_sample, join_labels

# The zero-length prefix is shared by all tokens and acts as the bias term.
PREFIX_BYTES = (0, 4, 5, 6, 7)
# Features with a smaller absolute weight (the majority) are pruned from the fitted model.
MIN_WEIGHT = 0.01

# Minimum lift (toxic vs. clean frequency) and log-likelihood ratio for a feature to count as a cue.
MIN_CUE_LIFT = 12.0
MIN_CUE_EVIDENCE = 9.0

# Documents are scored on their most toxic window of this size, so length neither dilutes nor inflates the score.
PASSAGE_TOKENS = 256

OUTPUT_SCHEMA = "score double, toxic_tokens double, toxic_spans array<struct<start: long, end: long>>"


def _extract_feature_keys(tokens: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of feature keys (word hash, then prefixes) per distinct token, and every token's row index."""
    unique_idx, inverse = tokens.distinct()
    prefixes = pack_prefix_bytes(
        tokens.data,
        tokens.starts[unique_idx],
        (tokens.ends - tokens.starts)[unique_idx],
    )
    keys = [
        tokens.hashes[unique_idx],
        *((prefixes & 256**size - 1) << 8 | size for size in PREFIX_BYTES),
    ]
    return np.column_stack(keys).view(np.int64), inverse


def _build_sequences(tokens: Spans, vocabulary: arrays.Int64HashTable) -> Sequences:
    """Encode tokens as CRF input. Out-of-vocabulary features get index -1, which selects a trailing zero weight."""
    keys, inverse = _extract_feature_keys(tokens)
    features = vocabulary.find(keys.ravel()).reshape(keys.shape).take(inverse, axis=0)
    return Sequences(features, np.broadcast_to(1.0, features.shape), tokens.bounds)


def _find_cue_features(
    features: np.ndarray, in_toxic: np.ndarray, n_features: int
) -> np.ndarray:
    """Return a mask of the features that are cues. Assumes that the token occurrences are independent."""
    n_toxic, n_clean = (
        np.bincount(features[mask].ravel(), minlength=n_features)
        for mask in (in_toxic, ~in_toxic)
    )
    prior = (in_toxic.sum() + 1) / (len(in_toxic) + 2)
    is_cue = n_toxic / prior >= MIN_CUE_LIFT * (n_clean + 0.5) / (1 - prior)
    n_toxic = n_toxic[is_cue]
    n_clean = n_clean[is_cue]
    rate = n_toxic / (n_toxic + n_clean)
    llr = n_toxic * np.log(rate / prior) + n_clean * np.log(
        np.where(n_clean > 0, 1 - rate, 1) / (1 - prior)
    )
    is_cue[is_cue] = llr >= MIN_CUE_EVIDENCE
    return is_cue


def _infer_token_labels(
    tokens: Spans, features: np.ndarray, is_toxic_doc: np.ndarray
) -> np.ndarray:
    hashes = tokens.hashes
    in_toxic = np.repeat(is_toxic_doc, tokens.counts)
    # Count a token only if both its bigrams are new, or every rare word in a heavily duplicated text would be a cue.
    is_new_bigram = ~arrays.duplicated(
        hashes * arrays.GOLDEN_RATIO + np.roll(hashes, -1)
    )
    independent = is_new_bigram & np.roll(is_new_bigram, 1)
    has_cue = _find_cue_features(
        features[independent], in_toxic[independent], features.max(initial=0) + 1
    )[features].any(axis=1)
    seen_in_clean = np.isin(features[:, 0], features[~in_toxic, 0], kind="table")
    return np.select([in_toxic & has_cue, seen_in_clean], [1, 0], UNLABELLED).astype(
        np.int8
    )


def _max_passage_score(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's maximum sliding-window sum of squared marginals.

    Squaring stops many low-probability tokens from adding up to a high score.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(marginals**2)])
    ends = np.minimum(
        np.arange(len(marginals)) + PASSAGE_TOKENS,
        np.repeat(offsets[1:], np.diff(offsets)),
    )
    return arrays.reduce_segments(
        prefix_sums[ends] - prefix_sums[:-1], offsets, np.maximum
    )


def _predict_probability(
    intercept: float, slope: float, passage_scores: np.ndarray
) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((intercept + slope * np.log1p(passage_scores)) / 2)


def _fit_logistic_link(
    passage_scores: np.ndarray, is_toxic_doc: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression of the label on the passage score by Newton's method. Return intercept and slope."""
    design = np.column_stack([np.ones(len(passage_scores)), np.log1p(passage_scores)])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = _predict_probability(*coefs, passage_scores)
        hessian = design.T * (probs * (1 - probs)) @ design + l2_penalty * np.eye(2)
        coefs += np.linalg.solve(
            hessian, design.T @ (is_toxic_doc - probs) - l2_penalty * coefs
        )
    return coefs


@dataclass(frozen=True)
class Tagger:
    """A CRF token tagger and its feature vocabulary."""

    known: arrays.Int64HashTable
    crf: ChainCrf

    @classmethod
    def fit(cls, texts: pa.StringArray, is_toxic_doc: np.ndarray) -> "Tagger":
        """Fit the tagger on texts with document-level toxicity labels."""
        tokens = TextBuffer(pc.utf8_lower(texts)).terms
        keys = pd.unique(_extract_feature_keys(tokens)[0].ravel())
        sequences = _build_sequences(tokens, arrays.Int64HashTable(keys))
        crf = fit_crf(
            sequences,
            _infer_token_labels(tokens, sequences.features, is_toxic_doc),
            len(keys),
        )
        keep_mask = np.abs(crf.weights) >= MIN_WEIGHT
        return cls(
            arrays.Int64HashTable(keys[keep_mask]),
            ChainCrf(np.append(crf.weights[keep_mask], 0), crf.transitions),
        )

    def tag(self, texts: pa.StringArray) -> tuple[TextBuffer, np.ndarray]:
        """Return the lowercased text buffer and each term's marginal. Lowercasing preserves code point offsets."""
        buffer = TextBuffer(pc.utf8_lower(texts))
        return buffer, self.crf.marginals(_build_sequences(buffer.terms, self.known))


@dataclass(frozen=True)
class ToxicityModel:
    """A token tagger and the logistic link that maps a document's maximum passage score to a probability."""

    tagger: Tagger
    intercept: float
    slope: float

    def score(self, docs: DataFrame, span_threshold: float = 0.5) -> DataFrame:
        """Add three toxicity columns computed from the text alone, in one pass without a shuffle.

        ``score`` ranges from 0 to 1, ``toxic_tokens`` is the expected toxic token count, and ``toxic_spans``
        holds the code point ranges of consecutive tokens whose marginal exceeds ``span_threshold``.
        Null or empty texts have no spans and score the same as non-toxic text. Duplicate rows are preserved,
        and input columns with these names are overwritten.
        """

        def compute_metrics(texts: pa.StringArray) -> dict:
            buffer, marginals = self.tagger.tag(texts)
            offsets = buffer.terms.bounds
            return {
                "score": _predict_probability(
                    self.intercept, self.slope, _max_passage_score(marginals, offsets)
                ).round(8),
                "toxic_tokens": arrays.reduce_segments(marginals, offsets).round(6),
                "toxic_spans": buffer.marked_ranges(
                    buffer.terms, marginals > span_threshold
                ),
            }

        return with_text_metrics(docs, compute_metrics, OUTPUT_SCHEMA)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = SampleLimit()
) -> ToxicityModel:
    """Fit a model on a sample of the ``docs`` whose ``doc_id`` has a ``label`` (1 for toxic) in ``labels``.

    With no labels, the model scores every document 0.5 and marks no spans.
    """
    sample = draw_sample(join_labels(docs, labels), limit)
    is_toxic_doc = sample["label"].to_numpy() == 1
    tagger = Tagger.fit(sample["text"], is_toxic_doc)
    tagged = map(tagger.tag, iter_text_batches(sample["text"]))
    passage_scores = np.concatenate(
        [
            [],
            *(
                _max_passage_score(marginals, buffer.terms.bounds)
                for buffer, marginals in tagged
            ),
        ]
    )
    return ToxicityModel(tagger, *_fit_logistic_link(passage_scores, is_toxic_doc))
