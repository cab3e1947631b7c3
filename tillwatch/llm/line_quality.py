"""Quality rules: label each line as content or boilerplate, and keep the documents that are mostly content.

Heuristics label the unambiguous lines of a sample. A linear-chain conditional random field (CRF) learns
feature weights and label transitions from those lines. Viterbi decoding then labels all lines of a
document jointly, so ambiguous lines tend to take the label of their neighbours.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import arrays
from tillwatch.llm.arrays import reduce_segments, safe_divide
from tillwatch.llm.chain_crf import UNLABELLED, ChainCrf, Sequences, fit_crf
from tillwatch.llm.tasks import with_text_metrics
from tillwatch.llm.texts import CharacterCounts, TextBuffer
from tillwatch.llm.training import SampleLimit, draw_sample

CONTENT, BOILERPLATE = 0, 1
REPEAT_WINDOW = 5
LINE_SAMPLE_LIMIT = SampleLimit(texts=2_000, text_bytes=2 * 2**20)

# Line length thresholds in characters: fragments such as menu entries are shorter than FRAGMENT_CHARS,
# prose is longer than PROSE_CHARS, and notices are shorter than NOTICE_CHARS.
FRAGMENT_CHARS = 20
PROSE_CHARS = 50
NOTICE_CHARS = 160

# Common phrases in legal notices and website UI text.
NOTICE_PATTERN = (
    r"©|\b(copyright|all rights reserved|licensed under|released under|privacy policy|terms of (use|service)"
    r"|uses? cookies|log in|sign (in|up)|subscribe|click here|read more|enable javascript)\b"
)

OUTPUT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, boilerplate array<struct<start: long, end: long>>"
)


class LineFeatures(NamedTuple):
    """Per-line features, each a boolean flag or a ratio from 0 to 1."""

    markup: np.ndarray
    capitals: np.ndarray
    digits: np.ndarray
    stutter: np.ndarray
    repeated: np.ndarray
    duplicate: np.ndarray
    notice: np.ndarray
    fragment: np.ndarray
    sentence: np.ndarray
    long: np.ndarray


def _detect_notices(texts: TextBuffer, is_short: np.ndarray) -> np.ndarray:
    lines = arrays.to_binary_array(
        texts.data, np.append(texts.lines.starts, len(texts.data))
    )
    is_notice = np.zeros(len(is_short), bool)
    is_notice[is_short] = pc.match_substring_regex(
        lines.filter(is_short).cast(pa.string()), NOTICE_PATTERN, ignore_case=True
    )
    return is_notice


def _extract_line_features(
    texts: TextBuffer, chars: CharacterCounts, repeated_words: np.ndarray
) -> LineFeatures:
    words, length = texts.words, chars.total
    line_offsets = np.searchsorted(
        words.starts, np.append(texts.lines.starts, len(texts.data))
    )
    n_words = np.diff(line_offsets)
    ends_sentence = np.isin(
        texts.codes[words.ends[line_offsets[1:] - 1] - 1], list(b'.!?"')
    )
    return LineFeatures(
        # Upweight symbols, since even one in ten characters indicates a table or decoration.
        markup=np.minimum(safe_divide(5 * chars.symbols + chars.other, length), 1),
        capitals=safe_divide(np.maximum(chars.upper - 1, 0), chars.letters),
        digits=safe_divide(chars.digits, length),
        stutter=safe_divide(
            reduce_segments(words.same_as_previous(), line_offsets), n_words
        ),
        repeated=safe_divide(reduce_segments(repeated_words, line_offsets), n_words),
        duplicate=texts.lines.seen_before(),
        notice=_detect_notices(texts, length < NOTICE_CHARS),
        fragment=(chars.letters == 0) | (length < FRAGMENT_CHARS) & ~ends_sentence,
        sentence=ends_sentence,
        long=length > PROSE_CHARS,
    )


def _assign_heuristic_labels(features: LineFeatures) -> np.ndarray:
    """Label unambiguous lines as content or boilerplate, and leave the rest unlabelled."""
    noise = np.maximum.reduce(
        [features.markup, features.capitals, features.digits, features.stutter]
    )
    is_boilerplate = (
        (noise >= 0.45) | features.duplicate | features.notice | features.fragment
    )
    is_content = (noise <= 0.25) & (features.sentence | features.long)
    return np.select([is_boilerplate, is_content], [BOILERPLATE, CONTENT], UNLABELLED)


def _build_sequences(features: LineFeatures, offsets: np.ndarray) -> Sequences:
    values = np.column_stack([np.ones(offsets[-1]), *features])
    return Sequences(
        np.broadcast_to(np.arange(values.shape[1]), values.shape), values, offsets
    )


def fit_line_model(docs: DataFrame, limit: SampleLimit = LINE_SAMPLE_LIMIT) -> ChainCrf:
    """Fit a CRF to heuristic labels on a sample of ``docs``. With no labelled lines, it always predicts content."""
    sample = draw_sample(docs.select("text", F.lit(0).alias("label")), limit)
    texts = TextBuffer(sample["text"])
    features = _extract_line_features(
        texts, texts.lines.characters(), texts.words.in_repeated_window(REPEAT_WINDOW)
    )
    sequences = _build_sequences(features, texts.lines.bounds)
    return fit_crf(
        sequences,
        _assign_heuristic_labels(features),
        len(features) + 1,
        positions_per_step=2_048,
    )


def apply_quality_rules(
    docs: DataFrame,
    model: ChainCrf,
    min_content_share: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document, in one pass without a shuffle.

    * ``n_words``: word count; ``word_chars``: code points in words; ``n_symbols``: count of ``#*$%&|<>``;
    * ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    * ``n_repeat_words``: words in any 5-gram that occurs more than once in the text;
    * ``boilerplate``: the code point ranges of the lines labelled as boilerplate;
    * ``content_share``: the fraction of ``word_chars`` in content lines;
    * ``base_failed``: too few words, or too many repeated words;
    * ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``.

    A null or empty text scores 0 on all metrics and fails. Duplicate rows get the same result, and input
    columns with these names are replaced.
    """

    def compute_metrics(strings: pa.StringArray) -> dict:
        texts = TextBuffer(strings)
        words, lines = texts.words, texts.lines
        chars = lines.characters()
        repeated_words = words.in_repeated_window(REPEAT_WINDOW)
        features = _extract_line_features(texts, chars, repeated_words)
        is_boilerplate = model.viterbi(_build_sequences(features, lines.bounds))
        word_chars = reduce_segments(chars.total, lines.bounds)
        return {
            "n_words": words.counts,
            "word_chars": word_chars,
            "n_symbols": reduce_segments(chars.symbols, lines.bounds),
            "n_dup_lines": reduce_segments(features.duplicate, lines.bounds),
            "n_repeat_words": reduce_segments(repeated_words, words.bounds),
            "content_share": safe_divide(
                reduce_segments(chars.total * ~is_boilerplate, lines.bounds), word_chars
            ),
            "boilerplate": texts.marked_ranges(lines, is_boilerplate),
        }

    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    passed = ~failed & (F.col("content_share") >= min_content_share)
    return with_text_metrics(docs, compute_metrics, OUTPUT_SCHEMA).withColumns(
        {"base_failed": failed, "kept": passed}
    )
