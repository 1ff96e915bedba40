"""Quality filtering: two hard thresholds, followed by boosted trees over document statistics.

The trees are trained on a bounded sample of labelled documents. Monotonic constraints ensure that
more symbols or more repetition never raise a score, even with noisy labels. Feature extraction and
scoring run in a single Arrow UDF pass without a shuffle.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.sql_text import to_aliased_columns
from tallyward.llm.boosting import Forest, fit_forest
from tallyward.llm.corpus import sample_training_rows
from tallyward.llm.frames import pack_columns, unpack_columns
from tallyward.llm.words import (
    counts_to_offsets,
    distinct_per_text,
    shingle_hashes,
    text_slices,
    word_hashes,
)
from tallyward.session import materialize, register_module_by_value

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each feature is a ratio of counts: (numerator, denominator, monotonic constraint on the score).
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_symbols", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_doubled_words", "n_words", -1),
    ("n_distinct_words", "n_words", 1),
    ("n_letters", "word_chars", 1),
    ("n_capitals", "word_chars", 0),
    ("n_digits", "word_chars", 0),
    ("n_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

# Byte values included in each count. In UTF-8, a byte >= 0xC0 starts a non-ASCII code point.
_BYTE_CLASSES = {
    "word_chars": [
        *range(0x09),
        *range(0x0E, 0x20),
        *range(0x21, 0x80),
        *range(0xC0, 0x100),
    ],
    "n_symbols": list(b"#*$%&|<>"),
    "n_letters": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)],
    "n_capitals": list(range(0x41, 0x5B)),
    "n_digits": list(b"0123456789"),
    "n_stops": list(b".!?"),
}

register_module_by_value(__name__)


def _count_repeated_words(words: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by a shingle repeated within that text."""
    shingles, shingle_counts = shingle_hashes(words, word_counts, REPEAT_WINDOW)
    offsets = counts_to_offsets(shingle_counts)
    repeated_counts = np.zeros(len(word_counts), np.int64)
    for text_idx in np.flatnonzero(
        distinct_per_text(shingles, shingle_counts)[1] < shingle_counts
    ):
        text_shingles = shingles[offsets[text_idx] : offsets[text_idx + 1]]
        _, inverse, frequencies = np.unique(
            text_shingles, return_inverse=True, return_counts=True
        )
        gaps = np.diff(np.flatnonzero(frequencies[inverse] > 1))
        repeated_counts[text_idx] = (
            np.minimum(gaps, REPEAT_WINDOW).sum() + REPEAT_WINDOW
        )
    return repeated_counts


def _slice_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    histograms = np.zeros((len(offsets) - 1, 256), np.int64)
    line_counts, dup_line_counts = np.zeros((2, len(offsets) - 1), np.int64)
    for text_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
        histograms[text_idx] = np.bincount(data[start:end], minlength=256)
        non_blank = [
            line for line in data[start:end].tobytes().split(b"\n") if line.strip()
        ]
        line_counts[text_idx], dup_line_counts[text_idx] = len(non_blank), len(
            non_blank
        ) - len(set(non_blank))

    words, word_counts = word_hashes(data, offsets)
    matches_previous = np.zeros(len(words) + 1, bool)
    matches_previous[1:-1] = words[1:] == words[:-1]
    matches_previous[counts_to_offsets(word_counts)] = False
    return {
        name: histograms[:, byte_values].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    } | {
        "n_words": word_counts,
        "n_lines": line_counts,
        "n_dup_lines": dup_line_counts,
        "n_repeat_words": _count_repeated_words(words, word_counts),
        "n_doubled_words": np.diff(
            counts_to_offsets(matches_previous)[counts_to_offsets(word_counts)]
        ),
        "n_distinct_words": distinct_per_text(words, word_counts)[1],
    }


def document_statistics(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return per-text counts keyed by name, and the ``FEATURES`` matrix with one row per text."""
    counts_by_slice = [_slice_counts(*text_slice) for text_slice in text_slices(texts)]
    counts = {
        name: np.concatenate([partial[name] for partial in counts_by_slice])
        for name in counts_by_slice[0]
    }
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator, _ in FEATURES
    ]
    return counts, np.column_stack(ratios)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000, seed: int = 0
) -> Forest:
    """Train the boosted trees on up to ``max_training_rows`` labelled documents, sampled by hash.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Only feature rows are
    collected to the driver, never texts. Null labels and ids are skipped, and conflicting labels
    resolve to the lowest. Without any labels, the model accepts everything.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(document_statistics(texts)[1].tolist(), pa.list_(pa.float64()))

    labelled = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(*to_aliased_columns(label="min(int(quality))"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = sample_training_rows(materialize(labelled), max_training_rows, seed)
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    features_df = examples.select(extract_features("text").alias("features"), "label")
    rows = features_df.orderBy("features", "label").take(max_training_rows)
    features = np.array([row.features for row in rows]).reshape(
        len(rows), len(FEATURES)
    )
    monotonic_constraints = [direction for *_, direction in FEATURES]
    return fit_forest(
        features, np.array([row.label for row in rows], float), monotonic_constraints
    )


def _quality_assessment_column(
    model: Forest, min_score: float, text_col: str
) -> Column:
    counts_schema = ", ".join(f"{name} bigint" for name in COUNTS)

    @F.arrow_udf(
        f"{counts_schema}, base_failed boolean, kept boolean, quality_score double"
    )
    def assess(texts: pa.Array) -> pa.Array:
        counts, features = document_statistics(texts)
        word_counts = counts["n_words"]
        score = model.probability(features)
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * word_counts
        )
        base_failed = (word_counts < MIN_WORDS) | is_repetitive
        columns = [
            *(counts[name] for name in COUNTS),
            base_failed,
            ~base_failed & (score >= min_score),
            score,
        ]
        return pa.StructArray.from_arrays(
            columns, [*COUNTS, "base_failed", "kept", "quality_score"]
        )

    return assess(text_col)


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add the ``COUNTS`` columns, ``base_failed``, ``kept`` and ``quality_score`` for ``text``.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words in repeated five-word shingles. A
    text fails the base rules if it has fewer than ten words or more than 20% repeated words.
    ``kept`` is true if it passes those rules and scores at least ``min_score``.

    Each row is scored independently, including duplicates. Null text is treated as empty, so it
    fails. Empty input returns no rows. Existing columns with the same names as the added columns
    are overwritten.
    """
    assessed = pack_columns(docs).withColumn(
        "verdict", _quality_assessment_column(model, min_score, "original.text")
    )
    added_columns = assessed.schema["verdict"].dataType.names
    return unpack_columns(assessed, {name: f"verdict.{name}" for name in added_columns})


def filter_by_quality(
    docs: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with their columns unchanged."""
    return docs.filter(_quality_assessment_column(model, min_score, "text")["kept"])
