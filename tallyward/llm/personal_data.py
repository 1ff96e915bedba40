"""Personal data (PII) detection using four base regex patterns and a semi-Markov CRF tagger.

The tagger detects formats that the patterns miss, such as ``ann [at] example [dot] org`` or a phone
number without a country code, as well as national ids, bank accounts and names with titles.
Detection runs in a single Arrow UDF pass without a shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.sql_text import strings
from tallyward.llm.corpus import sample_training_rows
from tallyward.llm.frames import redact_spans, pack_columns, unpack_columns
from tallyward.llm.semi_crf import Batch, SemiCrf
from tallyward.llm.span_features import (
    CUE,
    MAX_SEGMENT_TOKENS,
    build_batch,
    passes_luhn,
    iter_context_windows,
)
from tallyward.llm.surrogates import Example, generate_surrogate_examples
from tallyward.session import register_module_by_value

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "name")

_WINDOWS_PER_BATCH = 500
_TRAIN_BATCH_SIZE = 100

# The domain is optional only so that a run without one is scanned once, not once per character.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "base": pa.bool_(),
        }
    )
)

register_module_by_value(__name__)

Span = tuple[str, int, int]


def _extract_digits(match: re.Match) -> str:
    return re.sub(r"[^0-9]", "", match[0])


def _is_valid_octet(part: str) -> bool:
    return len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255


def find_base_spans(text: str) -> list[Span]:
    """Return each base pattern's leftmost non-overlapping matches that pass validation."""
    valid_matches = {
        "email": (m for m in _EMAIL.finditer(text if "@" in text else "") if m[1]),
        "ip": (
            m for m in _IP.finditer(text) if all(map(_is_valid_octet, m[0].split(".")))
        ),
        "card": (
            m
            for m in _CARD.finditer(text)
            if 16 <= len(_extract_digits(m)) <= 19 and passes_luhn(_extract_digits(m))
        ),
        "phone": (
            m for m in _PHONE.finditer(text) if 8 <= len(_extract_digits(m)) <= 15
        ),
    }
    return [
        (kind, *match.span())
        for kind, matches in valid_matches.items()
        for match in matches
    ]


def _iter_batches(
    texts: Sequence[str],
) -> Iterator[tuple[Batch, list[tuple[int, int, int]]]]:
    """Yield batches of context windows, with the text index, start and end of each token."""
    windows = (
        (text_idx, tokens)
        for text_idx, text in enumerate(texts)
        for tokens in iter_context_windows(text)
    )
    for group in batched(windows, _WINDOWS_PER_BATCH):
        offsets = [
            (text_idx, start, end)
            for text_idx, tokens in group
            for start, end, _ in tokens
        ]
        yield build_batch(
            [(texts[text_idx], tokens) for text_idx, tokens in group]
        ), offsets


def predict_spans(texts: Sequence[str], tagger: SemiCrf) -> list[list[Span]]:
    """Return the entity spans that the tagger predicts for each text."""
    spans_by_text = [[] for _ in texts]
    for batch, offsets in _iter_batches(texts):
        for first, last, label in tagger.decode(batch):
            spans_by_text[offsets[first][0]].append(
                (KINDS[label - 1], offsets[first][1], offsets[last][2])
            )
    return spans_by_text


def train_tagger(examples: Iterable[Example]) -> SemiCrf:
    """Train the tagger on labelled texts, skipping entities not aligned to token boundaries."""
    training_batches = []
    for group in batched(examples, _TRAIN_BATCH_SIZE):
        for batch, offsets in _iter_batches([text for text, _ in group]):
            token_by_start = {
                (text_idx, start): i for i, (text_idx, start, _) in enumerate(offsets)
            }
            token_by_end = {
                (text_idx, end): i for i, (text_idx, _, end) in enumerate(offsets)
            }
            entities = [
                (
                    token_by_start[text_idx, start],
                    token_by_end[text_idx, end],
                    KINDS.index(kind) + 1,
                )
                for text_idx, (_, spans) in enumerate(group)
                for kind, start, end in spans
                if (text_idx, start) in token_by_start
                and (text_idx, end) in token_by_end
            ]
            training_batches.append(
                (
                    batch,
                    [
                        entity
                        for entity in entities
                        if entity[1] - entity[0] < MAX_SEGMENT_TOKENS
                    ],
                )
            )
    return SemiCrf(len(KINDS) + 1, MAX_SEGMENT_TOKENS).fit(training_batches)


def fit_tagger(
    docs: DataFrame, max_sampled_docs: int = 1_000, examples: int = 3_000, seed: int = 0
) -> SemiCrf:
    """Train the tagger on synthetic PII inserted into phrases from the corpus.

    One short phrase is taken from each of up to ``max_sampled_docs`` documents.
    """
    phrase_pattern = strings(r"(?<!\S)(\p{L}{1,30}[.,]? ){8}")
    phrases = docs.selectExpr(
        "doc_id", f"regexp_extract(text, {phrase_pattern}, 0) AS prose"
    )
    sample = sample_training_rows(phrases, max_sampled_docs, seed).collect()
    prose = [row.prose for row in sample if row.prose and not re.search(CUE, row.prose)]
    return train_tagger(
        generate_surrogate_examples(list(dict.fromkeys(prose)), examples, seed)
    )


def _merge_spans(
    base_spans: list[Span], tagged_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    """Return all base spans, plus the tagged spans that do not overlap any base span."""
    base_intervals = sorted((start, end) for _, start, end in base_spans)
    running_max_end = [0, *accumulate((end for _, end in base_intervals), max)]
    non_overlapping = [
        span
        for span in tagged_spans
        if running_max_end[bisect_left(base_intervals, (span[2],))] <= span[1]
    ]
    spans = [(*span, True) for span in base_spans] + [
        (*span, False) for span in non_overlapping
    ]
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def find_personal_data(docs: DataFrame, tagger: SemiCrf) -> DataFrame:
    """Add ``spans``: structs of ``kind``, ``start``, ``end`` and ``base`` (true for regex matches).

    Spans are ordered by kind, then start. Offsets are zero-based code point positions, and the end
    is exclusive. Base spans of different kinds may overlap; tagger spans are added only if they do
    not overlap a base span.

    Each row is scanned independently and in full, including duplicates. Null or empty text has no
    spans. Empty input returns no rows. An existing ``spans`` column is overwritten.
    """

    @F.arrow_udf(
        "array<struct<kind: string, start: bigint, end: bigint, base: boolean>>"
    )
    def detect_spans(texts: pa.Array) -> pa.Array:
        candidate_indices = pc.indices_nonzero(pc.match_substring_regex(texts, CUE))
        candidates = texts.take(candidate_indices).to_pylist()
        spans_by_text = [[]] * len(texts)
        for text_idx, text, tagged_spans in zip(
            candidate_indices.to_pylist(), candidates, predict_spans(candidates, tagger)
        ):
            spans_by_text[text_idx] = _merge_spans(find_base_spans(text), tagged_spans)
        return pa.array(spans_by_text, _SPANS_TYPE)

    return unpack_columns(
        pack_columns(docs).withColumn("spans", detect_spans("original.text")),
        {"spans": "spans"},
    )


def redact_personal_data(docs: DataFrame, tagger: SemiCrf) -> DataFrame:
    """Run ``find_personal_data`` and replace each span in ``text`` with a ``[kind]`` placeholder.

    Offsets in ``spans`` refer to the original text. Null text stays null.
    """
    return find_personal_data(docs, tagger).withColumn(
        "text", F.expr(redact_spans("text", "spans"))
    )
