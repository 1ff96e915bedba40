"""All addresses, numbers and names in this module are synthetic test data."""

import hashlib
import random
import re
from ipaddress import IPv6Address
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm import jobs, personal_data, semi_crf
from tallyward.llm.semi_crf import Batch, Segments, SemiCrf
from tallyward.llm.surrogates import generate_surrogate_examples
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_sentence,
    table,
)


def is_luhn_valid(digits):
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text, digits: 8 <= len(digits) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger():
    return personal_data.train_tagger(
        generate_surrogate_examples([make_sentence(8, n) for n in range(99)], 3000)
    )


TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "_",
    "b.c",
    "1",
    "1.2",
    "0255",
    "256.",
    "+",
    " ",
    "-",
    "(",
    "4111",
    "1111",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert personal_data.find_base_spans(text) == reference_spans(text)


def generate_labellings(start, end, max_length, num_labels):
    if start == end:
        yield []
    for last in range(start, min(start + max_length, end)):
        for label in range(last > start, num_labels):
            for rest in generate_labellings(last + 1, end, max_length, num_labels):
                yield [(start, last, label), *rest]


@pytest.mark.parametrize("seed", range(4))
def test_decoding_and_marginals_match_brute_force(seed, monkeypatch):
    monkeypatch.setattr(semi_crf, "SCORED_AT_ONCE", 4)
    rng = np.random.default_rng(seed)
    model = SemiCrf(3, 3)
    bounds = [0, 5, 6, 10]
    model.weights[:30], model.transitions[:] = rng.normal(size=(30, 2)), rng.normal(
        size=(3, 3)
    )
    positions = np.concatenate([np.arange(length) for length in np.diff(bounds)])

    def build_segments(end_tokens):
        end_indices, lookback = np.nonzero(
            np.arange(3) <= positions[end_tokens][:, None]
        )
        return Segments(
            end_indices, lookback + 1, (3 * end_tokens[end_indices] + lookback)[:, None]
        )

    def score_path(path):
        labels = [0, *(label for *_, label in path)]
        emission_score = sum(
            model.weights[4 * last - first, label - 1]
            for first, last, label in path
            if label
        )
        return emission_score + sum(
            model.transitions[label_pair] for label_pair in pairwise(labels)
        )

    expected_segments = []
    expected_marginals = np.zeros((10, 3, 3))
    for start, end in pairwise(bounds):
        paths = list(generate_labellings(start, end, 3, 3))
        expected_segments += [
            segment for segment in max(paths, key=score_path) if segment[2]
        ]
        exp_scores = np.exp([score_path(path) for path in paths])
        for path, probability in zip(paths, exp_scores / exp_scores.sum()):
            for first, last, label in path:
                expected_marginals[last, last - first, label] += probability
    batch = Batch(np.diff(bounds), build_segments)
    assert model.decode(batch) == expected_segments
    marginals, _ = model.marginals(
        batch, model.scores(10, build_segments(np.arange(10)))
    )
    assert marginals == pytest.approx(expected_marginals, abs=1e-4)


def test_tagger_predicts_exact_spans_and_kinds_on_held_out_surrogates(tagger):
    examples = list(
        generate_surrogate_examples(
            [make_sentence(8, -n) for n in range(100, 150)], 1000, seed=9
        )
    )
    predictions = personal_data.predict_spans([text for text, _ in examples], tagger)
    assert (
        sum(
            spans == true_spans for spans, (_, true_spans) in zip(predictions, examples)
        )
        > 960
    )


def test_tagger_detects_pii_missed_by_regexes_without_false_positives(spark, tagger):
    expected = {
        "ann.lee [at] example [dot] org": "email",
        "(202) 555-0143": "phone",
        "219-09-9999": "national_id",
        "Dr. Ada Example": "name",
    }
    hard_negatives = [
        "2024-05-17",
        "4111111111111112",
        "version 2.0.",
        "$12,345.00",
        "page 17",
    ]
    texts = [
        f"😀 {make_sentence(30, 1)} {value} {make_sentence(30, 2)}"
        for value in (*expected, *hard_negatives)
    ]
    rows = personal_data.find_personal_data(
        make_documents(spark, texts), tagger
    ).collect()
    detected = {
        row.text[span.start : span.end]: span.kind for row in rows for span in row.spans
    }
    assert detected == expected


def test_tagger_detects_complete_ipv6_addresses_compressed_and_exploded(tagger):
    rng = random.Random(0)
    offsets = (rng.getrandbits(bits) for bits in (8, 32, 64, 96) for _ in range(50))
    addresses = [IPv6Address("2001:db8::") + offset for offset in offsets]
    values = [
        form for address in addresses for form in (str(address), address.exploded)
    ]
    hard_negatives = [
        "12:30:45",
        "rows[1::2]",
        "std::vector3",
        "3:2",
        bytes(range(160, 176)).hex(":"),
    ]
    prefix = make_sentence(5, 1) + " "
    texts = [
        f"{prefix}{value} {make_sentence(5, 2)}" for value in values + hard_negatives
    ]
    predictions = personal_data.predict_spans(texts, tagger)
    expected = [[("ip", len(prefix), len(prefix + value))] for value in values]
    assert sum(
        spans == true_spans for spans, true_spans in zip(predictions, expected)
    ) >= 0.98 * len(values)
    assert not any(predictions[len(values) :])


def test_digests_match_reference_on_sample_and_edge_case_texts(
    spark, samples, tmp_path
):
    texts = [
        row["text"] for row in support.read_sample_rows(samples, "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        f"{make_sentence(100_000, 0)} a@b.co",
        "7 " * 6000 + "x 1.2.3.4",
        "+1.22.33.144 5 é u@1.2.3.4",
    ]
    input_dir = support.write_input_tables(
        tmp_path, documents=make_documents(spark, texts)
    )
    rows = collect_by_id(jobs.personal_data_findings(spark, input_dir))
    for doc_id, text in enumerate(texts):
        spans, row = reference_spans(text), rows[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
    assert sum(bool(row.spans) and not any(row[1:5]) for row in rows.values()) <= 2


def test_handles_duplicate_rows_column_conflicts_and_empty_input(spark, tagger):
    docs = support.with_conflicting_columns(
        table(spark, [(None, "to a@b.co")] * 2), "spans"
    )
    rows = personal_data.find_personal_data(docs, tagger).collect()
    assert [(row.original, row.spans) for row in rows] == [
        ("mine", [("email", 3, 9, True)])
    ] * 2
    empty_df = docs.limit(0)
    empty_corpus_tagger = personal_data.fit_tagger(empty_df, examples=50)
    assert (
        personal_data.find_personal_data(empty_df, empty_corpus_tagger).collect() == []
    )
