"""All credentials, addresses and numbers in this module are synthetic test data."""

import random
from collections import Counter

from tallyward.llm import jobs
from tallyward.llm.frames import redact_spans
from tallyward.llm.secrets import redact_secrets
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_sentence,
    table,
)


def reference_mask(text, spans):
    result, cursor = "", 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0])
    ):
        if start >= cursor:
            result += f"{text[cursor:start]}[{kind}]"
        cursor = max(cursor, end)
    return result + text[cursor:]


def test_nested_overlapping_and_adjacent_spans_match_reference(spark):
    rng, rows = random.Random(0), []
    for _ in range(300):
        text = "".join(rng.choices("ab é😀\n", k=rng.randint(1, 15)))
        intervals = (
            sorted(rng.sample(range(len(text) + 1), 2)) for _ in range(rng.randrange(5))
        )
        rows.append((text, [(rng.choice("xy"), *interval) for interval in intervals]))
    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    result = (
        table(spark, rows, schema)
        .selectExpr("*", redact_spans("text", "spans"))
        .collect()
    )
    assert [row[2] for row in result] == [reference_mask(*row[:2]) for row in result]


def test_redacts_secrets_in_rows_with_null_and_duplicate_ids(spark):
    expected_by_text = {
        "é token=abcdefgh1 z": "é [assign] z",
        f"secret: {'a1' * 16}": "[assign]",
        "x": "x",
    }
    rows = [
        (doc_id, text) for doc_id in (None, 1, 1) for text in (*expected_by_text, None)
    ]
    docs = support.with_conflicting_columns(
        table(spark, rows), "spans", "version", "chars"
    )
    redacted_df = redact_secrets(docs)
    expected = Counter(
        (doc_id, expected_by_text.get(text), *["mine"] * 5) for doc_id, text in rows
    )
    assert Counter(map(tuple, redacted_df.collect())) == expected
    assert support.has_no_python_udfs(redacted_df)
    assert redact_secrets(docs.limit(0)).collect() == []


def test_job_redacts_pii_and_secrets_in_full_text_and_preserves_other_content(
    spark, tmp_path
):
    long_text = make_sentence(100_000, 0)
    expected_by_text = {text: text for text in EDGE_CASE_TEXTS} | {
        "😀 mail ann@example.org with password=abcdefgh1": "😀 mail [email] with [assign]",
        f"{long_text} host 2001:db8::8a2e:370:7334": f"{long_text} host [ip]",
        "to a@b.co\n" * 3000: "to [email]\n" * 3000,
    }
    docs = support.with_conflicting_columns(
        make_documents(spark, expected_by_text), "hidden", "ends", "s"
    )
    rows = collect_by_id(
        jobs.redacted_documents(
            spark, support.write_input_tables(tmp_path, documents=docs)
        )
    )
    assert [rows[doc_id].text for doc_id in range(len(expected_by_text))] == list(
        expected_by_text.values()
    )
