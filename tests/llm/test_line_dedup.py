import random

import pytest

from tallyward.llm import jobs
from tallyward.llm.line_dedup import select_fingerprints, remove_repeated_runs
from tallyward.operators import joins
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_sentence,
    table,
    split_words,
)


def brute_force(texts, min_lines=3, min_words=50):
    """Deduplicate by comparing every run of up to six non-blank lines, without fingerprinting."""
    seen, results = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (line_no, len(split_words(line)))
            for line_no, line in enumerate(lines)
            if split_words(line)
        ]
        for first in range(len(non_blank)):
            for last in range(first, min(first + 6, len(non_blank))):
                line_numbers, word_counts = zip(*non_blank[first : last + 1])
                if len(line_numbers) >= min_lines or sum(word_counts) >= min_words:
                    run = tuple(lines[line_no] for line_no in line_numbers)
                    removed.update(
                        range(line_numbers[0], line_numbers[-1] + 1)
                        if run in seen
                        else ()
                    )
                    seen.add(run)
        cleaned_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append(
            (
                text and cleaned_text,
                len(removed),
                sum(line_no - 1 not in removed for line_no in removed),
            )
        )
    return results


def collect_outcomes(df):
    return [
        (r.text, r.n_removed_lines, r.n_removed_runs)
        for _, r in sorted(collect_by_id(df).items())
    ]


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (3, 9), (4, 1000)])
def test_matches_brute_force_on_repetitive_texts(
    spark, monkeypatch, min_lines, min_words
):
    monkeypatch.setattr(joins, "LOOKUP_LANE_ROWS", 10)
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        *(make_sentence(num_words, num_words) for num_words in range(1, 11)),
    ]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(120)
    ] + EDGE_CASE_TEXTS
    result = remove_repeated_runs(make_documents(spark, texts), min_lines, min_words)
    assert collect_outcomes(result) == brute_force(texts, min_lines, min_words)


def test_matches_brute_force_on_sample_documents(spark, samples):
    docs = sorted(
        (row["doc_id"], row["text"])
        for row in support.read_sample_rows(samples, "documents")
    )
    result = jobs.deduplicated_lines(spark, samples / "sf0.01")
    assert collect_outcomes(result) == brute_force([text for _, text in docs])
    assert support.has_no_python_udfs(result)


def test_winnowing_selects_expected_fingerprint_density(spark):
    docs = make_documents(spark, ["\n".join(map(str, range(3000)))])
    assert select_fingerprints(docs, 9, 50).count() == pytest.approx(
        2 * 3000 / 10, rel=0.1
    )


def test_handles_long_runs_edge_case_ids_column_conflicts_and_empty_input(spark):
    run = "\n".join(map(str, range(20_000)))
    rows = [
        (None, run),
        (None, run),
        (1, f"head\n{run}\ntail"),
        (2, "x\n" * 9),
        (2, "other"),
    ]
    docs = support.with_conflicting_columns(
        table(spark, rows), "lines", "repeated", "n_lines"
    )
    result = remove_repeated_runs(docs).select(
        "text", "n_lines", "n_removed_runs", "lines"
    )
    expected = [(run, 20_000, 0)] * 2 + [
        ("head\ntail", 20_002, 1),
        ("other", 1, 0),
        ("x\n", 10, 1),
    ]
    assert sorted(result.collect()) == [(*row, "mine") for row in expected]
    assert remove_repeated_runs(docs.limit(0)).collect() == []
