from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm import jobs, quality
from tallyward.llm.boosting import fit_forest
from tallyward.llm.corpus import read_corpus, sample_training_rows
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_sentence,
    table,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def plain_counts(text):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


TEXT_FRAGMENTS = [
    "a ",
    "b ",
    "a b a b a ",
    "\n",
    "\t",
    "é😀",
    "#|",
    "\x00",
    "abcdefgh",
    " ",
    "\r",
]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
    )
)
def test_document_statistics_match_reference_counts(texts):
    counts, _ = quality.document_statistics(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    assert list(zip(*(counts[name] for name in quality.COUNTS))) == list(
        map(plain_counts, texts)
    )


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 3))
    signal = features[:, 0] - features[:, 1] + np.sin(20 * features).sum(axis=1) / 2
    labels = (signal + rng.normal(0, 0.2, 2000) > 0).astype(float)

    def compute_slopes(forest, feature_index):
        grid = np.repeat(features[:50, None], 40, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 40)
        return np.diff(forest.margin(grid.reshape(-1, 3)).reshape(50, 40))

    constrained = fit_forest(features, labels, [1, -1, 0])
    assert (
        compute_slopes(constrained, 0).min() >= -1e-12
        and compute_slopes(constrained, 0).max() > 0
    )
    assert (
        compute_slopes(constrained, 1).max() <= 1e-12
        and compute_slopes(constrained, 1).min() < 0
    )
    assert compute_slopes(fit_forest(features, labels, [0, 0, 0]), 0).min() < 0


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    ids = spark.range(50_000).toDF("doc_id")
    sample = sample_training_rows(ids, 200, seed=1).collect()
    assert len(sample) == 200
    assert (
        sample
        == sample_training_rows(ids.repartition(7), 50_000, seed=1).collect()[:200]
    )


def test_held_out_predictions_agree_with_labels(spark, samples):
    docs, labels = (
        read_corpus(spark, samples / "sf0.1", n) for n in ("documents", "labels")
    )
    model = quality.fit_quality_model(
        docs, labels.filter("doc_id % 2 = 0"), max_training_rows=800
    )
    held_out_df = quality.score_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    confusion_matrix = Counter(
        map(tuple, held_out_df.filter("NOT base_failed")["quality", "kept"].collect())
    )
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]


def test_base_rule_thresholds_and_edge_case_texts(spark, tmp_path):
    wrap_with_repeated_ngram = (
        f"{make_sentence(5, 0)} {{}} {make_sentence(5, 0)}".format
    )
    threshold_texts = [
        make_sentence(9, 1),
        make_sentence(10, 1),
        wrap_with_repeated_ngram(make_sentence(40, 2)),
        wrap_with_repeated_ngram(make_sentence(39, 2)),
    ]
    texts = [
        *threshold_texts,
        *EDGE_CASE_TEXTS,
        make_sentence(200_000, 3),
        "x" * 600_000,
    ]
    labels = table(spark, [(None, 0), (1, None), (999, 0)], LABELS_SCHEMA)
    input_dir = support.write_input_tables(
        tmp_path, documents=make_documents(spark, texts), labels=labels
    )
    rows = collect_by_id(jobs.quality_verdicts(spark, input_dir))
    assert [rows[n][1:6] for n in range(len(texts))] == list(map(plain_counts, texts))
    assert [n for n, row in sorted(rows.items()) if row.kept] == [1, 2, 10]
    assert all(row.kept != row.base_failed for row in rows.values())


def test_handles_duplicate_rows_column_conflicts_and_empty_input(spark):
    rows = [(1, make_sentence(20, 0))] * 2 + [(None, make_sentence(20, 1)), (2, None)]
    docs = support.with_conflicting_columns(
        table(spark, rows), "kept", "verdict", "label"
    )
    model = quality.fit_quality_model(
        docs, table(spark, [(1, 1), (1, 1)], LABELS_SCHEMA)
    )
    scored_rows = quality.score_quality(docs, model).collect()
    assert sorted(row.kept for row in scored_rows) == [False, True, True, True]
    assert {row.verdict for row in scored_rows} == {"mine"}
    assert quality.filter_by_quality(docs, model).filter("kept = 'mine'").count() == 3
    empty_df = docs.limit(0)
    empty_corpus_model = quality.fit_quality_model(
        empty_df, table(spark, [], LABELS_SCHEMA)
    )
    assert quality.score_quality(empty_df, empty_corpus_model).collect() == []
