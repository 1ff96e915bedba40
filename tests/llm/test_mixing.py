import math
import random
from collections import Counter

import pytest

from tallyward.llm import jobs, mixing
from tallyward.operators import joins
from tests.llm import support
from tests.llm.support import collect_by_id, table, split_words

DOC_SIZES_SCHEMA = "doc_id bigint, source string, lang string, words bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_each_source_is_within_half_a_document_of_target_size(spark, tmp_path):
    rng = random.Random(0)
    doc_counts = {
        "b": 400,
        "B": 150,
        "é": 3,
        "a": 45,
        "z": 60,
        "😀": 20,
        "￮": 90,
        None: 100,
    }
    rows = [
        (source, rng.choice(["en", "de", None]), "w " * int(rng.lognormvariate(3, 1)))
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [("blank", "en", None), ("blank", "en", " "), ("b", "en", "w " * 9_000)]
    schema = "doc_id bigint, source string, lang string, text string"
    docs = table(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], schema)
    mixture = jobs.source_mixture(
        spark, support.write_input_tables(tmp_path, documents=docs)
    )
    plan, sizes = collect_by_id(mixture), Counter()
    for doc_id, (source, _, text) in enumerate(rows):
        assert plan[doc_id].size == len(split_words(text))
        sizes[source] += plan[doc_id].size
    for source, target in reference_targets(sizes).items():
        source_rows = [
            plan[doc_id] for doc_id, row in enumerate(rows) if row[0] == source
        ]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert sum(r.size * r.rate for r in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        assert (
            abs(sum(r.taken for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2
        )
        assert all(
            abs(r.copies - r.rate) < 1 and r.copies <= 3 for r in source_rows if r.size
        )
    assert support.has_no_python_udfs(mixture)


def test_rates_share_exponential_tilt_and_preserve_language_distribution(
    spark, monkeypatch
):
    stratum_counts = {
        ("a", "en"): 500,
        ("a", "de"): 100,
        ("b", "en"): 100,
        ("b", "de"): 300,
    }
    rows = [
        (*stratum, 10)
        for stratum, count in stratum_counts.items()
        for _ in range(count)
    ]
    docs = table(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOC_SIZES_SCHEMA
    )
    weights = table(spark, [("a", 2.0), ("b", 3.0)], WEIGHTS_SCHEMA)
    plan = collect_by_id(mixing.plan_mixture(docs, weights, "words", softness=1e-7))
    rates = {(row.source, row.lang): row.rate for row in plan.values()}
    assert 500 * rates["a", "en"] + 100 * rates["b", "en"] == pytest.approx(
        600, rel=1e-4
    )
    log_ratios = [
        math.log(rates[source, "en"] / rates[source, "de"]) for source in "ab"
    ]
    assert (
        log_ratios[0] == pytest.approx(log_ratios[1], rel=1e-4) and log_ratios[0] > 0.1
    )

    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 1)
    monkeypatch.setattr(joins, "LOOKUP_LANE_ROWS", 50)
    assert (
        collect_by_id(
            mixing.plan_mixture(docs.repartition(5), weights, "words", softness=1e-7)
        )
        == plan
    )


def test_mixing_copies_edge_case_rows_unmodified(spark):
    rows = [
        (1, "a", None, 5),
        (1, "a", None, 5),
        (None, "a", "en", 5),
        (2, "a", "en", None),
    ]
    rows += [(3, "unweighted", "en", 100)]
    docs = support.with_conflicting_columns(
        table(spark, rows, DOC_SIZES_SCHEMA), "size", "copies", "rate", "tokens"
    )
    weights = table(spark, [("a", 1.0), ("a", None), ("absent", 1.0)], WEIGHTS_SCHEMA)
    mixed_df = mixing.mix_sources(docs, weights, "words")
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df["doc_id", "copies"].collect()) == {
        (1, "mine"): 6,
        (None, "mine"): 3,
    }
    empty_df = docs.limit(0)
    assert (
        mixing.mix_sources(empty_df, mixing.cyclic_weights(empty_df), "words").collect()
        == []
    )
