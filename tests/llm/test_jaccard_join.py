import random

import duckdb
import numpy as np
import pytest

from tallyward.llm import jaccard_join, jobs
from tallyward.llm.adaptive_prefix import choose_prefix_overlap
from tallyward.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tallyward.operators import components, joins
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    make_sentence,
    table,
    split_words,
)


def brute_force(texts, threshold_pct=75, shingle_words=5):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append({tuple(words[i : i + shingle_words]) for i in starts})
    adjacency = [
        [
            n
            for n, b in enumerate(shingle_sets)
            if m != n and a & b and 100 * len(a & b) >= threshold_pct * len(a | b)
        ]
        for m, a in enumerate(shingle_sets)
    ]
    component_ids = {}
    for start in range(len(shingle_sets)):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return [
        (n, len(shingle_sets[n]), component_ids[n], len(adjacency[n]))
        for n in range(len(shingle_sets))
    ]


def families(seed):
    """Generate chain- and star-shaped clusters of edited copies, many sharing a common prefix."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(25):
        prefix = prose(30, -1) * (cluster_id % 2)
        members = [
            prefix
            + prose(rng.choice([1, 3, 8, 40, 150]), cluster_id, rng.choice([4, 5000]))
        ]
        for _ in range(rng.choice([1, 3, 10, 40])):
            edited = list(rng.choice([members[0], members[-1]]))
            for _ in range(rng.randint(0, 2)):
                pos = rng.randrange(len(edited) + 1)
                edited[pos : pos + rng.randint(0, 2)] = prose(
                    rng.randint(0, 2), rng.random()
                )
            members.append(edited)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force_on_clusters_and_edge_cases(spark):
    threshold_texts = [
        make_sentence(7, 50),
        make_sentence(8, 50),
        make_sentence(6, 51),
        make_sentence(7, 51),
    ]
    case_variants = ["A b", "a\tB ", "É b", "é b", "b a", "ONE"]
    long_texts = [make_sentence(60_000, 52), make_sentence(50_000, 52)]
    texts = [
        *families(0),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *threshold_texts,
        *case_variants,
        *long_texts,
    ]
    assert sorted(
        jaccard_components(make_documents(spark, texts)).collect()
    ) == brute_force(texts)


def test_small_shard_bucket_and_cell_limits_do_not_change_results(spark, monkeypatch):
    limits = {
        "SHARD_BYTES": 9_000,
        "BUCKET_SHINGLES": 2_000,
        "CELL_SETS": 4,
        "CELL_SHINGLES": 300,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(jaccard_join, name, limit)
    monkeypatch.setattr(joins, "LOOKUP_LANE_ROWS", 5)
    monkeypatch.setattr(components, "TASK_EDGES", 150)
    texts = families(1)
    result = jaccard_components(
        make_documents(spark, texts), threshold_pct=60, shingle_words=3
    )
    assert sorted(result.collect()) == brute_force(texts, 60, 3)


@pytest.mark.parametrize(
    "after_prefix, matches", [([2] * 9, 8), ([2, 2] + [9999] * 7, 3), ([9999] * 9, 1)]
)
def test_prefix_extension_stops_at_high_frequency_token(after_prefix, matches):
    frequencies = np.array([2] * 26 + after_prefix + [9999] * 65)
    assert choose_prefix_overlap(frequencies, 100, 75, most=8) == matches


def test_sample_groups_match_reference_sql(spark, samples):
    connection = duckdb.connect()
    connection.read_parquet(str(samples / "sf0.01" / "documents.parquet")).create_view(
        "documents"
    )
    expected = connection.sql(jobs.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    result = jobs.near_duplicate_groups(spark, samples / "sf0.01")
    assert sorted(result.collect()) == sorted(expected)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text_a = make_sentence(50, 0)
    text_b = make_sentence(50, 1)
    rows = [
        (5, text_a),
        (-3, f"{text_a} more"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (8, None),
        (9, None),
    ]
    rows += [(10, "this text"), (10, "or that")]
    docs = support.with_conflicting_columns(
        table(spark, rows), "version", "shard", "component_id", "rows"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df["doc_id", "rows"].collect()) == [
        (n, "mine") for n in (-3, 7, 8, 9, 10)
    ]
    assert jaccard_components(docs.limit(0)).collect() == []
